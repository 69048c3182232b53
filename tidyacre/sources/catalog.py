"""Source table definitions and schemas.

A *source* is either a JDBC URL or a directory containing each table as `<table>.parquet` or
`<table>.csv` (a single file or a directory of files). All reads convert NaN to null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidyacre.functions.csv_fields import MISSING_TOKENS
from tidyacre.functions.missing import nan_to_null
from tidyacre.operators.relational import select_columns
from tidyacre.sources.csv_files import read_csv
from tidyacre.sources.database import scan_query
from tidyacre.sources.files import Files
from tidyacre.sources.workspace import materialise

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


@dataclass(frozen=True)
class Table:
    """A named source table.

    `key` is the unique, non-null key column, if any. Three fields apply only to CSV sources:
    `has_notes` enables multiline fields, `missing` lists the tokens to read as null, and `aliases`
    maps alternative header names to column names.
    """

    name: str
    key: str | None
    types: dict[str, DataType]
    has_notes: bool = False
    missing: Sequence[str] = ("",)
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    def columns_of(self, dtype: DataType) -> list[str]:
        return [
            name for name, column_type in self.types.items() if column_type == dtype
        ]

    def read(
        self,
        spark: SparkSession,
        source: str,
        columns: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally selecting `columns` and filtering on them with `where`.

        Unlike a downstream filter on a DOUBLE column, `where` is pushed down to the source. The
        predicate must reject nulls.

        JDBC reads are partitioned by key range and materialised once per call, so multi-pass jobs
        see consistent data without querying the database again.
        """
        path = f"{source}/{self.name}"
        fs = Files(spark)
        is_jdbc = source.startswith("jdbc:")
        if is_jdbc:
            query = f"SELECT * FROM {self.name}"
            df = scan_query(spark, source, query, self.key, schema=self.schema)
        elif not fs.exists(f"{path}.parquet") and fs.exists(f"{path}.csv"):
            df = read_csv(
                spark,
                f"{path}.csv",
                self.schema,
                self.missing,
                self.has_notes,
                self.aliases,
            )
        else:
            df = spark.read.schema(self.schema).parquet(f"{path}.parquet")
        if columns is not None:
            df = select_columns(df, dict.fromkeys(columns))
        # NaN compares above all numbers and may pass the filter, so reapply it after nan_to_null.
        df = (
            nan_to_null(df)
            if where is None
            else nan_to_null(df.filter(where)).filter(where)
        )
        return materialise(df) if is_jdbc else df

    def stream(
        self, spark: SparkSession, source: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's Parquet files, optionally limiting the files per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain streaming path must be a directory; a glob can also match a single file.
        return nan_to_null(reader.parquet(f"{source}/{{{self.name}.parquet}}"))


PROPERTIES = Table(
    "properties_2017",
    key="parcelid",
    has_notes=True,
    types={
        "parcelid": BIGINT,
        "id": BIGINT,
        "fips": DOUBLE,
        "bedroomcnt": DOUBLE,
        "bathroomcnt": DOUBLE,
        "calculatedfinishedsquarefeet": DOUBLE,
        "lotsizesquarefeet": DOUBLE,
        "yearbuilt": DOUBLE,
        "structuretaxvaluedollarcnt": DOUBLE,
        "landtaxvaluedollarcnt": DOUBLE,
        "taxvaluedollarcnt": DOUBLE,
        "taxamount": DOUBLE,
        "unitcnt": DOUBLE,
        "roomcnt": DOUBLE,
        "assessmentyear": DOUBLE,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "rawcensustractandblock": DOUBLE,
        "regionidcity": DOUBLE,
        "regionidcounty": DOUBLE,
        "regionidzip": DOUBLE,
        "buildingqualitytypeid": DOUBLE,
        "propertyzoningdesc": STRING,
        "censustractandblock": DOUBLE,
        "propertycountylandusecode": STRING,
        "calculatedbathnbr": DOUBLE,
        "finishedsquarefeet12": DOUBLE,
        "fullbathcnt": DOUBLE,
        "airconditioningtypeid": BIGINT,
        "architecturalstyletypeid": BIGINT,
        "buildingclasstypeid": BIGINT,
        "heatingorsystemtypeid": BIGINT,
        "storytypeid": BIGINT,
        "typeconstructiontypeid": BIGINT,
        "propertylandusetypeid": BIGINT,
    },
)

SALES = Table(
    "predictions_2017",
    key="row_key",
    types={
        "row_key": BIGINT,
        "parcelid": BIGINT,
        "logerror": DOUBLE,
        "transactiondate": DATE,
    },
    missing=MISSING_TOKENS,
)


def _lookup(name: str, key: str, description_column: str) -> Table:
    return Table(name, key, {key: BIGINT, description_column: STRING})


BUILDING_LOOKUPS = (
    _lookup("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    _lookup(
        "architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"
    ),
    _lookup("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    _lookup("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    _lookup("storytype", "storytypeid", "storydesc"),
    _lookup("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
)
LAND_USE = _lookup(
    "propertylandusetype", "propertylandusetypeid", "propertylandusedesc"
)
LOOKUPS = (*BUILDING_LOOKUPS, LAND_USE)

CUSTOMERS = Table(
    "mall_customers",
    key="customer_id",
    types={
        "customer_id": BIGINT,
        "gender": STRING,
        "age": BIGINT,
        "annual_income": DOUBLE,
        "spending_score": BIGINT,
    },
)

PLACES = Table(
    "places",
    key=None,
    types={
        "place_name": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
        "main_language": STRING,
    },
    missing=("", "NA", "N/A", "NaN", "NULL", "null"),
    aliases={"Name": "place_name", "Language": "main_language"},
)

PLACE_LINES = Table(
    "place_lines", key="line_no", types={"line_no": BIGINT, "raw_line": STRING}
)
