"""Build the property extract: residential parcels, their latest sales and lookup descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from tidyacre.jobs import job
from tidyacre.operators.joins import lookup_join
from tidyacre.operators.latest import (
    latest_per_key,
    latest_with_counts,
    summarise_latest,
)
from tidyacre.operators.relational import (
    column_name,
    drop_columns,
    select_columns,
    union_all,
)
from tidyacre.plans.homes import SALE_CUTOFF_DATE
from tidyacre.sources.cache import read_cache, read_through_cache
from tidyacre.sources.catalog import (
    BUILDING_LOOKUPS,
    LAND_USE,
    LOOKUPS,
    PROPERTIES,
    SALES,
    Table,
)
from tidyacre.sources.csv_files import read_written_csv, write_csv
from tidyacre.sources.workspace import output_folder

# Land use types treated as single-unit residential.
RESIDENTIAL_USES = (
    "Single Family Residential",
    "Mobile Home",
    "Townhouse",
    "Cluster Home",
    "Condominium",
    "Cooperative",
    "Row House",
    "Bungalow",
    "Manufactured, Modular, Prefabricated Homes",
    "Inferred Single Family Residential",
)

# Identifiers, free text and near-duplicate columns that are not useful for modelling.
MODELLING_EXCLUDED_COLUMNS = (
    "transactiondate",
    "parcelid",
    "id",
    "heatingorsystemtypeid",
    "propertyzoningdesc",
    "buildingqualitytypeid",
    "censustractandblock",
    "propertycountylandusecode",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "heatingorsystemdesc",
)

LOOKUP_KEY_COLUMNS = tuple(lookup.key for lookup in LOOKUPS)
LOOKUP_DESCRIPTION_COLUMNS = tuple(lookup.columns[1] for lookup in LOOKUPS)
EXTRACT_TYPES = {
    "row_key": "bigint",
    **{name: dtype.simpleString() for name, dtype in PROPERTIES.types.items()},
    "max_transactiondate": "date",
    "logerror": "double",
    "transactiondate": "date",
    **dict.fromkeys(LOOKUP_DESCRIPTION_COLUMNS, "string"),
}

# Mostly null code and description columns. Pruning normally drops them, so the preparation jobs
# exclude them from their fixed output schemas.
SPARSE_COLUMNS = (
    "airconditioningtypeid",
    "architecturalstyletypeid",
    "buildingclasstypeid",
    "storytypeid",
    "typeconstructiontypeid",
    "airconditioningdesc",
    "architecturalstyledesc",
    "buildingclassdesc",
    "storydesc",
    "typeconstructiondesc",
)
DENSE_EXTRACT_TYPES = {
    c: dtype for c, dtype in EXTRACT_TYPES.items() if c not in SPARSE_COLUMNS
}


def with_descriptions(
    df: DataFrame, source: str, lookups: Sequence[Table], row_id: str
) -> DataFrame:
    """Add each lookup's description column, which is null for null or unmatched codes."""
    for lookup in lookups:
        df = lookup_join(df, lookup.read(df.sparkSession, source), [lookup.key], row_id)
    return df


def is_residential() -> Column:
    return col("propertylandusedesc").isin(*RESIDENTIAL_USES)


class ExtractBuilder:
    """Build extracts for multiple sets of sales, reusing the property and lookup DataFrames.

    `parcels` holds the residential parcels matching `where`, with their land use description.
    All other parcels are filtered out before any shuffle.
    """

    def __init__(
        self, spark: SparkSession, source: str, where: Column | None = None
    ) -> None:
        land_uses = LAND_USE.read(spark, source).filter(is_residential())
        properties = PROPERTIES.read(spark, source, where=where)
        self.parcels = lookup_join(
            properties, land_uses, [LAND_USE.key], "parcelid", "inner"
        )
        self._lookups = {
            lookup.key: lookup.read(spark, source) for lookup in BUILDING_LOOKUPS
        }

    def with_latest_sales(
        self, sales: DataFrame, cutoff: date | None = None
    ) -> DataFrame:
        """Build the extract from each parcel's latest records in `sales`."""
        return self.as_extract(
            latest_per_key(
                sales, "parcelid", "transactiondate", "row_key", [self.parcels], cutoff
            )
        )

    def as_extract(self, parcel_sales: DataFrame) -> DataFrame:
        """Join the building lookups and select the extract columns.

        Expects the latest sales after their shuffle, already joined to `parcels`.
        """
        for key, lookup in self._lookups.items():
            parcel_sales = lookup_join(parcel_sales, lookup, [key], "row_key")
        return select_columns(parcel_sales, EXTRACT_TYPES)


def filter_by_cutoff_date(latest_sales: DataFrame) -> DataFrame:
    """Drop parcels last sold after the cutoff, without falling back to an earlier sale."""
    return latest_sales.filter(col("transactiondate") <= SALE_CUTOFF_DATE)


def build_extract(
    spark: SparkSession, source: str, where: Column | None = None
) -> DataFrame:
    """Build the extract from the source, pushing `where` down to the properties table scan."""
    return ExtractBuilder(spark, source, where).with_latest_sales(
        SALES.read(spark, source), SALE_CUTOFF_DATE
    )


def load_extract(
    spark: SparkSession,
    source: str,
    cache: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Load the extract rows matching `where`, using the cache if one is given.

    On a cache miss, the cache is first populated with the unfiltered extract.
    """
    if not cache:
        return build_extract(spark, source, where)
    extract = property_acquire(spark, source, cache)
    return extract if where is None else extract.filter(where)


@job
def property_acquire(
    spark: SparkSession, source: str, cache: str | None = None, refresh: bool = False
) -> DataFrame:
    """Load each home's latest sales, filter them by the cutoff date and cache them as CSV.

    Later runs with the same `cache` do not read the source unless `refresh` is set.
    """
    folder = output_folder(spark, cache, "property_acquire")
    return read_through_cache(
        spark, folder, lambda: build_extract(spark, source), refresh
    )


@job
def property_acquire_model(
    spark: SparkSession, source: str, cache: str | None = None, use_cache: bool = True
) -> DataFrame:
    """Load the extract without the columns excluded from modelling. Never writes to the cache."""
    cached = read_cache(spark, cache) if cache and use_cache else None
    extract = build_extract(spark, source) if cached is None else cached
    return drop_columns(extract, MODELLING_EXCLUDED_COLUMNS)


@job
def latest_sale_per_parcel(spark: SparkSession, source: str) -> DataFrame:
    """Return each parcel's latest sales, with the number of sales tied on that date.

    No cutoff is applied, and the parcel need not exist in the properties table. Sales with a null
    parcel ID or date are dropped.
    """
    latest = latest_with_counts(
        SALES.read(spark, source), "parcelid", "transactiondate", "row_key"
    )
    return latest.select(*SALES.columns, col("n_latest").alias("n_tied"))


@job
def property_lookup_descriptions(spark: SparkSession, source: str) -> DataFrame:
    """Look up descriptions for the seven coded attributes of every parcel, sold or not.

    Returns one row per parcel. Descriptions are null for null or unmatched codes.
    """
    properties = PROPERTIES.read(spark, source, ["parcelid", *LOOKUP_KEY_COLUMNS])
    return with_descriptions(properties, source, LOOKUPS, "parcelid").select(
        "parcelid", *LOOKUP_DESCRIPTION_COLUMNS
    )


@job
def lookup_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report null, matched, unmatched and unused property codes for each lookup table.

    Returns one row per lookup. Run this before relying on descriptions: an unmatched land use code
    silently drops a home from the extract.
    """
    codes = posexplode(array(*LOOKUP_KEY_COLUMNS)).alias("column_no", "code")
    property_codes = PROPERTIES.read(spark, source, LOOKUP_KEY_COLUMNS).select(
        codes, lit(False).alias("is_key")
    )
    lookup_key_dfs = (
        lookup.read(spark, source).selectExpr(
            f"{position} AS column_no", f"{lookup.key} AS code", "true AS is_key"
        )
        for position, lookup in enumerate(LOOKUPS)
    )
    code_counts = (
        union_all([property_codes, *lookup_key_dfs])
        .groupBy("column_no", "code")
        .agg(expr("count_if(NOT is_key) AS parcels"), expr("any(is_key) AS known"))
    )
    is_unmatched = "code IS NOT NULL AND NOT known"
    coverage = code_counts.groupBy("column_no").agg(
        expr("sum(if(code IS NULL, parcels, 0)) AS n_null"),
        expr("sum(if(known, parcels, 0)) AS n_matched"),
        expr(f"sum(if({is_unmatched}, parcels, 0)) AS n_unmatched"),
        expr(f"count_if({is_unmatched}) AS n_unknown_codes"),
        expr("count_if(known AND parcels = 0) AS n_unused_keys"),
    )
    lookup_name = column_name([lookup.name for lookup in LOOKUPS], "lookup_name")
    return coverage.select(lookup_name, "*").drop("column_no")


@job
def acquire_drop_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count sales by acquisition outcome: `kept` or the first applicable drop reason.

    Each sale is undated, superseded or latest, and a parcel's latest sales share the same outcome.
    Three counts per parcel are therefore sufficient, which avoids joining individual sales.
    """
    parcel_stats = summarise_latest(
        SALES.read(spark, source), "parcelid", "transactiondate"
    )
    properties = PROPERTIES.read(spark, source, ["parcelid", LAND_USE.key])
    properties = with_descriptions(properties, source, [LAND_USE], "parcelid")
    is_home = coalesce(is_residential(), lit(False))
    latest_sale_outcome = (
        when(col("is_home").isNull(), "unknown_parcel")
        .when(col("max_transactiondate") > SALE_CUTOFF_DATE, "after_cutoff")
        .when(~col("is_home"), "not_residential")
        .otherwise("kept")
    )
    counts_by_reason = expr(
        "if(parcelid IS NULL, map('no_parcel_id', n_rows), "
        "map('no_date', n_rows - n_dated, 'superseded', n_dated - n_latest, fate, n_latest))"
    )
    return (
        parcel_stats.join(
            properties.select("parcelid", is_home.alias("is_home")), "parcelid", "left"
        )
        .withColumn("fate", latest_sale_outcome)
        .select("parcelid", explode(counts_by_reason).alias("reason", "n_sales"))
        .filter("n_sales > 0")
        .groupBy("reason")
        .agg(F.sum("n_sales").alias("n_sales"), count("parcelid").alias("n_parcels"))
    )


@job
def property_csv_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the full properties table as CSV to `<output>/roll_csv` and read it back."""
    path = f"{output_folder(spark, output, 'property_csv_export')}/roll_csv"
    write_csv(PROPERTIES.read(spark, source), path)
    return read_written_csv(spark, path, PROPERTIES.schema)
