"""Parallel reads from a SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tidyacre.functions.columns import as_column
from tidyacre.functions.missing import nan_to_null

SETTINGS_PREFIX = "spark.tidyacre.jdbc."
DEFAULT_CONNECTIONS = 8
FETCH_SIZE = 10_000


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    connections: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a query result over JDBC, returning each row exactly once and converting NaN to null.

    If `partition_column` (an integer, date or timestamp column of the result) is given, its min and
    max are queried first and the read is split into `connections` range partitions.
    If `schema` is given, only its columns are selected, cast to the declared types.

    Credentials are read from the Spark config keys `spark.tidyacre.jdbc.user` and
    `spark.tidyacre.jdbc.password`, never from arguments. Spark redacts the password in logs and
    query plans. Set `spark.tidyacre.jdbc.connections` to the number of concurrent connections the
    database can handle; it is the default for `connections`.
    """
    return nan_to_null(
        scan_query(spark, url, query, partition_column, connections, schema)
    )


def scan_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    connections: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a query like `read_query`, but keep NaN values to allow predicate pushdown."""
    reader = _build_jdbc_reader(spark, url, query)
    if partition_column:
        lower_bound, upper_bound = _query_partition_bounds(
            spark, url, query, partition_column
        )
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=partition_column,
                lowerBound=str(lower_bound),
                upperBound=str(upper_bound),
                numPartitions=connections
                or _get_jdbc_setting(spark, "connections")
                or DEFAULT_CONNECTIONS,
            )
    df = reader.load()
    if schema:
        df = df.select(
            *(as_column(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )
    return df


def quote_identifier(spark: SparkSession, url: str, column: str) -> str:
    """Quote a column name using the JDBC dialect for `url`."""
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    return dialect.quoteIdentifier(column)


def _get_jdbc_setting(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(SETTINGS_PREFIX + name, None)


def _build_jdbc_reader(spark: SparkSession, url: str, query: str) -> DataFrameReader:
    credentials = {
        name: value
        for name in ("user", "password")
        if (value := _get_jdbc_setting(spark, name))
    }
    return spark.read.format("jdbc").options(
        url=url, dbtable=f"({query}) query_rows", fetchsize=FETCH_SIZE, **credentials
    )


def _query_partition_bounds(
    spark: SparkSession, url: str, query: str, column: str
) -> tuple:
    quoted = quote_identifier(spark, url, column)
    bounds_query = f"SELECT MIN({quoted}) AS low_end, MAX({quoted}) AS high_end FROM ({query}) all_rows"
    return tuple(_build_jdbc_reader(spark, url, bounds_query).load().first())
