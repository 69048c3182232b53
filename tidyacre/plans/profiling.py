"""Exact and approximate profiling jobs for the source tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidyacre.jobs import job
from tidyacre.operators import frequencies, profile, sketches
from tidyacre.operators.charts import histograms
from tidyacre.operators.relational import union_all
from tidyacre.plans.acquisition import load_extract
from tidyacre.sources.catalog import (
    CUSTOMERS,
    DOUBLE,
    PLACES,
    PROPERTIES,
    SALES,
    STRING,
    Table,
)
from tidyacre.sources.workspace import materialise

NUMERIC_COLUMNS = PROPERTIES.columns_of(DOUBLE)
CATEGORICAL_COLUMNS = PROPERTIES.columns_of(STRING)


def _profile_each_table(
    tables: Sequence[Table], profile_fn: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(table).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )


@job
def property_overview(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Profile the extract: shape, data types, and summary statistics for every column."""
    return profile.profile_table(materialise(load_extract(spark, source, cache)))


@job
def property_table_info(spark: SparkSession, source: str) -> DataFrame:
    """Report the tax roll's shape, and each column's data type and non-null count."""
    return profile.table_info(PROPERTIES.read(spark, source))


@job
def property_describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Summarise every numeric column of the tax roll, with exact quartiles.

    One row per column, including IDs and codes. Uses the sample standard deviation.
    """
    return profile.describe_numeric(PROPERTIES.read(spark, source))


@job
def describe_text_columns(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the string columns of the properties, customers and places tables.

    One row per column, with its non-null count, distinct count and mode.
    """

    def describe_table(table: Table) -> DataFrame:
        string_columns = table.columns_of(STRING)
        return frequencies.describe_text(
            table.read(spark, source, string_columns), string_columns
        )

    return _profile_each_table((PROPERTIES, CUSTOMERS, PLACES), describe_table)


@job
def nulls_by_column(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each column of the tax roll.

    Null and NaN count as missing; zero, empty strings and strings such as `NA` do not.
    """
    return profile.nulls_by_column(PROPERTIES.read(spark, source))


@job
def nulls_by_row(spark: SparkSession, source: str) -> DataFrame:
    """Count parcels by their number of missing values.

    One row per missing-value count, ascending. Use it to choose the row threshold for pruning.
    """
    return profile.nulls_by_row(PROPERTIES.read(spark, source))


@job
def null_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count rows by null pattern, to show which columns tend to be missing together.

    A pattern has one digit per column in schema order, with `1` where the value is missing.
    """
    return profile.null_patterns(PROPERTIES.read(spark, source))


@job
def column_modes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mode of every floating-point column in the tax roll.

    These are the values that imputation would use. `n_tied` shows where the mode is not unique.
    """
    return frequencies.modes(
        PROPERTIES.read(spark, source, NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


@job
def text_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank every zoning code and every county land-use code.

    Returns the full frequency distribution, with one row per value and no minimum count.
    """
    return frequencies.value_counts(
        PROPERTIES.read(spark, source, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS
    )


@job
def numeric_histograms(spark: SparkSession, source: str, bins: int = 10) -> DataFrame:
    """Compute a histogram of every floating-point column in the tax roll.

    One row per column and bin, including empty bins. Bins are equal-width and span the column's
    minimum to maximum.
    """
    return histograms(
        PROPERTIES.read(spark, source, NUMERIC_COLUMNS), NUMERIC_COLUMNS, bins
    )


@job
def approx_column_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five percentiles of every floating-point column in the tax roll, in a single pass.

    One row per column and percentile. The rank error is under 0.1%.
    """
    properties_df = PROPERTIES.read(spark, source, NUMERIC_COLUMNS)
    return sketches.estimate_percentiles(
        properties_df, NUMERIC_COLUMNS, (1, 25, 50, 75, 99)
    )


@job
def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish ID, continuous and categorical columns.

    One row per column of the properties and sales tables. The standard error is under 1%.
    """
    return _profile_each_table(
        (PROPERTIES, SALES),
        lambda table: sketches.estimate_distinct_counts(table.read(spark, source)),
    )


@job
def approx_frequent_values(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among the sales table's parcel IDs and the tax roll's categorical codes.

    Reports every value with a relative frequency of at least `share`, and none below `share / 2`.
    These are the hot keys that would skew a join.
    """
    return union_all(
        sketches.estimate_frequent_values(
            table.read(spark, source, columns), columns, share
        )
        for table, columns in ((SALES, ["parcelid"]), (PROPERTIES, CATEGORICAL_COLUMNS))
    )
