"""Data profiling: table shape, missing values and summary statistics. NaN counts as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_samp, try_divide
from pyspark.sql.types import NumericType

from tidyacre.functions.columns import quote
from tidyacre.functions.missing import count_non_null, nan_to_null
from tidyacre.operators.frequencies import describe_text
from tidyacre.operators.quantiles import QUARTILES, column_quantiles
from tidyacre.operators.relational import column_name, select_columns, unpivot_columns
from tidyacre.session import run_concurrently, create_local_df

_FLAGS_PER_MASK = 63


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with `column_no`, `n_rows` and the named aggregates, in one scan.

    Each aggregate is a SQL template with `{0}` for the column. Supports streaming DataFrames.
    """
    structs = ", ".join(
        "struct("
        + ", ".join(
            f"{sql.format(quote(column))} AS {name}" for name, sql in aggregates.items()
        )
        + f", {position} AS column_no)"
        for position, column in enumerate(columns)
    )
    aggregated_df = nan_to_null(select_columns(df, columns)).selectExpr(
        "count(*) AS n_rows", f"array({structs}) AS per_column"
    )
    return aggregated_df.selectExpr("n_rows", "inline(per_column)")


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, type and non-null count, with the table's shape."""
    names, types = zip(*df.dtypes)
    return aggregate_per_column(df, names, n_filled="count({0})").select(
        column_name(names),
        (col("column_no") + 1).alias("column_no"),
        column_name(types, "data_type"),
        "n_filled",
        "n_rows",
        lit(len(names)).alias("n_columns"),
    )


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Return the count and fraction (0 to 1) of missing values in each column."""
    return aggregate_per_column(
        df, df.columns, n_missing="count(*) - count({0})"
    ).select(
        column_name(df.columns),
        "n_missing",
        try_divide("n_missing", "n_rows").alias("share_missing"),
    )


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing values, sorted by `n_missing` ascending."""
    num_columns = len(df.columns)
    return (
        nan_to_null(df)
        .groupBy((num_columns - count_non_null(df.columns)).alias("n_missing"))
        .agg(count("*").alias("n_rows"))
        .select(
            "n_missing",
            (col("n_missing") / num_columns).alias("share_missing"),
            "n_rows",
        )
        .orderBy("n_missing")
    )


def null_patterns(df: DataFrame) -> DataFrame:
    """Count rows per null pattern, a string with one digit per column (`1` if missing, else `0`).

    Rows are grouped by bitmask, so the string is built once per pattern rather than once per row.
    """
    columns = df.columns
    chunks = {
        f"mask_{start}": columns[start : start + _FLAGS_PER_MASK]
        for start in range(0, len(columns), _FLAGS_PER_MASK)
    }
    masks = (
        " + ".join(
            f"if({quote(c)} IS NULL, {1 << bit}L, 0L)"
            for bit, c in enumerate(chunk[::-1])
        )
        + f" AS {mask}"
        for mask, chunk in chunks.items()
    )
    bits_sql = ", ".join(
        f"lpad(bin({mask}), {len(chunk)}, '0')" for mask, chunk in chunks.items()
    )
    return (
        nan_to_null(df)
        .selectExpr(*masks)
        .groupBy(*chunks)
        .count()
        .selectExpr(
            f"concat({bits_sql}) AS null_pattern",
            " + ".join(f"bit_count({mask})" for mask in chunks) + " AS n_missing",
            "count AS n_rows",
        )
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, min, max, mean and sample stddev per column, for batch or streaming input."""
    moments = aggregate_per_column(
        df,
        columns,
        n_filled="count({0})",
        n_missing="count(*) - count({0})",
        min_value="double(min({0}))",
        max_value="double(max({0}))",
        mean_value="avg(double({0}))",
        std_value="stddev_samp({0})",
    )
    return moments.select(column_name(columns), "*").drop("column_no", "n_rows")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    columns = numeric_columns(df) if columns is None else columns
    probabilities = {"min_value": 0, **QUARTILES, "max_value": 1}
    grouped = unpivot_columns(df, columns, "double").groupBy("column_no")
    moments, quantiles_by_column = run_concurrently(
        df.sparkSession,
        lambda: dict(grouped.agg(array(avg("value"), stddev_samp("value"))).collect()),
        lambda: column_quantiles(df, columns, list(probabilities.values())),
    )
    rows = (
        (
            name,
            quantiles.count,
            *moments.get(column_no, (None, None)),
            *quantiles.values,
        )
        for column_no, (name, quantiles) in enumerate(quantiles_by_column.items())
    )
    stats_ddl = ", ".join(
        f"{name} DOUBLE" for name in ("mean_value", "std_value", *probabilities)
    )
    return create_local_df(
        df.sparkSession, rows, f"column_name STRING, n_filled BIGINT, {stats_ddl}"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Join `table_info` with summary statistics for numeric columns and frequencies for others."""
    numeric_cols = numeric_columns(df)
    other_cols = [name for name in df.columns if name not in numeric_cols]
    report = table_info(df)
    for describe, columns in (
        (describe_numeric, numeric_cols),
        (describe_text, other_cols),
    ):
        if columns:
            report = report.join(
                describe(df, columns).drop("n_filled"), "column_name", "left"
            )
    return report
