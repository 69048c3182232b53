"""Exact value frequencies. Strings are compared exactly and ordered by code point.

All operators start from a count per (column, value). Partial aggregation before the shuffle avoids
skew from frequent values, and no aggregation buffer ever holds all the values of a column.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, max_by, min_by, nullif, struct

from tidyacre.operators.ranking import number_rows
from tidyacre.operators.relational import column_name, unpivot_columns


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, counted and ranked most frequent first."""
    counts = _count_values(unpivot_columns(df, columns, "string"))
    ranked_df = number_rows(
        counts, ["column_no"], [desc("n_rows"), "value"], "frequency_rank"
    )
    return ranked_df.select(
        column_name(columns),
        col("value").alias("text_value"),
        "n_rows",
        "frequency_rank",
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode (the smallest on a tie)."""
    counts = _count_values(unpivot_columns(df, columns, "string", placeholders=True))
    summary = counts.groupBy("column_no").agg(
        F.sum("n_rows").alias("n_filled"),
        count("value").alias("n_distinct"),
        _mode_expr().alias("top_value"),
        nullif(F.max("n_rows"), lit(0)).alias("top_count"),
    )
    return summary.select(
        column_name(columns), "n_filled", "n_distinct", "top_value", "top_count"
    )


def modes(df: DataFrame, columns: Sequence[str], dtype: str = "double") -> DataFrame:
    """Return each column's mode (smallest on a tie), its count and the number of tied values."""
    counts = _count_values(unpivot_columns(df, columns, dtype, placeholders=True))
    ties_df = counts.groupBy("column_no", "n_rows").agg(
        F.min("value").alias("smallest"), count("value").alias("n_tied")
    )
    modes_df = ties_df.groupBy("column_no").agg(
        max_by("smallest", "n_rows").alias("mode_value"),
        F.max("n_rows").alias("mode_count"),
        max_by("n_tied", "n_rows").alias("n_tied"),
    )
    return modes_df.select(column_name(columns), "mode_value", "mode_count", "n_tied")


def most_frequent(df: DataFrame, columns: Sequence[str], dtype: str) -> dict[str, Any]:
    """Map each column name to its mode, using one fewer shuffle than `modes`."""
    counts = _count_values(unpivot_columns(df, columns, dtype))
    mode_by_position = dict(counts.groupBy("column_no").agg(_mode_expr()).collect())
    return {
        name: mode_by_position.get(position) for position, name in enumerate(columns)
    }


def _mode_expr() -> Column:
    return min_by("value", struct(-col("n_rows"), "value"))


def _count_values(unpivoted_df: DataFrame) -> DataFrame:
    return unpivoted_df.groupBy("column_no", "value").agg(
        count("value").alias("n_rows")
    )
