"""Outlier removal using interquartile range (IQR) bounds, applied to columns sequentially."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from tidyacre.functions.columns import double_sql, quote
from tidyacre.operators.quantiles import quantiles
from tidyacre.operators.relational import select_columns

DEFAULT_IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Fence:
    """A column's quartiles and IQR bounds (Tukey's fences), all None if it has no values."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def passes(self) -> Column:
        """Build a predicate for values strictly between the bounds. Missing values never pass."""
        name = quote(self.column)
        return expr(
            f"{name} > {double_sql(self.lower)} AND {name} < {double_sql(self.upper)}"
        )

    def verdict(self) -> Column:
        """Label each value `kept` if it is within bounds, otherwise `missing`, `low` or `high`."""
        value = expr(f"nanvl(double({quote(self.column)}), NULL)")
        return (
            when(self.passes(), "kept")
            .when(value <= lit(self.lower), "low")
            .when(value >= lit(self.upper), "high")
            .otherwise("missing")
        )


def fit_iqr_bounds(
    df: DataFrame,
    column: str,
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
    exact: bool = True,
) -> Fence:
    """Compute bounds at `multiplier` times the IQR below Q1 and above Q3."""
    count, (q1, q3) = quantiles(df, column, (0.25, 0.75), exact)
    if count == 0 or not math.isfinite(q3 - q1):
        return Fence(column, q1, q3)
    return Fence(
        column, q1, q3, q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
    )


def fit_sequential_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
    exact: bool = True,
) -> list[Fence]:
    """Fit IQR bounds for each column on the rows within all preceding bounds.

    Column order therefore matters. Each pass rescans `df` for only the columns processed so far, so
    materialise it first if it is expensive to compute.
    """
    fences: list[Fence] = []
    selected_df = select_columns(df, dict.fromkeys(columns))
    for column in columns:
        fences.append(
            fit_iqr_bounds(
                filter_within_bounds(selected_df, fences), column, multiplier, exact
            )
        )
    return fences


def within_all_bounds(fences: Sequence[Fence]) -> Column:
    return reduce(and_, (fence.passes() for fence in fences), lit(True))


def filter_within_bounds(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return the rows that are strictly within all bounds."""
    return df.filter(within_all_bounds(fences))


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = DEFAULT_IQR_MULTIPLIER,
    exact: bool = True,
) -> DataFrame:
    """Fit IQR bounds on `df` and filter it to them. An IQR of zero removes all rows."""
    return filter_within_bounds(
        df, fit_sequential_iqr_bounds(df, columns, multiplier, exact)
    )


def build_outlier_report(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Report each fence's bounds and its input and output row counts, computed in one pass."""
    first_failure = lit(len(fences))
    for position, fence in reversed(list(enumerate(fences))):
        first_failure = when(fence.passes(), first_failure).otherwise(position)
    row_counts = df.select(first_failure.alias("passed")).selectExpr(
        *(
            f"count_if(passed >= {step}) AS after_{step}"
            for step in range(len(fences) + 1)
        )
    )
    step_structs = (
        struct(
            lit(step).alias("step_no"),
            lit(fence.column).alias("column_name"),
            col(f"after_{step - 1}").alias("rows_in"),
            expr(f"{double_sql(fence.q1)} AS q1"),
            expr(f"{double_sql(fence.q3)} AS q3"),
            expr(f"{double_sql(fence.lower)} AS lower_fence"),
            expr(f"{double_sql(fence.upper)} AS upper_fence"),
            col(f"after_{step}").alias("rows_out"),
        )
        for step, fence in enumerate(fences, start=1)
    )
    return row_counts.select(inline(array(*step_structs)))
