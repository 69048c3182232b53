"""Drop sparse rows and columns, and impute the remaining missing values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tidyacre.functions.columns import as_column, quote
from tidyacre.functions.missing import count_non_null, nan_to_null
from tidyacre.operators.frequencies import most_frequent
from tidyacre.session import create_local_df

NON_NULL_COUNT_COL = "_n_filled"


@dataclass(frozen=True)
class Pruning:
    """Fitted thresholds and non-null counts that determine which rows and columns to keep."""

    row_required: int
    column_required: int
    rows_kept: int
    filled_before: dict[str, int]
    filled_after: dict[str, int]

    @property
    def dropped(self) -> list[str]:
        return [
            name for name, n in self.filled_after.items() if n < self.column_required
        ]

    @property
    def kept(self) -> list[str]:
        return [
            name for name, n in self.filled_after.items() if n >= self.column_required
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        if NON_NULL_COUNT_COL in df.columns:
            dense_df = df.filter(col(NON_NULL_COUNT_COL) >= self.row_required)
        else:
            dense_df = df.na.drop(
                thresh=self.row_required, subset=list(map(quote, self.filled_after))
            )
        return dense_df.drop(NON_NULL_COUNT_COL, *self.dropped)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each column's non-null counts and whether it is kept."""
        threshold = self.column_required
        return create_local_df(
            spark,
            (
                (
                    name,
                    self.filled_before[name],
                    n,
                    threshold,
                    n >= threshold,
                    self.rows_kept,
                )
                for name, n in self.filled_after.items()
            ),
            "column_name STRING, filled_before BIGINT, filled_after BIGINT, "
            "filled_required BIGINT, kept BOOLEAN, rows_kept BIGINT",
        )


def with_non_null_count(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Add a per-row count of non-null values, unless the column already exists.

    Pruning computes this automatically. Call it before storing a table that will be read many
    times; otherwise the sparse-row filter forces every scan to read all columns. The metadata
    records how many columns were counted, so unneeded ones can be dropped before pruning.
    """
    if NON_NULL_COUNT_COL in df.columns:
        return df
    columns = [name for name in df.columns if name not in ignore]
    count = count_non_null(columns).alias(
        NON_NULL_COUNT_COL, metadata={"columns": len(columns)}
    )
    return nan_to_null(df).select("*", count)


def fit_pruning(
    df: DataFrame,
    row_share: float = 0.5,
    column_share: float = 0.5,
    ignore: Sequence[str] = (),
) -> Pruning:
    """Determine which sparse rows, and then which sparse columns, to drop in a single pass.

    A row must be non-null in at least `row_share` of the columns. A column's non-null count in the
    *kept* rows must then reach `column_share` of *all* rows. Both thresholds round half to even.
    Columns in `ignore`, such as a surrogate key, are neither counted nor dropped.
    """
    if not (0 <= row_share <= 1 and 0 <= column_share <= 1):
        raise ValueError(
            f"shares must lie between 0 and 1: {row_share}, {column_share}"
        )
    columns = [name for name in df.columns if name not in (*ignore, NON_NULL_COUNT_COL)]
    counted_df = with_non_null_count(df, ignore)
    row_threshold = round(
        counted_df.schema[NON_NULL_COUNT_COL].metadata["columns"] * row_share
    )
    counts_sql = ", ".join(f"count({quote(name)})" for name in columns)
    counts = dict(
        counted_df.groupBy(col(NON_NULL_COUNT_COL) >= row_threshold)
        .agg(expr(f"array(count(*), {counts_sql})"))
        .collect()
    )
    zero_counts = [0] * (len(columns) + 1)
    rows_kept, *kept_counts = counts.get(True, zero_counts)
    rows_dropped, *dropped_counts = counts.get(False, zero_counts)
    return Pruning(
        row_required=row_threshold,
        column_required=round((rows_kept + rows_dropped) * column_share),
        rows_kept=rows_kept,
        filled_before={
            name: kept + dropped
            for name, kept, dropped in zip(columns, kept_counts, dropped_counts)
        },
        filled_after=dict(zip(columns, kept_counts)),
    )


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, or None if it has no values. Runs one pass per data type."""
    dtypes = dict(df.dtypes)
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[dtypes[name]].append(name)
    modes = {}
    for dtype, names in columns_by_type.items():
        modes |= most_frequent(df, names, dtype)
    return {name: modes[name] for name in columns}


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN with each column's fill value. None leaves missing values unfilled."""
    dtypes = dict(df.dtypes)
    return nan_to_null(df, fill_values).withColumns(
        {
            name: coalesce(as_column(name), lit(fill_value).cast(dtypes[name]))
            for name, fill_value in fill_values.items()
        }
    )


def fill_with_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's mode."""
    return fill_missing(df, fit_modes(df, columns))
