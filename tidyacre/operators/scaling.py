"""Min-max scaling of scalar columns.

MLlib's scaler requires vectors without nulls and maps a constant column to 0.5. This scaler
preserves nulls and maps a constant column to 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyacre.functions.columns import double_sql, quote
from tidyacre.functions.missing import nan_to_null
from tidyacre.operators.relational import select_columns

SUFFIX = "_scaled"


@dataclass(frozen=True)
class MinMaxScaler:
    """A fitted scaler holding each column's minimum and maximum, or None if it had no values."""

    columns: Sequence[str]
    lows: Sequence[float | None]
    highs: Sequence[float | None]

    @property
    def scaled_names(self) -> list[str]:
        return [name + SUFFIX for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its scaled values. Out-of-range values are not clipped."""
        return self._scale(df, self.columns)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns as `scaled_names`, keeping the original columns."""
        return self._scale(df, self.scaled_names)

    def _scale(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        scaled_exprs = {}
        for output_col, name, low, high in zip(
            output_cols, self.columns, self.lows, self.highs
        ):
            span = 1.0 if low == high else high - low
            value = f"nanvl(double({quote(name)}), NULL)"
            scaled_exprs[output_col] = expr(
                f"({value} - {double_sql(low)}) / {double_sql(span)}"
            )
        return df.withColumns(scaled_exprs)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
    """Fit a min-max scaler in a single pass. Use only training rows to avoid data leakage."""
    min_max_exprs = (
        f"array({', '.join(f'double({agg_func}({quote(name)}))' for name in columns)})"
        for agg_func in ("min", "max")
    )
    lows, highs = (
        nan_to_null(select_columns(df, columns)).selectExpr(*min_max_exprs).first()
    )
    for name, low, high in zip(columns, lows, highs):
        if low is not None and not math.isfinite(high - low):
            raise ValueError(f"{name} holds an infinite value and cannot be scaled")
    return MinMaxScaler(list(columns), lows, highs)
