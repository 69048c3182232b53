"""One-hot encoding with categories inferred from the data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from tidyacre.functions.columns import as_column, deduplicate_names
from tidyacre.functions.encoding import indicators
from tidyacre.operators.relational import drop_null_rows, select_columns

MAX_CATEGORIES = 1_000


@dataclass(frozen=True)
class Dummies:
    """A fitted one-hot encoder. Nulls and categories not in `values` are encoded as all zeros."""

    column: str
    values: Sequence[Any]

    @property
    def names(self) -> list[str]:
        """Output names as `<column>_<value>`, numbered where two values differ only in case."""
        return deduplicate_names(f"{self.column}_{value}" for value in self.values)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            indicators(self.column, dict(zip(self.values, self.names)))
        )

    def digits(self) -> Column:
        """Concatenate the dummy columns of a transformed row into a bit string."""
        return concat_ws("", *(as_column(name).cast("string") for name in self.names))


def fit_dummies(
    df: DataFrame,
    column: str,
    drop_first: bool = True,
    max_categories: int = MAX_CATEGORIES,
) -> Dummies:
    """Fit an encoder on the column's sorted distinct values, dropping the first by default.

    Each category adds a column, so exceeding `max_categories` raises rather than truncating.
    """
    distinct_rows = (
        drop_null_rows(select_columns(df, [column])).distinct().take(max_categories + 1)
    )
    if len(distinct_rows) > max_categories:
        raise ValueError(
            f"{column} has more than {max_categories} values; it is not a category"
        )
    categories = sorted(value for (value,) in distinct_rows)
    return Dummies(column, categories[1:] if drop_first else categories)
