"""Recoding and one-hot encoding for categories that are known in advance."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from tidyacre.functions.columns import as_column


def recode(value: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Map values through a small dictionary. Unmapped values become null."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(lookup_map, as_column(value))


def null_safe_equals(value: Column | str, expected: Any) -> Column:
    """Compare the value to `expected` with null-safe equality. Never returns null."""
    return as_column(value).eqNullSafe(expected)


def indicators(value: Column | str, names: Mapping[Any, str]) -> dict[str, Column]:
    """Build a named 0/1 indicator column for each listed value, for use with `withColumns`."""
    return {
        name: null_safe_equals(value, expected).cast("int")
        for expected, name in names.items()
    }
