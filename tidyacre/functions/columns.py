"""Helpers for rendering column names and numeric literals as SQL.

Operators that generate one expression per column of a wide table build them as SQL strings, which
takes one JVM call instead of a dozen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert an exact column name to a Column. Expressions are returned unchanged."""
    return col(quote(value)) if isinstance(value, str) else value


def double_sql(value: float | None) -> str:
    """Render `value` as a lossless SQL DOUBLE literal, including infinities and null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, comparing case-insensitively as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())
