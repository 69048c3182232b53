"""Strict casts that raise on invalid values, with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    raise_error,
    try_to_timestamp,
    unix_micros,
    when,
)

from tidyacre.functions.columns import as_column


def strict_cast(column: str, dtype: str) -> Column:
    """Cast to `dtype`, raising on invalid values. Integer casts truncate, and null stays null."""
    return _require_converted(column, as_column(column).try_cast(dtype), dtype)


def parse_timestamp(column: str, formats: Sequence[str] = ()) -> Column:
    """Convert a date or string column to TIMESTAMP_NTZ. Dates map to midnight.

    Strings are parsed with the first matching Spark datetime pattern in `formats`, such as
    `MM/dd/yyyy`. If no formats are given, they must be in ISO format.
    """
    if not formats:
        return strict_cast(column, "timestamp_ntz")
    # Unlike the TIMESTAMP_NTZ parser, try_to_timestamp returns null on failure. Parsing as UTC and
    # adding the elapsed time to the epoch makes the result independent of the session time zone.
    utc_text = concat(as_column(column), lit(" Z"))
    instant = coalesce(
        *(try_to_timestamp(utc_text, lit(f"{fmt} X")) for fmt in formats)
    )
    since_epoch = unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")
    parsed = expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return _require_converted(column, parsed, f"date like {' or '.join(formats)}")


def _require_converted(column: str, converted: Column, expected_type: str) -> Column:
    value = as_column(column)
    error_message = concat(
        lit(f"{column} is not a {expected_type}: "), value.cast("string")
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(error_message)))
