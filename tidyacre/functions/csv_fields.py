"""Strict CSV field parsing.

Spark's `from_csv` silently accepts stray and unclosed quotes. These expressions reject them, so
that a malformed line can be quarantined instead of being parsed into an incorrect record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

# Missing-value markers used by spreadsheets, databases and programming languages.
MISSING_TOKENS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_QUOTE_PATTERN = r'\A"|"(")?'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"


def split_fields(line: Column, count: int) -> Column:
    """Split a line into unquoted fields, or return null unless it has exactly `count` valid ones.

    A valid field either has no commas or quotes, or is fully quoted with inner quotes doubled. Most
    lines have no quotes and take a fast path that skips regex matching.
    """
    record_pattern = r"\A" + ",".join([f"({_FIELD_PATTERN})"] * count) + r"\z"
    fields = (
        regexp_extract(line, record_pattern, group) for group in range(1, count + 1)
    )
    unquoted = array(*(regexp_replace(field, _QUOTE_PATTERN, "$1") for field in fields))
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    simple_split = when(comma_count == count - 1, split(line, ","))
    return when(~line.contains('"'), simple_split).when(
        line.rlike(record_pattern), unquoted
    )


def null_if_missing(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return when(~field.isin(*tokens), field)


def is_integer(field: Column) -> Column:
    """Check whether the field is an optional sign and ASCII digits, ignoring surrounding spaces."""
    return field.rlike(_INTEGER_PATTERN)


def is_decimal(field: Column) -> Column:
    """Check whether the field is an integer with an optional decimal point and further digits."""
    return field.rlike(_DECIMAL_PATTERN)
