"""Arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, isnan, lit, nanvl, try_divide

from tidyacre.functions.columns import as_column


def safe_divide(
    numerator: Column | str, denominator: Column | str, infinite: bool = True
) -> Column:
    """Divide without raising on a zero denominator: x / 0 is signed infinity and 0 / 0 is null.

    Infinity does not count as missing, so such rows are kept when incomplete rows are later
    dropped. With `infinite=False`, every division by zero returns null.
    """
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    quotient = try_divide(dividend, divisor)
    if infinite:
        quotient = coalesce(quotient, dividend * F.pow(divisor, -1.0))
    return nanvl(quotient, lit(None))


def exceeds(value: Column | str, threshold: float) -> Column:
    """Return whether the value exceeds the threshold. Null and NaN evaluate to false."""
    value = as_column(value)
    return coalesce((value > threshold) & ~isnan(value), lit(False))


def grid_cell(value: Column | str, width: float, origin: float = 0.0) -> Column:
    """Return the index of the left-closed cell containing the value. Cell 0 starts at `origin`."""
    return floor((as_column(value) - float(origin)) / float(width))
