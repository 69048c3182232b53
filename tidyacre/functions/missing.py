"""Missing-value handling. Spark orders NaN above all numbers; here it is treated as missing."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidyacre.functions.columns import quote


def nan_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (default: all) that are floating-point."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    if columns is not None:
        float_cols &= set(columns)
    if not float_cols:
        return df
    return df.selectExpr(
        *(
            (
                f"nanvl({quote(name)}, NULL) AS {quote(name)}"
                if name in float_cols
                else quote(name)
            )
            for name in df.columns
        )
    )


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across `columns` in each row."""
    return expr(balanced_sum([f"int({quote(name)} IS NOT NULL)" for name in columns]))


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    predicates = (f"abs(double({quote(name)})) < double('inf')" for name in columns)
    return expr(f"coalesce({' AND '.join(predicates)}, false)")


def any_infinite(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is infinite. Never returns null."""
    return expr(
        " OR ".join(f"abs(double({quote(name)})) <=> double('inf')" for name in columns)
    )


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum SQL terms as a balanced expression tree to avoid a stack overflow on very wide tables."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"
