"""Tail probabilities, evaluated in the JVM by the Commons Math library that ships with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, java_method, lit, try_divide, when

MIN_P_VALUE = 1e-12


def f_upper_tail(
    statistic: Column, numerator_df: Column, denominator_df: Column
) -> Column:
    """Return P(F > statistic), clamped to at least `MIN_P_VALUE`, or null for a null statistic."""
    d1 = numerator_df.cast("double")
    d2 = denominator_df.cast("double")
    p_value = java_method(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        try_divide(d2, d2 + d1 * statistic),
        d2 / 2,
        d1 / 2,
    )
    return when(
        statistic.isNotNull(), greatest(p_value.cast("double"), lit(MIN_P_VALUE))
    )


def t_two_sided(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(|T| > |statistic|) for Student's T, whose square follows the F distribution."""
    return f_upper_tail(statistic * statistic, lit(1), degrees_of_freedom)
