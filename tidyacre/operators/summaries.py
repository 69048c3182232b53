"""Mergeable summary statistics for a single measure, and hypothesis tests on their means.

Pre-aggregating by join key *before* a join leaves one row per key, so hot keys cannot skew the
shuffle. The summaries are then merged for each group of interest.

A summary has `n_rows`, `n_values`, `total`, `total_abs`, `low`, `high` and `squares` (the sum of
squared deviations from its mean).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    regr_sxy,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tidyacre.functions.distributions import f_upper_tail, t_two_sided
from tidyacre.functions.missing import nan_to_null
from tidyacre.sources.workspace import materialize_summary


def summarise(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute summary statistics of `column` for each group."""
    return (
        nan_to_null(df.select(*keys, column))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            count(column).alias("n_values"),
            F.sum(column).alias("total"),
            F.sum(F.abs(column)).alias("total_abs"),
            F.min(column).alias("low"),
            F.max(column).alias("high"),
            (var_pop(column) * count(column)).alias("squares"),
        )
    )


def merge_summaries(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries for each group.

    Also returns `n_parts`, the number of non-empty partial summaries, and decomposes `squares`
    into their within and between components, `squares_within` and `squares_between`.
    """
    part_mean = mean()
    pooled_mean = try_divide(F.sum("total"), F.sum("n_values"))
    # Equivalent to sum(n * (part_mean - pooled_mean)^2), but uses centered co-moments for
    # numerical stability when the means are large and close together.
    ss_between = regr_sxy("total", part_mean) - pooled_mean * regr_sxy(
        "n_values", part_mean
    )
    means_differ = F.min(part_mean) < F.max(part_mean)
    ss_within = F.sum(when(has_variance(), col("squares")))
    return (
        summaries_df.groupBy(*keys)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_rows", "n_values")
            ),
            F.sum("total").alias("total"),
            F.sum("total_abs").alias("total_abs"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            count("total").alias("n_parts"),
            coalesce(ss_within, lit(0.0)).alias("squares_within"),
            greatest(when(means_differ, ss_between), lit(0.0)).alias("squares_between"),
        )
        .withColumn("squares", col("squares_within") + col("squares_between"))
    )


def mean() -> Column:
    return try_divide("total", "n_values")


def mean_abs() -> Column:
    return try_divide("total_abs", "n_values")


def has_variance() -> Column:
    """Return whether the summary covers at least two distinct values."""
    return col("low") < col("high")


def sample_std() -> Column:
    """Return the sample standard deviation.

    The result is null for fewer than two values and exactly 0 if all values are equal.
    """
    sum_squares = when(has_variance(), col("squares")).otherwise(0.0)
    return when(col("n_values") > 1, sqrt(sum_squares / (col("n_values") - 1)))


def t_test_against_overall(
    summaries_df: DataFrame, key: str, alpha: float = 0.05
) -> DataFrame:
    """Run a one-sample t-test of each group's mean against the overall mean.

    The overall mean includes values with a null key.
    """
    groups_df = materialize_summary(
        merge_summaries(summaries_df, [key]).filter("n_values > 0")
    )
    overall_mean = groups_df.agg(try_divide(F.sum("total"), F.sum("n_values"))).scalar()
    standard_error = sample_std() / sqrt("n_values")
    t_stat = col("t_stat")
    is_significant = col("p_value") < alpha
    return (
        groups_df.filter(col(key).isNotNull())
        .withColumns({"mean_value": mean(), "overall_mean": overall_mean})
        .withColumn(
            "t_stat", try_divide(expr("mean_value - overall_mean"), standard_error)
        )
        .withColumn("p_value", t_two_sided(t_stat, col("n_values") - 1))
        .select(
            key,
            "n_values",
            "mean_value",
            "overall_mean",
            "t_stat",
            "p_value",
            when(is_significant & (t_stat > 0), "higher")
            .when(is_significant, "lower")
            .otherwise("unclear")
            .alias("verdict"),
        )
    )


def one_way_anova(summaries_df: DataFrame, key: str) -> DataFrame:
    """Run a one-way ANOVA across groups with a non-null key and return a single row."""
    groups_df = merge_summaries(summaries_df.filter(col(key).isNotNull()), [key])
    dof_between = col("n_parts") - 1
    dof_within = col("n_values") - col("n_parts")
    f_stat = try_divide(
        try_divide("squares_between", dof_between),
        try_divide("squares_within", dof_within),
    )
    return merge_summaries(groups_df, []).select(
        "n_values",
        col("n_parts").cast("int").alias("n_groups"),
        col("squares_between").alias("ss_between"),
        col("squares_within").alias("ss_within"),
        f_stat.alias("f_stat"),
        f_upper_tail(f_stat, dof_between, dof_within).alias("p_value"),
    )
