"""Pearson and Spearman correlation between a target and multiple features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from tidyacre.functions.columns import quote
from tidyacre.functions.missing import nan_to_null
from tidyacre.operators.joins import join_many_to_one
from tidyacre.operators.ranking import centred_rank, running_totals
from tidyacre.operators.relational import column_name, drop_null_rows


def pearson(x_col: str, y_col: str) -> Column:
    """Build a Pearson correlation aggregate for two columns that are null in the same rows.

    Returns null if either is constant, where Spark's `corr` fails in ANSI mode. Constants are
    detected with min and max, since floating-point error can leave their variance just above zero.
    """
    x, y = quote(x_col), quote(y_col)
    correlation = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return expr(f"if(min({x}) < max({x}) AND min({y}) < max({y}), {correlation}, NULL)")


def correlations(
    df: DataFrame, features: Sequence[str], target: str, row_id: str
) -> DataFrame:
    """Compute `n_rows`, `pearson_r` and exact `spearman_r` per feature on pairwise-complete rows.

    `df` is scanned three times, so it should be a materialised table rather than a join.
    """
    valid_df = drop_null_rows(
        nan_to_null(df.select(row_id, target, *features)), [target]
    )
    masked_targets = {
        f"_beside_{f}": when(col(f).isNotNull(), col(target)) for f in features
    }
    feature_stats = (
        struct(
            count(feature).alias("n_rows"),
            pearson(feature, masked_col).alias("pearson_r"),
        )
        for feature, masked_col in zip(features, masked_targets)
    )
    pearson_df = valid_df.withColumns(masked_targets).select(
        posexplode(array(*feature_stats)).alias("column_no", "linear")
    )
    return pearson_df.join(
        _spearman(valid_df, features, target, row_id), "column_no", "left"
    ).select(column_name(features, "feature"), "linear.*", "spearman_r")


def _spearman(
    df: DataFrame, features: Sequence[str], target: str, row_id: str
) -> DataFrame:
    """Compute Spearman correlation per feature, ranking only distinct values to avoid skew.

    Each feature is null in different rows, so it needs its own target ranks. A single sort of the
    target with a running count per feature yields all of them. Target ranks are summed per feature
    value first, which avoids joining the feature ranks back to the rows.
    """
    count_cols = [f"n_{position}" for position in range(len(features))]
    target_counts = (
        df.groupBy(target).agg(*map(count, features)).toDF(target, *count_cols)
    )
    target_ranks = running_totals(target_counts, [], [target], count_cols).select(
        target, array(*map(centred_rank, count_cols)).alias("target_ranks")
    )
    feature_values = array(*(col(name).cast("double") for name in features))
    target_rank = get("target_ranks", "column_no")
    value_stats = (
        join_many_to_one(df, [target_ranks], [target], row_id)
        .select("target_ranks", posexplode(feature_values).alias("column_no", "value"))
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(
            count("*").alias("n"),
            F.sum(target_rank).alias("target_sum"),
            F.sum(target_rank * target_rank).alias("target_squares"),
        )
    )
    rank = centred_rank("n")
    denominator = sqrt(F.sum(col("n") * rank * rank) * F.sum("target_squares"))
    return (
        running_totals(value_stats, ["column_no"], ["value"], ["n"])
        .groupBy("column_no")
        .agg(
            try_divide(F.sum(rank * col("target_sum")), denominator).alias("spearman_r")
        )
    )
