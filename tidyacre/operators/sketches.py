"""Single-pass approximate statistics using mergeable sketches, for profiling very large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    inline,
    lit,
    posexplode,
    spark_partition_id,
)

from tidyacre.functions.columns import double_sql, quote
from tidyacre.functions.missing import nan_to_null
from tidyacre.operators.relational import column_name, unpivot_columns

# Number of intermediate buckets that per-task sketches are merged into before the final merge.
# With a million partitions, no task merges more than about a thousand sketches per group.
MERGE_LANES = 1_024
# At this size, a KLL sketch's normalized rank error is within 0.0004 with 99% confidence and
# almost never exceeds 0.001.
QUANTILE_SKETCH_SIZE = 8_000
# 2^15 registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# Counters per value that could reach the frequency threshold. More counters improve accuracy.
COUNTERS_PER_FREQUENT_VALUE = 40


def estimate_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute quantile `estimates` and exact `n_values`, `min_value` and `max_value` per group.

    `values` must contain the keys and a DOUBLE column `value` without NaN. The sketch is
    randomized, so estimates can vary between runs within the error bound. The `estimates` array
    is null for an all-null group.
    """
    sketches_df = _aggregate_in_two_stages(
        values,
        keys,
        min_value=("min(value)", "min({})"),
        max_value=("max(value)", "max({})"),
        sketch=(
            f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE})",
            f"kll_merge_agg_double({{}}, {QUANTILE_SKETCH_SIZE})",
        ),
    )
    probs_sql = f"array({', '.join(map(double_sql, probabilities))})"
    estimates = expr(
        f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, {probs_sql}), NULL)"
    )
    return sketches_df.withColumn("estimates", estimates).drop("sketch")


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return one `estimate` per column and percentile, along with the exact value count."""
    values_df = unpivot_columns(df, columns, "double", placeholders=True)
    return (
        estimate_quantiles(values_df, ["column_no"], [p / 100 for p in percentiles])
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percentile_no")
        )
        .select(
            column_name(columns),
            "percentile_no",
            "n_values",
            get("estimates", "position").alias("estimate"),
        )
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""
    hashed_df = nan_to_null(df).selectExpr(
        *(
            f"if({c} IS NULL, NULL, xxhash64({c})) AS {c}"
            for c in map(quote, df.columns)
        )
    )
    estimates_df = _aggregate_in_two_stages(
        unpivot_columns(hashed_df, df.columns, "bigint", placeholders=True),
        ["column_no"],
        distinct_estimate=(
            f"hll_sketch_agg(value, {DISTINCT_SKETCH_BITS})",
            "hll_sketch_estimate(hll_union_agg({}))",
        ),
    )
    return estimates_df.orderBy("column_no").select(
        column_name(df.columns), col("n_values").alias("n_filled"), "distinct_estimate"
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's heavy hitters: all values with a relative frequency of at least `share`.

    Values below `share / 2` are never returned. The frequency error is less than `share / 10`, so
    the cutoff is set halfway between the two bounds.
    """
    top_k = math.ceil(2 / share)
    n_counters = math.ceil(COUNTERS_PER_FREQUENT_VALUE / share)
    estimates_df = _aggregate_in_two_stages(
        unpivot_columns(df, columns, "string"),
        ["column_no"],
        top=(
            f"approx_top_k_accumulate(value, {n_counters})",
            f"approx_top_k_estimate(approx_top_k_combine({{}}, {n_counters}), {top_k})",
        ),
    )
    return (
        estimates_df.withColumnRenamed("n_values", "n_filled")
        .select(
            "column_no", "n_filled", inline("top").alias("text_value", "count_estimate")
        )
        .filter(col("count_estimate") >= 0.75 * share * col("n_filled"))
        .select(column_name(columns), "text_value", "n_filled", "count_estimate")
    )


def _aggregate_in_two_stages(
    values: DataFrame, keys: Sequence[str], **aggs: tuple[str, str]
) -> DataFrame:
    """Compute `n_values` and the named aggregates, each a (partial SQL, merge SQL) pair."""
    aggs = {"n_values": ("count(value)", "zeroifnull(sum({}))"), **aggs}
    return (
        values.withColumn("_lane", spark_partition_id() % MERGE_LANES)
        .groupBy(*keys, "_lane")
        .agg(*(expr(partial).alias(name) for name, (partial, _) in aggs.items()))
        .groupBy(*keys)
        .agg(
            *(expr(merge.format(name)).alias(name) for name, (_, merge) in aggs.items())
        )
    )
