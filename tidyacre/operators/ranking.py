"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tidyacre.operators.joins import lookup_join
from tidyacre.sources.workspace import materialise, materialize_summary


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """Add `<weight>_before` (the sum of preceding rows in the group) and `<weight>_total`.

    `order_by` must be unique within a group, and keys must not be null. A plain window would sort
    each group in a single task, so rows are range-partitioned, summed within each partition and
    offset by the subtotals of earlier partitions. The partitioned data is materialized because
    Spark resamples the range boundaries on every evaluation.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    if not keys:
        partitioned_df = partitioned_df.withColumn("_all", lit(0))
        keys = ["_all"]
    partitioned_df = materialise(partitioned_df)
    partition_keys = [*keys, "_range"]

    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_range")
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(w).alias(w) for w in weights)
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *(
            (F.sum(w).over(offset_window) - col(w)).alias(f"{w}_before")
            for w in weights
        ),
        *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        f"_{w}_in_range": F.sum(w).over(running_window) - col(w) for w in weights
    }
    prefix_sums = {
        f"{w}_before": col(f"{w}_before") + col(f"_{w}_in_range") for w in weights
    }
    joined_df = lookup_join(
        partitioned_df.withColumns(local_sums),
        materialize_summary(offsets_df),
        partition_keys,
        next(iter(local_sums)),
    )
    return joined_df.withColumns(prefix_sums).drop("_all", "_range", *local_sums)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group without shuffling each group into a single task."""
    totals_df = running_totals(df.withColumn("_one", lit(1)), keys, order_by, ["_one"])
    return totals_df.withColumn(output_col, col("_one_before") + 1).drop(
        "_one", "_one_before", "_one_total"
    )


def centred_rank(weight: str) -> Column:
    """Return a distinct value's rank minus the group's mean rank.

    Requires the running totals of the count column `weight`. Ties get their average rank.
    """
    return col(f"{weight}_before") + (col(weight) - col(f"{weight}_total")) / 2
