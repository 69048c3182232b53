"""Summary tables for charts, aggregated over the full dataset without sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tidyacre.functions.arithmetic import grid_cell
from tidyacre.functions.columns import as_column
from tidyacre.functions.missing import all_finite
from tidyacre.operators.joins import lookup_join
from tidyacre.operators.outliers import DEFAULT_IQR_MULTIPLIER
from tidyacre.operators.quantiles import QUARTILES, group_quantiles
from tidyacre.operators.relational import column_name, drop_null_rows, unpivot_columns
from tidyacre.sources.workspace import materialize_summary


@dataclass(frozen=True)
class Axis:
    """One axis of a scatter grid, divided into cells of size `width`.

    Without bounds, cell 0 starts at zero. With bounds, it starts at the lower bound, the last cell
    includes the upper bound, and out-of-range values are excluded.
    """

    column: str
    width: float
    bounds: tuple[float, float] | None = None

    def cell(self) -> Column:
        """Return the row's cell index, or null for a missing, non-finite or out-of-range value."""
        if self.bounds is None:
            return when(all_finite([self.column]), grid_cell(self.column, self.width))
        low, high = self.bounds
        last_cell = int(-((low - high) // self.width)) - 1
        cell = least(grid_cell(self.column, self.width, low), lit(last_cell))
        return when(as_column(self.column).between(low, high), cell.cast("int"))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, including empty bins.

    Bins are left-closed, and the last is closed on both sides. A constant column's range is padded
    by 0.5 on each side. All columns are processed together in two passes.
    """
    values_df = unpivot_columns(df, columns, "double").filter(all_finite(["value"]))
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = materialize_summary(
        values_df.groupBy("column_no").agg(
            (F.min("value") - padding).alias("low"),
            (F.max("value") + padding).alias("high"),
        )
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = floor(try_divide(bins * (col("value") - low), span))
    binned_df = lookup_join(
        values_df, ranges_df, ["column_no"], "value", "inner"
    ).select("column_no", least(bin_index, lit(bins - 1)).cast("int").alias("bin_no"))
    counts_df = binned_df.groupBy("column_no", "bin_no").count()
    all_bins_df = ranges_df.withColumn(
        "bin_no", explode(sequence(lit(0), lit(bins - 1)))
    )
    return all_bins_df.join(counts_df, ["column_no", "bin_no"], "left").select(
        column_name(columns),
        "bin_no",
        (low + col("bin_no") * span / bins).alias("bin_low"),
        (low + (col("bin_no") + 1) * span / bins).alias("bin_high"),
        coalesce("count", lit(0)).alias("n_values"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute box plot stats per group: `n_values`, exact quartiles, whiskers and `n_outliers`.

    Whiskers extend to the most extreme values within the IQR fences. Unlike in outlier removal, a
    value exactly on a fence is not an outlier.
    """
    value = col(column)
    is_inlier = value.between(col("lower_fence"), col("upper_fence"))
    # There is no row key, so use the partition ID to distinguish rows with the same value.
    salted_df = df.select(
        *keys, column, struct(column, spark_partition_id()).alias("_origin")
    )
    return (
        _join_box_stats(salted_df, keys, column, spread_by="_origin")
        .groupBy(*keys, "n_values", *QUARTILES)
        .agg(
            least(F.min(when(is_inlier, value)), "q1").alias("whisker_low"),
            greatest(F.max(when(is_inlier, value)), "q3").alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def box_stats_by_each(
    df: DataFrame, group_columns: Sequence[str], column: str, dtype: str = "double"
) -> DataFrame:
    """Compute `box_stats` for each grouping column, keyed by `grouped_by` and `group_value`."""
    unpivoted_df = unpivot_columns(df, group_columns, dtype, keep=[column])
    keyed_df = unpivoted_df.withColumnRenamed("value", "group_value")
    stats_df = box_stats(keyed_df, ["column_no", "group_value"], column)
    return stats_df.select(column_name(group_columns, "grouped_by"), "*").drop(
        "column_no"
    )


def box_outliers(
    df: DataFrame, keys: Sequence[str], column: str, row_id: str
) -> DataFrame:
    """Return rows strictly outside their group's fences, with the `side` and `fence` crossed."""
    too_low = col(column) < col("lower_fence")
    too_high = col(column) > col("upper_fence")
    return (
        _join_box_stats(df, keys, column, spread_by=row_id)
        .filter(too_low | too_high)
        .select(
            *df.columns,
            when(too_low, "low").otherwise("high").alias("side"),
            when(too_low, col("lower_fence"))
            .otherwise(col("upper_fence"))
            .alias("fence"),
        )
    )


def scatter_grid(
    df: DataFrame,
    x_axis: Axis,
    y_axis: Axis,
    colour_by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate scatter plot points by colour and grid cell.

    `measures` are named aggregates, such as one for marker size; the default is `n_rows`.
    """
    return scatter_grids(df, [x_axis], y_axis, colour_by, measures).drop("feature")


def scatter_grids(
    df: DataFrame,
    x_axes: Sequence[Axis],
    y_axis: Axis,
    colour_by: Sequence[str] = (),
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute one `scatter_grid` per x-axis in a single pass, each identified by `feature`."""
    measures = measures or {"n_rows": count("*")}
    x_cells = posexplode(array(*(axis.cell() for axis in x_axes))).alias(
        "column_no", "x_cell"
    )
    grids_df = (
        df.withColumn("y_cell", y_axis.cell())
        .select("*", x_cells)
        .filter("x_cell IS NOT NULL AND y_cell IS NOT NULL")
        .groupBy("column_no", *colour_by, "x_cell", "y_cell")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    feature = column_name([axis.column for axis in x_axes], "feature")
    return grids_df.select(feature, *colour_by, "x_cell", "y_cell", *measures)


def _join_box_stats(
    df: DataFrame, keys: Sequence[str], column: str, spread_by: str
) -> DataFrame:
    fence_offset = DEFAULT_IQR_MULTIPLIER * (col("q3") - col("q1"))
    stats_df = group_quantiles(df, keys, column, QUARTILES).withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )
    return lookup_join(
        drop_null_rows(df, [*keys, column]), stats_df, keys, spread_by, "inner"
    )
