"""Clustering of 2D points with one centre per group, for any number of groups.

Points have the columns `x` and `y`. Centres are a DataFrame with the columns `centre` (the group
label), `centre_x` and `centre_y`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from tidyacre.functions.arithmetic import grid_cell
from tidyacre.operators.clustering.geometry import find_nearest_centres
from tidyacre.operators.joins import join_many_to_one
from tidyacre.operators.relational import column_name, unpivot_columns, union_all
from tidyacre.operators.summaries import merge_summaries, summarise
from tidyacre.sources.workspace import cached, materialise, materialize_summary

# Maximum number of centres to send to executors for brute-force comparison with every point.
MAX_BROADCAST_CENTRES = 4_096


def group_centres(points: DataFrame, group_column: str) -> DataFrame:
    """Return the centroid of each non-null group."""
    return (
        points.filter(col(group_column).isNotNull())
        .groupBy(col(group_column).alias("centre"))
        .agg(avg("x").alias("centre_x"), avg("y").alias("centre_y"))
    )


def attach_nearest(
    points: DataFrame,
    centres: DataFrame,
    row_id: str,
    max_shipped: int = MAX_BROADCAST_CENTRES,
) -> DataFrame:
    """Add `centre`, the label of the exact nearest centre. Ties go to the smaller label.

    Up to `max_shipped` centres are sent to the executors, avoiding a shuffle of the points. Above
    that limit, points are joined only to the centres in neighbouring grid cells.
    """
    label_type = centres.schema["centre"].dataType
    local_centres = (
        centres.select("centre", "centre_x", "centre_y")
        .limit(max_shipped + 1)
        .toArrow()
    )
    if local_centres.num_rows > max_shipped:
        return join_many_to_one(
            points, [_search_grid(points, centres)], ["x", "y"], row_id
        )
    if local_centres.num_rows == 0:
        return points.withColumn("centre", lit(None).cast(label_type))
    labels, *coord_arrays = local_centres.sort_by("centre").columns
    labels, coords = labels.combine_chunks(), np.column_stack(coord_arrays)

    @arrow_udf(label_type)
    def find_nearest_label(x: pa.Array, y: pa.Array) -> pa.Array:
        return labels.take(
            find_nearest_centres(np.array([x.to_numpy(), y.to_numpy()]), coords)[0]
        )

    return points.withColumn("centre", find_nearest_label("x", "y"))


def refine_groups(
    points: DataFrame,
    group_column: str,
    row_id: str,
    iterations: int,
    max_shipped: int = MAX_BROADCAST_CENTRES,
) -> DataFrame:
    """Run a fixed number of k-means iterations, initialised from each group's centroid.

    Returns the final centres with `n_members`, the number of points assigned in the last iteration,
    and `n_from_group`, how many of those belong to the centre's original group. Points with a null
    group are included. A centre with no assigned points is left unchanged.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    with cached(points):
        centres = materialize_summary(group_centres(points, group_column))
        for _ in range(iterations):
            assigned_df = attach_nearest(points, centres, row_id, max_shipped)
            prev_centres = centres.select("centre", "centre_x", "centre_y")
            centres = materialize_summary(
                assigned_df.unionByName(prev_centres, allowMissingColumns=True)
                .groupBy("centre")
                .agg(
                    count("x").alias("n_members"),
                    count_if(col(group_column) == col("centre")).alias("n_from_group"),
                    expr("coalesce(avg(x), max(centre_x)) AS centre_x"),
                    expr("coalesce(avg(y), max(centre_y)) AS centre_y"),
                )
            )
    return centres.filter(col("centre").isNotNull())


def grouping_inertia(points: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the within-group and total sums of squares for each grouping column."""
    unpivoted_df = unpivot_columns(
        points, group_columns, "double", keep=["x", "y"], placeholders=True
    )
    coords_df = unpivoted_df.select(
        "column_no", "value", posexplode(array("x", "y")).alias("axis", "position")
    )
    group_stats_df = summarise(coords_df, ["column_no", "value", "axis"], "position")
    return (
        merge_summaries(group_stats_df, ["column_no", "axis"])
        .groupBy("column_no")
        .agg(
            F.max("n_values").alias("n_points"),
            F.max("n_parts").alias("n_groups"),
            F.sum("squares_within").alias("wcss"),
            F.sum("squares").alias("total_ss"),
        )
        .select(
            column_name(group_columns, "grouped_by"),
            "n_points",
            "n_groups",
            "wcss",
            "total_ss",
        )
    )


def _search_grid(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Find each distinct location's nearest centre using equi-joins on progressively coarser grids.

    A location is compared with the centres in its own and the eight adjacent cells. All other
    centres are at least one cell width away, so any closer match is final. Unmatched locations are
    retried with wider cells, which keeps the candidate set small in both dense and sparse areas.
    Locations in a dense cell are distributed across several tasks to limit skew.
    """
    unmatched_df = materialise(points.select("x", "y").distinct())
    coords_df = unmatched_df.union(centres.select("centre_x", "centre_y"))
    min_x, max_x, min_y, max_y = coords_df.selectExpr(
        "min(x)", "max(x)", "min(y)", "max(y)"
    ).first()
    width = max(max_x - min_x, max_y - min_y) / centres.count() or 1.0
    squared_distance = expr(
        "(x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y)"
    )
    matched_dfs = []
    while True:
        candidates_df = centres
        for axis, origin in (("x", min_x), ("y", min_y)):
            cell = grid_cell(f"centre_{axis}", width, origin)
            candidates_df = candidates_df.withColumn(
                f"cell_{axis}", explode(array(cell - 1, cell, cell + 1))
            )
            unmatched_df = unmatched_df.withColumn(
                f"cell_{axis}", grid_cell(axis, width, origin)
            )
        # The margin allows for floating-point error in the cell indices.
        valid_match = when(
            squared_distance < 0.99 * width * width, struct(squared_distance, "centre")
        )
        locations_df = unmatched_df.withColumn("location", struct("x", "y"))
        nearest_df = materialise(
            join_many_to_one(
                locations_df, [candidates_df], ["cell_x", "cell_y"], "location", "left"
            )
            .groupBy("x", "y")
            .agg(F.min(valid_match)["centre"].alias("centre"))
        )
        matched_dfs.append(nearest_df.filter("centre IS NOT NULL"))
        unmatched_df = nearest_df.filter("centre IS NULL").drop("centre")
        width = width * 3
        if unmatched_df.isEmpty():
            return union_all(matched_dfs)
