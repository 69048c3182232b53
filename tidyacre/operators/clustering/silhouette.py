"""Exact silhouette scores using squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to a cluster's members equals its squared distance to their mean
plus their variance. One aggregation computes those statistics, and the rest is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    expr,
    get,
    greatest,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tidyacre.functions.columns import as_column, double_sql, quote


def with_silhouette(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add `own_distance`, `neighbour_cluster_id`, `neighbour_distance` and `silhouette`.

    Every row must have a fitted `cluster_id` and finite features. A row in a singleton cluster
    scores 0. With only one cluster there is no neighbour, and the last three columns are null.
    """
    feature_columns = list(map(as_column, features))
    stats_df = labelled_df.groupBy("cluster_id").agg(
        count("*"), sum(map(var_pop, feature_columns)), *map(avg, feature_columns)
    )
    structs = []
    for cluster_id, size, variance, *centre in stats_df.collect():
        squared_diffs = (
            f"pow({quote(name)} - {double_sql(coord)}, 2)"
            for name, coord in zip(features, centre)
        )
        structs.append(
            f"({' + '.join([double_sql(variance), *squared_diffs])}, {cluster_id}, {size})"
        )
    cluster_distances = expr(
        f"CAST(array({', '.join(structs)}) AS ARRAY<STRUCT<distance DOUBLE, id INT, size BIGINT>>)"
    )
    own_cluster = get(F.filter("_clusters", lambda c: c.id == col("cluster_id")), 0)
    neighbour = array_min(F.filter("_clusters", lambda c: c.id != col("cluster_id")))
    intra = col("own_distance")
    inter = col("neighbour_distance")
    score = when(
        own_cluster["size"] > 1, try_divide(inter - intra, greatest(intra, inter))
    )
    # Rescale the mean distance to exclude the row's zero distance to itself.
    own_distance = try_divide(
        own_cluster.distance * own_cluster["size"], own_cluster["size"] - 1
    )
    return (
        labelled_df.withColumn("_clusters", cluster_distances)
        .withColumns(
            {
                "own_distance": zeroifnull(own_distance),
                "neighbour_cluster_id": neighbour.id,
                "neighbour_distance": neighbour.distance,
            }
        )
        .withColumn("silhouette", when(inter.isNotNull(), zeroifnull(score)))
        .drop("_clusters")
    )
