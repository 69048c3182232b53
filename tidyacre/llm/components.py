"""Connected components by iterative graph contraction, using joins and aggregations.

Each iteration merges every node into the lowest-hash node among itself and its neighbours, then
rewrites the edges between the merged nodes. The highest-hash node of a component is always removed,
which guarantees termination. Hash order is independent of the edges, so even long chains converge
in few iterations. Every iteration is materialised to shared storage, so losing an executor costs
at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by, when, xxhash64

from tidyacre.operators.joins import join_many_to_one
from tidyacre.sources.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a (`node`, `root`) row for each node linked to another in a two-column edge list.

    Nodes share a root if and only if they are connected. The root is a member of the component.
    """
    edges = _materialise_edges(edges.toDF("a", "b"))
    mappings = [_min_hash_neighbours(edges)]
    while not (
        edges := _materialise_edges(
            _replace_with_roots(
                _replace_with_roots(edges, mappings[-1], "a"), mappings[-1], "b"
            )
        )
    ).isEmpty():
        mappings.append(_min_hash_neighbours(edges))
    roots = mappings.pop()
    while mappings:
        roots = materialise(_replace_with_roots(mappings.pop(), roots, "root"))
    return roots


def _materialise_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical.distinct())


def _min_hash_neighbours(edges: DataFrame) -> DataFrame:
    min_node = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_node.alias("root")
    )
    return materialise(
        candidates.groupBy("node").agg(min_by("root", xxhash64("root")).alias("root"))
    )


def _replace_with_roots(
    pairs: DataFrame, mapping: DataFrame, node_col: str
) -> DataFrame:
    """Replace `node_col` with its root in `mapping`, if any. High-degree nodes are salted."""
    (other_col,) = set(pairs.columns) - {node_col}
    joined = join_many_to_one(
        pairs, [mapping.toDF(node_col, "merged")], [node_col], other_col, how="left"
    )
    return joined.withColumn(node_col, coalesce("merged", node_col)).select(
        *pairs.columns
    )
