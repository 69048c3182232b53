"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

All vectors are ranked along several curves, and each curve is partitioned into equal-sized ranges.
Each query is replicated to the ranges that overlap its window of neighbouring ranks. The top
candidates from all its windows are merged and ranked by exact inner product.

The required window size depends on the data, so it is estimated: an exact search runs on a bounded
sample of queries, and the smallest window that reaches the target recall is used. The window stays
small when the vectors are clustered or have low intrinsic dimensionality. For unstructured vectors
it covers a fixed fraction of the table, and the search costs as much as brute force.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tidyacre.functions.columns import as_column
from tidyacre.llm.hilbert import HilbertCurves
from tidyacre.llm.rows import bounded_sample
from tidyacre.operators.joins import join_many_to_one
from tidyacre.operators.ranking import running_totals
from tidyacre.sources.workspace import materialise

QUERIES_PER_MATMUL = 64

_KEY_TYPE = "struct<high long, low long>"
_MATCH_SCHEMA = f"query {_KEY_TYPE}, point {_KEY_TYPE}, id long, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    curves: int = 8,
    recall: float = 0.96,
    window: int | None = None,
    range_components: int = 2**20,
    sample_vectors: int = 4096,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the inner product in double precision, and ties go to the smaller id. A query does
    not match its own id. Rows are dropped if their integer id is null, or their vector is null,
    zero, or has a null or non-finite component. Short vectors are zero-padded. Rows with the same
    id and vector are deduplicated, other columns are ignored, and empty input gives an empty
    result.

    Each query searches `window` ranks on either side; by default, enough to reach `recall`. A task
    holds one range of `range_components` vector components in memory. The driver collects only
    `sample_vectors` vectors to fit the curves and `sample_queries` queries to estimate the window.
    """
    if k < 1 or curves < 1 or not 0 < recall <= 1:
        raise ValueError("k and curves must be positive, and recall within (0, 1]")
    # Fetch one extra match so that `k` remain after removing the self-match.
    fetch_k = k + 1
    valid_queries = _filter_valid_vectors(queries, id_col, vector_col).withColumn(
        "query", _hash_key("vector")
    )
    points = materialise(
        _build_index_points(
            _filter_valid_vectors(vectors, id_col, vector_col), valid_queries, fetch_k
        )
    )
    norm_sql = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2)))"
    num_indexed, num_queries, dim, max_norm = points.selectExpr(
        "count(id)",
        "count_if(id IS NULL)",
        "max(size(vector))",
        f"max(nvl2(id, {norm_sql}, 0))",
    ).first()
    if not num_indexed or not num_queries:
        columns = ("id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score")
        return points.limit(0).selectExpr(*columns)

    sample = bounded_sample(
        points.filter("id IS NOT NULL"), sample_vectors, seed
    ).toArrow()
    fitted_curves = HilbertCurves.fit(
        _to_matrix(sample["vector"], dim), max_norm, curves, seed
    )
    ranks = _compute_curve_ranks(points, fitted_curves, dim)
    if window is None:
        query_sample = bounded_sample(
            points.filter("id IS NULL"), sample_queries, seed
        ).toArrow()
        window = _estimate_window_size(
            _exact_matches(points, query_sample, dim, fetch_k), ranks, recall
        )
        log.info(
            "searching %d ranks to either side among %d vectors", window, num_indexed
        )

    range_size = max(range_components // dim, 1)
    matches = _search_ranges(
        points.join(ranks, "point"), window, num_indexed, range_size, dim, fetch_k
    )
    nearest_first = sort_array(collect_set(struct((-col("score")).alias("loss"), "id")))
    top_matches = (
        _top_k_per_query(matches.drop("point"), fetch_k)
        .groupBy("query")
        .agg(nearest_first.alias("found"))
    )
    results = join_many_to_one(
        valid_queries.select("id", "query").distinct(), [top_matches], ["query"], "id"
    )
    neighbours = F.slice(
        F.filter("found", lambda match: match["id"] != col("id")), 1, k
    )
    return results.select(
        "id", posexplode(neighbours).alias("place", "match")
    ).selectExpr(
        "id AS query_id",
        "place + 1 AS rank",
        "match.id AS vec_id",
        "0 - match.loss AS score",
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(as_column(id_col).cast("long"), as_column(vector_col)).toDF(
        "id", "vector"
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _hash_key(*columns: str) -> Column:
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def _build_index_points(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Union indexed vectors and queries as (point, id, vector) rows, with a null id for queries.

    Identical queries are deduplicated. Among identical vectors, only the `k` smallest ids can
    appear in any result, so the rest are dropped.
    """
    rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    indexed = vectors.withColumn("place", rank).filter(col("place") <= k).distinct()
    return indexed.select(
        _hash_key("id", "vector").alias("point"), "id", "vector"
    ).unionByName(
        queries.selectExpr("query AS point", "vector").distinct(),
        allowMissingColumns=True,
    )


def _compute_curve_ranks(
    points: DataFrame, curves: HilbertCurves, dim: int
) -> DataFrame:
    """Rank each point on each curve by the number of indexed vectors that precede it."""

    @arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array, ids: pa.Array) -> pa.Array:
        is_query = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(list(curves.keys(_to_matrix(vectors, dim), is_query)))

    keyed = points.select(
        "point",
        col("id").isNotNull().cast("int").alias("indexed"),
        posexplode(compute_keys("vector", "id")).alias("curve", "key"),
    )
    ranked = running_totals(keyed, ["curve"], ["key", "point"], ["indexed"])
    by_curve = sort_array(collect_list(struct("curve", "indexed_before")))
    return materialise(
        ranked.groupBy("point").agg(by_curve["indexed_before"].alias("ranks"))
    )


def _exact_matches(points: DataFrame, queries: pa.Table, dim: int, k: int) -> DataFrame:
    """Find the exact top `k` for a small set of queries in one batched scan of all vectors."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in batches:
            starts = np.zeros(len(queries), int)
            stops = np.full(len(queries), len(block))
            yield from _search_block(queries, block, starts, stops, dim, k).to_batches()

    return _top_k_per_query(
        points.filter("id IS NOT NULL").mapInArrow(scan_partition, _MATCH_SCHEMA), k
    )


def _estimate_window_size(
    true_matches: DataFrame, ranks: DataFrame, recall: float
) -> int:
    """Return the rank distance covering a fraction `recall` of matches, each on its best curve."""
    match_ranks = ranks.join(broadcast(true_matches), "point").selectExpr(
        "query", "ranks AS theirs"
    )
    rank_pairs = ranks.withColumnRenamed("point", "query").join(
        broadcast(match_ranks), "query"
    )
    distance = array_min(
        zip_with("ranks", "theirs", lambda left, right: F.abs(left - right))
    )
    return rank_pairs.agg(ceil(percentile(distance, recall))).first()[0]


def _search_ranges(
    ranked_points: DataFrame,
    window: int,
    num_indexed: int,
    range_size: int,
    dim: int,
    k: int,
) -> DataFrame:
    """Find each query's top `k` matches in every range that its windows overlap.

    A task buffers one range's vectors and streams its queries, so memory use does not grow with the
    number of queries.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every range has indexed vectors, and they sort before its queries.
        for (_, _, is_query), group in groupby(
            _split_batches_by_key(batches), key=itemgetter(0)
        ):
            if not is_query:
                block = pa.Table.from_batches(batch for _, batch in group)
                continue
            for _, queries in group:
                bounds = queries["rank"].to_numpy() + np.array(
                    [[-window], [window + 1]]
                )
                starts, stops = np.searchsorted(block["rank"].to_numpy(), bounds)
                yield from _search_block(
                    queries, block, starts, stops, dim, k
                ).to_batches()

    is_query = col("id").isNull()
    max_rank = lit(num_indexed - 1)
    rank = least("rank", max_rank)
    radius = when(is_query, window).otherwise(0)
    bounds = (greatest(rank - radius, lit(0)), least(rank + radius, max_rank))
    return (
        ranked_points.select(
            "point", "id", "vector", posexplode("ranks").alias("curve", "rank")
        )
        .withColumn(
            "range", explode(sequence(*(floor(bound / range_size) for bound in bounds)))
        )
        .repartition("curve", "range")
        .sortWithinPartitions("curve", "range", is_query, "rank")
        .mapInArrow(search_partition, _MATCH_SCHEMA)
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches on (curve, range, is_query) and yield each key with its slice."""
    for batch in batches:
        keys = np.column_stack([batch["curve"], batch["range"], batch["id"].is_null()])
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield tuple(keys[start]), batch[start:stop]


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep rows for each query's top `k` distinct matches. Tasks also limit before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query").orderBy(desc("score"), "id"))
    return matches.withColumn("place", rank).filter(col("place") <= k).drop("place")


def _search_block(
    queries: pa.Table | pa.RecordBatch,
    block: pa.Table | pa.RecordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    dim: int,
    k: int,
) -> pa.Table:
    """Find each query's top `k` matches within its [start, stop) slice of `block`.

    `starts` and `stops` are ascending, so adjacent queries can share one matrix multiplication.
    """
    left = _to_matrix(queries["vector"], dim)
    right = _to_matrix(block["vector"], dim)
    ids = block["id"].to_numpy()
    # Matmul rounding error varies with position, so use its scores only to shortlist candidates.
    tolerance = (
        1e-12
        * np.linalg.norm(left, axis=1)
        * np.linalg.norm(right, axis=1).max(initial=0)
    )
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for offset in range(0, len(left), QUERIES_PER_MATMUL):
        chunk = slice(offset, offset + QUERIES_PER_MATMUL)
        low, high = starts[chunk][0], stops[chunk][-1]
        if low == high:
            continue
        columns = np.arange(low, high)
        in_window = (columns >= starts[chunk, None]) & (columns < stops[chunk, None])
        approx_scores = np.where(in_window, left[chunk] @ right[low:high].T, -np.inf)
        kth = max(len(columns) - k, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[chunk]
        query_idx, row_idx = np.nonzero(
            in_window & (approx_scores >= threshold[:, None])
        )
        query_idx, row_idx = query_idx + offset, row_idx + low
        scores = sum(
            left[query_idx, axis] * right[row_idx, axis] for axis in range(dim)
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        matches.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*matches))
    keys = {
        "query": queries["point"].take(query_idx),
        "point": block["point"].take(row_idx),
    }
    return pa.table(keys | {"id": ids[row_idx], "score": scores})


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
