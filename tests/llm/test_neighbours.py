import logging
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, settings, disable_broadcast_joins
from tidyacre.llm.hilbert import hilbert_keys
from tidyacre.llm.neighbours import nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def run_neighbour_search(table, matrix: np.ndarray, **options):
    vectors = table(VECTOR_SCHEMA, enumerate(matrix.tolist()))
    return nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), **options
    ).toPandas()


def compute_recall(neighbours, matrix: np.ndarray) -> float:
    matrix_f64 = matrix.astype(np.float64)
    recalls = []
    for query_id in range(0, len(matrix), 20):
        scores = (matrix_f64 * matrix_f64[query_id]).sum(axis=1)
        top_k = neighbours[neighbours.query_id == query_id].sort_values("rank")
        assert list(top_k.score) == approx(scores[top_k.vec_id], rel=1e-9)
        assert top_k.score.is_monotonic_decreasing and list(top_k["rank"]) == list(
            range(1, 21)
        )
        scores[query_id] = -inf
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:20], top_k.vec_id).mean()
        )
    return np.mean(recalls)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_high_recall_with_small_window(table, caplog):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 48))[rng.integers(200, size=10_000)]
    matrix = centres + rng.normal(scale=0.2, size=centres.shape)
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    with caplog.at_level(logging.INFO, "tidyacre.llm.neighbours"):
        neighbours = run_neighbour_search(table, matrix, range_components=48 * 700)
    assert compute_recall(neighbours, matrix) >= 0.93
    window, num_indexed = caplog.records[-1].args
    assert window < 0.01 * num_indexed


def test_recall_on_unclustered_vectors_with_varying_norms_and_duplicates(spark, table):
    rng = np.random.default_rng(1)
    scales = rng.lognormal(0, 0.3, (3000, 1))
    matrix = (rng.normal(size=(3000, 32)) * scales).astype(np.float32)
    matrix[rng.random(3000) < 1 / 3] = matrix[7]
    with disable_broadcast_joins(spark):
        assert (
            compute_recall(
                run_neighbour_search(table, matrix, sample_queries=50), matrix
            )
            >= 0.9
        )


def test_full_window_search_is_exact_across_ranges(spark, table):
    matrix = np.random.default_rng(2).integers(1, 4, (400, 5)).astype(np.float32)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}):
        neighbours = run_neighbour_search(
            table, matrix, window=400, curves=2, range_components=150
        )
    assert compute_recall(neighbours, matrix) == 1


def test_handles_invalid_vectors_ties_and_duplicates(table):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (4, [-1]),
        (4, [-1]),
    ]
    invalid_rows = [
        (5, None),
        (6, [0, 0]),
        (7, [nan, 1]),
        (8, [1, inf]),
        (9, [1, None]),
        (10, []),
        (None, [9]),
    ]
    vectors = table(
        f"{VECTOR_SCHEMA}, score int, id int",
        [(*row, 0, 0) for row in valid_rows + invalid_rows],
    )
    neighbours = nearest_neighbours(vectors, vectors.where("vec_id NOT IN (2, 3, 4)"))
    assert_same_rows(neighbours, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)])
    for corpus_df, query_df in (
        (vectors.limit(0), vectors),
        (vectors, vectors.limit(0)),
    ):
        result = nearest_neighbours(corpus_df, query_df)
        assert result.isEmpty() and result.dtypes == neighbours.dtypes
    assert nearest_neighbours(vectors.limit(1), vectors.limit(1)).isEmpty()
