"""Shared test helpers: DuckDB views, row comparison and brute-force k-means."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, allowing only for floating-point error."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected = sorted(expected, key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected = connection.sql(sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    columns = list(zip(expected.columns, types))
    assert actual.dtypes == columns, f"{actual.dtypes} != {columns}"
    assert_same_rows(actual, expected.fetchall())


def assert_close_in_rank(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    """Assert that a quantile estimate's rank error is at most 0.1% of the value count, plus one."""
    count = len(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * count + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def disable_broadcast_joins(spark: SparkSession):
    """Disable automatic broadcast joins so that small test tables are planned like large ones."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def squared_distance_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centres[None, :, :]).sum(axis=2)


def reference_kmeans(
    points: np.ndarray, initial_centres: np.ndarray, iterations: int = 300
):
    """Run Lloyd's algorithm and return the final centres and the last iteration's labels."""
    centres = np.array(initial_centres, dtype=float)
    labels = None
    for _ in range(iterations):
        previous = labels
        labels = squared_distance_matrix(points, centres).argmin(axis=1)
        for label in np.unique(labels):
            centres[label] = points[labels == label].mean(axis=0)
        if previous is not None and (previous == labels).all():
            break
    return centres, labels


def best_reference_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost of ten converged fits with k-means++ initialisation."""
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        seeds = points[[rng.integers(len(points))]]
        while (
            len(seeds) < k
            and (weights := squared_distance_matrix(points, seeds).min(axis=1)).any()
        ):
            seeds = np.vstack(
                [seeds, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        costs.append(
            squared_distance_matrix(points, reference_kmeans(points, seeds)[0])
            .min(axis=1)
            .sum()
        )
    return min(costs)


def assert_good_clustering(
    points, centres, k: int, tolerance: float, max_cost_ratio: float = 1.05
):
    """Check centre order, convergence and cost; return each point's label and squared distance."""
    points = np.asarray(points, dtype=float)
    centres = np.asarray(centres, dtype=float)
    assert len(centres) == min(k, len(np.unique(points, axis=0)))
    assert centres.tolist() == sorted(centres.tolist())
    distances = squared_distance_matrix(points, centres)
    labels = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    for label, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[labels == label].mean(axis=0) - centre) <= tolerance
        )
    assert min_distances.sum() <= max_cost_ratio * best_reference_cost(points, k) + 1e-9
    return labels, min_distances


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return got == wanted


def _order(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    exact = [str(value) for value in row if not isinstance(value, float)]
    return exact, [float(f"{value:.7g}") for value in row if isinstance(value, float)]
