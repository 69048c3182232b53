"""Euclidean k-means on plain numeric columns.

MLlib's `KMeans` has no restarts, rejects k = 1, does not accept initial centres, and samples its
seeds per partition, so its result varies with the file layout. Here the result depends only on
the data and the seed. Each pass assigns all rows and shuffles only per-cluster partial sums.
Fits for multiple values of k, or for multiple groups, share the same passes.

Features are never scaled implicitly. Rows with a missing or infinite feature are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    struct,
    when,
)

from tidyacre.functions.columns import double_sql, quote
from tidyacre.functions.encoding import recode
from tidyacre.functions.missing import all_finite
from tidyacre.operators.clustering.geometry import cluster_sums, find_nearest_centres
from tidyacre.operators.clustering.seeding import (
    KMeansSettings,
    coordinate_names,
    seed_centres,
)
from tidyacre.session import create_local_df
from tidyacre.sources.workspace import cached

ELBOW_KS = range(1, 7)

# A fit is identified by (group number, k).
FitId = tuple[int, int]


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model: cluster centres, sizes and costs, ordered by `cluster_id`."""

    features: Sequence[str]
    centres: Sequence[Sequence[float]] = ()
    sizes: Sequence[int] = ()
    costs: Sequence[float] = ()

    @property
    def wcss(self) -> float:
        """The within-cluster sum of squares, also called inertia."""
        return float(sum(self.costs))

    def assign(self, df: DataFrame, centre_columns: Sequence[str] = ()) -> DataFrame:
        """Add `cluster_id`, the centre's coordinates as `centre_columns`, and `squared_distance`.

        All are null for rows with a missing feature. This is a projection, so it is streaming-safe.
        """
        distances = when(
            all_finite(self.features), _distances(self.features, self.centres)
        )
        min_distance = array_min("_distances")
        centre_coords = {
            name: get(
                _double_array_literal(centre[axis] for centre in self.centres),
                "cluster_id",
            )
            for axis, name in enumerate(centre_columns)
        }
        return (
            df.withColumn("_distances", distances)
            .withColumn(
                "cluster_id",
                (array_position("_distances", min_distance) - 1).cast("int"),
            )
            .withColumns({**centre_coords, "squared_distance": min_distance})
            .drop("_distances")
        )


@dataclass(frozen=True)
class _IterationResult:
    """Cluster statistics from one iteration for one set of centres."""

    centres: np.ndarray
    sizes: np.ndarray
    moved: int
    costs: np.ndarray
    means: np.ndarray

    def clustering(self, features: Sequence[str]) -> Clustering:
        return Clustering(
            list(features),
            self.centres.tolist(),
            self.sizes.tolist(),
            self.costs.tolist(),
        )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    settings: KMeansSettings = KMeansSettings(),
) -> Clustering:
    """Fit k clusters, at most one per distinct point, numbered in ascending order of centre."""
    return fit_kmeans_sweep(df, features, [k], settings)[k]


def fit_kmeans_sweep(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Clustering]:
    """Fit one clustering per k for an elbow curve. The cost never increases with k."""
    fits = _fit_all(point_table(df, features), k_values, settings)
    return {k: _to_clustering(fits.get((0, k)), features) for k in k_values}


def fit_kmeans_by_group(
    df: DataFrame,
    group_column: str,
    groups: Sequence[Any],
    features: Sequence[str],
    k: int,
    settings: KMeansSettings = KMeansSettings(),
) -> dict[Any, Clustering]:
    """Fit a separate clustering for each listed value of `group_column`. Groups can be any size."""
    group_numbers = {group: group_no for group_no, group in enumerate(groups)}
    points = point_table(df, features, recode(group_column, group_numbers)).where(
        "group_no IS NOT NULL"
    )
    fits = _fit_all(points, [k], settings)
    return {
        group: _to_clustering(fits.get((group_no, k)), features)
        for group, group_no in group_numbers.items()
    }


def fit_kmeans_from(
    df: DataFrame,
    features: Sequence[str],
    initial_centres: Sequence[Sequence[float]],
    max_iterations: int = KMeansSettings.max_iterations,
) -> Clustering:
    """Run k-means from `initial_centres` until no row changes cluster, up to `max_iterations`.

    Clusters keep the order of `initial_centres`, and an empty cluster's centre is left unchanged.
    """
    if max_iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {max_iterations}")
    if len(initial_centres) == 0:
        return Clustering(list(features))
    fit_id = (0, len(initial_centres))
    centres = np.array(initial_centres, dtype=float)
    prev_centres = None
    with cached(point_table(df, features)) as points:
        for _ in range(max_iterations):
            fit = _run_iteration(points, {fit_id: centres}, prev_centres)[fit_id]
            if prev_centres is not None and fit.moved == 0:
                break
            centres, prev_centres = fit.means, {fit_id: centres}
    # Moving a centre to its cluster mean reduces the cost by cluster size times the squared shift.
    costs = fit.costs - fit.sizes * np.square(fit.means - fit.centres).sum(axis=1)
    return Clustering(
        list(features),
        fit.means.tolist(),
        fit.sizes.tolist(),
        costs.clip(min=0).tolist(),
    )


def cluster_table(
    spark: SparkSession,
    clusterings: Mapping[Any, Clustering],
    key_ddl: str,
    centre_columns: Sequence[str],
) -> DataFrame:
    """Return one row per clustering and cluster. `key_ddl` defines the key column, e.g. `k INT`."""
    centres_ddl = ", ".join(f"{name} DOUBLE" for name in centre_columns)
    return create_local_df(
        spark,
        (
            (key, cluster_id, sum(fit.sizes), size, *centre, fit.wcss)
            for key, fit in clusterings.items()
            for cluster_id, (size, centre) in enumerate(zip(fit.sizes, fit.centres))
        ),
        f"{key_ddl}, cluster_id INT, n_rows BIGINT, n_members BIGINT, {centres_ddl}, wcss DOUBLE",
    )


def point_table(
    df: DataFrame, features: Sequence[str], group_no: Column | None = None
) -> DataFrame:
    """Convert rows with finite features to unit-weight points. See `seeding` for the schema."""
    return df.where(all_finite(features)).select(
        (lit(0) if group_no is None else group_no).alias("group_no"),
        expr("1L AS weight"),
        *(
            expr(f"double({quote(name)}) AS x{axis}")
            for axis, name in enumerate(features)
        ),
    )


def _to_clustering(fit: _IterationResult | None, features: Sequence[str]) -> Clustering:
    return fit.clustering(features) if fit else Clustering(list(features))


def _fit_all(
    points: DataFrame, k_values: Sequence[int], settings: KMeansSettings
) -> dict[FitId, _IterationResult]:
    if min(k_values) < 1:
        raise ValueError(f"the number of clusters must be at least 1: {list(k_values)}")
    with cached(points):
        seeds = seed_centres(points, k_values, settings)
        fits = _converge(points, seeds.centres, settings)
        for prev_id, (group_no, k) in pairwise([None, *sorted(fits)]):
            fit = fits[group_no, k]
            if (
                prev_id
                and prev_id[0] == group_no
                and fits[prev_id].costs.sum() < fit.costs.sum()
            ):
                fit = fits[prev_id]
            fits[group_no, k] = _add_missing_clusters(
                points, (group_no, k), fit, settings
            )
    return fits


def _add_missing_clusters(
    points: DataFrame, fit_id: FitId, fit: _IterationResult, settings: KMeansSettings
) -> _IterationResult:
    """While a fit has fewer than k clusters, add one at the point furthest from any centre."""
    group_no, k = fit_id
    coord_columns = coordinate_names(points)
    for _ in range(k):
        if len(fit.centres) == k or not fit.costs.any():
            break
        min_distance = array_min(_distances(coord_columns, fit.centres))
        group_points = points.where(col("group_no") == group_no)
        _, *furthest = group_points.agg(
            F.max(struct(min_distance, *coord_columns))
        ).first()[0]
        fit = _converge(points, {fit_id: np.vstack([fit.centres, furthest])}, settings)[
            fit_id
        ]
    return fit


def _converge(
    points: DataFrame,
    initial_centres: Mapping[FitId, np.ndarray],
    settings: KMeansSettings,
) -> dict[FitId, _IterationResult]:
    """Run Lloyd's algorithm for several fits at once, skipping each fit once it has converged."""
    fits, unconverged = {}, dict(initial_centres)
    for _ in range(settings.max_iterations):
        if not unconverged:
            break
        sorted_centres = {
            fit_id: np.array(sorted(c.tolist())) for fit_id, c in unconverged.items()
        }
        results = _run_iteration(points, sorted_centres)
        fits.update(results)
        unconverged = {
            fit_id: fit.means[fit.sizes > 0]
            for fit_id, fit in results.items()
            if not fit.sizes.all()
            or np.linalg.norm(fit.means - fit.centres, axis=1).max()
            > settings.tolerance
        }
    if unconverged:
        raise RuntimeError(
            f"k-means has not settled after {settings.max_iterations} iterations; "
            "allow more of them or a greater tolerance"
        )
    return fits


def _run_iteration(
    points: DataFrame,
    centres: Mapping[FitId, np.ndarray],
    prev_centres: Mapping[FitId, np.ndarray] | None = None,
) -> dict[FitId, _IterationResult]:
    """Assign rows to clusters for each fit. If `prev_centres` is given, count reassigned rows."""
    coord_columns = coordinate_names(points)
    count_columns = ["size", "moved"]
    sum_columns = ["cost", *coord_columns]
    keys = ["group_no", "k", "cluster"]

    def compute_partial_sums(batches):
        for batch in batches:
            group_numbers = batch["group_no"].to_numpy()
            coords = np.array([batch[name].to_numpy() for name in coord_columns])
            for (group_no, k), fit_centres in centres.items():
                group_points = coords.compress(group_numbers == group_no, axis=1)
                labels, distances = find_nearest_centres(group_points, fit_centres)
                prev_labels = (
                    find_nearest_centres(group_points, prev_centres[group_no, k])[0]
                    if prev_centres
                    else labels
                )
                yield pa.record_batch(
                    [
                        np.full(len(fit_centres), group_no),
                        np.full(len(fit_centres), k),
                        np.arange(len(fit_centres)),
                        np.bincount(labels, minlength=len(fit_centres)),
                        np.bincount(
                            labels[labels != prev_labels], minlength=len(fit_centres)
                        ),
                        *cluster_sums(
                            [distances, *group_points], labels, len(fit_centres)
                        ).T.astype(float),
                    ],
                    names=[*keys, *count_columns, *sum_columns],
                )

    schema = ", ".join(
        [f"{c} BIGINT" for c in keys + count_columns]
        + [f"{c} DOUBLE" for c in sum_columns]
    )
    totals = (
        points.drop("weight")
        .mapInArrow(compute_partial_sums, schema)
        .groupBy(*keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in count_columns + sum_columns))
        .toArrow()
        .to_pandas()
    )
    results = {}
    for (group_no, k), rows in totals.sort_values("cluster").groupby(["group_no", "k"]):
        fit_id = (int(group_no), int(k))
        sizes = rows["size"].to_numpy()
        fit_centres = centres[fit_id]
        means = np.divide(
            rows[coord_columns].to_numpy(),
            sizes[:, None],
            out=fit_centres.copy(),
            where=sizes[:, None] > 0,
        )
        results[fit_id] = _IterationResult(
            fit_centres, sizes, rows["moved"].sum(), rows["cost"].to_numpy(), means
        )
    for fit_id in centres.keys() - results.keys():
        fit_centres = centres[fit_id]
        results[fit_id] = _IterationResult(
            fit_centres,
            np.zeros(len(fit_centres), dtype=int),
            0,
            np.zeros(len(fit_centres)),
            fit_centres,
        )
    return results


def _distances(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Return the squared distance to each centre, summed in the same order as the NumPy version."""

    def build_distance_sql(centre: Sequence[float]) -> str:
        diffs = (
            f"(double({quote(f)}) - {double_sql(coord)})"
            for f, coord in zip(features, centre)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(
        f"CAST(array({', '.join(map(build_distance_sql, centres))}) AS ARRAY<DOUBLE>)"
    )


def _double_array_literal(values) -> Column:
    return expr(f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)")
