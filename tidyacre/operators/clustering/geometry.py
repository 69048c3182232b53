"""NumPy routines that run on executors, on one batch of points or one bounded-size summary.

Points are arrays of shape (n_dimensions, n_points), matching Arrow's columnar layout; centres
have one row each.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EXHAUSTIVE_ASSIGNMENTS = 1_024
MAX_LLOYD_ITERATIONS = 300


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return sum(
        np.square(coords - centre_coord) for coords, centre_coord in zip(points, centre)
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties go to the lower index."""
    labels = np.zeros(points.shape[1], dtype=np.int32)
    min_distances = squared_distances(points, centres[0])
    for label in range(1, len(centres)):
        distances = squared_distances(points, centres[label])
        labels[distances < min_distances] = label
        np.minimum(min_distances, distances, out=min_distances)
    return labels, min_distances


def cluster_sums(values: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum each row of `values` by label, returning one row per cluster."""
    return np.column_stack([np.bincount(labels, row, k) for row in values])


def fit_best_centres(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int
) -> tuple[np.ndarray, float]:
    """Run weighted k-means with restarts and return the lowest-cost centres and their cost.

    For very small inputs, all assignments are searched exhaustively, so the result is optimal.
    """
    n_points = points.shape[1]
    if n_points <= k:
        return points.T, 0.0
    if n_points * np.log2(k) <= np.log2(MAX_EXHAUSTIVE_ASSIGNMENTS):
        assignments = (
            np.array(labels) for labels in itertools.product(range(k), repeat=n_points)
        )
        inits = (_cluster_means(points, weights, labels, k) for labels in assignments)
    else:
        rng = np.random.default_rng([seed, k])
        inits = (
            _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(restarts)
        )
    return min(
        (_run_lloyd(points, weights, init) for init in inits), key=lambda fit: fit[1]
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[:, centre_indices[0]])
    while len(centre_indices) < k and (costs := weights * min_distances).any():
        candidates = rng.choice(len(weights), 2 + int(np.log(k)), p=costs / costs.sum())
        trial_distances = [
            np.minimum(min_distances, squared_distances(points, points[:, i]))
            for i in candidates
        ]
        best = np.argmin([weights @ distances for distances in trial_distances])
        centre_indices.append(candidates[best])
        min_distances = trial_distances[best]
    return points[:, centre_indices].T


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    for _ in range(MAX_LLOYD_ITERATIONS):
        labels, distances = find_nearest_centres(points, centres)
        prev_centres = centres
        centres = _cluster_means(points, weights, labels, len(centres))
        if np.array_equal(prev_centres, centres):
            break
    return centres, float(weights @ distances)


def _cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the weighted mean of each non-empty cluster."""
    sizes = np.bincount(labels, weights, k)
    return cluster_sums(points * weights, labels, k)[sizes > 0] / sizes[sizes > 0, None]
