"""K-means initialisation from a weighted grid summary of all points.

Restarts help k-means avoid poor local optima, but each would take dozens of passes over the
table. Instead, Spark first aggregates all points into a grid with a fixed cell budget, and the
restarts run on executors over the cells' weighted means. The best result is close enough to the
optimum that a few passes over the full data complete the fit.

A *point table* has the columns `group_no`, `weight` and the coordinates `x0`, `x1`, ... When a row
represents several points, `hidden` is the sum of their squared distances from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from tidyacre.functions.columns import double_sql
from tidyacre.operators.clustering.geometry import fit_best_centres

# Stop refining the grid once the within-cell sum of squares is at most this fraction of the cost.
MAX_WITHIN_CELL_COST_RATIO = 0.01


@dataclass(frozen=True)
class KMeansSettings:
    """Convergence and initialisation settings for k-means.

    A fit converges once every centre is within `tolerance`, in feature units, of its cluster mean,
    and fails if that takes more than `max_iterations`. The `restarts` run on a grid of at most
    `max_cells` non-empty cells per group. Refinement is capped at `max_grids` rounds, because
    points that differ only in their least significant bits can share a cell at any resolution.
    """

    tolerance: float = 5e-4
    restarts: int = 20
    max_iterations: int = 300
    seed: int = 123
    max_cells: int = 32_768
    max_grids: int = 8


@dataclass(frozen=True)
class Seeds:
    """Initial centres per (group number, k), and the summary point table they were fitted on.

    Summed over all fits, `cost` is the k-means cost on the summary, and `hidden` is an upper bound
    on the additional cost on the original points.
    """

    centres: dict[tuple[int, int], np.ndarray]
    summary: DataFrame
    n_points: int = 0
    cost: float = 0.0
    hidden: float = 0.0


def coordinate_names(points: DataFrame) -> list[str]:
    return [name for name in points.columns if name.startswith("x")]


def seed_centres(
    points: DataFrame, k_values: Sequence[int], settings: KMeansSettings
) -> Seeds:
    """Find initial centres for each group and k, returning fewer than k if points are too few.

    An extreme outlier stretches the grid so that most points fall into a few cells. That leaves
    the cell budget unused, so cells are subdivided until the resolution is sufficient.
    """
    coord_columns = coordinate_names(points)
    if "hidden" not in points.columns:
        points = points.withColumn("hidden", lit(0.0))
    bounds = (array(*map(agg_func, coord_columns)) for agg_func in (F.min, F.max))
    n_points, mins, maxs = points.agg(F.sum("weight"), *bounds).first()
    if n_points is None:
        return Seeds({}, points)
    # The margin keeps the maximum value inside the last cell.
    widths = (np.array(maxs) - np.array(mins)) * (1 + 1e-9)
    cell_budget = settings.max_cells
    for _ in range(settings.max_grids):
        widths = widths / _cells_per_axis(widths, cell_budget)
        cells_df = _aggregate_grid_cells(points, coord_columns, mins, widths)
        fits = _fit_cells(
            cells_df, coord_columns, k_values, settings.restarts, settings.seed
        )
        cell_budget = settings.max_cells // max(fit.n_cells for fit in fits)
        if cell_budget < 2 or all(
            fit.hidden <= MAX_WITHIN_CELL_COST_RATIO * fit.cost for fit in fits
        ):
            break
    centres = {(fit.group_no, fit.k): np.array(fit.centres) for fit in fits}
    cost = sum(fit.cost for fit in fits)
    within_cell_cost = sum(fit.hidden for fit in fits)
    return Seeds(centres, cells_df, n_points, cost, within_cell_cost)


def _cells_per_axis(widths: np.ndarray, cell_budget: int) -> np.ndarray:
    """Return the cell count per axis for a grid of at most `cell_budget` near-cubic cells."""
    counts = np.ones(len(widths))
    while True:
        next_counts = counts.copy()
        widest_axis = np.argmax(widths / counts)
        next_counts[widest_axis] += 1 + next_counts[widest_axis] // 16
        if next_counts.prod() > cell_budget:
            return counts
        counts = next_counts


def _aggregate_grid_cells(
    points: DataFrame,
    coord_columns: Sequence[str],
    origins: Sequence[float],
    widths: np.ndarray,
) -> DataFrame:
    """Compute each non-empty cell's weight, mean and within-cell sum of squares (`hidden`)."""
    corners = {
        x: f"{double_sql(origin)} + {double_sql(width)} * "
        f"rint(({x} - {double_sql(origin)}) / {double_sql(width)} - 0.5D)"
        for x, origin, width in zip(coord_columns, origins, widths)
        if width > 0
    }
    # Clamp so that the mean of identical points is exactly that point.
    means = (
        expr(
            f"least(greatest(sum(weight * {x}) / sum(weight), min({x})), max({x})) AS {x}"
        )
        for x in coord_columns
    )
    # Measure from the cell's corner to preserve precision for cells far from the origin.
    sums_of_squares = (
        f"if(min({x}) = max({x}), 0, sum(weight * pow({x} - corner_{x}, 2))"
        f" - pow(sum(weight * ({x} - corner_{x})), 2) / sum(weight))"
        for x in corners
    )
    return (
        points.withColumns(
            {f"corner_{x}": expr(corner) for x, corner in corners.items()}
        )
        .groupBy("group_no", *(f"corner_{x}" for x in corners))
        .agg(
            expr("sum(weight) AS weight"),
            *means,
            expr(" + ".join(["zeroifnull(sum(hidden))", *sums_of_squares])).alias(
                "hidden"
            ),
        )
        .select("group_no", "weight", *coord_columns, "hidden")
    )


def _fit_cells(
    cells_df: DataFrame,
    coord_columns: Sequence[str],
    k_values: Sequence[int],
    restarts: int,
    seed: int,
) -> list[Row]:
    """Run the k-means restarts on each group's cells, parallelised by group and k."""

    def fit_group(key, table):
        table = table.sort_by([(name, "ascending") for name in coord_columns])
        group_no, k = (part.as_py() for part in key)
        means = np.array([table[name].to_numpy() for name in coord_columns])
        weights = table["weight"].to_numpy().astype(float)
        centres, cost = fit_best_centres(means, weights, k, restarts, seed)
        return pa.table(
            {
                "group_no": [group_no],
                "k": [k],
                "centres": [centres.tolist()],
                "cost": [cost],
                "n_cells": [table.num_rows],
                "hidden": [table["hidden"].to_numpy().sum()],
            }
        )

    return (
        cells_df.withColumn("k", explode(lit(list(k_values))))
        # The data is small but CPU-heavy; an explicit partition count prevents AQE coalescing.
        .repartition(2 * len(k_values), "group_no", "k")
        .groupBy("group_no", "k")
        .applyInArrow(
            fit_group,
            "group_no BIGINT, k BIGINT, centres ARRAY<ARRAY<DOUBLE>>, cost DOUBLE, "
            "n_cells BIGINT, hidden DOUBLE",
        )
        .collect()
    )
