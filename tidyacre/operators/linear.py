"""Least squares, lasso and PCA, each computed from a single covariance aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidyacre.functions.columns import double_sql, quote
from tidyacre.functions.missing import all_finite
from tidyacre.session import create_local_df

# Singular values below this fraction of the largest are treated as zero (exact collinearity).
_RANK_TOLERANCE = 1e-12
_MAX_LASSO_ITERATIONS = 1_000_000


@dataclass(frozen=True)
class Covariance:
    """The sample covariance matrix of a set of columns, with their means and ranges."""

    count: int
    means: np.ndarray
    spans: np.ndarray
    matrix: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics relative to `origin`. Instances with the same origin can be added."""

    origin: np.ndarray
    count: int
    sums: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(
            self.origin,
            self.count + other.count,
            self.sums + other.sums,
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
            self.products + other.products,
        )

    def covariance(self) -> Covariance:
        spans = self.highs - self.lows
        products = self.products.reshape(len(spans), -1)
        scatter = products - np.outer(self.sums, self.sums) / self.count
        matrix = scatter * np.outer(spans > 0, spans > 0) / max(self.count - 1, 1)
        return Covariance(
            self.count, self.origin + self.sums / self.count, spans, matrix
        )


@dataclass(frozen=True)
class LinearModel:
    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    target_mean: float

    def predict(self) -> Column:
        terms = (
            f"{double_sql(c)} * {quote(f)}"
            for f, c in zip(self.features, self.coefficients)
        )
        return expr(" + ".join([double_sql(self.intercept), *terms]))

    def mean_squared_error(self, covariance: Covariance) -> float:
        """Compute the MSE on a dataset from the covariance of its features and target."""
        weights = np.append(self.coefficients, -1.0)
        variance = (
            weights
            @ covariance.matrix
            @ weights
            * (covariance.count - 1)
            / covariance.count
        )
        return float(
            max(variance, 0.0) + (self.intercept + weights @ covariance.means) ** 2
        )


def fit_moments(
    df: DataFrame, columns: Sequence[str], group_expr: Column
) -> dict[Any, Moments]:
    """Collect moments for a small number of groups, using rows where every column is finite.

    Values are shifted by a reference row for numerical stability when the spread is tiny relative
    to the mean, as with stored coordinates.
    """
    finite_df = df.filter(all_finite(columns))
    origin = finite_df.selectExpr(
        *(f"double({quote(name)})" for name in columns)
    ).first()
    if origin is None:
        return {}
    indices = range(len(columns))
    shifted = (
        expr(f"{quote(columns[i])} - {double_sql(origin[i])} AS x{i}") for i in indices
    )
    moments_df = (
        finite_df.select(group_expr.alias("group"), *shifted)
        .groupBy("group")
        .agg(
            F.count("*"),
            *(
                _array_of(f"{agg_fn}(x{i})" for i in indices)
                for agg_fn in ("sum", "min", "max")
            ),
            _array_of(
                f"sum(x{min(i, j)} * x{max(i, j)})" for i in indices for j in indices
            ),
        )
    )
    return {
        key: Moments(np.array(origin), count, *map(np.array, arrays))
        for key, count, *arrays in moments_df.collect()
    }


def fit_covariance(df: DataFrame, columns: Sequence[str]) -> Covariance | None:
    """Return the covariance over rows where every column is finite, or None if no row qualifies."""
    moments = fit_moments(df, columns, lit(0))
    return moments[0].covariance() if moments else None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept. Constant or collinear features are allowed."""
    covariance = fit_covariance(df, [*features, target])
    return solve_least_squares(covariance, features) if covariance else None


def solve_least_squares(covariance: Covariance, features: Sequence[str]) -> LinearModel:
    """Solve least squares from the covariance of the features followed by the target."""
    return _solve(
        covariance,
        features,
        lambda gram, xty: np.linalg.lstsq(gram, xty, _RANK_TOLERANCE)[0],
    )


def solve_lasso(
    covariance: Covariance, features: Sequence[str], alpha: float
) -> LinearModel:
    """Minimise half the MSE plus `alpha` times the L1 norm of the standardised coefficients.

    MLlib's optimiser stops at a solution that depends on row order. Coordinate descent on the
    covariance matrix converges to full precision, so refitting gives the same predictions.
    """
    count = covariance.count
    threshold = alpha * (count / max(count - 1, 1)) ** 0.5

    def run_coordinate_descent(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(xty))
        for _ in range(_MAX_LASSO_ITERATIONS):
            previous_weights = weights.copy()
            for j in range(len(xty)):
                unpenalised = xty[j] - gram[j] @ weights + weights[j]
                weights[j] = np.sign(unpenalised) * max(
                    abs(unpenalised) - threshold, 0.0
                )
            if np.abs(weights - previous_weights).max() <= 1e-13 * np.abs(xty).max():
                return weights
        raise RuntimeError(
            f"the lasso has not settled with alpha={alpha}; try a greater one"
        )

    return _solve(covariance, features, run_coordinate_descent)


def _solve(
    covariance: Covariance,
    features: Sequence[str],
    solver: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> LinearModel:
    """Run `solver` on the standardised features' Gram matrix and covariances with the target."""
    stddevs = np.sqrt(np.diag(covariance.matrix)[:-1].clip(min=0))
    scale = np.where(stddevs > 0, stddevs, 1.0)
    gram = covariance.matrix[:-1, :-1] / np.outer(scale, scale)
    coefficients = solver(gram, covariance.matrix[:-1, -1] / scale) / scale
    target_mean = float(covariance.means[-1])
    intercept = target_mean - float(coefficients @ covariance.means[:-1])
    return LinearModel(list(features), coefficients.tolist(), intercept, target_mean)


def principal_components(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Return the loadings of the top `k` principal components of the min-max scaled features.

    Scaling is applied to the covariance matrix to save a pass. Each component is signed so its
    largest-magnitude loading is positive. Returns no rows for fewer than two distinct points.
    """
    covariance = fit_covariance(df, features)
    rows = []
    if covariance is not None and covariance.spans.any():
        spans = np.where(covariance.spans > 0, covariance.spans, 1.0)
        variances, components = np.linalg.eigh(
            covariance.matrix / np.outer(spans, spans)
        )
        variances = variances[::-1].clip(min=0)
        components = components.T[::-1]
        for i, (variance, component) in enumerate(
            zip(variances[:k], components), start=1
        ):
            loadings = component * np.sign(component[np.abs(component).argmax()])
            variance_ratio = variance / variances.sum()
            rows += [
                (i, *entry, variance, variance_ratio)
                for entry in zip(features, loadings)
            ]
    return create_local_df(
        df.sparkSession,
        rows,
        "component_no INT, feature STRING, loading DOUBLE, "
        "explained_variance DOUBLE, explained_share DOUBLE",
    )


def _array_of(expressions) -> Column:
    return expr(f"array({', '.join(expressions)})")
