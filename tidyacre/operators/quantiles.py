"""Exact and approximate quantiles.

Exact quantiles use linear interpolation at the zero-based position `(n - 1) * p`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tidyacre.functions.binning import Bins
from tidyacre.functions.columns import quote
from tidyacre.operators.order_statistics import (
    RankedValues,
    TooManyGroups,
    order_statistics,
)
from tidyacre.operators.ranking import running_totals
from tidyacre.operators.relational import drop_null_rows, unpivot_columns
from tidyacre.operators.sketches import estimate_quantiles
from tidyacre.session import create_local_df

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


class Quantiles(NamedTuple):
    """The value count and one quantile per probability. Quantiles are None if the count is 0."""

    count: int
    values: list[float | None]


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], exact: bool = True
) -> Quantiles:
    """Compute a column's quantiles, ignoring nulls and NaN. Approximate mode takes one pass."""
    probs = _as_fractions(probabilities)
    values_df = df.selectExpr(f"double({quote(column)}) AS value")
    values_df = values_df.filter("value IS NOT NULL AND NOT isnan(value)")
    if exact:
        return _interpolate(
            _compute_order_statistics(values_df, [], probs).get(()), probs
        )
    row = estimate_quantiles(values_df, [], probs).first()
    return Quantiles(row.n_values, row.estimates or [None] * len(probs))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles for multiple columns using shared table scans."""
    probs_by_name = {f"q{index}": p for index, p in enumerate(probabilities)}
    unpivoted_df = unpivot_columns(df, columns, "double")
    quantiles_df = group_quantiles(unpivoted_df, ["column_no"], "value", probs_by_name)
    results = {
        columns[i]: Quantiles(count, values)
        for i, count, *values in quantiles_df.collect()
    }
    return {
        name: results.get(name, Quantiles(0, [None] * len(probs_by_name)))
        for name in columns
    }


def group_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values` and one named exact quantile per probability for each group.

    Rows with a missing key or value are ignored. Uses histograms for up to several hundred groups
    of any size. With more groups, falls back to a distributed sort of the distinct values.
    """
    probs = _as_fractions(probabilities.values())
    values_df = drop_null_rows(
        df.selectExpr(*map(quote, keys), f"double({quote(column)}) AS value")
    )
    try:
        stats_by_group = _compute_order_statistics(values_df, keys, probs)
    except TooManyGroups:
        return _quantiles_by_sorting(values_df, keys, dict(zip(probabilities, probs)))
    schema = StructType([values_df.schema[name] for name in keys]).add(
        "n_values", "long"
    )
    for name in probabilities:
        schema.add(name, "double")
    rows = (
        (*group, ranked.count, *_interpolate(ranked, probs).values)
        for group, ranked in stats_by_group.items()
    )
    return create_local_df(df.sparkSession, rows, schema)


def estimate_group_quartiles(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Estimate quartiles per group, along with exact `n_values`, `min_value` and `max_value`."""
    values_df = drop_null_rows(
        df.selectExpr(*map(quote, keys), f"double({quote(column)}) AS value")
    )
    quartiles = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return estimate_quantiles(values_df, keys, list(QUARTILES.values())).select(
        *keys, "n_values", "min_value", *quartiles, "max_value"
    )


def fit_quantile_bins(
    df: DataFrame, column: str, labels: Sequence[Any], exact: bool = True
) -> Bins:
    """Fit equal-frequency bins. Equal values always fall in the same bin.

    The outer bins are unbounded to cover values outside the fitted range. In exact mode, all edges
    (including the minimum and maximum) must be distinct to avoid degenerate bins.
    """
    probs = [Fraction(i, len(labels)) for i in range(len(labels) + 1)]
    count, edges = quantiles(df, column, probs, exact)
    if count == 0:
        edges = [0.0] * len(probs)
    elif exact and len(set(edges)) < len(edges):
        raise ValueError(f"{column} has equal bin edges: {edges}")
    return Bins([-math.inf, *edges[1:-1], math.inf], labels, include_lowest=True)


def _as_fractions(probabilities) -> list[Fraction]:
    """Validate probabilities and convert them to fractions.

    In floating point, a position such as `(n - 1) / 3` could round to just below its integer rank.
    """
    probs = [Fraction(p).limit_denominator(10**6) for p in probabilities]
    if not all(0 <= prob <= 1 for prob in probs):
        raise ValueError(
            f"probabilities must lie between 0 and 1: {list(probabilities)}"
        )
    return probs


def _compute_order_statistics(
    values_df: DataFrame, keys: Sequence[str], probs: list[Fraction]
) -> dict[tuple, RankedValues]:
    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * p)
            for p in probs
            for round_fn in (math.floor, math.ceil)
        ]

    return order_statistics(values_df, keys, get_bounding_ranks)


def _interpolate(ranked: RankedValues | None, probs: list[Fraction]) -> Quantiles:
    if ranked is None:
        return Quantiles(0, [None] * len(probs))
    results = []
    for prob in probs:
        position = (ranked.count - 1) * prob
        low = ranked.at[math.floor(position)]
        high = ranked.at[math.ceil(position)]
        skip_interpolation = low == high or math.isinf(low)
        results.append(
            low if skip_interpolation else low + (high - low) * float(position % 1)
        )
    return Quantiles(ranked.count, results)


def _quantiles_by_sorting(
    values_df: DataFrame, keys: Sequence[str], probs_by_name: Mapping[str, Fraction]
) -> DataFrame:
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("*").alias("_n"))
    ranked_df = running_totals(counts_df, keys, ["value"], ["_n"])
    agg_exprs = []
    for name, prob in probs_by_name.items():
        num, denom = prob.numerator, prob.denominator
        # The value at rank k is the largest value preceded by at most k values.
        low, high = (
            f"max(if(_n_before <= ((_n_total - 1) * {num} + {offset}) DIV {denom}, value, NULL))"
            for offset in (0, denom - 1)
        )
        weight = f"((max(_n_total) - 1) * {num} % {denom} / {denom})"
        skip_interpolation = f"{low} IN ({high}, double('-inf'))"
        interpolated = f"{low} + ({high} - {low}) * {weight}"
        agg_exprs.append(
            expr(f"if({skip_interpolation}, {low}, {interpolated})").alias(name)
        )
    return ranked_df.groupBy(*keys).agg(F.max("_n_total").alias("n_values"), *agg_exprs)
