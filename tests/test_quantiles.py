from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc
from pytest import approx

from tests.support import (
    assert_close_in_rank,
    assert_same_rows,
    get_physical_plan,
    settings,
)
from tidyacre.operators import order_statistics as selection
from tidyacre.operators import sketches
from tidyacre.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    fit_quantile_bins,
    group_quantiles,
    quantiles,
)
from tidyacre.operators.ranking import number_rows, running_totals

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "narrow": 1e15 + RNG.integers(0, 10**6, 3000),
    "heavy tails": RNG.standard_cauchy(3000) ** 5,
    "one hot value": np.where(
        RNG.random(3000) < 1 / 3, 1.0, 1 + RNG.normal(0, 1e-9, 3000)
    ),
    "tiny": RNG.normal(0, 1e-300, 3000),
    "huge": RNG.normal(0, 1e300, 3000),
}


@pytest.fixture
def few_cells(monkeypatch):
    """Lower the histogram limits so a few thousand values need as many passes as billions would."""
    monkeypatch.setattr(selection, "CELLS_PER_BRACKET", 16)
    monkeypatch.setattr(selection, "MAX_LISTED_VALUES", 20)


def test_quantiles_interpolate_and_skip_missing_values(table):
    df = table("x DOUBLE", [4, 1, None, 3, nan, 2])
    assert quantiles(df, "x", [0, 0.25, 0.75, 1]) == (4, [1, 1.75, 3.25, 4])
    assert quantiles(df.where("x IS NULL"), "x", [0.5]) == (0, [None])
    assert quantiles(df.limit(0), "x", [0.5], exact=False) == (0, [None])
    with pytest.raises(ValueError):
        quantiles(df, "x", [25])


def test_quantiles_handle_infinite_values(table):
    df = table("x DOUBLE", [-inf, -1e308, 0, 1e300, 1e308, inf, inf])
    assert quantiles(df, "x", [0.1, 1 / 6, 0.5, 0.7, 1]).values == [
        -inf,
        -1e308,
        1e300,
        inf,
        inf,
    ]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_multi_pass_quantiles_are_exact(table, few_cells, shape):
    values = DISTRIBUTIONS[shape]
    probabilities = [0.01, 0.25, 0.5, 0.9]
    result = quantiles(table("x DOUBLE", values.tolist()), "x", probabilities)
    assert result.values == approx(np.quantile(values, probabilities), rel=1e-12, abs=0)


@hypothesis_settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=1, max_size=30))
def test_order_statistics_match_sorted_doubles(table, values):
    (order_stats,) = selection.order_statistics(
        table("value DOUBLE", values), [], range
    ).values()
    assert [order_stats.at[rank] for rank in range(len(values))] == sorted(values)


def test_order_statistics_preserve_bigint_precision(table, few_cells):
    values = [2**63 - 1 - offset for offset in range(300)] + [
        -(2**63) + offset for offset in range(300)
    ]
    result = selection.order_statistics(
        table("value BIGINT", values), [], lambda _: [111, 444]
    )
    assert result[()].at == {111: sorted(values)[111], 444: sorted(values)[444]}


def test_quantiles_are_exact_when_ranks_exceed_single_pass_capacity(
    table, few_cells, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_CELLS", 100)
    values = DISTRIBUTIONS["narrow"]
    probabilities = np.arange(1, 12) / 12
    result = quantiles(table("x DOUBLE", values.tolist()), "x", probabilities)
    assert result.values == approx(np.quantile(values, probabilities), rel=1e-15, abs=0)


def test_quantiles_cache_few_rows_for_narrow_value_range(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_LISTED_VALUES", 20)
    original_cached, row_counts = selection.cached, []
    monkeypatch.setattr(
        selection,
        "cached",
        lambda df: row_counts.append(df.count()) or original_cached(df),
    )
    ids_df = spark.range(10**12, 10**12 + 40_001)
    assert quantiles(ids_df, "id", [0.3, 0.7]).values == [
        10**12 + 12_000,
        10**12 + 28_000,
    ]
    assert 0 < sum(row_counts) < 0.05 * 40_001


def test_estimates_stay_accurate_with_more_partitions_than_merge_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_LANES", 3)
    df = spark.range(200_000, numPartitions=10).selectExpr(
        "id", "if(id % 9 = 0, -1, id) AS code"
    )
    for probability, estimate in zip(
        (0.01, 0.5), quantiles(df, "id", (0.01, 0.5), False).values
    ):
        assert_close_in_rank(estimate, np.arange(200_000), probability)
    distinct_counts_df = sketches.estimate_distinct_counts(df)
    assert [row.distinct_estimate for row in distinct_counts_df.collect()] == approx(
        [200_000, 177_778], 0.02
    )
    (frequent_item,) = sketches.estimate_frequent_values(df, ["code"], 0.01).collect()
    assert frequent_item == ("code", "-1", 200_000, approx(22_223, abs=200))
    assert "Coalesce" not in get_physical_plan(distinct_counts_df)


def test_column_quantiles_are_computed_independently(table):
    df = table(
        "a BIGINT, b DOUBLE, c DOUBLE", [(1, 10, None), (2, None, nan), (6, 20, None)]
    )
    result = column_quantiles(df, ["a", "b", "c"], [0.5])
    assert result == {"a": (3, [2]), "b": (2, [15]), "c": (0, [None])}


@pytest.mark.parametrize(
    "max_cells", [selection.MAX_CELLS, 50], ids=["histograms", "sorting"]
)
def test_group_quantiles_with_histogram_and_sort_strategies(
    table, monkeypatch, max_cells
):
    monkeypatch.setattr(selection, "MAX_CELLS", max_cells)
    groups = {
        f"g{size}": RNG.normal(size=size).round(2) for size in (1, 2, 3, 4, 5, 40, 900)
    }
    rows = [(name, float(x)) for name, values in groups.items() for x in values]
    df = table("g STRING, x DOUBLE", [*rows, (None, 1), ("empty", None), ("g1", nan)])
    expected_rows = [
        (g, len(x), *np.quantile(x, [0.25, 0.5, 0.75])) for g, x in groups.items()
    ]
    assert_same_rows(group_quantiles(df, ["g"], "x", QUARTILES), expected_rows)


@pytest.mark.parametrize(
    ("values", "labels"),
    [([1, 2, 3, 4, 5, 6], "LLMMHH"), ([1, 2, 3, 4, 5, 6, 7], "LLLMMHH")],
)
def test_tercile_bins_include_upper_edge(table, values, labels):
    df = table("x DOUBLE", values)
    binned_df = df.select(fit_quantile_bins(df, "x", "LMH").label("x"))
    assert "".join(label for (label,) in binned_df.collect()) == labels


def test_duplicate_bin_edges_raise(table):
    with pytest.raises(ValueError, match="equal bin edges"):
        fit_quantile_bins(table("x DOUBLE", [0, 0, 0, 0, 1]), "x", "LMH")


def test_running_totals_and_row_numbers_span_range_partitions(spark):
    df = spark.range(600).selectExpr("int(id < 500) AS g", "id", "id % 7 AS w")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = running_totals(df, [], ["id"], ["w"]).orderBy("id").toPandas()
        ranks = number_rows(df, ["g"], [desc("id")], "rank").orderBy("id").toPandas()
    assert list(totals.columns) == ["g", "id", "w", "w_before", "w_total"]
    assert (totals.w_before == totals.w.cumsum() - totals.w).all()
    assert (totals.w_total == totals.w.sum()).all()
    assert list(ranks["rank"]) == [*range(500, 0, -1), *range(100, 0, -1)]


@pytest.mark.parametrize("near", [(-0.7, 0.7), (1e6,), (-1e300, 3.0)])
def test_order_statistics_are_exact_regardless_of_initial_estimates(table, near):
    values = np.append(np.random.default_rng(4).normal(size=3000).round(3), [inf, -inf])
    ranks = [0, 1, 750, 2250, 3001]
    df = table("value DOUBLE", values.tolist())
    result = selection.order_statistics(df, [], lambda count: ranks, near)[()]
    assert result.at == dict(zip(ranks, np.sort(values)[ranks]))
