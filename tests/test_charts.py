from math import inf, nan

from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, disable_broadcast_joins
from tidyacre.operators import joins
from tidyacre.operators.charts import (
    Axis,
    box_outliers,
    box_stats,
    histograms,
    scatter_grid,
)


def test_histogram_includes_maximum_in_last_bin_and_pads_constant_range(table):
    rows = [(x, 3, None) for x in (*range(11), nan, inf)]
    df = table("x DOUBLE, same INT, nothing DOUBLE", rows)
    bins = (
        histograms(df, df.columns).orderBy("bin_no").toPandas().groupby("column_name")
    )
    assert set(bins.groups) == {"x", "same"}
    assert list(bins.get_group("x").n_values) == [1] * 9 + [2]
    constant_bins = bins.get_group("same")
    assert list(constant_bins.n_values) == [0] * 5 + [13] + [0] * 4
    assert (constant_bins.bin_low.min(), constant_bins.bin_high.max()) == (2.5, 3.5)


def test_whiskers_include_values_on_iqr_bounds(table):
    groups = {
        "on": [1, 2, 3, 4, 7],
        "beyond": [-2, 2, 3, 4, 8],
        None: [100],
        "none": [nan],
    }
    df = table(
        "g STRING, x DOUBLE", [(g, x) for g, values in groups.items() for x in values]
    )
    assert_same_rows(
        box_stats(df, ["g"], "x"),
        [
            ("on", 5, 2.0, 3.0, 4.0, 1.0, 7.0, 0),
            ("beyond", 5, 2.0, 3.0, 4.0, 2.0, 4.0, 2),
        ],
    )
    outliers = [("beyond", -2.0, "low", -1.0), ("beyond", 8.0, "high", 7.0)]
    assert_same_rows(box_outliers(df, ["g"], "x", "x"), outliers)


def test_whisker_never_ends_inside_box(table):
    df = table("g INT, x DOUBLE", [(1, x) for x in (0, 0, 0, 100)])
    (box,) = box_stats(df, ["g"], "x").collect()
    assert (box.q3, box.whisker_high, box.n_outliers) == (25, 25, 1)


def test_salts_skewed_key_when_box_stats_are_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 0)
    with disable_broadcast_joins(spark):
        boxes = box_stats(
            spark.range(9000).selectExpr("id % 1 AS g", "id % 1 + 5D AS x"), ["g"], "x"
        )
        assert "_salt" in get_physical_plan(
            boxes
        ) and "SPARK_PARTITION_ID" in get_physical_plan(boxes)
        assert boxes.collect() == [(0, 9000, 5, 5, 5, 5, 5, 0)]


def test_bounded_axis_includes_endpoints_and_drops_out_of_range_values(table):
    rows = [
        (-10, -0.5, 1),
        (10, 0, 2),
        (9, 0.9, 4),
        (10.1, 0, 9),
        (nan, 0, 9),
        (0, inf, 9),
    ]
    df = table("x DOUBLE, y DOUBLE, size INT", rows)
    grid = scatter_grid(
        df, Axis("x", 5, (-10, 10)), Axis("y", 1), measures={"size": F.sum("size")}
    )
    assert_same_rows(grid, [(0, -1, 1), (3, 0, 6)])
