from collections import Counter
from math import inf, nan
from unittest import mock

import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, get_physical_plan
from tidyacre.operators import order_statistics
from tidyacre.operators.scaling import fit_scaler
from tidyacre.operators.splitting import SPLITS, split_exact, split_shapes, split_stable
from tidyacre.plans.splits import write_scaled_county_tables


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (2, (0, 1, 1)),
        (11, (5, 3, 3)),
        (200, (112, 48, 40)),
    ],
)
def test_split_sizes_are_exact(spark, count, sizes):
    shapes = split_shapes(split_exact(spark.range(count), "id")).collect()
    assert shapes == [(split, size, 1) for split, size in zip(SPLITS, sizes)]


def test_split_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000, numPartitions=2)
    assignments = dict(split_exact(df, "id").collect())
    assert (
        dict(split_exact(df.orderBy(desc("id")).repartition(7), "id").collect())
        == assignments
    )
    assert dict(split_exact(df, "id", seed=124).collect()) != assignments
    assert Counter(assignments[key] for key in range(2000))["train"] == pytest.approx(
        1120, abs=100
    )


def test_large_split_boundaries_need_little_refinement_after_first_pass(spark):
    with mock.patch.object(
        order_statistics, "_narrow", wraps=order_statistics._narrow
    ) as spy:
        shapes = split_shapes(split_exact(spark.range(20_000_000), "id")).collect()
    assert [row.n_rows for row in shapes] == [11_200_000, 4_800_000, 4_000_000]
    assert (
        sum(bracket.cell.size for call in spy.mock_calls for bracket in call.args[2])
        < 200
    )


def test_split_plan_has_no_shuffle(spark):
    assert "Exchange" not in get_physical_plan(split_exact(spark.range(100), "id"))


def test_stable_split_preserves_assignments_when_table_grows(spark):
    small, large = (
        dict(split_stable(spark.range(n), "id").collect()) for n in (1000, 40_000)
    )
    assert small.items() <= large.items()
    sizes = Counter(large.values())
    assert [sizes[split] / 40_000 for split in SPLITS] == pytest.approx(
        [0.56, 0.24, 0.2], abs=0.01
    )


def test_held_out_values_are_not_clipped_and_constant_column_scales_to_zero(table):
    schema = "x DOUBLE, same BIGINT, nothing DOUBLE"
    scaler = fit_scaler(
        table(schema, [(10, 5, None), (20, 5, nan)]), ["x", "same", "nothing"]
    )
    scaled_df = scaler.transform(
        table(schema, [(10, 5, 1), (25, 7, 1), (nan, None, None)])
    )
    assert scaled_df.collect() == [(0, 0, None), (1.5, 2, None), (None, None, None)]


def test_fit_scaler_rejects_infinite_values(table):
    with pytest.raises(ValueError, match="x holds an infinite value"):
        fit_scaler(table("x DOUBLE", [1, inf]), ["x"])


def test_all_counties_share_scaler_fitted_on_train_split(spark, table, tmp_path):
    train_rows = [(1, "train", "LA", 0), (2, "train", "OC", 20), (3, "train", None, 40)]
    schema = "row_key INT, split STRING, county STRING, x DOUBLE"
    homes_df = table(schema, [*train_rows, (4, "test", "LA", 80)])
    scaled_df, scaler = write_scaled_county_tables(homes_df, ["x"], str(tmp_path))
    assert (scaler.lows, scaler.highs) == ([0], [40])
    expected = [
        (1, "train", "LA", 0.0),
        (2, "train", "OC", 0.5),
        (4, "test", "LA", 2.0),
    ]
    assert_same_rows(scaled_df, expected)
    empty_df = spark.read.parquet(f"{tmp_path}/county_tables/table_name=validate_VC")
    assert (empty_df.columns, empty_df.count()) == (homes_df.columns, 0)
