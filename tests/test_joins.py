from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    disable_broadcast_joins,
)
from tidyacre.operators import joins
from tidyacre.operators.latest import latest_per_key, summarise_latest
from tidyacre.plans.acquisition import load_extract
from tidyacre.plans.error_analysis import county_mean_error

ROW_COUNT = 90_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a third have null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def dimension(spark):
    return spark.range(1, ROW_COUNT, 2).selectExpr("id AS key", "id * 10 AS detail")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, dimension, how):
    with disable_broadcast_joins(spark):
        joined_df = joins.join_many_to_one(facts, [dimension], ["key"], "id", how)
        expected_df = facts.join(dimension, "key", how)
        assert "_salt" in get_physical_plan(joined_df)
        assert joined_df.count() == expected_df.count()
        assert joined_df.select(*expected_df.columns).exceptAll(expected_df).isEmpty()


def test_salting_distributes_hot_keys_across_partitions(spark, facts, dimension):
    with disable_broadcast_joins(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.join_many_to_one(facts, [dimension], ["key"], "id", "left")
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("detail")
        )
        assert (
            max(row_count for _, row_count, _ in partition_stats_df.collect())
            < ROW_COUNT / 4
        )


def test_salted_join_is_deterministic_after_shuffle_output_loss(
    spark, facts, dimension
):
    with disable_broadcast_joins(spark):
        joined_df = joins.join_many_to_one(facts, [dimension], ["key"], "id")
        original_rows = joined_df.collect()
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert sorted(joined_df.collect()) == sorted(original_rows)


def test_find_hot_keys_returns_only_frequent_keys(facts):
    assert {row.key for row in joins.find_hot_keys(facts, ["key"]).collect()} == {
        7,
        None,
    }
    assert joins.find_hot_keys(facts, ["id"]) is None
    assert joins.find_hot_keys(facts.limit(0), ["key"]) is None


def test_lookup_is_broadcast_only_within_size_limit(
    spark, facts, dimension, monkeypatch
):
    with disable_broadcast_joins(spark):
        assert "SortMergeJoin" not in get_physical_plan(
            joins.lookup_join(facts, dimension, ["key"], "id")
        )
        monkeypatch.setattr(joins, "MAX_LOOKUP_BYTES", 1000)
        joined_df = joins.lookup_join(facts, dimension, ["key"], "id")
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert joined_df.count() == ROW_COUNT


def test_attach_columns_left_joins_on_key(table):
    left_df = table("key INT, a STRING", [(1, "one"), (2, "two")])
    right_df = table("key INT, a STRING, b INT", [(3, "x", 30), (1, "y", 10)])
    assert_same_rows(
        joins.attach_columns(left_df, right_df, "key"),
        [(1, "one", 10), (2, "two", None)],
    )


def test_latest_per_key_keeps_ties_and_drops_nulls(table):
    january = date(2017, 1, 1)
    march = date(2017, 3, 1)
    rows = [(1, 1, january), (2, 1, march), (3, 1, march)]
    rows += [(4, 1, None), (5, None, march), (6, 2, None)]
    df = table("id INT, key INT, day DATE", rows)
    assert {row.id for row in latest_per_key(df, "key", "day", "id").collect()} == {
        2,
        3,
    }
    expected_summary = [(1, march, 4, 3, 2), (None, march, 1, 1, 1), (2, None, 1, 0, 0)]
    assert_same_rows(summarise_latest(df, "key", "day"), expected_summary)
    previous_summary_df = summarise_latest(df.filter("id <= 2"), "key", "day")
    assert_same_rows(
        summarise_latest(df.filter("id > 2"), "key", "day", previous_summary_df),
        expected_summary,
    )


def test_load_extract_shuffles_roll_and_sales_once_each(spark, source):
    with disable_broadcast_joins(spark):
        plan = get_physical_plan(load_extract(spark, source))
    assert plan.count("SortMergeJoin") == 2
    # The third exchange shuffles the materialised latest dates for the join, excluding dates after
    # the cutoff.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "LessThanOrEqual(max_transactiondate" in plan and "_salt" in plan
    assert "Window" not in plan and "Python" not in plan


def test_latest_per_key_detects_hot_keys_without_sampling(spark, facts, monkeypatch):
    monkeypatch.setattr(
        type(facts), "sample", lambda *_, **__: pytest.fail("a third scan")
    )
    with disable_broadcast_joins(spark):
        latest_df = latest_per_key(
            facts.withColumn("day", col("id") % 2), "key", "day", "id"
        )
        assert (
            "_salt" in get_physical_plan(latest_df)
            and latest_df.filter("key = 7").count() == ROW_COUNT / 6 + 1
        )


def test_county_mean_error_prunes_unused_columns(spark, source):
    plan = get_physical_plan(county_mean_error(spark, source))
    assert "ReadSchema: struct<parcelid:bigint,fips:double>" in plan
    assert "ReadSchema: struct<parcelid:bigint,logerror:double>" in plan
