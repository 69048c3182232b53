from math import nan

import pytest

from tests.support import assert_same_rows, get_physical_plan
from tidyacre.operators import relational


@pytest.fixture
def letters(table):
    return table("a INT, b INT, c INT", [(1, 2, 3)])


def test_selects_columns_by_position_or_mask(letters):
    assert relational.columns_at(letters, slice(1, 3)) == ["b", "c"]
    assert relational.columns_at(letters, [True, False, True]) == ["a", "c"]
    with pytest.raises(ValueError):
        relational.columns_at(letters, [True])


def test_drop_columns_raises_on_unknown_column(letters):
    assert relational.drop_columns(letters, ["b"]).columns == ["a", "c"]
    with pytest.raises(KeyError, match="z"):
        relational.drop_columns(letters, ["b", "z"])


def test_rename_columns_supports_swaps_and_ignores_unknown_names(letters):
    renamed_df = relational.rename_columns(letters, {"a": "b", "b": "a", "z": "y"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c": 3}


def test_dedupe_column_names_keeps_first_occurrence(letters):
    deduped_df = relational.dedupe_column_names(letters.toDF("x.y", "z", "x.y"))
    assert deduped_df.first().asDict() == {"x.y": 1, "z": 2}


def test_conform_to_schema_adds_missing_columns_as_typed_nulls(letters):
    conformed_df = relational.conform_to_schema(letters, {"c": "int", "gone": "date"})
    assert conformed_df.dtypes == [("c", "int"), ("gone", "date")]
    assert conformed_df.first() == (3, None)


def test_cast_columns_truncates_and_raises_on_overflow(table):
    df = table("x DOUBLE, flag BOOLEAN", [(2.9, True), (-2.9, False), (nan, None)])
    cast_df = relational.cast_columns(df, {"x": "bigint", "flag": "int"})
    assert cast_df.collect() == [(2, 1), (-2, 0), (None, None)]
    with pytest.raises(Exception, match="x is not a bigint"):
        relational.cast_columns(table("x DOUBLE", [1e30]), {"x": "bigint"}).collect()


def test_head_avoids_global_sort(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id AS other", "(id * 37) % 100 AS key"
    )
    head_df = relational.head(df, ["key"], 3)
    assert head_df.collect() == [(1, 0, 0), (2, 73, 1), (3, 46, 2)]
    assert "Exchange" not in get_physical_plan(head_df)
    assert relational.head(df.limit(0), ["key"]).collect() == []


def test_group_aggregations_skip_missing_keys_and_values(table):
    df = table(
        "k DOUBLE, v DOUBLE", [(1, 1), (1, 3), (1, nan), (2, None), (None, 9), (nan, 9)]
    )
    assert_same_rows(relational.group_max(df, "k", "v"), [(1.0, 3.0), (2.0, None)])
    assert_same_rows(relational.group_mean(df, "k", ["v"]), [(1.0, 2.0), (2.0, None)])


def test_drop_null_rows_drops_nan_but_keeps_empty_strings(table):
    df = table("`a.b` DOUBLE, text STRING", [(1, ""), (nan, "x"), (2, None)])
    assert relational.drop_null_rows(df).collect() == [(1.0, "")]
    assert relational.drop_null_rows(df, ["a.b"]).count() == 2
