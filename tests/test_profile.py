from datetime import date
from math import nan

import pytest

from tests.support import assert_same_rows
from tidyacre.operators import frequencies, profile, sketches


@pytest.fixture
def gappy(table):
    rows = [(1, "b", None), (nan, "", None), (3, "b", nan), (None, None, None)]
    return table("`a.b c` DOUBLE, text STRING, nothing DOUBLE", rows)


def test_missing_values_by_column_row_and_pattern(gappy):
    expected_by_column = [("a.b c", 2, 0.5), ("text", 1, 0.25), ("nothing", 4, 1.0)]
    assert profile.nulls_by_column(gappy).collect() == expected_by_column
    assert profile.nulls_by_row(gappy).collect() == [
        (1, 1 / 3, 2),
        (2, 2 / 3, 1),
        (3, 1.0, 1),
    ]
    assert_same_rows(
        profile.null_patterns(gappy), [("001", 1, 2), ("101", 2, 1), ("111", 3, 1)]
    )


def test_null_patterns_span_multiple_bitmasks(spark):
    null_flags = [position % 5 == 0 for position in range(140)]
    df = spark.range(2).selectExpr(
        *(f"if({flag}, NULL, id) AS c{i}" for i, flag in enumerate(null_flags))
    )
    pattern = "".join(str(int(flag)) for flag in null_flags)
    assert profile.null_patterns(df).collect() == [(pattern, sum(null_flags), 2)]


def test_all_null_columns_are_reported(gappy):
    assert profile.describe_numeric(gappy).collect() == [
        ("a.b c", 2, 2, pytest.approx(2**0.5), 1, 1.5, 2, 2.5, 3),
        ("nothing", 0, *[None] * 7),
    ]
    assert frequencies.modes(gappy, ["nothing"]).collect() == [("nothing", None, 0, 0)]
    text_summary_df = frequencies.describe_text(gappy.limit(0), ["text"])
    assert text_summary_df.collect() == [("text", 0, 0, None, None)]
    medians_df = sketches.estimate_percentiles(gappy, ["nothing"], [50])
    assert medians_df.collect() == [("nothing", 50, 0, None)]
    expected_distinct_counts = [("a.b c", 2, 2), ("text", 3, 2), ("nothing", 0, 0)]
    assert (
        sketches.estimate_distinct_counts(gappy).collect() == expected_distinct_counts
    )


def test_mode_breaks_ties_by_smallest_value(table):
    df = table("x DOUBLE", [3, 3, 1, 1, 2, None, None, None, nan, nan, nan])
    assert frequencies.modes(df, ["x"]).collect() == [("x", 1, 2, 2)]
    assert frequencies.most_frequent(df, ["x"], "double") == {"x": 1}


def test_value_counts_ranks_by_count_then_code_point(table):
    df = table("text STRING", ["b", "b", "\U0001f3e0", "～", "a", "B", "", None])
    ranked = frequencies.value_counts(df, ["text"]).orderBy("frequency_rank").collect()
    assert [row.text_value for row in ranked] == ["b", "", "B", "a", "～", "\U0001f3e0"]


def test_profile_table_supports_boolean_and_date_columns(table):
    day = date(2017, 1, 1)
    df = table("flag BOOLEAN, day DATE", [(True, day), (True, None), (False, day)])
    summary_df = profile.profile_table(df).select(
        "column_name", "n_filled", "n_distinct", "top_value"
    )
    assert_same_rows(summary_df, [("flag", 3, 2, "true"), ("day", 2, 1, "2017-01-01")])


def test_sketches_stay_within_error_bounds_when_input_exceeds_capacity(spark):
    row_count = 300_000
    df = spark.range(row_count, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS code",
    )
    (frequent_item,) = sketches.estimate_frequent_values(df, ["code"], 0.01).collect()
    assert frequent_item.text_value == "-1"
    assert frequent_item.count_estimate == pytest.approx(
        row_count / 100, abs=row_count / 1000
    )
    distinct_estimate = sketches.estimate_distinct_counts(df).first().distinct_estimate
    assert distinct_estimate == pytest.approx(row_count, rel=0.03)
    for row in sketches.estimate_percentiles(df, ["id"], [1, 50, 99]).collect():
        assert row.estimate == pytest.approx(
            row_count * row.percentile_no / 100, abs=row_count / 1000
        )
