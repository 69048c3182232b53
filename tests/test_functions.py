from datetime import date, datetime
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.support import settings
from tidyacre.functions.arithmetic import exceeds, grid_cell, safe_divide
from tidyacre.functions.binning import Bins
from tidyacre.functions.casting import parse_timestamp
from tidyacre.functions.columns import deduplicate_names, double_sql
from tidyacre.functions.csv_fields import is_decimal, split_fields
from tidyacre.functions.distributions import f_upper_tail, t_two_sided
from tidyacre.functions.encoding import indicators, recode
from tidyacre.functions.missing import (
    all_finite,
    any_infinite,
    count_non_null,
    nan_to_null,
)
from tidyacre.plans.features import BINNED_FEATURES
from tidyacre.plans.homes import DECADE_BINS


def values(df, expression) -> list:
    return [value for (value,) in df.select(expression).collect()]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_division_by_zero(table, either_mode):
    rows = [(2, 0), (-2, 0), (0, 0), (None, 1), (1, None), (nan, 1), (3, 2)]
    df = table("a DOUBLE, b DOUBLE", rows)
    assert values(df, safe_divide("a", "b")) == [inf, -inf, None, None, None, None, 1.5]
    assert values(df, safe_divide("a", "b", infinite=False)) == [None] * 6 + [1.5]


def test_exceeds_returns_false_for_missing_values(table):
    df = table("year DOUBLE", [1945, 1946, None, nan])
    assert values(df, exceeds("year", 1945)) == [False, True, False, False]


def test_grid_cell_floors_negative_values(table):
    assert values(table("x DOUBLE", [-0.1, 0, 9.9, 10]), grid_cell("x", 10)) == [
        -1,
        0,
        0,
        1,
    ]


def test_bins_are_closed_on_the_right(table):
    ages = table("age DOUBLE", [0, 5, 6, 140, 141, inf, nan, None])
    _, bins = BINNED_FEATURES["age_bin"]
    assert values(ages, bins.label("age")) == [
        None,
        0,
        0.066,
        0.933,
        None,
        None,
        None,
        None,
    ]
    years = table("year DOUBLE", [1878, 1879, 1909, 1909.5, 2019, 2020])
    assert values(years, DECADE_BINS.label("year")) == [
        None,
        1900,
        1900,
        1910,
        2010,
        None,
    ]


def test_bins_support_interval_labels_and_include_lowest(table):
    df = table("`a.b` DOUBLE", [-5, -0.2, 4])
    intervals = Bins.intervals([-5, -0.2, 4])
    assert values(df, intervals.label("a.b")) == [None, "(-5.0, -0.2]", "(-0.2, 4.0]"]
    assert values(df, Bins([-5, 0, 4], "ab", include_lowest=True).number("a.b")) == [
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("edges", "labels"), [([0, 1], "ab"), ([0, 2, 1], "ab"), ([0], "")]
)
def test_rejects_invalid_bins(edges, labels):
    with pytest.raises(ValueError):
        Bins(edges, labels)


def test_recode_and_indicators_use_exact_matching(table, either_mode):
    df = table("gender STRING", ["Female", "Male", "female", "Female ", None])
    assert values(df, recode("gender", {"Female": 1, "Male": 0})) == [
        1,
        0,
        None,
        None,
        None,
    ]
    assert values(df, indicators("gender", {"Female": "f"})["f"]) == [1, 0, 0, 0, 0]


def test_parse_timestamp(table, either_mode):
    df = table(
        "day DATE, text STRING",
        [(date(2017, 3, 26), "2017-03-26 02:30:00"), (None, None)],
    )
    assert values(df, parse_timestamp("day")) == [datetime(2017, 3, 26), None]
    assert values(df, parse_timestamp("text")) == [datetime(2017, 3, 26, 2, 30), None]
    with pytest.raises(Exception, match="text is not a timestamp_ntz: soon"):
        values(table("text STRING", ["soon"]), parse_timestamp("text"))


def test_parse_timestamp_with_formats_ignores_session_time_zone(
    spark, table, either_mode
):
    # This time zone skipped midnight on 15 October 2017 because of daylight saving time.
    texts = ["03/26/2017", "Oct 15, 2017", None]
    formats = ["MM/dd/yyyy", "MMM d, yyyy"]
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        parsed = values(table("text STRING", texts), parse_timestamp("text", formats))
    assert parsed == [datetime(2017, 3, 26), datetime(2017, 10, 15), None]
    for invalid in ("26/03/2017", "03/26/2017 later", "3/6/17"):
        with pytest.raises(Exception, match=invalid):
            values(table("text STRING", [invalid]), parse_timestamp("text", formats))


def test_missing_and_infinite_values(table):
    df = table(
        "a DOUBLE, b FLOAT, c STRING",
        [(1, 2, ""), (nan, nan, "NaN"), (-inf, None, None)],
    )
    assert nan_to_null(df).dtypes == df.dtypes
    assert values(nan_to_null(df), count_non_null(df.columns)) == [3, 1, 1]
    assert values(df, all_finite(["a", "b"])) == [True, False, False]
    assert values(df, any_infinite(["a", "b"])) == [False, False, True]


def test_double_literals_preserve_full_precision(spark):
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, inf, -inf, None]
    assert list(spark.range(1).selectExpr(*map(double_sql, numbers)).first()) == numbers


def test_deduplicate_names_resolves_case_insensitive_collisions():
    assert deduplicate_names(["use_Flat", "use_flat", "use_b"]) == [
        "use_Flat",
        "use_flat_2",
        "use_b",
    ]


def test_tail_probabilities_match_published_critical_values(table):
    df = table(
        "t DOUBLE, dof BIGINT",
        [(12.7062, 1), (-2.22814, 10), (1.959964, 10**9), (0, 5)],
    )
    assert values(df, t_two_sided(col("t"), col("dof"))) == approx(
        [0.05] * 3 + [1], rel=1e-4
    )
    df = table("f DOUBLE", [3.70826, 1e9, None])
    p_values = values(df, f_upper_tail(col("f"), lit(3), lit(10)))
    assert p_values == [approx(0.05, rel=1e-4), 1e-12, None]


def test_csv_fields_must_be_fully_quoted_or_contain_no_quotes(table):
    # Synthetic CSV lines, most of them deliberately malformed.
    lines = {
        "a, b": ["a", " b"],
        ",": ["", ""],
        '"a,""b""",""': ['a,"b"', ""],
        '"""","x\ny"': ['"', "x\ny"],
        "a": None,
        "a,b,c": None,
        '"a,b': None,
        'a"b,c': None,
        '"a" ,b': None,
        'a,"b"\n': None,
    }
    assert values(table("line STRING", lines), split_fields(col("line"), 2)) == [
        *lines.values()
    ]


def test_split_fields_accepts_exactly_the_well_formed_csv_lines(table):
    def generate_strings(max_length: int) -> list[str]:
        return [
            "".join(t)
            for size in range(max_length + 1)
            for t in product('a,"', repeat=size)
        ]

    field_values = {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings(5)
    }
    field_values |= {"a" * size: "a" * size for size in range(8)}
    valid_lines = {
        f"{a},{b}": [field_values[a], field_values[b]]
        for a, b in product(field_values, repeat=2)
    }
    actual = values(
        table("line STRING", generate_strings(8)), split_fields(col("line"), 2)
    )
    assert actual == [valid_lines.get(line) for line in generate_strings(8)]


def test_is_decimal_accepts_only_plain_decimal_notation(table):
    valid = ["1", " -1.50 ", "+007"]
    invalid = ["1.", ".5", "1e3", "1,5", "", " ", "1\n", "١", "inf"]
    actual = values(table("text STRING", valid + invalid), is_decimal(col("text")))
    assert actual == [True] * len(valid) + [False] * len(invalid)
