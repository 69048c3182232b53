from math import nan

import pytest

from tidyacre.operators.cleaning import (
    fill_missing,
    fill_with_mode,
    fit_pruning,
    with_non_null_count,
)
from tidyacre.operators.dummies import fit_dummies
from tidyacre.operators.outliers import (
    Fence,
    remove_outliers,
    build_outlier_report,
    fit_iqr_bounds,
    fit_sequential_iqr_bounds,
)


def test_pruning_thresholds_round_half_to_even(table):
    df = table("a INT, b INT, c INT, d INT, e INT", [(1, 1, None, None, None)] * 7)
    pruning = fit_pruning(df)
    assert (pruning.row_required, pruning.column_required) == (2, 4)


@pytest.mark.parametrize("counted_before", [False, True])
def test_column_threshold_uses_row_count_before_pruning(table, counted_before):
    rows = [(1, 1, 1), (2, 1, nan), (3, nan, None), (4, None, None)]
    df = table("key INT, a DOUBLE, b DOUBLE", rows)
    df = with_non_null_count(df, ["key"]) if counted_before else df
    assert fit_pruning(df, ignore=["key"]).transform(df).collect() == [(1, 1), (2, 1)]
    assert fit_pruning(df, 1, 0.25, ["key"]).transform(df).collect() == [(1, 1, 1)]


def test_pruning_rejects_out_of_range_fraction(table):
    with pytest.raises(ValueError):
        fit_pruning(table("a INT", [1]), row_share=50)


def test_imputation_preserves_types_and_skips_all_null_columns(table):
    rows = [
        (3, "b", None),
        (3, "a", None),
        (1, None, None),
        (1, None, None),
        (nan, None, None),
    ]
    df = table("x DOUBLE, text STRING, nothing INT", rows)
    filled = fill_with_mode(df, df.columns)
    assert filled.dtypes == df.dtypes
    assert filled.collect()[-1] == (1, "a", None)
    assert fill_missing(df, {"x": 0}).collect()[-1] == (0, None, None)


def test_remove_outliers_drops_boundary_and_missing_values(table):
    df = table("x DOUBLE", [1, 2, 3, 4, 7, None, nan])
    assert fit_iqr_bounds(df, "x") == Fence("x", q1=2, q3=4, lower=-1, upper=7)
    assert [row.x for row in remove_outliers(df, ["x"]).collect()] == [1, 2, 3, 4]


def test_classifies_values_against_iqr_bounds(table):
    df = table("x DOUBLE", [-1, 0, 7, None, nan])
    verdicts = df.select(
        Fence("x", 2, 4, -1, 7).verdict(), Fence("x").verdict()
    ).collect()
    assert [row[0] for row in verdicts] == ["low", "kept", "high", "missing", "missing"]
    assert {row[1] for row in verdicts} == {"missing"}


def test_zero_iqr_drops_all_rows_before_later_steps(table):
    df = table("x DOUBLE, y DOUBLE", [(5, 1), (5, 2), (5, 3), (5, 4), (9, 5)])
    assert build_outlier_report(
        df, fit_sequential_iqr_bounds(df, ["x", "y"])
    ).collect() == [
        (1, "x", 5, 5, 5, 5, 5, 0),
        (2, "y", 0, None, None, None, None, 0),
    ]


def test_remove_outliers_depends_on_column_order(table):
    df = table("x INT, y INT", [(1, 1), (2, 2), (3, 3), (4, 8), (100, 9)])
    assert remove_outliers(df, ["x", "y"]).count() == 3
    assert remove_outliers(df, ["y", "x"]).count() == 4


def test_dummy_encoding_drops_first_category(table):
    df = table("county STRING", ["VC", "LA", "OC", None])
    encoded = fit_dummies(df, "county").transform(df)
    assert encoded.columns == ["county", "county_OC", "county_VC"]
    assert [row[1:] for row in encoded.collect()] == [(0, 1), (0, 0), (1, 0), (0, 0)]


def test_dummy_encoding_handles_case_variants_and_special_characters(table):
    df = table("use STRING", ["Flat", "flat", "a.b, `c`"])
    dummies = fit_dummies(df, "use", drop_first=False)
    digits = dummies.transform(df).select(dummies.digits()).collect()
    assert [text for (text,) in digits] == ["100", "001", "010"]


def test_dummy_encoding_rejects_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 5 values"):
        fit_dummies(spark.range(6), "id", max_categories=5)
