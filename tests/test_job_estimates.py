"""Test that sketch-based jobs match exact results within their documented error bounds."""

import numpy as np

from tests.support import assert_close_in_rank
from tidyacre.plans.roll_cleaning import OUTLIER_COLUMNS


def test_column_quantiles(run, expected):
    roll = expected("roll")
    result = run("approx_column_quantiles").rows.toPandas()
    assert len(result) == 24 * 5
    for column, estimates in result.sort_values("percentile_no").groupby("column_name"):
        values = roll[column].dropna().to_numpy()
        assert estimates.estimate.is_monotonic_increasing
        for row in estimates.itertuples():
            assert row.n_values == len(values)
            assert_close_in_rank(row.estimate, values, row.percentile_no / 100)


def test_distinct_counts(run, expected):
    tables = {
        "properties_2017": expected("roll"),
        "predictions_2017": expected("sales"),
    }
    rows = run("approx_distinct_counts").rows.collect()
    assert len(rows) == 39
    for row in rows:
        values = tables[row.table_name][row.column_name]
        assert row.n_filled == values.count()
        assert abs(row.distinct_estimate - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )


def test_frequent_values(run, expected):
    roll = expected("roll")
    result = run("approx_frequent_values").rows.toPandas()
    parcel_ids = expected("sales").parcelid.dropna().astype(int).astype(str)
    for values in (parcel_ids, roll.propertyzoningdesc, roll.propertycountylandusecode):
        counts = values.value_counts()
        total = values.count()
        estimates = result[result.column_name == values.name].set_index("text_value")
        assert set(counts[counts >= 0.01 * total].index) <= set(estimates.index)
        assert (counts[estimates.index] >= 0.005 * total).all()
        assert (
            abs(estimates.count_estimate - counts[estimates.index]) <= 0.005 * total
        ).all()
        assert (estimates.n_filled == total).all()


def test_outlier_filter(spark, run, expected):
    job = run("approx_outlier_filter")
    roll = expected("roll")
    steps = sorted(job.rows.collect())
    assert [step.column_name for step in steps] == list(OUTLIER_COLUMNS)
    for step in steps:
        values = roll[step.column_name]
        assert step.rows_in == len(roll)
        assert_close_in_rank(step.q1, values.dropna().to_numpy(), 0.25)
        assert_close_in_rank(step.q3, values.dropna().to_numpy(), 0.75)
        assert step.lower_fence == step.q1 - 1.5 * (step.q3 - step.q1)
        assert step.upper_fence == step.q3 + 1.5 * (step.q3 - step.q1)
        roll = roll[(values > step.lower_fence) & (values < step.upper_fence)]
        assert step.rows_out == len(roll)
    inliers = spark.read.parquet(f"{job.output}/survivors").toPandas()
    assert sorted(inliers.parcelid) == sorted(roll.parcelid)


def test_terciles(run, expected):
    result = run("approx_tax_value_terciles").rows.toPandas()
    values = expected("roll").structuretaxvaluedollarcnt.fillna(0).to_numpy()
    (first_edge,), (second_edge,) = (
        result.first_edge.unique(),
        result.second_edge.unique(),
    )
    assert sorted(result.tax_value) == sorted(values)
    assert_close_in_rank(first_edge, values, 1 / 3)
    assert_close_in_rank(second_edge, values, 2 / 3)
    expected_bins = np.select(
        [result.tax_value <= first_edge, result.tax_value <= second_edge],
        ["Low", "Med"],
        "High",
    )
    assert (result.tax_value_binned == expected_bins).all()


def test_zip_quartiles(run, expected):
    errors_by_zip = (
        expected("sold_homes").dropna(subset="logerror").groupby("regionidzip").logerror
    )
    rows = run("approx_zip_error_quartiles").rows.collect()
    assert len(rows) == errors_by_zip.ngroups
    for row in rows:
        values = errors_by_zip.get_group(row.regionidzip).to_numpy()
        assert row.n_sales == len(values)
        assert (row.min_error, row.max_error) == (min(values), max(values))
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median_value, 0.5),
            (row.q3, 0.75),
        ):
            assert_close_in_rank(estimate, values, probability)
