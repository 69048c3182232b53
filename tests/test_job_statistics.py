"""Test statistical jobs against reference computations in NumPy and pandas."""

import math

import numpy as np
import pytest
from pytest import approx

from tidyacre.operators.linear import LinearModel
from tidyacre.plans.homes import HOME_FEATURES
from tidyacre.sources.commits import load_fitted

FEATURES = list(HOME_FEATURES)


def reference_two_sided_p_value(t_stat: float, dof: int) -> float:
    """Compute a two-sided p-value by numerically integrating the Student's t density.

    Substituting t = sqrt(dof) * tan(angle) makes the integration range finite.
    """
    angles = np.linspace(math.atan(abs(t_stat) / math.sqrt(dof)), math.pi / 2, 200_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(math.pi)
    return 2 * norm_constant * np.trapezoid(np.cos(angles) ** (dof - 1), angles)


def test_zip_t_tests(run, expected):
    sales = expected("sold_homes").dropna(subset="logerror")
    errors_by_zip = sales.groupby("regionidzip").logerror
    rows = run("zip_error_ttest").rows.collect()
    assert len(rows) == errors_by_zip.ngroups
    assert {row.verdict for row in rows} == {"higher", "lower", "unclear"}
    for row in rows:
        values = errors_by_zip.get_group(row.regionidzip)
        assert row[1:4] == approx((len(values), values.mean(), sales.logerror.mean()))
        if values.nunique() < 2:
            assert row[4:] == (None, None, "unclear")
            continue
        t_stat = (values.mean() - sales.logerror.mean()) / values.sem()
        p_value = max(reference_two_sided_p_value(t_stat, len(values) - 1), 1e-12)
        assert (row.t_stat, row.p_value) == approx((t_stat, p_value))
        direction = "higher" if t_stat > 0 else "lower"
        assert row.verdict == (direction if p_value < 0.05 else "unclear")


def test_county_anova(run, expected):
    sales = expected("sold_homes").dropna(subset=["logerror", "county"])
    county_mean = sales.groupby("county").logerror.transform("mean")
    ss_between = ((county_mean - sales.logerror.mean()) ** 2).sum()
    ss_within = ((sales.logerror - county_mean) ** 2).sum()
    dof = len(sales) - 3
    f_stat = ss_between / 2 / (ss_within / dof)
    three_group_p_value = (1 + 2 * f_stat / dof) ** (-dof / 2)
    (row,) = run("county_error_anova").rows.collect()
    assert tuple(row) == approx(
        (len(sales), 3, ss_between, ss_within, f_stat, three_group_p_value)
    )


def test_linear_regression(spark, run, expected):
    job = run("error_linear_regression")
    sales = expected("sold_homes").dropna(
        subset=["logerror", "transactiondate", *FEATURES]
    )
    train_mask = (sales.transactiondate <= "2017-12-31").to_numpy()
    target = sales.logerror.to_numpy()
    standardised = (sales[FEATURES] - sales[FEATURES].mean()) / sales[FEATURES].std()
    design_matrix = np.column_stack([standardised, np.ones(len(sales))])
    coefficients = np.linalg.lstsq(design_matrix[train_mask], target[train_mask])[0]
    errors_by_model = {
        "baseline": target[train_mask].mean() - target,
        "linear": design_matrix @ coefficients - target,
    }
    assert job.rows.count() == 4
    for row in job.rows.collect():
        errors = errors_by_model[row.model_name][
            train_mask if row.sale_set == "fit" else ~train_mask
        ]
        assert row[2:] == approx(
            (len(errors), abs(errors).mean(), (errors**2).mean()), rel=1e-9
        )
    model = load_fitted(spark, f"{job.output}/model", LinearModel)
    assert model.coefficients == approx(list(coefficients[:-1] / sales[FEATURES].std()))


def test_principal_components(run, expected):
    homes = expected("roll")[FEATURES].dropna()
    scaled = ((homes - homes.min()) / (homes.max() - homes.min())).to_numpy()
    _, singular_values, components = np.linalg.svd(
        scaled - scaled.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / (len(scaled) - 1)
    rows = run("property_principal_components").rows.collect()
    assert len(rows) == 18
    for row in rows:
        component = components[row.component_no - 1]
        variance = variances[row.component_no - 1]
        loading = component[FEATURES.index(row.feature)] * np.sign(
            max(component, key=abs)
        )
        assert row[2:] == approx((loading, variance, variance / variances.sum()))


@pytest.mark.parametrize("subject", ["customer", "property"])
def test_overview_profiles_every_column(run, expected, subject):
    extract = expected(f"{subject}_acquire")
    rows = run(f"{subject}_overview").rows.collect()
    assert [row.column_name for row in sorted(rows, key=lambda r: r.column_no)] == list(
        extract
    )
    for row in rows:
        values = extract[row.column_name].dropna()
        assert (row.n_filled, row.n_rows, row.n_columns) == (
            len(values),
            *extract.shape,
        )
        numeric_stats = (
            row.mean_value,
            row.std_value,
            row.min_value,
            row.q1,
            row.median_value,
            row.q3,
        )
        if row.data_type in ("bigint", "double"):
            assert [*numeric_stats, row.max_value] == approx(
                list(values.describe())[1:]
            )
        else:
            counts = values.astype(str).value_counts().sort_index()
            categorical_stats = (row.n_distinct, row.top_value, row.top_count)
            assert categorical_stats == (len(counts), counts.idxmax(), counts.max())
            assert set(numeric_stats) == {None}
