"""Test the error models against reference fits in NumPy and MLlib."""

import shutil
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pytest import approx

from tests.support import assert_same_rows, get_physical_plan
from tidyacre.operators import regression
from tidyacre.operators.learning_curve import learning_curve
from tidyacre.operators.scaling import MinMaxScaler
from tidyacre.plans import error_scoring
from tidyacre.plans.acquisition import RESIDENTIAL_USES
from tidyacre.plans.homes import HOME_FEATURES
from tidyacre.plans.modelling import PreparedHomes
from tidyacre.sources.catalog import LAND_USE, PROPERTIES
from tidyacre.sources.commits import save_fitted

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def train(spark):
    df = spark.range(400, numPartitions=2).selectExpr(
        "rand(1) a", "3 * rand(2) b", "rand(3) c"
    )
    return df.selectExpr("*", "0.5 * a - 0.1 * b + randn(4) / 10 AS label")


def test_lasso_matches_mllib(train):
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(train)
    mllib_model = LinearRegression(regParam=0.02, elasticNetParam=1.0, tol=1e-12).fit(
        vectors
    )
    model = regression.lasso(0.02)(train, FEATURES)
    assert model.coefficients[2] == 0
    assert [*model.coefficients, model.intercept] == approx(
        [*mllib_model.coefficients, mllib_model.intercept], abs=1e-6
    )


def test_lasso_computes_covariance_once_for_multiple_alphas(train):
    alphas = (0.0001, 0.02, 0.1)
    with mock.patch.object(
        regression, "fit_covariance", wraps=regression.fit_covariance
    ) as covariance_spy:
        models = regression.lasso(alphas)(train, FEATURES)
    assert covariance_spy.call_count == 1
    for alpha, model in zip(alphas, models, strict=True):
        reference_model = regression.lasso(alpha)(train, FEATURES)
        assert (model.model_name, model.alpha, model.terms) == (
            "lasso",
            alpha,
            reference_model.terms,
        )
        assert [*model.coefficients, model.intercept] == approx(
            [*reference_model.coefficients, reference_model.intercept], abs=1e-12, rel=0
        )


@pytest.mark.parametrize("power", [1.0, 1.5, 2.0])
def test_tweedie_fit_matches_reference_fisher_scoring(train, power):
    train_pdf = train.toPandas().assign(one=1.0)
    weights = np.zeros(4)
    inputs = train_pdf[[*FEATURES, "one"]].to_numpy()
    ratios = np.exp(train_pdf.label.to_numpy())
    for _ in range(50):
        means = np.exp(inputs @ weights)
        score = inputs.T @ ((ratios - means) * means ** (1 - power))
        weights += np.linalg.solve(inputs.T * means ** (2 - power) @ inputs, score)
    model = regression.tweedie_on_ratio(power, 0.0)(train, FEATURES)
    assert [*model.coefficients, model.intercept] == approx(weights, abs=1e-5)


def test_reloaded_best_model_reproduces_metrics(
    spark, source, run, tmp_path, monkeypatch
):
    comparison = run("error_model_comparison")
    refitted = run("error_model_residuals").rows
    monkeypatch.setattr(
        error_scoring, "compare_models", lambda *_: pytest.fail("refitted")
    )
    result = error_scoring.error_model_residuals(
        spark, source, str(tmp_path), model=f"{comparison.output}/model"
    )
    assert_same_rows(result, refitted.collect())
    by_split = result.toPandas().groupby("split")
    for score in comparison.rows.where("chosen").collect():
        split_pdf = by_split.get_group(score.split)
        assert set(zip(split_pdf.model_name, split_pdf.alpha)) == {
            (score.model_name, score.alpha)
        }
        assert (
            len(split_pdf),
            split_pdf.residual.abs().mean(),
            (split_pdf.residual**2).mean(),
        ) == approx(score[4:])
        assert list(set(split_pdf.split_r2)) == [
            approx(1 - score.mse / split_pdf.logerror.var(ddof=0))
        ]
    for chart in (
        "residual_by_prediction",
        "prediction_by_error",
        "residual_histograms",
    ):
        cells = pd.read_parquet(tmp_path / chart)
        assert dict(cells.groupby("split")[cells.columns[-1]].sum()) == dict(
            by_split.size()
        )


def test_residual_charts_do_not_recompute_predictions(spark, tmp_path, monkeypatch):
    homes = spark.range(30).selectExpr(
        "id AS row_key",
        "array('train', 'validate', 'test')[int(id % 3)] AS split",
        "double(id) AS area",
        "id / 100 AS logerror",
    )
    weight = 0.123456789
    scaler = MinMaxScaler(["area"], [0.0], [10.0])
    quadratic_model = regression.Regression(
        "polynomial", 0.1, [["area", "area"]], [weight], 0.0
    )
    save_fitted(
        spark,
        f"{tmp_path}/model",
        error_scoring.ErrorModel([], {}, scaler, quadratic_model),
    )
    monkeypatch.setattr(
        error_scoring, "scalable_homes", lambda *_: PreparedHomes(homes, [], {})
    )
    with mock.patch.object(error_scoring, "write_tables") as mock_write:
        result = error_scoring.error_model_residuals(
            spark, "unused", str(tmp_path), model=f"{tmp_path}/model"
        )
    charts = mock_write.call_args.args[0].values()
    assert [get_physical_plan(df).count(str(weight)) for df in (*charts, result)] == [
        0,
        0,
        0,
        0,
    ]
    expected_rows = [(key, weight * (key / 10) ** 2 - key / 100) for key in range(30)]
    assert_same_rows(result.select("row_key", "residual"), expected_rows)


def test_assigns_first_matching_status_to_each_parcel(spark, run, expected):
    job = run("roll_error_scoring")
    model = error_scoring.ErrorModel.load(spark, f"{job.output}/model")
    roll = expected("described_roll").merge(
        expected("property_features"), on="parcelid"
    )
    required_columns = [
        *HOME_FEATURES,
        "lotsizesquarefeet",
        "assessmentyear",
        "roomcnt",
        "tax_rate",
    ]
    required_columns += ["land_dollar_per_sqft", "rawcensustractandblock", "age_bin"]
    within_bounds = [
        roll[f.column].between(f.lower, f.upper, "neither") for f in model.fences
    ]
    is_residential = roll.propertylandusedesc.isin(RESIDENTIAL_USES)
    reasons = {
        "out_of_scope": ~is_residential | (roll.unitcnt.fillna(1) != 1),
        "incomplete": ~np.isfinite(roll[required_columns]).all(axis=1),
        "outlier": ~np.all(within_bounds, axis=0),
    }
    statuses = np.select(list(reasons.values()), list(reasons), "scored")
    result_pdf = job.rows.toPandas()
    assert len(model.fences) == 6 and len(set(statuses)) == 4
    assert dict(zip(result_pdf.parcelid, result_pdf.status)) == dict(
        zip(roll.parcelid, statuses)
    )
    assert (result_pdf.predicted_error.notna() == (result_pdf.status == "scored")).all()

    sales_pdf = (
        run("error_model_residuals")
        .rows.toPandas()
        .merge(expected("sales"), on="row_key")
    )
    joined_pdf = sales_pdf.merge(result_pdf, on="parcelid")
    assert len(joined_pdf) == len(sales_pdf)
    assert list(joined_pdf.predicted_error_x) == approx(
        list(joined_pdf.predicted_error_y), abs=1e-9, rel=0
    )


def test_saved_model_scores_roll_without_sales_data(spark, source, run, tmp_path):
    job = run("roll_error_scoring")
    for table in (PROPERTIES, LAND_USE):
        shutil.copytree(
            f"{source}/{table.name}.parquet", tmp_path / f"{table.name}.parquet"
        )
    for _ in range(2):
        rescored_df = error_scoring.roll_error_scoring(
            spark, str(tmp_path), str(tmp_path / "output"), model=f"{job.output}/model"
        )
    assert_same_rows(rescored_df, job.rows.collect())


def test_learning_curve_matches_separate_fits_per_fold_and_size(run, expected):
    columns = ["row_key", "transactiondate", "logerror", *HOME_FEATURES]
    sales = (
        expected("sales")
        .merge(expected("roll"))[columns]
        .dropna()
        .sort_values("row_key")
    )
    sales = sales[sales.transactiondate <= "2017-12-31"]
    features = sales[list(HOME_FEATURES)]
    inputs = ((features - features.mean()) / features.std()).assign(one=1).to_numpy()
    labels = sales.logerror.to_numpy()
    indices = np.arange(len(sales))
    folds = np.array_split(indices, 5)
    expected_rows = []
    for fold_no, fold in enumerate(folds, 1):
        for step_no, train_per_mille in enumerate((100, 325, 550, 775, 1000), 1):
            train_idx = np.setdiff1d(indices, fold)[
                : (len(indices) - len(folds[0])) * train_per_mille // 1000
            ]
            squared_errors = (
                inputs @ np.linalg.lstsq(inputs[train_idx], labels[train_idx])[0]
                - labels
            ) ** 2
            expected_rows.append(
                (
                    fold_no,
                    step_no,
                    len(train_idx),
                    len(fold),
                    squared_errors[train_idx].mean(),
                    squared_errors[fold].mean(),
                )
            )
    assert_same_rows(run("error_learning_curve").rows, expected_rows)


def test_learning_curve_handles_very_few_rows(spark):
    df = spark.range(-2, 3).selectExpr("id", "id AS x", "2 * id AS y")
    assert learning_curve(df.where("id < 2"), "id", ["x"], "y").isEmpty()
    first_fold = (
        learning_curve(df, "id", ["x"], "y").where("fold_no = 1").drop("fold_no")
    )
    sizes_and_errors = [(1, 4.0), (1, 4.0), (2, 0.0), (3, 0.0), (4, 0.0)]
    expected_rows = [
        (step, n, 1, 0.0, error) for step, (n, error) in enumerate(sizes_and_errors, 1)
    ]
    assert_same_rows(first_fold, expected_rows)
