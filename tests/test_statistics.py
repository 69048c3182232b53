from math import inf, nan

import numpy as np
from pyspark.ml.feature import UnivariateFeatureSelector, VectorAssembler
from pytest import approx

from tests.support import assert_same_rows
from tidyacre.operators import regression, summaries
from tidyacre.operators.correlation import correlations
from tidyacre.operators.linear import fit_least_squares, principal_components
from tidyacre.operators.selection import score_features, selected_features
from tidyacre.operators.splitting import split_stable


def test_f_scores_for_typical_constant_and_perfectly_correlated_features(table):
    rows = [(x, 0.1, y * 0.3, x, y) for x, y in zip((1, 2, 3, 4), (1, 3, 2, 4))]
    rows.append((nan, 1, 1, 1, 1))
    df = table("x DOUBLE, same DOUBLE, perfect DOUBLE, twin DOUBLE, y DOUBLE", rows)
    scores = score_features(df, df.columns[:-1], "y", best=2)
    assert [row.f_score for row in scores.collect()] == approx([32 / 9, 0, inf, 32 / 9])
    assert selected_features(scores) == ["perfect", "twin"]
    assert {
        row.f_score for row in score_features(df.limit(2), ["x"], "y").collect()
    } == {0}
    assert {row.f_score for row in score_features(df, ["x"], "same").collect()} == {0}


def test_feature_selection_matches_mllib(table):
    features = np.random.default_rng(1).normal(size=(300, 6))
    rows = np.column_stack([features[:, :5], features @ [0.5, 0, 2, 0.1, -1, 1]])
    df = table(
        "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE, label DOUBLE",
        map(tuple, rows),
    )
    feature_names = df.columns[:-1]
    selector = (
        UnivariateFeatureSelector()
        .setFeatureType("continuous")
        .setLabelType("continuous")
    )
    vectors_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(df)
    expected_indices = (
        selector.setSelectionThreshold(3).fit(vectors_df).selectedFeatures
    )
    scores = score_features(df, feature_names, "label")
    assert selected_features(scores) == [
        feature_names[i] for i in sorted(expected_indices)
    ]


def test_correlations_use_pairwise_complete_rows(table):
    rows = [(1, 1, 7, 1, 1), (2, 2, 7, None, 1), (3, 2, 7, 9, 5), (4, 90, 7, 3, 8)]
    rows += [(5, 0, 8, 0, nan), (6, nan, nan, nan, 2)]
    df = table("id INT, ties DOUBLE, same DOUBLE, gaps DOUBLE, y DOUBLE", rows)
    pdf = df.toPandas()
    expected = [("same", 4, None, None)]
    for name in ("ties", "gaps"):
        pair = pdf[[name, "y"]].dropna()
        expected.append(
            (name, len(pair), pair.corr().y[name], pair.rank().corr().y[name])
        )
    assert_same_rows(correlations(df, ["ties", "same", "gaps"], "y", "id"), expected)


def test_merge_summaries_is_numerically_stable_for_large_means(table):
    values = 1e8 + np.random.default_rng(2).normal(size=500)
    df = table(
        "part INT, x DOUBLE",
        [(int(i**0.5), x) for i, x in enumerate(values)] + [(99, nan)],
    )
    merged_df = summaries.merge_summaries(summaries.summarise(df, ["part"], "x"), [])
    actual = merged_df.select(
        "n_rows", "n_values", summaries.mean(), summaries.sample_std()
    ).first()
    assert tuple(actual) == approx((501, 500, values.mean(), values.std(ddof=1)))


def test_anova_handles_zero_within_group_variance_and_empty_input(table):
    df = table("g INT, x DOUBLE", [(1, 0.1)] * 3 + [(2, 0.7)] * 3)
    summary_df = summaries.summarise(df, ["g"], "x")
    assert_same_rows(
        summaries.one_way_anova(summary_df, "g"), [(6, 2, 0.54, 0.0, None, None)]
    )
    assert summaries.one_way_anova(summary_df.limit(0), "g").collect() == [
        (0, 0, 0, 0, None, None)
    ]


def test_least_squares_handles_constant_and_collinear_features(spark):
    features = ["id + 3.4e7 AS far", "id * 2 AS twin", "7 AS same", "id % 5 AS other"]
    df = spark.range(50).selectExpr(*features, "id - id % 5 * 3 + 1 AS y")
    model = fit_least_squares(df, df.columns[:-1], "y")
    for y, predicted in df.select("y", model.predict()).collect():
        assert predicted == approx(y, abs=1e-6)
    assert fit_least_squares(df.limit(0), ["far"], "y") is None


def test_identical_points_have_no_principal_components(table):
    assert principal_components(
        table("a DOUBLE, b DOUBLE", [(0.1, 2)] * 3), "ab", 2
    ).isEmpty()


def test_compare_models_selects_polynomial_for_nonlinear_data(spark):
    df = spark.range(1500, numPartitions=2).selectExpr(
        "id", "rand(1) AS a", "rand(2) AS b", "1D AS same", "randn(3) / 100 AS noise"
    )
    splits_df = split_stable(
        df.selectExpr("*", "(a - 0.5) * (b - 0.5) + a / 10 + noise AS y"), "id"
    )
    candidates = [
        regression.lasso(0.0001),
        regression.tweedie_on_ratio(1.5, 0.0001),
        regression.polynomial(0.0001),
    ]
    scores, best_model = regression.compare_models(
        splits_df, ["a", "b", "same"], "y", candidates
    )
    rmse = {(row.model_name, row.split): row.mse**0.5 for row in scores.collect()}
    assert best_model.model_name == "polynomial"
    assert rmse["polynomial", "test"] < 0.02 < rmse["baseline", "test"]
    for model_name in ("lasso", "tweedie_1.5"):
        assert rmse[model_name, "validate"] < rmse["baseline", "validate"]


def test_no_model_is_selected_without_validation_rows(table):
    splits_df = table(
        "split STRING, x DOUBLE, y DOUBLE",
        [("train", 1, 2), ("train", 2, 3), ("test", 1, 1)],
    )
    scores, best_model = regression.compare_models(
        splits_df, ["x"], "y", [regression.lasso(0.1)]
    )
    assert best_model is None and not any(row.chosen for row in scores.collect())
