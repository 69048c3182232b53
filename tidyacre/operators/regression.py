"""Regression model tuning on a train / validation / test split.

Fitted models are stored as plain coefficients, so the best model can be saved and applied as a
column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, expr

from tidyacre.functions.columns import as_column, double_sql, quote
from tidyacre.functions.missing import balanced_sum
from tidyacre.operators.linear import fit_covariance, solve_lasso
from tidyacre.operators.splitting import SPLITS, TEST, TRAIN, VALIDATE, only
from tidyacre.session import run_concurrently, create_local_df
from tidyacre.sources.workspace import cached

BASELINE = "baseline"

_SCORES_SCHEMA = (
    "model_name STRING, alpha DOUBLE, chosen BOOLEAN, split STRING, n_rows BIGINT, "
    "mae DOUBLE, mse DOUBLE"
)


@dataclass(frozen=True)
class Regression:
    """A fitted regression model. Each term is the product of its listed features."""

    model_name: str
    alpha: float | None
    terms: Sequence[Sequence[str]]
    coefficients: Sequence[float]
    intercept: float

    def predict(self) -> Column:
        products = (
            " * ".join([double_sql(coefficient), *map(quote, term)])
            for term, coefficient in zip(self.terms, self.coefficients)
        )
        return expr(balanced_sum([double_sql(self.intercept), *products]))


# Fits a model given the training data (with the target in `label`) and the feature names.
# Returns a list if it fits multiple models in a single pass over the data.
ModelTrainer = Callable[[DataFrame, Sequence[str]], Regression | list[Regression]]


def lasso(alpha: float | Sequence[float]) -> ModelTrainer:
    """Return a least-squares trainer with an L1 penalty on the standardized coefficients.

    A sequence of penalties produces one model per penalty. The models share the covariance matrix,
    a very wide aggregation that is expensive to both plan and execute.
    """

    def fit(
        train_df: DataFrame, features: Sequence[str]
    ) -> Regression | list[Regression]:
        covariance = fit_covariance(train_df, [*features, "label"])

        def solve(penalty: float) -> Regression:
            model = solve_lasso(covariance, features, penalty)
            return _as_regression(
                "lasso", penalty, [[name] for name in features], model
            )

        return list(map(solve, alpha)) if isinstance(alpha, Sequence) else solve(alpha)

    return fit


def polynomial(alpha: float) -> ModelTrainer:
    """Return a ridge regression trainer with linear, squared and pairwise interaction terms."""

    def fit(train_df: DataFrame, features: Sequence[str]) -> Regression:
        expansion = PolynomialExpansion(inputCol="features", outputCol="quadratic")
        estimator = LinearRegression(featuresCol="quadratic", regParam=alpha)
        model = estimator.fit(
            expansion.transform(_assemble_features(train_df, features))
        )
        # MLlib expands (x, y) to (x, xx, y, xy, yy).
        terms = []
        for index, name in enumerate(features):
            terms += [[name], *([other, name] for other in features[: index + 1])]
        return _as_regression("polynomial", alpha, terms, model)

    return fit


def tweedie_on_ratio(power: float, alpha: float) -> ModelTrainer:
    """Return a Tweedie GLM trainer for a log-ratio target.

    A log ratio can be negative, which these distributions do not support. The model is fitted on
    the ratio itself with a log link, so the linear predictor is on the target's original scale.
    """

    def fit(train_df: DataFrame, features: Sequence[str]) -> Regression:
        estimator = GeneralizedLinearRegression(
            family="tweedie",
            variancePower=power,
            linkPower=0.0,
            regParam=alpha,
            tol=1e-4,
        )
        model = estimator.fit(
            _assemble_features(train_df, features).withColumn("label", exp("label"))
        )
        return _as_regression(
            f"tweedie_{power:g}", alpha, [[name] for name in features], model
        )

    return fit


def compare_models(
    splits_df: DataFrame,
    features: Sequence[str],
    target: str,
    trainers: Sequence[ModelTrainer],
) -> tuple[DataFrame, Regression | None]:
    """Fit candidate models on the training split and select the one with the lowest validation MSE.

    Returns the scores and the best model, with ties going to the first candidate. Scores have one
    row per split for each candidate and for a baseline that predicts the training mean. Test scores
    are reported only for the best model and the baseline. Models are fitted concurrently and scored
    in a single pass. No model is selected if the training or validation split is empty.
    """
    spark = splits_df.sparkSession
    labeled_df = splits_df.select(
        "split", *map(as_column, features), as_column(target).alias("label")
    )
    variance_checks = array(
        *(F.min(as_column(name)) < F.max(as_column(name)) for name in features)
    )
    train_mean, nonconstant_mask = (
        only(labeled_df, TRAIN).agg(avg("label"), variance_checks).first()
    )
    if train_mean is None:
        return create_local_df(spark, [], _SCORES_SCHEMA), None
    # Exclude features that are constant in the training split, as they make the fit singular.
    train_features = list(compress(features, nonconstant_mask)) or list(features)
    with cached(only(labeled_df, TRAIN)) as train_df:
        results = run_concurrently(
            spark, *(partial(fit, train_df, train_features) for fit in trainers)
        )

    fitted_models = chain.from_iterable(
        r if isinstance(r, list) else [r] for r in results
    )
    candidates = {
        f"candidate_{index}": model for index, model in enumerate(fitted_models)
    }
    models = {BASELINE: Regression(BASELINE, None, [], [], train_mean), **candidates}
    predictions_df = labeled_df.withColumns(
        {name: model.predict() for name, model in models.items()}
    )
    errors = prediction_errors(
        predictions_df, list(models), "label", ["split"]
    ).collect()
    errors = {(name, split): metrics for name, split, *metrics in errors}
    mse = {
        name: errors[name, VALIDATE][-1]
        for name in candidates
        if (name, VALIDATE) in errors
    }
    # Round the MSE so that floating-point noise does not break ties between equivalent models.
    best_name = min(mse, key=lambda name: float(f"{mse[name]:.10g}"), default=None)
    score_rows = (
        (model.model_name, model.alpha, name == best_name, split, *errors[name, split])
        for name, model in models.items()
        for split in SPLITS
        if (name, split) in errors and (split != TEST or name in (BASELINE, best_name))
    )
    return create_local_df(spark, score_rows, _SCORES_SCHEMA), candidates.get(best_name)


def prediction_errors(
    df: DataFrame, prediction_cols: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Compute `n_rows`, `mae` and `mse` per group and prediction column in a single pass.

    `model_name` holds the name of the prediction column.
    """
    error = col("prediction") - col(target)
    return (
        df.unpivot([*by, target], list(prediction_cols), "model_name", "prediction")
        .groupBy("model_name", *by)
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs(error)).alias("mae"),
            avg(error * error).alias("mse"),
        )
    )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _as_regression(
    name: str, alpha: float, terms: list[list[str]], model
) -> Regression:
    return Regression(
        name, alpha, terms, list(map(float, model.coefficients)), model.intercept
    )
