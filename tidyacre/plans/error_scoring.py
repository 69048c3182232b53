"""Model selection, residual analysis and batch scoring for the valuation error."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide, var_pop, when

from tidyacre.functions.encoding import recode
from tidyacre.functions.missing import all_finite
from tidyacre.jobs import job
from tidyacre.operators.charts import Axis, histograms, scatter_grid
from tidyacre.operators.cleaning import fill_missing
from tidyacre.operators.outliers import Fence, within_all_bounds
from tidyacre.operators.regression import (
    Regression,
    compare_models,
    lasso,
    polynomial,
    tweedie_on_ratio,
)
from tidyacre.operators.relational import cast_columns, rename_columns
from tidyacre.operators.scaling import MinMaxScaler
from tidyacre.operators.splitting import SPLITS
from tidyacre.plans.acquisition import is_residential, with_descriptions
from tidyacre.plans.column_names import MODELLING_NAMES
from tidyacre.plans.features import with_features
from tidyacre.plans.homes import with_readable_values
from tidyacre.plans.modelling import COLUMNS_TO_SCALE, PreparedHomes, scalable_homes
from tidyacre.plans.splits import fit_scaler_on_train
from tidyacre.sources.catalog import LAND_USE, PROPERTIES
from tidyacre.sources.commits import load_fitted, save_fitted
from tidyacre.sources.sinks import write_table, write_tables
from tidyacre.sources.workspace import materialise, output_folder

CANDIDATE_MODELS = (
    lasso((0.0001, 0.001, 0.01)),
    *(tweedie_on_ratio(power, alpha=0.001) for power in (1.0, 1.5, 2.0)),
    *(polynomial(alpha) for alpha in (0.001, 0.1)),
)
# Use narrower bins for predictions, which vary far less than the actual errors.
PREDICTION_AXIS = Axis("predicted_error", 0.002)
ERROR_AXIS = Axis("logerror", 0.02)
RESIDUAL_AXIS = Axis("residual", 0.02)


@dataclass(frozen=True)
class ErrorModel:
    """Fitted preprocessing parameters and regression model for scoring raw property records.

    `regression` is None if there were too few sales for model selection.
    """

    fences: Sequence[Fence]
    fills: dict[str, Any]
    scaler: MinMaxScaler
    regression: Regression | None

    @classmethod
    def fit(cls, prepared: PreparedHomes, folder: str) -> tuple[ErrorModel, DataFrame]:
        """Select the best model, save it to `<folder>/model` and return it with all scores."""
        scaler = fit_scaler_on_train(prepared.homes, COLUMNS_TO_SCALE)
        scaled = scaler.transform(prepared.homes)
        scores, best_model = compare_models(
            scaled, scaler.columns, "logerror", CANDIDATE_MODELS
        )
        property_fences = [
            fence for fence in prepared.fences if fence.column in PROPERTIES.columns
        ]
        # Omit the year: it is imputed after age is derived, so those rows would remain incomplete.
        fill_values = {
            name: prepared.fills[name]
            for name in ("unit_count", "zip_code", "tax_value")
        }
        model = cls(property_fences, fill_values, scaler, best_model)
        save_fitted(scaled.sparkSession, f"{folder}/model", model)
        return model, scores

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ErrorModel:
        saved = load_fitted(spark, path, cls)
        if saved is None:
            raise FileNotFoundError(f"no model has been saved at {path}")
        regression = Regression(**saved.regression) if saved.regression else None
        fences = [Fence(**fence) for fence in saved.fences]
        return cls(fences, saved.fills, MinMaxScaler(**saved.scaler), regression)

    def predict(self, homes: DataFrame) -> DataFrame:
        """Scale the prepared features and add `model_name`, `alpha` and `predicted_error`."""
        model = self.regression
        return self.scaler.transform(homes).withColumns(
            {
                "model_name": lit(model and model.model_name).cast("string"),
                "alpha": lit(model and model.alpha).cast("double"),
                "predicted_error": (
                    model.predict() if model else lit(None).cast("double")
                ),
            }
        )

    def score_roll(self, properties: DataFrame) -> DataFrame:
        """Return each parcel's status and prediction from raw records with land use descriptions.

        This is only a projection: it requires no sales data and does no fitting.
        """
        flags = {
            "is_home": is_residential(),
            "is_typical": within_all_bounds(self.fences),
        }
        renamed = rename_columns(
            with_features(properties.withColumns(flags)), MODELLING_NAMES
        )
        homes = with_readable_values(fill_missing(renamed, self.fills))
        status = (
            when(
                _is_false_or_null(col("is_home") & (col("unit_count") == 1)),
                "out_of_scope",
            )
            .when(_is_false_or_null(all_finite(COLUMNS_TO_SCALE)), "incomplete")
            .when(_is_false_or_null(col("is_typical")), "outlier")
            .otherwise("scored")
        )
        homes_with_status = cast_columns(homes, {"zip_code": "bigint"}).withColumn(
            "status", status
        )
        prediction = when(col("status") == "scored", col("predicted_error"))
        return self.predict(homes_with_status).select(
            "parcelid",
            "status",
            "model_name",
            "alpha",
            prediction.alias("predicted_error"),
        )


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


@job
def error_model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Tune lasso, Tweedie and polynomial models and evaluate the best one on the test split.

    Selection uses the validation split. Returns one row per candidate and split, also written to
    `<output>/scores`. None of the 17 scaled input features is derived from the target. The best
    model and its preprocessing parameters are saved to `<output>/model`.
    """
    folder = output_folder(spark, output, "error_model_comparison")
    _, scores = ErrorModel.fit(scalable_homes(spark, source, cache, folder), folder)
    write_table(scores, f"{folder}/scores")
    return scores


@job
def error_model_residuals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute the selected model's prediction and residual for each prepared sale.

    Runs model selection first if no saved `model` is given. `split_r2` is the model's R-squared
    within each split. Three chart tables, grouped by split, are written to `output`.
    """
    folder = output_folder(spark, output, "error_model_residuals")
    prepared = scalable_homes(spark, source, cache, folder)
    fitted_model = (
        ErrorModel.load(spark, model) if model else ErrorModel.fit(prepared, folder)[0]
    )
    residual = (col("predicted_error") - col("logerror")).alias("residual")
    # Materialise predictions first: Spark inlines a derived column's expression into every filter
    # on it. With a polynomial model and the chart filters, the plan alone would exhaust memory.
    sales = materialise(
        fitted_model.predict(prepared.homes)
        .filter("model_name IS NOT NULL")
        .select(
            "row_key",
            "split",
            "model_name",
            "alpha",
            "logerror",
            "predicted_error",
            residual,
        )
    )

    split_residuals = {
        split: when(col("split") == split, col("residual")) for split in SPLITS
    }
    residual_histograms = histograms(sales.withColumns(split_residuals), SPLITS)
    charts = {
        "residual_by_prediction": scatter_grid(
            sales, PREDICTION_AXIS, RESIDUAL_AXIS, ["split"]
        ),
        "prediction_by_error": scatter_grid(
            sales, ERROR_AXIS, PREDICTION_AXIS, ["split"]
        ),
        "residual_histograms": residual_histograms.withColumnRenamed(
            "column_name", "split"
        ),
    }
    write_tables(charts, folder)

    r2 = 1 - try_divide(avg(F.pow("residual", 2)), var_pop("logerror"))
    r2_by_split = sales.groupBy("split").agg(
        when(F.min("logerror") < F.max("logerror"), r2)
    )
    return sales.withColumn(
        "split_r2", recode("split", dict(r2_by_split.collect())).cast("double")
    )


@job
def roll_error_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Predict the error for every parcel, sold or not, and write it to `<output>/scored_roll`.

    With a saved `model`, only the properties and land use tables are read; otherwise model
    selection runs first. A parcel is `scored` unless it is `out_of_scope` (not single-unit
    residential), `incomplete` (a feature is missing or infinite) or an `outlier` (outside the
    bounds used in training).
    """
    folder = output_folder(spark, output, "roll_error_scoring")
    if model:
        fitted_model = ErrorModel.load(spark, model)
    else:
        fitted_model, _ = ErrorModel.fit(
            scalable_homes(spark, source, cache, folder), folder
        )
    properties = with_descriptions(
        PROPERTIES.read(spark, source), source, [LAND_USE], "parcelid"
    )
    return write_table(fitted_model.score_roll(properties), f"{folder}/scored_roll")
