"""Regression and clustering jobs for modelling the valuation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from tidyacre.jobs import job
from tidyacre.operators.clustering.kmeans import fit_kmeans
from tidyacre.operators.learning_curve import learning_curve
from tidyacre.operators.linear import fit_least_squares
from tidyacre.operators.regression import BASELINE, prediction_errors
from tidyacre.operators.relational import drop_null_rows
from tidyacre.operators.splitting import TRAIN, only
from tidyacre.plans.homes import SALE_CUTOFF_DATE, HOME_FEATURES, join_sales
from tidyacre.plans.modelling import scalable_homes
from tidyacre.plans.splits import fit_scaler_on_train
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import PROPERTIES
from tidyacre.sources.commits import save_fitted
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import materialise, output_folder

LOCATION_AND_AGE_FEATURES = ("latitude", "longitude", "year_built")


def _load_complete_sales(spark: SparkSession, source: str) -> DataFrame:
    """Load sales with non-null date, error and features, split by date into `fit` and `holdout`."""
    homes = PROPERTIES.read(spark, source, ["parcelid", *HOME_FEATURES])
    sale_set = when(col("transactiondate") <= SALE_CUTOFF_DATE, "fit").otherwise(
        "holdout"
    )
    sales = drop_null_rows(join_sales(spark, source, homes))
    return sales.select(
        "row_key", sale_set.alias("sale_set"), "logerror", *HOME_FEATURES
    )


@job
def error_linear_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress the error on six home features and compare the model with a mean baseline.

    Both are fitted on sales up to the cutoff, with later sales held out for evaluation. The linear
    model is saved to `<output>/model`.
    """
    sales = materialise(_load_complete_sales(spark, source).drop("row_key"))
    model = fit_least_squares(
        sales.filter("sale_set = 'fit'"), HOME_FEATURES, "logerror"
    )
    if model is None:
        schema = (
            "model_name STRING, sale_set STRING, n_sales BIGINT, mae DOUBLE, mse DOUBLE"
        )
        return create_local_df(spark, [], schema)
    save_fitted(
        spark, f"{output_folder(spark, output, 'error_linear_regression')}/model", model
    )
    predictions = {BASELINE: lit(model.target_mean), "linear": model.predict()}
    scored = sales.withColumns(predictions)
    metrics = prediction_errors(scored, list(predictions), "logerror", by=["sale_set"])
    return metrics.withColumnRenamed("n_rows", "n_sales")


@job
def error_learning_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the learning curve of the linear error model on sales up to the cutoff.

    Returns one row for each combination of five folds and five training sizes. More data helps
    only while `fold_mse` is still decreasing towards `train_mse`.
    """
    train_sales = (
        _load_complete_sales(spark, source).filter("sale_set = 'fit'").drop("sale_set")
    )
    return learning_curve(
        materialise(train_sales), "row_key", HOME_FEATURES, "logerror"
    )


@job
def property_model_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Cluster homes by location and age, and compute the mean error per split and cluster.

    Fits on the training split and assigns clusters to all splits. Writes `<output>/scaler`,
    `<output>/clustering` and `<output>/cluster_errors`.
    """
    folder = output_folder(spark, output, "property_model_clusters")
    homes = scalable_homes(spark, source, cache, folder).homes
    scaler = fit_scaler_on_train(homes, LOCATION_AND_AGE_FEATURES)
    scaled = scaler.attach(homes).select(
        "row_key", "split", "logerror", *scaler.scaled_names
    )
    clustering = fit_kmeans(only(scaled, TRAIN), scaler.scaled_names, k)
    save_fitted(spark, f"{folder}/scaler", scaler)
    save_fitted(spark, f"{folder}/clustering", clustering)
    labelled = clustering.assign(
        scaled, [f"centre_{name}" for name in LOCATION_AND_AGE_FEATURES]
    )
    cluster_errors = labelled.groupBy("split", "cluster_id").agg(
        count("*").alias("n_sales"), avg("logerror").alias("mean_error")
    )
    write_table(cluster_errors, f"{folder}/cluster_errors")
    return labelled.drop("squared_distance")
