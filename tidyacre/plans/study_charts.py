"""Data for individual exploratory charts of the train split, alongside counts across all splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, unix_date, when

from tidyacre.jobs import job
from tidyacre.operators.charts import Axis, histograms, scatter_grid
from tidyacre.operators.clustering.kmeans import fit_kmeans
from tidyacre.operators.ranking import number_rows
from tidyacre.operators.relational import (
    column_name,
    drop_null_rows,
    add_missing_columns,
    unpivot_columns,
)
from tidyacre.operators.splitting import TRAIN, only
from tidyacre.plans.exploration import PREPARED_TYPES, load_exploration_homes
from tidyacre.plans.splits import fit_scaler_on_train
from tidyacre.plans.study import NUM_COUNTY_CLUSTERS, COUNTY_CLUSTER_FEATURES

BINS_PER_DEGREE = 100
ERROR_BINS_PER_UNIT = 50


@job
def property_train_histograms(
    spark: SparkSession, source: str, cache: str | None = None, bins: int = 10
) -> DataFrame:
    """Compute a histogram or value counts for each column of the exploration train split.

    Numbers, flags and dates (as epoch days) use equal-width bins over their train range. String
    columns get one bin per distinct value in any split, so values absent from train show as 0.
    """
    homes = load_exploration_homes(spark, source, cache).drop("row_key")
    train_df = only(homes, TRAIN)
    string_columns = [name for name, dtype in train_df.dtypes if dtype == "string"]
    epoch_days = {
        name: unix_date(name) for name, dtype in train_df.dtypes if dtype == "date"
    }
    numeric_bins = histograms(
        train_df.withColumns(epoch_days),
        [c for c in train_df.columns if c not in string_columns],
        bins,
    )

    unpivoted_df = unpivot_columns(homes, string_columns, "string", keep=["split"])
    counts = unpivoted_df.groupBy("column_no", "value").agg(
        count_if(_in_train()).alias("n_values")
    )
    string_bins = number_rows(counts, ["column_no"], ["value"], "place").select(
        column_name(string_columns),
        (col("place") - 1).alias("bin_no"),
        "value",
        "n_values",
    )
    return string_bins.unionByName(numeric_bins, allowMissingColumns=True).select(
        "column_name",
        "bin_no",
        col("value").cast("string").alias("text_value"),
        "bin_low",
        "bin_high",
        col("n_values").alias("n_train"),
        lit(train_df.count()).cast("bigint").alias("train_rows"),
    )


@job
def property_cluster_map(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Map the two county clusters of the train split onto a 0.01-degree grid.

    Returns one row per county and non-empty cell, with the mean scaled location of its train rows.
    Location and cluster are null for cells with no train rows. Null counties are labelled `other`.
    """
    location_columns = ["longitude", "latitude"]
    prepared_df = load_exploration_homes(
        spark, source, cache, ["county", *location_columns, *COUNTY_CLUSTER_FEATURES]
    )
    homes = add_missing_columns(prepared_df, PREPARED_TYPES)
    model = fit_kmeans(only(homes, TRAIN), COUNTY_CLUSTER_FEATURES, NUM_COUNTY_CLUSTERS)
    clustered_df = model.assign(
        fit_scaler_on_train(homes, location_columns).attach(homes)
    ).withColumns({name: col(name) * BINS_PER_DEGREE for name in location_columns})
    aggregations = {
        **_split_counts(),
        "cluster_id": F.max(when(_in_train(), col("cluster_id"))),
        **{
            f"mean_{c}_scaled": avg(when(_in_train(), col(f"{c}_scaled")))
            for c in location_columns
        },
    }
    axes = (Axis(name, 1) for name in location_columns)
    return scatter_grid(
        clustered_df.na.fill({"county": "other"}), *axes, ["county"], aggregations
    )


@job
def error_year_decade_grid(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Compute a binned scatter plot of log error against year built, grouped by decade.

    Returns one row per decade and non-empty cell (one year by 0.02 log error). Rows with a null
    error, year or decade are dropped. Errors are not clipped.
    """
    plot_columns = ["year_built_binned", "year_built", "log_error"]
    prepared_df = add_missing_columns(
        load_exploration_homes(spark, source, cache, plot_columns), PREPARED_TYPES
    )
    homes = drop_null_rows(prepared_df, plot_columns).withColumn(
        "log_error", col("log_error") * ERROR_BINS_PER_UNIT
    )
    axes = (Axis("year_built", 1), Axis("log_error", 1))
    return scatter_grid(homes, *axes, ["year_built_binned"], _split_counts())


def _in_train() -> Column:
    return col("split") == TRAIN


def _split_counts() -> dict[str, Column]:
    return {"n_prepared": count("*"), "n_train": count_if(_in_train())}
