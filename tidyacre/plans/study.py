"""Exploratory analysis of the train split: summaries, charts, clustering and feature selection."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tidyacre.functions.encoding import recode
from tidyacre.jobs import job
from tidyacre.operators.charts import (
    Axis,
    box_stats_by_each,
    histograms,
    scatter_grid,
    scatter_grids,
)
from tidyacre.operators.clustering.kmeans import (
    ELBOW_KS,
    Clustering,
    fit_kmeans,
    fit_kmeans_sweep,
)
from tidyacre.operators.frequencies import value_counts
from tidyacre.operators.profile import nulls_by_column, numeric_columns
from tidyacre.operators.relational import head, add_missing_columns
from tidyacre.operators.selection import score_features, selected_features
from tidyacre.operators.splitting import TRAIN, only, split_shapes
from tidyacre.plans.exploration import (
    PREPARED_TYPES,
    COLUMNS_TO_SCALE,
    load_exploration_homes,
)
from tidyacre.plans.splits import fit_scaler_on_train
from tidyacre.session import run_concurrently
from tidyacre.sources.sinks import write_table, write_tables
from tidyacre.sources.workspace import materialise, output_folder, materialize_summary

COUNTY_CLUSTER_FEATURES = ("county_vc", "county_oc")
NUM_COUNTY_CLUSTERS = 2
COUNTY_ENCODING = {"LA": 0, "OC": 1, "VC": 2}
CANDIDATE_FEATURES = (
    "year_built",
    "area",
    "bedrooms",
    "bathrooms",
    "latitude",
    "longitude",
)

ERROR_AXIS = Axis("log_error", 0.02)
FEATURE_AXES = (
    Axis("bedrooms", 1),
    Axis("bathrooms", 0.5),
    Axis("year_built", 10),
    Axis("tax_value", 25_000),
    Axis("area", 250),
)
MAP_AXES = (Axis("longitude", 0.01), Axis("latitude", 0.01))

log = logging.getLogger(__name__)


def best_features(
    train_df: DataFrame, num_features: int = 3
) -> tuple[DataFrame, list[str]]:
    """Return all feature scores against log error, and the selected names in candidate order."""
    padded_df = add_missing_columns(train_df, PREPARED_TYPES)
    scores = materialize_summary(
        score_features(padded_df, CANDIDATE_FEATURES, "log_error", num_features)
    )
    selected_names = selected_features(scores)
    log.info("best features: %s", ", ".join(selected_names))
    return scores, selected_names


def county_elbow(
    train_df: DataFrame, models_by_k: Mapping[int, Clustering]
) -> DataFrame:
    """Return the within-cluster sum of squares (WCSS) for each k, with the underlying counts."""
    curve_points = (
        struct(lit(k).alias("k"), lit(model.wcss).alias("wcss"))
        for k, model in models_by_k.items()
    )
    counts = train_df.selectExpr(
        "count(*) AS n_rows",
        "count_if(county_vc = 1) AS n_vc",
        "count_if(county_oc = 1) AS n_oc",
    )
    return counts.select("*", inline(array(*curve_points))).select(
        "k", *counts.columns, "wcss"
    )


def labelled_train(prepared_df: DataFrame, model: Clustering) -> DataFrame:
    """Return the scaled train split with a `cluster_id` column."""
    scaled_df = fit_scaler_on_train(prepared_df, COLUMNS_TO_SCALE).transform(
        only(prepared_df, TRAIN)
    )
    return model.assign(scaled_df).drop("squared_distance")


def county_summary(prepared_df: DataFrame) -> DataFrame:
    """Return total and train row counts per county, with the train mean and mean absolute error."""
    is_train = col("split") == TRAIN
    train_error = when(is_train, col("log_error"))
    return (
        prepared_df.filter(col("county").isNotNull())
        .groupBy("county")
        .agg(
            count("*").alias("prepared_rows"),
            count_if(is_train).alias("train_rows"),
            avg(train_error).alias("train_mean_error"),
            avg(F.abs(train_error)).alias("train_mean_abs_error"),
        )
    )


@job
def property_best_features(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Select the top three of six home features for predicting log error on the train split.

    Returns one row per feature, with its univariate F score and a `selected` flag.
    """
    prepared_df = load_exploration_homes(
        spark, source, cache, [*CANDIDATE_FEATURES, "log_error"]
    )
    return best_features(only(prepared_df, TRAIN))[0]


@job
def property_county_elbow(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Compute the k-means elbow curve for the county dummy variables in the train split.

    Returns one row per k from 1 to 6. There are at most three distinct points, so WCSS is 0 for
    k >= 3.
    """
    train_df = only(
        load_exploration_homes(spark, source, cache, COUNTY_CLUSTER_FEATURES), TRAIN
    )
    return county_elbow(
        train_df, fit_kmeans_sweep(train_df, COUNTY_CLUSTER_FEATURES, ELBOW_KS)
    )


@job
def property_county_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Cluster the train split on its county dummies (k = 2) and write `<output>/labelled_train`.

    Returns all prepared homes with coordinates for mapping. Only train rows have a `cluster_id`.
    """
    output_dir = output_folder(spark, output, "property_county_clusters")
    prepared_df = load_exploration_homes(spark, source, cache)
    train_df = only(prepared_df, TRAIN)
    model = fit_kmeans(train_df, COUNTY_CLUSTER_FEATURES, NUM_COUNTY_CLUSTERS)
    write_table(labelled_train(prepared_df, model), f"{output_dir}/labelled_train")
    return model.assign(add_missing_columns(prepared_df, PREPARED_TYPES)).select(
        "row_key",
        "split",
        "county",
        recode("county", COUNTY_ENCODING).alias("county_mapped"),
        "latitude",
        "longitude",
        when(col("split") == TRAIN, col("cluster_id")).alias("cluster_id"),
    )


@job
def property_exploration_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Write all exploratory analysis tables to a directory and return the county summary.

    All statistics except row counts are computed on the train split only.
    """
    output_dir = output_folder(spark, output, "property_exploration_report")
    prepared_df = load_exploration_homes(spark, source, cache)
    train_df = materialise(only(prepared_df, TRAIN))
    chart_df = add_missing_columns(train_df, PREPARED_TYPES)
    numeric_names = numeric_columns(train_df)
    error_aggregations = {
        "n_rows": count("*"),
        "mean_abs_error": avg(F.abs("log_error")),
    }

    table_builders: dict[str, Callable[[], DataFrame]] = {
        "county_summary": lambda: county_summary(
            add_missing_columns(prepared_df, PREPARED_TYPES)
        ),
        "error_boxes": lambda: box_stats_by_each(
            chart_df, ["bedrooms", "bathrooms", "county"], "log_error", "string"
        ),
        "value_counts": lambda: value_counts(
            train_df, [c for c in train_df.columns if c not in numeric_names]
        ),
        "histograms": lambda: histograms(train_df, numeric_names),
        "error_scatter": lambda: scatter_grids(
            chart_df, FEATURE_AXES, ERROR_AXIS, ["county"]
        ),
        "error_map": lambda: scatter_grid(
            chart_df, *MAP_AXES, ["county"], error_aggregations
        ),
        "best_features": lambda: best_features(train_df)[0],
        "split_shapes": lambda: split_shapes(prepared_df),
        "null_counts": lambda: nulls_by_column(train_df),
        "preview": lambda: head(train_df, ["row_key"]),
    }

    def build_and_write(name: str) -> DataFrame:
        return write_table(table_builders[name](), f"{output_dir}/{name}")

    def write_clusters() -> None:
        models_by_k = fit_kmeans_sweep(train_df, COUNTY_CLUSTER_FEATURES, ELBOW_KS)
        elbow_df = county_elbow(train_df, models_by_k)
        labelled_df = labelled_train(prepared_df, models_by_k[NUM_COUNTY_CLUSTERS])
        write_tables(
            {"county_elbow": elbow_df, "labelled_train": labelled_df}, output_dir
        )

    _, summary, *_ = run_concurrently(
        spark,
        write_clusters,
        *(partial(build_and_write, name) for name in table_builders),
    )
    return summary
