"""Map and cluster places by location, language, or both.

Coordinates are treated as planar and are not scaled, so they dominate the language code when
clustering on both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tidyacre.functions.encoding import recode
from tidyacre.functions.missing import all_finite
from tidyacre.jobs import job
from tidyacre.operators.charts import Axis, scatter_grid
from tidyacre.operators.clustering.kmeans import (
    ELBOW_KS,
    KMeansSettings,
    cluster_table,
    fit_kmeans,
    fit_kmeans_from,
    fit_kmeans_sweep,
)
from tidyacre.operators.relational import columns_at, group_mean
from tidyacre.plans.place_ingest import (
    COORDINATE_COLUMNS,
    classify_lines,
    get_valid_records,
)
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import PLACE_LINES, PLACES
from tidyacre.sources.commits import save_fitted
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import materialise, output_folder

LANGUAGE_CODES = {"English": 0, "French": 1, "German": 2}
CENTROID_COLUMN_NAMES = {
    "latitude": "centre_latitude",
    "longitude": "centre_longitude",
    "language_code": "centre_language",
}

# Positions of the feature columns in the output of `with_language_code`.
LOCATION = slice(1, 3)
LANGUAGE = slice(3, 4)
LOCATION_AND_LANGUAGE = slice(1, 4)

GEO_CLUSTER_SETTINGS = KMeansSettings(tolerance=0.008)
WORLD_AXES = (Axis("longitude", 5, (-180, 180)), Axis("latitude", 5, (-90, 90)))

log = logging.getLogger(__name__)


def with_language_code(places_df: DataFrame) -> DataFrame:
    """Add `language_code`, ordering the columns as name, coordinates, code, then the rest."""
    leading_columns = ["place_name", *COORDINATE_COLUMNS]
    language_code = recode("main_language", LANGUAGE_CODES).alias("language_code")
    return places_df.select(
        *leading_columns,
        language_code,
        *(c for c in places_df.columns if c not in leading_columns),
    )


def cluster_places(
    places_df: DataFrame, feature_slice: slice, k: int, output_dir: str
) -> DataFrame:
    """Run k-means on the columns in `feature_slice` and return the labelled places as written.

    Writes `labelled_places`, the fitted `clustering` with its costs, and a `cluster_map` world grid.
    """
    encoded_df = with_language_code(places_df)
    feature_columns = columns_at(encoded_df, feature_slice)
    model = fit_kmeans(encoded_df, feature_columns, k, GEO_CLUSTER_SETTINGS)
    log.info(
        "within-cluster sum of squares on %s: %f",
        ", ".join(feature_columns),
        model.wcss,
    )
    save_fitted(places_df.sparkSession, f"{output_dir}/clustering", model)
    labelled_df = model.assign(
        encoded_df, [CENTROID_COLUMN_NAMES[name] for name in feature_columns]
    )
    written_df = write_table(labelled_df, f"{output_dir}/labelled_places")
    clustered_df = written_df.filter(col("cluster_id").isNotNull())
    write_table(
        scatter_grid(clustered_df, *WORLD_AXES, ["cluster_id"]),
        f"{output_dir}/cluster_map",
    )
    return written_df


@job
def place_geo_clusters(
    spark: SparkSession, source: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Parse the raw places CSV and cluster the records by latitude and longitude.

    One row per valid record. Places with a missing coordinate are kept with a null `cluster_id`.
    """
    lines_df = PLACE_LINES.read(spark, source)
    places_df = materialise(get_valid_records(classify_lines(lines_df)))
    output_dir = output_folder(spark, output, "place_geo_clusters")
    return cluster_places(places_df, LOCATION, k, output_dir).select(
        *places_df.columns, "cluster_id", "centre_latitude", "centre_longitude"
    )


@job
def place_language_clusters(
    spark: SparkSession, source: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster places by language code only.

    With the default k, each encoded language forms its own cluster. Other languages are unassigned.
    """
    output_dir = output_folder(spark, output, "place_language_clusters")
    labelled_df = cluster_places(PLACES.read(spark, source), LANGUAGE, k, output_dir)
    return labelled_df.select(*PLACES.columns, "language_code", "cluster_id")


@job
def place_mixed_clusters(
    spark: SparkSession, source: str, output: str | None = None, k: int = 2
) -> DataFrame:
    """Cluster places by both coordinates and language code.

    One row per place. `squared_distance` sums to the inertia, which is also logged and saved.
    """
    output_dir = output_folder(spark, output, "place_mixed_clusters")
    return cluster_places(
        PLACES.read(spark, source), LOCATION_AND_LANGUAGE, k, output_dir
    ).select(
        *PLACES.columns,
        "language_code",
        "cluster_id",
        *CENTROID_COLUMN_NAMES.values(),
        "squared_distance",
    )


@job
def place_elbow(spark: SparkSession, source: str) -> DataFrame:
    """Compute the elbow curve for coordinates and language code, with the centroids for each k.

    One row per k (1 to 6) and cluster. Choose the k after which `wcss` levels off.
    """
    encoded_df = with_language_code(PLACES.read(spark, source))
    models = fit_kmeans_sweep(
        encoded_df,
        columns_at(encoded_df, LOCATION_AND_LANGUAGE),
        ELBOW_KS,
        GEO_CLUSTER_SETTINGS,
    )
    return cluster_table(spark, models, "k INT", list(CENTROID_COLUMN_NAMES.values()))


@job
def place_warm_start_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Run k-means initialised from each language's mean location, so cluster IDs are stable.

    One row per cluster, identified by the language code of its initial centroid. Places of any
    language are included in the fit.
    """
    places_df = with_language_code(PLACES.read(spark, source)).filter(
        all_finite(COORDINATE_COLUMNS)
    )
    initial_centroids = sorted(
        group_mean(places_df, "language_code", COORDINATE_COLUMNS).collect()
    )
    model = fit_kmeans_from(
        places_df, COORDINATE_COLUMNS, [location for _, *location in initial_centroids]
    )
    return create_local_df(
        spark,
        (
            (initial.language_code, size, *centroid, cost)
            for initial, size, centroid, cost in zip(
                initial_centroids, model.sizes, model.centres, model.costs
            )
        ),
        "cluster_id INT, n_members BIGINT, centre_latitude DOUBLE, centre_longitude DOUBLE, "
        "wcss DOUBLE",
    )


@job
def place_world_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count places, in total and by language, in each five-degree cell of the world grid.

    One row per non-empty cell. Places with missing or out-of-range coordinates are excluded.
    """
    language_counts = {
        f"n_{language.lower()}": count_if(col("main_language") == language)
        for language in LANGUAGE_CODES
    }
    measures = {"n_places": count("*"), **language_counts}
    return scatter_grid(PLACES.read(spark, source), *WORLD_AXES, measures=measures)
