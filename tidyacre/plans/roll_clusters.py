"""Clustering and PCA on the full property table: home types, territories and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tidyacre.functions.missing import all_finite
from tidyacre.jobs import job
from tidyacre.operators.clustering import territories
from tidyacre.operators.clustering.kmeans import cluster_table, fit_kmeans_by_group
from tidyacre.operators.linear import principal_components
from tidyacre.operators.relational import drop_null_rows
from tidyacre.operators.scaling import fit_scaler
from tidyacre.plans.homes import COUNTIES, HOME_FEATURES, COORDINATE_SCALE, county
from tidyacre.sources.catalog import PROPERTIES

HOME_TYPE_FEATURES = ("yearbuilt", "bedroomcnt", "bathroomcnt")
REGION_COLUMNS = ("fips", "regionidcity", "regionidzip")


def _read_locations(
    spark: SparkSession, source: str, *region_columns: str
) -> DataFrame:
    """Read parcels with finite coordinates as (x, y) points in degrees."""
    properties = PROPERTIES.read(
        spark, source, ["parcelid", "longitude", "latitude", *region_columns]
    )
    return properties.filter(all_finite(["longitude", "latitude"])).select(
        "parcelid",
        *region_columns,
        (col("longitude") / COORDINATE_SCALE).alias("x"),
        (col("latitude") / COORDINATE_SCALE).alias("y"),
    )


@job
def county_home_clusters(spark: SparkSession, source: str, k: int = 3) -> DataFrame:
    """Cluster each county's homes by year built and room counts, using one scaler for all counties.

    Returns one row per county and cluster, with the cluster size and centroid in scaled units.
    """
    properties = PROPERTIES.read(spark, source, ["fips", *HOME_TYPE_FEATURES])
    homes = drop_null_rows(properties.select(county(), *HOME_TYPE_FEATURES))
    scaled_df = fit_scaler(homes, HOME_TYPE_FEATURES).transform(homes)
    models = fit_kmeans_by_group(
        scaled_df, "county", list(COUNTIES.values()), HOME_TYPE_FEATURES, k
    )
    centroid_columns = [f"centre_{name}" for name in HOME_TYPE_FEATURES]
    clusters = cluster_table(spark, models, "county STRING", centroid_columns)
    return clusters.withColumnRenamed("n_rows", "county_rows")


@job
def city_territory_clusters(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Cluster parcels into compact territories using k-means initialised at the city centroids.

    Returns one row per initial city. Compare `n_from_city` with `n_members` to see how much of a
    territory comes from that city.
    """
    points = _read_locations(spark, source, "regionidcity")
    return territories.refine_groups(
        points, "regionidcity", "parcelid", iterations
    ).select(
        col("centre").alias("start_city"),
        "n_members",
        col("n_from_group").alias("n_from_city"),
        col("centre_y").alias("centre_latitude"),
        col("centre_x").alias("centre_longitude"),
    )


@job
def nearest_zip_centre(spark: SparkSession, source: str) -> DataFrame:
    """Assign each parcel to the nearest zip code centroid and compare with its recorded zip code.

    `nearest_zip` can fill in a missing zip code. `agrees` is false unless the recorded one matches.
    """
    points = _read_locations(spark, source, "regionidzip")
    centroids = territories.group_centres(points, "regionidzip")
    return territories.attach_nearest(points, centroids, "parcelid").select(
        "parcelid",
        "regionidzip",
        col("centre").alias("nearest_zip"),
        coalesce(col("centre") == col("regionidzip"), lit(False)).alias("agrees"),
    )


@job
def grouping_inertia(spark: SparkSession, source: str) -> DataFrame:
    """Compute the inertia of the county, city and zip code groupings as a clustering baseline.

    Returns one row per grouping. The lower `wcss` is relative to `total_ss`, the more of the
    variance in parcel location the grouping explains.
    """
    inertia = territories.grouping_inertia(
        _read_locations(spark, source, *REGION_COLUMNS), REGION_COLUMNS
    )
    return inertia.withColumnRenamed("n_points", "n_parcels")


@job
def property_principal_components(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Compute the principal components of six scaled home features.

    Returns one row per component and feature, with the loading and the component's explained
    variance.
    """
    return principal_components(
        PROPERTIES.read(spark, source, HOME_FEATURES), HOME_FEATURES, count
    )
