"""Jobs to load, encode, split, scale and segment the mall customer data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from tidyacre.functions.encoding import null_safe_equals, recode
from tidyacre.jobs import job
from tidyacre.operators.clustering.kmeans import (
    ELBOW_KS,
    Clustering,
    cluster_table,
    fit_kmeans,
    fit_kmeans_sweep,
)
from tidyacre.operators.clustering.silhouette import with_silhouette
from tidyacre.operators.profile import profile_table
from tidyacre.operators.relational import drop_columns, drop_null_rows, group_mean
from tidyacre.operators.scaling import MinMaxScaler, fit_scaler
from tidyacre.operators.splitting import TRAIN, only, split_exact
from tidyacre.plans.splits import fit_scaler_on_train, report_split_shapes, write_splits
from tidyacre.sources.cache import read_through_cache
from tidyacre.sources.catalog import CUSTOMERS
from tidyacre.sources.commits import load_fitted, save_fitted
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import output_folder

FEATURE_COLUMNS = ("age", "annual_income", "spending_score")
CENTROID_COLUMNS = tuple(f"centre_{name}" for name in FEATURE_COLUMNS)
GENDER_CODES = {"Female": 1, "Male": 0}
NUM_SEGMENTS = 5


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted min-max scaler and k-means model that assign customers to segments."""

    scaler: MinMaxScaler
    clustering: Clustering

    @classmethod
    def fit(cls, customers: DataFrame, k: int = NUM_SEGMENTS) -> SegmentationModel:
        """Fit the model on customers with no null features."""
        complete_rows = drop_null_rows(customers, FEATURE_COLUMNS)
        scaler = fit_scaler(complete_rows, FEATURE_COLUMNS)
        return cls(
            scaler, fit_kmeans(scaler.attach(complete_rows), scaler.scaled_names, k)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SegmentationModel | None:
        scaler = load_fitted(spark, f"{folder}/scaler", MinMaxScaler)
        clustering = load_fitted(spark, f"{folder}/clustering", Clustering)
        return cls(scaler, clustering) if scaler and clustering else None

    def save(self, spark: SparkSession, folder: str) -> None:
        save_fitted(spark, f"{folder}/scaler", self.scaler)
        save_fitted(spark, f"{folder}/clustering", self.clustering)

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add scaled features, `cluster_id` and centroid. Rows missing a feature get no cluster."""
        labelled = self.clustering.assign(
            self.scaler.attach(customers), CENTROID_COLUMNS
        )
        return labelled.drop("squared_distance")


def load_customers(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Load the customer table, using the cache if one is given."""
    return (
        customer_acquire(spark, source, cache)
        if cache
        else CUSTOMERS.read(spark, source)
    )


def encode_gender(customers: DataFrame) -> DataFrame:
    """Replace `gender` with `is_female`, which is false for anything but exactly `Female`."""
    return drop_columns(
        customers.withColumn("is_female", null_safe_equals("gender", "Female")),
        ["gender"],
    )


@job
def customer_acquire(
    spark: SparkSession, source: str, cache: str | None = None, refresh: bool = False
) -> DataFrame:
    """Load the customer table and cache it as CSV.

    Later runs with the same `cache` do not read the source unless `refresh` is set.
    """
    folder = output_folder(spark, cache, "customer_acquire")
    return read_through_cache(
        spark, folder, lambda: CUSTOMERS.read(spark, source), refresh
    )


@job
def customer_overview(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Profile the customer table: shape, data types and summary statistics for each column."""
    return profile_table(load_customers(spark, source, cache))


@job
def customer_gender_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Encode gender as a non-null flag and as a code that is null for unrecognised values.

    String matching is exact and case-sensitive, so `female` does not match `Female`.
    """
    return CUSTOMERS.read(spark, source).select(
        "customer_id",
        "gender",
        null_safe_equals("gender", "Female").alias("is_female"),
        recode("gender", GENDER_CODES).alias("is_female_code"),
    )


@job
def customer_exploration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Return only the untransformed training split, to avoid data leakage during exploration.

    The split matches the one used by `customer_modeling`. The shapes of all three splits are
    written to `<output>/split_shapes`.
    """
    customers = split_exact(load_customers(spark, source, cache), "customer_id")
    report_split_shapes(customers, output_folder(spark, output, "customer_exploration"))
    return only(customers, TRAIN)


@job
def customer_modeling(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
    scale: bool = False,
) -> DataFrame:
    """Encode gender and write the three splits to `<output>/splits`.

    If `scale` is set, a min-max scaler is fitted on the training split, applied before writing and
    saved alongside the splits. The result then includes both the original and scaled features.
    """
    folder = output_folder(spark, output, "customer_modeling")
    customers = split_exact(
        encode_gender(load_customers(spark, source, cache)), "customer_id"
    )
    if scale:
        scaler = fit_scaler_on_train(customers, FEATURE_COLUMNS)
        save_fitted(spark, f"{folder}/scaler", scaler)
        written = write_splits(scaler.transform(customers), folder)
        result = scaler.attach(customers)
    else:
        written = result = write_splits(customers, folder)
    report_split_shapes(written, folder)
    return result


@job
def customer_modeling_scaled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Run `customer_modeling` with scaling enabled."""
    return customer_modeling(spark, source, output, cache, scale=True)


@job
def customer_segments(
    spark: SparkSession, source: str, output: str | None = None, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Segment customers by scaled age, income and spending score.

    Writes `<output>/segments` and saves the `SegmentationModel` in `<output>` for later scoring.
    """
    folder = output_folder(spark, output, "customer_segments")
    customers = drop_null_rows(CUSTOMERS.read(spark, source), FEATURE_COLUMNS)
    model = SegmentationModel.fit(customers, k)
    model.save(spark, folder)
    segments = write_table(model.transform(customers), f"{folder}/segments")
    return segments.select(
        "customer_id", *model.scaler.scaled_names, "cluster_id", *CENTROID_COLUMNS
    )


@job
def customer_segment_profiles(
    spark: SparkSession, source: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Compute each segment's size, unscaled feature means and share of female customers.

    The share only counts customers whose gender is exactly `Female` or `Male`.
    """
    customers = CUSTOMERS.read(spark, source)
    model = SegmentationModel.fit(customers, k)
    labelled = model.transform(customers).withColumn(
        "share_female", recode("gender", GENDER_CODES)
    )
    cluster_sizes = lit(list(model.clustering.sizes)).cast("array<bigint>")
    return group_mean(
        labelled, "cluster_id", [*FEATURE_COLUMNS, "share_female"]
    ).select(
        "cluster_id",
        get(cluster_sizes, "cluster_id").alias("n_members"),
        *(col(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
        "share_female",
    )


@job
def customer_segment_silhouette(
    spark: SparkSession, source: str, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Compute each customer's silhouette score and nearest neighbouring segment.

    Uses mean squared distances on the scaled features. A `silhouette` near 1 indicates a good fit
    to the segment; many scores near or below 0 indicate poorly separated segments.
    """
    customers = drop_null_rows(
        CUSTOMERS.read(spark, source, ["customer_id", *FEATURE_COLUMNS])
    )
    model = SegmentationModel.fit(customers, k)
    scaled_columns = model.scaler.scaled_names
    labelled = model.transform(customers).select(
        "customer_id", *scaled_columns, "cluster_id"
    )
    return with_silhouette(labelled, scaled_columns)


@job
def customer_segment_elbow(spark: SparkSession, source: str) -> DataFrame:
    """Compute the elbow curve for choosing the number of segments, with centroids for each k.

    Returns one row per cluster for each k from 1 to 6. Choose the k at which `wcss` levels off.
    """
    customers = drop_null_rows(CUSTOMERS.read(spark, source), FEATURE_COLUMNS)
    scaled = fit_scaler(customers, FEATURE_COLUMNS).transform(customers)
    return cluster_table(
        spark,
        fit_kmeans_sweep(scaled, FEATURE_COLUMNS, ELBOW_KS),
        "k INT",
        CENTROID_COLUMNS,
    )
