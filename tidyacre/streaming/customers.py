"""Streaming jobs for customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tidyacre.jobs import job
from tidyacre.operators.profile import column_moments
from tidyacre.plans.customers import FEATURE_COLUMNS, SegmentationModel
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import CUSTOMERS
from tidyacre.sources.stored_table import VersionedTable
from tidyacre.sources.workspace import output_folder
from tidyacre.streaming.batches import run_available_now, last_batch, read_appended


@job
def stream_customer_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain null counts, ranges and moments of the feature columns in `<output>/profile`.

    The profile has one row per feature. Use it to detect when new customer data drifts outside the
    ranges a scaler was fitted on.
    """
    folder = output_folder(spark, output, "stream_customer_profile")
    table = VersionedTable(spark, f"{folder}/profile")
    profile_df = column_moments(
        CUSTOMERS.stream(spark, source, files_per_batch), FEATURE_COLUMNS
    )
    # The running moments live in Spark's state store, so writing a replayed batch is idempotent.
    writer = profile_df.writeStream.outputMode("complete").foreachBatch(table.replace)
    run_available_now(spark, writer, {table.path: table.last_batch()})
    if not table.exists():
        table.replace(
            column_moments(
                create_local_df(spark, [], CUSTOMERS.schema), FEATURE_COLUMNS
            )
        )
    return table.read()


@job
def stream_customer_segment_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each customer's scaled features and segment to `<output>/scored_customers`.

    Uses the model saved in `output`, either by `customer_segments` or by this job's first run.
    """
    folder = output_folder(spark, output, "stream_customer_segment_scoring")
    model = SegmentationModel.load(spark, folder)
    if model is None:
        model = SegmentationModel.fit(CUSTOMERS.read(spark, source))
        model.save(spark, folder)
    has_segment = col("cluster_id").isNotNull()
    scored_df = model.transform(
        CUSTOMERS.stream(spark, source, files_per_batch)
    ).select(
        "customer_id",
        *(
            when(has_segment, col(name)).alias(name)
            for name in model.scaler.scaled_names
        ),
        "cluster_id",
    )
    path = f"{folder}/scored_customers"
    writer = scored_df.writeStream.format("parquet").option("path", path)
    run_available_now(
        spark, writer, {path: last_batch(spark, f"{path}/_spark_metadata")}
    )
    return read_appended(spark, path, scored_df.schema)
