"""Streaming jobs for sales data."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tidyacre.jobs import job
from tidyacre.operators import summaries
from tidyacre.operators.latest import summarise_latest
from tidyacre.operators.outliers import Fence, fit_iqr_bounds
from tidyacre.operators.relational import drop_null_rows, union_all
from tidyacre.plans.homes import SALE_CUTOFF_DATE, county
from tidyacre.plans.stored_extract import IncrementalExtract, get_distinct_parcels
from tidyacre.session import estimated_bytes
from tidyacre.sources.catalog import PROPERTIES, SALES
from tidyacre.sources.commits import load_fitted, save_fitted
from tidyacre.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionedTable
from tidyacre.sources.workspace import output_folder
from tidyacre.streaming.batches import (
    append_batch,
    run_available_now,
    process_batches_into,
    last_batch,
    read_appended,
)


@job
def stream_parcel_last_sale(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain each parcel's latest sale date and sale counts in `<output>/last_sales`.

    The table has one row per parcel. Late-arriving sales are counted but never overwrite a more
    recent sale date.
    """
    folder = output_folder(spark, output, "stream_parcel_last_sale")
    table = VersionedTable(spark, f"{folder}/last_sales", ["parcelid"], buckets)

    def upsert_batch(sales_df: DataFrame, batch_id: int) -> None:
        existing_df = (
            table.read(get_distinct_parcels(sales_df)) if table.exists() else None
        )
        table.merge(
            summarise_latest(sales_df, "parcelid", "transactiondate", existing_df),
            None,
            batch_id,
        )

    stream_df = SALES.stream(spark, source, files_per_batch).select(
        "parcelid", "transactiondate"
    )
    process_batches_into(table, drop_null_rows(stream_df), upsert_batch)
    return table.read().select(
        "parcelid",
        "max_transactiondate",
        col("n_rows").alias("n_sales"),
        col("n_latest").alias("n_on_last_date"),
    )


@job
def stream_property_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain the full property extract in `<output>/extract` and return its main columns.

    The final rows match those of `property_acquire` regardless of arrival order.
    """
    folder = output_folder(spark, output, "stream_property_extract")
    extract = IncrementalExtract(spark, source, f"{folder}/extract", buckets)
    process_batches_into(
        extract.table, SALES.stream(spark, source, files_per_batch), extract.merge
    )
    return extract.read().select(
        "row_key",
        "parcelid",
        "transactiondate",
        "logerror",
        "fips",
        "propertylandusedesc",
        "heatingorsystemdesc",
    )


@job
def stream_county_monthly_error(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Maintain `logerror` statistics by county and sale month in `<output>/monthly_errors`.

    Sales are aggregated by transaction month, however late they arrive. The table gives an early
    warning of drift in the estimates.
    """
    folder = output_folder(spark, output, "stream_county_monthly_error")
    table = VersionedTable(spark, f"{folder}/monthly_errors")
    group_keys = ["county", "sale_month"]
    county_table = _county_lookup(spark, source, folder, buckets)

    def update_error_stats(sales_df: DataFrame, batch_id: int) -> None:
        stats_df = summaries.summarise(sales_df, ["parcelid", "sale_month"], "logerror")
        stats_df = stats_df.join(
            county_table.read(get_distinct_parcels(sales_df)), "parcelid"
        ).drop("parcelid")
        if table.exists():
            stats_df = stats_df.unionByName(table.read().select(*stats_df.columns))
        table.replace(summaries.merge_summaries(stats_df, group_keys), batch_id)

    month = trunc("transactiondate", "month").alias("sale_month")
    stream_df = SALES.stream(spark, source, files_per_batch).select(
        "parcelid", month, "logerror"
    )
    process_batches_into(
        table, drop_null_rows(stream_df, ["parcelid", "sale_month"]), update_error_stats
    )
    return table.read().select(
        *group_keys,
        col("n_rows").alias("n_sales"),
        col("n_values").alias("n_errors"),
        summaries.mean().alias("mean_error"),
        summaries.mean_abs().alias("mean_abs_error"),
    )


def _county_lookup(
    spark: SparkSession, source: str, folder: str, buckets: int
) -> VersionedTable:
    """Get or create a bucketed parcel-to-county lookup table.

    This avoids scanning the properties table in every batch. The path includes a fingerprint of
    that table's file paths and estimated size, so the lookup is rebuilt when either changes.
    """
    properties_df = PROPERTIES.read(spark, source, ["parcelid", "fips"])
    fingerprint = hashlib.sha256(
        repr(
            (sorted(properties_df.inputFiles()), estimated_bytes(properties_df))
        ).encode()
    )
    path = f"{folder}/counties/{fingerprint.hexdigest()[:16]}"
    county_table = VersionedTable(spark, path, ["parcelid"], buckets)
    if not county_table.exists():
        county_table.replace(drop_null_rows(properties_df.select("parcelid", county())))
    return county_table


@job
def stream_outlier_routing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route sales to `<output>/clean` or `<output>/quarantine` using IQR bounds on `logerror`.

    The first run fits the bounds on sales up to the cutoff date. Later runs reuse them unchanged.
    """
    folder = output_folder(spark, output, "stream_outlier_routing")
    bounds = load_fitted(spark, f"{folder}/fence", Fence)
    if bounds is None:
        historical_df = SALES.read(spark, source).filter(
            col("transactiondate") <= SALE_CUTOFF_DATE
        )
        bounds = fit_iqr_bounds(historical_df, "logerror")
        save_fitted(spark, f"{folder}/fence", bounds)

    def route_batch(sales_df: DataFrame, batch_id: int) -> None:
        is_clean = col("route") == "kept"
        tables = {
            "clean": sales_df.filter(is_clean),
            "quarantine": sales_df.filter(~is_clean),
        }
        append_batch(tables, folder, batch_id)

    routed_df = SALES.stream(spark, source, files_per_batch).withColumn(
        "route", bounds.verdict()
    )
    paths = (f"{folder}/clean", f"{folder}/quarantine")
    run_available_now(
        spark,
        routed_df.writeStream.foreachBatch(route_batch),
        {p: last_batch(spark, p) for p in paths},
    )
    output_dfs = (read_appended(spark, path, routed_df.schema) for path in paths)
    return union_all(output_dfs).select("row_key", "logerror", "route")
