"""Sales jobs: preview, summary statistics, outlier filtering and train/validate/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from tidyacre.jobs import job
from tidyacre.operators.outliers import build_outlier_report, fit_sequential_iqr_bounds
from tidyacre.operators.quantiles import column_quantiles
from tidyacre.operators.relational import head
from tidyacre.operators.splitting import SEED, split_exact, split_stable
from tidyacre.plans.homes import join_sales
from tidyacre.plans.modelling import ERROR_BINS, OUTLIER_COLUMNS
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import PROPERTIES, SALES
from tidyacre.sources.workspace import materialise, materialize_summary

ERROR_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


@job
def sales_preview(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Preview the first sales, ordered by key so the result is deterministic."""
    return head(SALES.read(spark, source), ["row_key"], count)


@job
def sale_error_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of the log error and absolute log error.

    Returns one row per measure and percentile. The errors are not sorted or shuffled, even though
    nearly all of them are distinct.
    """
    errors = SALES.read(spark, source, ["logerror"]).withColumn(
        "abs_logerror", F.abs("logerror")
    )
    quantiles = column_quantiles(
        errors, errors.columns, [p / 100 for p in ERROR_PERCENTILES]
    )
    return create_local_df(
        spark,
        (
            (measure, percentile, count, value)
            for measure, (count, values) in quantiles.items()
            for percentile, value in zip(ERROR_PERCENTILES, values)
        ),
        "measure_name STRING, percentile_no INT, n_values BIGINT, quantile_value DOUBLE",
    )


@job
def logerror_bands(spark: SparkSession, source: str) -> DataFrame:
    """Count sales in five log error bands. Sales that match no band are counted under `none`."""
    band = coalesce(ERROR_BINS.label("logerror"), lit("none")).alias("band")
    band_stats = materialize_summary(
        SALES.read(spark, source, ["logerror"])
        .groupBy(band)
        .agg(
            F.count("*").alias("n_sales"),
            avg(F.abs("logerror")).alias("mean_abs_error"),
        )
    )
    share = col("n_sales") / band_stats.agg(F.sum("n_sales")).scalar()
    return band_stats.select("band", "n_sales", share.alias("share"), "mean_abs_error")


@job
def sale_outlier_fences(spark: SparkSession, source: str) -> DataFrame:
    """Report IQR bounds and outlier counts for all sales, on six home features and then log error.

    Returns one row per filter step, showing how many sales each column drops from the model data.
    """
    homes = PROPERTIES.read(
        spark,
        source,
        ["parcelid", *(c for c in OUTLIER_COLUMNS if c in PROPERTIES.columns)],
    )
    sales = materialise(join_sales(spark, source, homes).select(*OUTLIER_COLUMNS))
    return build_outlier_report(
        sales, fit_sequential_iqr_bounds(sales, OUTLIER_COLUMNS)
    )


@job
def sale_three_way_split(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split all sales 56/24/20 into train, validate and test, with exact sizes.

    Sales are assigned per row, not by parcel or date. The split is deterministic for a given set of
    keys and seed.
    """
    return split_exact(
        SALES.read(spark, source, ["row_key", "parcelid"]), "row_key", seed
    )


@job
def approx_stable_split(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Split all sales approximately 56/24/20, keeping assignments stable as the table grows."""
    return split_stable(SALES.read(spark, source, ["row_key"]), "row_key", seed)
