"""Valuation error analysis: summaries, chart data and statistical tests of `logerror`.

Includes all sales of parcels in the properties table, regardless of date or land use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    posexplode,
)

from tidyacre.jobs import job
from tidyacre.operators import summaries
from tidyacre.operators.charts import (
    Axis,
    box_outliers,
    box_stats_by_each,
    scatter_grid,
    scatter_grids,
)
from tidyacre.operators.correlation import correlations
from tidyacre.operators.quantiles import estimate_group_quartiles
from tidyacre.operators.relational import column_name, drop_null_rows
from tidyacre.operators.selection import score_features
from tidyacre.plans.features import BINNED_FEATURES, with_features
from tidyacre.plans.homes import (
    DECADE_BINS,
    HOME_FEATURES,
    COORDINATE_SCALE,
    county,
    join_error_summaries,
    join_sales,
)
from tidyacre.sources.catalog import PROPERTIES
from tidyacre.sources.workspace import materialise

BOX_PLOT_GROUP_COLUMNS = ("bedroomcnt", "bathroomcnt", "fips")
ERROR_BINS_PER_UNIT = 50
FEATURE_AXES = (
    Axis("bedroomcnt", 1),
    Axis("bathroomcnt", 0.5),
    Axis("yearbuilt", 10),
    Axis("structuretaxvaluedollarcnt", 25_000),
    Axis("calculatedfinishedsquarefeet", 250),
)
MAP_AXES = (
    Axis("longitude", COORDINATE_SCALE // 100),
    Axis("latitude", COORDINATE_SCALE // 100),
)


def _read_parcels(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return PROPERTIES.read(spark, source, ["parcelid", *columns])


def _read_parcels_with_county(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    return _read_parcels(spark, source, "fips", *columns).select(
        "parcelid", county(), *columns
    )


def _join_sale_errors(
    spark: SparkSession, source: str, parcels: DataFrame
) -> DataFrame:
    return join_sales(spark, source, parcels).filter(col("logerror").isNotNull())


def _mean_error_columns() -> list[Column]:
    return [
        summaries.mean().alias("mean_error"),
        summaries.mean_abs().alias("mean_abs_error"),
    ]


@job
def county_mean_error(spark: SparkSession, source: str) -> DataFrame:
    """Compute the sale count, mean error and mean absolute error by county.

    Mean error measures bias and mean absolute error measures accuracy. `n_errors` counts the sales
    with a non-null `logerror`.
    """
    parcel_stats = join_error_summaries(
        spark, source, drop_null_rows(_read_parcels_with_county(spark, source))
    )
    return summaries.merge_summaries(parcel_stats, ["county"]).select(
        "county",
        col("n_rows").alias("n_sales"),
        col("n_values").alias("n_errors"),
        *_mean_error_columns(),
    )


@job
def decade_error_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute error statistics by county and decade of construction.

    Returns one row per county and decade with at least one non-null `logerror`. Years outside
    `DECADE_BINS` are excluded.
    """
    decade = DECADE_BINS.label("yearbuilt").cast("bigint").alias("year_built_binned")
    parcels = _read_parcels_with_county(spark, source, "yearbuilt")
    homes = drop_null_rows(parcels.select("parcelid", "county", decade))
    parcels = join_error_summaries(spark, source, homes).filter("n_values > 0")
    mean_error, mean_abs_error = _mean_error_columns()
    return summaries.merge_summaries(parcels, ["county", "year_built_binned"]).select(
        "county",
        "year_built_binned",
        col("n_values").alias("n_sales"),
        mean_error,
        summaries.sample_std().alias("std_error"),
        mean_abs_error,
    )


@job
def feature_bin_error_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute error statistics by binned age, lot size, floor area and value per square foot.

    Returns one row per feature and bin. A home outside one feature's bins is still included for
    the other features.
    """
    homes = with_features(PROPERTIES.read(spark, source)).select(
        "parcelid", *BINNED_FEATURES
    )
    binned_stats = (
        join_error_summaries(spark, source, homes)
        .filter("n_values > 0")
        .select(
            "*", posexplode(array(*BINNED_FEATURES)).alias("column_no", "bin_label")
        )
        .filter(col("bin_label").isNotNull())
    )
    all_labels = array(*(lit(bins.labels) for _, bins in BINNED_FEATURES.values()))
    bin_index = array_position(get(all_labels, "column_no"), col("bin_label")) - 1
    return summaries.merge_summaries(binned_stats, ["column_no", "bin_label"]).select(
        column_name(list(BINNED_FEATURES), "feature"),
        bin_index.cast("int").alias("bin_no"),
        "bin_label",
        col("n_values").alias("n_sales"),
        col("n_parts").alias("n_parcels"),
        *_mean_error_columns(),
    )


@job
def zip_error_ttest(spark: SparkSession, source: str, alpha: float = 0.05) -> DataFrame:
    """Test whether each zip code's mean error differs significantly from the overall mean.

    Runs one two-sided t-test per zip code, with no correction for multiple comparisons. The
    `verdict` is `higher`, `lower` or `unclear`.
    """
    parcel_stats = join_error_summaries(
        spark, source, _read_parcels(spark, source, "regionidzip")
    )
    test_results = summaries.t_test_against_overall(parcel_stats, "regionidzip", alpha)
    return test_results.withColumnsRenamed(
        {"n_values": "n_sales", "mean_value": "mean_error"}
    )


@job
def county_error_anova(spark: SparkSession, source: str) -> DataFrame:
    """Run a one-way ANOVA to test whether the mean error differs between the three counties.

    Returns a single row with the sums of squares, the F statistic and its p-value.
    """
    parcel_stats = join_error_summaries(
        spark, source, _read_parcels_with_county(spark, source)
    )
    return summaries.one_way_anova(parcel_stats, "county").withColumnRenamed(
        "n_values", "n_sales"
    )


@job
def error_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between the error and six home features.

    Returns one row per feature, using sales where both the feature and the error are present. The
    Spearman correlation is exact and, unlike Pearson, robust to heavy tails.
    """
    sales = _join_sale_errors(
        spark, source, _read_parcels(spark, source, *HOME_FEATURES)
    )
    materialised = materialise(sales.select("row_key", "logerror", *HOME_FEATURES))
    feature_correlations = correlations(
        materialised, HOME_FEATURES, "logerror", "row_key"
    )
    return feature_correlations.withColumnRenamed("n_rows", "n_sales")


@job
def feature_scores_by_county(
    spark: SparkSession, source: str, best: int = 3
) -> DataFrame:
    """Rank six home features by F-score against the error, overall and within each county.

    Returns one row per segment (`all` or a county) and feature, for comparing feature importance
    across counties.
    """
    sales = join_sales(
        spark, source, _read_parcels_with_county(spark, source, *HOME_FEATURES)
    )
    segments = sales.withColumn("segment", explode(array(lit("all"), "county")))
    segments = segments.filter(col("segment").isNotNull())
    return score_features(
        segments, HOME_FEATURES, "logerror", best, by=["segment"]
    ).select(
        "segment", "feature", col("n_rows").alias("n_sales"), "f_score", "selected"
    )


@job
def error_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for the error by bedrooms, by bathrooms and by county code.

    Returns one row per grouping column and value, with exact quartiles, whiskers and the outlier
    count.
    """
    sales = _join_sale_errors(
        spark, source, _read_parcels(spark, source, *BOX_PLOT_GROUP_COLUMNS)
    )
    materialised = materialise(sales.select("logerror", *BOX_PLOT_GROUP_COLUMNS))
    box_stats = box_stats_by_each(materialised, BOX_PLOT_GROUP_COLUMNS, "logerror")
    return box_stats.withColumnRenamed("n_values", "n_sales")


@job
def error_box_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales whose error lies beyond the whiskers of their county's box plot.

    These valuations are the top candidates for review. Each row includes the `side` and the
    `fence` (outlier bound) that was exceeded.
    """
    sales = _join_sale_errors(
        spark, source, drop_null_rows(_read_parcels_with_county(spark, source))
    )
    materialised = materialise(
        sales.select("row_key", "parcelid", "county", "logerror")
    )
    return box_outliers(materialised, ["county"], "logerror", "row_key")


@job
def approx_zip_error_quartiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate error quartiles by zip code in a single pass.

    Returns one row per zip code. Count, min and max are exact; quartile rank error is below 0.1%.
    """
    sales = join_sales(spark, source, _read_parcels(spark, source, "regionidzip"))
    return estimate_group_quartiles(
        sales, ["regionidzip"], "logerror"
    ).withColumnsRenamed(
        {"n_values": "n_sales", "min_value": "min_error", "max_value": "max_error"}
    )


@job
def error_location_grid(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the absolute error by county on a 0.01-degree grid.

    Returns one row per county and non-empty cell, so the output stays small at any sales volume.
    """
    homes = drop_null_rows(
        _read_parcels_with_county(spark, source, "longitude", "latitude")
    )
    parcel_stats = join_error_summaries(spark, source, homes).filter("n_values > 0")
    aggregations = {
        "n_sales": F.sum("n_values"),
        "mean_abs_error": F.sum("total_abs") / F.sum("n_values"),
        "max_abs_error": F.max(greatest(F.abs("low"), F.abs("high"))),
    }
    return scatter_grid(parcel_stats, *MAP_AXES, ["county"], aggregations)


@job
def error_scatter_grids(spark: SparkSession, source: str) -> DataFrame:
    """Build binned scatter plot data for the error against rooms, year, value and area, by county.

    Returns one row per plot (`feature`), county and non-empty cell. Homes outside the three
    counties are grouped under `other`.
    """
    parcels = _read_parcels_with_county(
        spark, source, *(axis.column for axis in FEATURE_AXES)
    )
    homes = parcels.na.fill({"county": "other"})
    # Multiply by an integer instead of dividing by 0.02, which a double cannot represent exactly.
    sales = join_sales(spark, source, homes).withColumn(
        "error_steps", col("logerror") * ERROR_BINS_PER_UNIT
    )
    aggregations = {"n_sales": count("*")}
    return scatter_grids(
        sales, FEATURE_AXES, Axis("error_steps", 1), ["county"], aggregations
    )
