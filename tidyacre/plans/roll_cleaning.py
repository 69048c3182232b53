"""Standalone preprocessing jobs for the full tax roll, including unsold parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidyacre.functions.encoding import recode
from tidyacre.functions.missing import count_non_null
from tidyacre.jobs import job
from tidyacre.operators.cleaning import fill_missing, fit_modes, fit_pruning
from tidyacre.operators.dummies import MAX_CATEGORIES, fit_dummies
from tidyacre.operators.joins import attach_columns
from tidyacre.operators.outliers import (
    DEFAULT_IQR_MULTIPLIER,
    remove_outliers,
    build_outlier_report,
    fit_sequential_iqr_bounds,
    filter_within_bounds,
)
from tidyacre.operators.quantiles import fit_quantile_bins
from tidyacre.operators.relational import drop_null_rows, select_columns
from tidyacre.operators.scaling import fit_scaler
from tidyacre.plans.acquisition import with_descriptions
from tidyacre.plans.homes import SALE_CUTOFF_DATE
from tidyacre.plans.modelling import VALUE_TERCILE_LABELS
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import LAND_USE, PROPERTIES, SALES
from tidyacre.sources.commits import save_fitted
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import materialise, output_folder

OUTLIER_COLUMNS = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "structuretaxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
)
BUILDING_VALUE_COLUMN = "structuretaxvaluedollarcnt"
MODE_IMPUTED_COLUMNS = ("unitcnt", "yearbuilt", "regionidzip", "regionidcounty")
COLUMNS_TO_SCALE = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "yearbuilt",
    "lotsizesquarefeet",
    "latitude",
    "longitude",
)


def _write_pruned(df: DataFrame, path: str) -> None:
    """Write `df`, or an empty table if it has no columns, as Parquet rejects an empty schema."""
    write_table(
        df if df.columns else create_local_df(df.sparkSession, [], PROPERTIES.schema),
        path,
    )


@job
def sparse_pruning(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    row_share: float = 0.5,
    column_share: float = 0.5,
) -> DataFrame:
    """Drop sparse rows and columns from the tax roll, and report whether each column was kept.

    Writes to `<output>/pruned`. Rows are dropped first; a column is then kept if its non-null count
    in the remaining rows is at least `column_share` of the original row count.
    """
    output_dir = output_folder(spark, output, "sparse_pruning")
    properties_df = PROPERTIES.read(spark, source)
    pruner = fit_pruning(properties_df, row_share, column_share)
    _write_pruned(pruner.transform(properties_df), f"{output_dir}/pruned")
    return pruner.report(spark)


@job
def complete_rows_after_pruning(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the parcels that are null-free after pruning, and return every parcel's outcome.

    Without pruning, almost every row would contain a null. Writes to `<output>/complete`.
    The outcome is `sparse`, `incomplete` or `complete`.
    """
    output_dir = output_folder(spark, output, "complete_rows_after_pruning")
    properties_df = PROPERTIES.read(spark, source)
    pruner = fit_pruning(properties_df)
    _write_pruned(
        drop_null_rows(pruner.transform(properties_df)), f"{output_dir}/complete"
    )
    outcome = (
        when(col("n_filled") < pruner.row_required, "sparse")
        .when(count_non_null(pruner.kept) < len(pruner.kept), "incomplete")
        .otherwise("complete")
    )
    counts_df = properties_df.withColumn("n_filled", count_non_null(PROPERTIES.columns))
    return counts_df.select("parcelid", "n_filled", outcome.alias("outcome"))


@job
def roll_outlier_filter(
    spark: SparkSession, source: str, reach: float = DEFAULT_IQR_MULTIPLIER
) -> DataFrame:
    """Remove outliers from the full tax roll by applying IQR filters to six columns in sequence.

    Each column's exact quartiles are computed on the rows that passed the previous filters. Rows
    with missing values are dropped. `reach` is the IQR multiplier.
    """
    return remove_outliers(
        PROPERTIES.read(spark, source, ["parcelid", *OUTLIER_COLUMNS]),
        OUTLIER_COLUMNS,
        reach,
    )


@job
def approx_outlier_filter(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    reach: float = DEFAULT_IQR_MULTIPLIER,
) -> DataFrame:
    """Remove outliers using approximate quartiles; write `<output>/survivors` and report each step."""
    output_dir = output_folder(spark, output, "approx_outlier_filter")
    properties_df = PROPERTIES.read(spark, source)
    iqr_bounds = fit_sequential_iqr_bounds(
        properties_df, OUTLIER_COLUMNS, reach, exact=False
    )
    write_table(
        filter_within_bounds(properties_df, iqr_bounds), f"{output_dir}/survivors"
    )
    return build_outlier_report(properties_df, iqr_bounds)


@job
def roll_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Impute four columns with their mode, and the building value with zero.

    One row per parcel. `n_imputed` counts the row's imputed values, to distinguish imputed from
    observed data.
    """
    properties_df = PROPERTIES.read(
        spark, source, ["parcelid", *MODE_IMPUTED_COLUMNS, BUILDING_VALUE_COLUMN]
    )
    fill_values = {
        **fit_modes(properties_df, MODE_IMPUTED_COLUMNS),
        BUILDING_VALUE_COLUMN: 0,
    }
    imputable_columns = [
        name for name, value in fill_values.items() if value is not None
    ]
    n_imputed = (len(imputable_columns) - count_non_null(imputable_columns)).alias(
        "n_imputed"
    )
    return fill_missing(
        properties_df.select("parcelid", *fill_values, n_imputed), fill_values
    )


def _read_building_values(spark: SparkSession, source: str) -> DataFrame:
    values_df = PROPERTIES.read(spark, source, ["parcelid", BUILDING_VALUE_COLUMN])
    return fill_missing(values_df.toDF("parcelid", "tax_value"), {"tax_value": 0})


@job
def tax_value_terciles(spark: SparkSession, source: str) -> DataFrame:
    """Assign every parcel to a low, medium or high tercile by building value.

    Missing values are treated as 0, and ties fall in the same tercile. The job fails on duplicate
    bin edges.
    """
    values_df = _read_building_values(spark, source)
    terciles = fit_quantile_bins(values_df, "tax_value", VALUE_TERCILE_LABELS)
    return values_df.withColumns(
        {
            "tax_value_binned": terciles.label("tax_value"),
            "tax_value_encoded": terciles.number("tax_value").cast("bigint"),
        }
    )


@job
def approx_tax_value_terciles(spark: SparkSession, source: str) -> DataFrame:
    """Assign every parcel to a tercile by building value, with bin edges estimated in one pass.

    Missing values are treated as 0, and ties share a tercile. Every row includes both inner edges.
    """
    values_df = _read_building_values(spark, source)
    terciles = fit_quantile_bins(
        values_df, "tax_value", VALUE_TERCILE_LABELS, exact=False
    )
    return values_df.withColumns(
        {
            "first_edge": lit(terciles.edges[1]),
            "second_edge": lit(terciles.edges[2]),
            "tax_value_binned": terciles.label("tax_value"),
        }
    )


@job
def land_use_dummies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """One-hot encode land use, dropping the first category, and write `<output>/encoded`.

    The dummy columns depend on the data, so the result combines them into one string of digits.
    `<output>/dummy_names` maps each category to its column. Spark column names are case-insensitive,
    so a category that differs from an earlier one only in case gets a numeric suffix.
    """
    land_use_column = "propertylandusedesc"
    output_dir = output_folder(spark, output, "land_use_dummies")
    enriched_df = with_descriptions(
        PROPERTIES.read(spark, source), source, [LAND_USE], "parcelid"
    )
    parcels_df = select_columns(enriched_df, [*PROPERTIES.columns, land_use_column])
    encoder = fit_dummies(parcels_df, land_use_column, max_categories=max_categories)
    dummy_names = dict(zip(encoder.values, encoder.names))
    dummy_names_df = create_local_df(
        spark, dummy_names.items(), "value STRING, column_name STRING"
    )
    write_table(dummy_names_df, f"{output_dir}/dummy_names")
    hot_column = recode(land_use_column, dummy_names).cast("string")
    return write_table(encoder.transform(parcels_df), f"{output_dir}/encoded").select(
        "parcelid",
        land_use_column,
        hot_column.alias("hot_column"),
        encoder.digits().alias("indicators"),
    )


@job
def roll_minmax_scaling(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the full tax roll, fitting on parcels sold on or before the cutoff date.

    The scaler is saved to `<output>/scaler` and can be reloaded with `load_fitted`.
    """
    cutoff_filter = col("transactiondate") <= SALE_CUTOFF_DATE
    sales_df = SALES.read(spark, source, ["parcelid", "transactiondate"], cutoff_filter)
    sold_df = sales_df.select("parcelid").distinct().withColumn("in_fit", lit(True))
    properties_df = PROPERTIES.read(spark, source, ["parcelid", *COLUMNS_TO_SCALE])
    parcels_df = materialise(
        attach_columns(properties_df, sold_df, "parcelid").na.fill({"in_fit": False})
    )
    scaler = fit_scaler(parcels_df.filter("in_fit"), COLUMNS_TO_SCALE)
    save_fitted(
        spark, f"{output_folder(spark, output, 'roll_minmax_scaling')}/scaler", scaler
    )
    return scaler.attach(parcels_df).select("parcelid", "in_fit", *scaler.scaled_names)
