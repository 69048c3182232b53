"""Modelling pipeline: add features, remove outliers, impute or drop nulls, and split the extract."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidyacre.functions.binning import Bins
from tidyacre.functions.casting import parse_timestamp
from tidyacre.functions.missing import any_infinite
from tidyacre.jobs import job
from tidyacre.operators.cleaning import (
    fill_missing,
    fill_with_mode,
    fit_modes,
    fit_pruning,
    with_non_null_count,
)
from tidyacre.operators.outliers import (
    Fence,
    fit_sequential_iqr_bounds,
    filter_within_bounds,
)
from tidyacre.operators.quantiles import fit_quantile_bins
from tidyacre.operators.relational import (
    cast_columns,
    conform_to_schema,
    drop_null_rows,
    rename_columns,
    require_columns,
    select_columns,
)
from tidyacre.operators.splitting import split_exact
from tidyacre.plans.acquisition import (
    DENSE_EXTRACT_TYPES,
    MODELLING_EXCLUDED_COLUMNS,
    property_acquire_model,
)
from tidyacre.plans.column_names import MODELLING_NAMES
from tidyacre.plans.features import FEATURE_TYPES, with_features
from tidyacre.plans.homes import with_readable_values
from tidyacre.plans.splits import (
    write_scaled_county_tables,
    write_scaled_splits,
    write_splits,
)
from tidyacre.session import run_concurrently
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import materialise, output_folder

# Log error bins, from large underestimate to large overestimate, and building value tercile labels.
ERROR_BINS = Bins.intervals([-5, -0.2, -0.05, 0.05, 0.2, 4])
VALUE_TERCILE_LABELS = ("Low", "Med", "High")
NO_BUILDING_FILL_VALUES = {"tax_value": 0}

# Columns filtered for outliers (in this order) and columns to scale.
OUTLIER_COLUMNS = (
    "bedroomcnt",
    "bathroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
    "lotsizesquarefeet",
    "logerror",
)
COLUMNS_TO_SCALE = (
    "bedrooms",
    "bathrooms",
    "area",
    "year_built",
    "lot_size",
    "latitude",
    "longitude",
    "zip_code",
    "bed_and_bath",
    "assessment_year",
    "tax_value",
    "room_count",
    "unit_count",
    "tax_rate",
    "land_dollar_per_sqft",
    "census_tract",
    "age_bin",
)

_REQUIRED_FOR_FILTERING = (*OUTLIER_COLUMNS, "unitcnt", "yearbuilt")
_REQUIRED_FOR_IMPUTATION = (
    "fips",
    "structuretaxvaluedollarcnt",
    "latitude",
    "longitude",
    "rawcensustractandblock",
    "regionidcity",
    "regionidcounty",
    "regionidzip",
)
_PRUNED_COLUMNS_MESSAGE = "pruning dropped columns that later steps need"

FILTERED_TYPES = {
    **{
        c: dtype
        for c, dtype in DENSE_EXTRACT_TYPES.items()
        if c not in MODELLING_EXCLUDED_COLUMNS
    },
    **FEATURE_TYPES,
}
INTEGER_CODE_TYPES = {"region_id_city": "bigint", "zip_code": "bigint"}
DERIVED_TYPES = {
    "logerror_bins": "string",
    "bed_and_bath": "double",
    "tax_value_binned": "string",
    "tax_value_encoded": "bigint",
    "pw_build": "boolean",
    "pw_build_encoded": "bigint",
    "abs_logerror": "double",
}
PREPARED_TYPES = {
    **{
        MODELLING_NAMES.get(name, name): dtype for name, dtype in FILTERED_TYPES.items()
    },
    **INTEGER_CODE_TYPES,
    "county": "string",
    "transaction_date": "timestamp_ntz",
    **DERIVED_TYPES,
    "split": "string",
}


class PreparedHomes(NamedTuple):
    """The output of a preprocessing step, with the outlier bounds and fill values fitted so far.

    `fences` uses the source column names; `fills` uses the renamed ones.
    """

    homes: DataFrame
    fences: list[Fence]
    fills: dict[str, Any]


def filter_homes(extract_df: DataFrame) -> PreparedHomes:
    """Add features, prune sparse rows and columns, remove outliers and keep single-unit homes.

    The extract is materialised once, so each later fit reads only the columns it needs.
    """
    homes_df = materialise(with_non_null_count(with_features(extract_df), ["row_key"]))
    homes_df = fit_pruning(homes_df, ignore=["row_key"]).transform(homes_df)
    require_columns(homes_df.columns, _REQUIRED_FOR_FILTERING, _PRUNED_COLUMNS_MESSAGE)
    iqr_bounds = fit_sequential_iqr_bounds(homes_df, OUTLIER_COLUMNS)
    homes_df = filter_within_bounds(homes_df, iqr_bounds)
    modes = fit_modes(homes_df, ["unitcnt"])
    homes_df = fill_missing(homes_df, modes).filter(col("unitcnt") == 1)
    return PreparedHomes(homes_df, iqr_bounds, {"unit_count": modes["unitcnt"]})


def impute_homes(filtered: PreparedHomes) -> PreparedHomes:
    """Rename columns, impute missing values, add `DERIVED_TYPES` columns and drop rows with nulls.

    Features are not recomputed after imputation, so a row with an imputed year built or building
    value keeps a null feature and is dropped. It still contributes to the terciles and modes.
    """
    require_columns(
        filtered.homes.columns, _REQUIRED_FOR_IMPUTATION, _PRUNED_COLUMNS_MESSAGE
    )
    renamed_df = rename_columns(filtered.homes, MODELLING_NAMES)
    homes_df = fill_missing(renamed_df, NO_BUILDING_FILL_VALUES)
    terciles, modes = run_concurrently(
        homes_df.sparkSession,
        lambda: fit_quantile_bins(homes_df, "tax_value", VALUE_TERCILE_LABELS),
        lambda: fit_modes(homes_df, ["year_built", "zip_code", "region_id_county"]),
    )
    homes_df = with_readable_values(fill_missing(homes_df, modes)).withColumns(
        {
            "transaction_date": parse_timestamp("transaction_date"),
            "logerror_bins": ERROR_BINS.label("logerror"),
            "abs_logerror": F.abs("logerror"),
            "tax_value_binned": terciles.label("tax_value"),
            "tax_value_encoded": terciles.number("tax_value").cast("bigint"),
        }
    )
    complete_df = drop_null_rows(
        select_columns(homes_df, [*renamed_df.columns, *DERIVED_TYPES])
    )
    fill_values = filtered.fills | NO_BUILDING_FILL_VALUES | modes
    return PreparedHomes(
        cast_columns(complete_df, INTEGER_CODE_TYPES), filtered.fences, fill_values
    )


def prepare_for_modelling(
    spark: SparkSession, source: str, cache: str | None
) -> PreparedHomes:
    """Load, filter and impute the modelling extract, keeping all columns retained by pruning."""
    return impute_homes(filter_homes(property_acquire_model(spark, source, cache)))


def scalable_homes(
    spark: SparkSession, source: str, cache: str | None, output_dir: str
) -> PreparedHomes:
    """Prepare and split the homes, moving rows that cannot be scaled to `<output_dir>/quarantine`.

    These rows have an infinite feature value, such as the tax rate of a tax-exempt home.
    """
    prepared = prepare_for_modelling(spark, source, cache)
    homes_df = split_exact(materialise(prepared.homes), "row_key")
    has_infinite = any_infinite(
        [name for name in COLUMNS_TO_SCALE if name in homes_df.columns]
    )
    write_table(homes_df.filter(has_infinite), f"{output_dir}/quarantine")
    return prepared._replace(homes=homes_df.filter(~has_infinite))


@job
def property_model_trimmed(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Remove sparse rows and columns, outliers and multi-unit homes from the modelling extract.

    Unit count and year built are imputed with the mode. If pruning drops a required column, the
    job fails with an error naming it.
    """
    homes_df = filter_homes(property_acquire_model(spark, source, cache)).homes
    return conform_to_schema(fill_with_mode(homes_df, ["yearbuilt"]), FILTERED_TYPES)


@job
def property_prep_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Build the null-free `<output>/unsplit` and `<output>/splits` tables from the source or cache.

    Filters rows as in `property_model_trimmed`, then renames columns, imputes where possible, and
    drops rows that still contain nulls.
    """
    output_dir = output_folder(spark, output, "property_prep_model")
    homes_df = prepare_for_modelling(spark, source, cache).homes
    unsplit_df = write_table(homes_df, f"{output_dir}/unsplit")
    return conform_to_schema(
        write_splits(split_exact(unsplit_df, "row_key"), output_dir), PREPARED_TYPES
    )


@job
def property_model_scaled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Write the modelling splits with seventeen features min-max scaled using the training ranges.

    Rows with an infinite feature are written to `<output>/quarantine` instead, and the scaler is
    saved to `<output>/scaler`. The result includes original and scaled features.
    """
    output_dir = output_folder(spark, output, "property_model_scaled")
    homes_df = scalable_homes(spark, source, cache, output_dir).homes
    return write_scaled_splits(homes_df, COLUMNS_TO_SCALE, output_dir)[0]


@job
def property_model_county_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Write the modelling splits as nine county tables, using one scaler fitted on training data."""
    output_dir = output_folder(spark, output, "property_model_county_tables")
    homes_df = scalable_homes(spark, source, cache, output_dir).homes
    return write_scaled_county_tables(homes_df, COLUMNS_TO_SCALE, output_dir)[0]
