"""Exploration pipeline: rename columns, remove outliers and split the extract, without imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidyacre.functions.encoding import indicators
from tidyacre.jobs import job
from tidyacre.operators.cleaning import (
    NON_NULL_COUNT_COL,
    fit_pruning,
    with_non_null_count,
)
from tidyacre.operators.outliers import remove_outliers
from tidyacre.operators.relational import (
    conform_to_schema,
    add_missing_columns,
    rename_columns,
    select_columns,
)
from tidyacre.operators.splitting import split_exact
from tidyacre.plans.acquisition import DENSE_EXTRACT_TYPES, load_extract
from tidyacre.plans.column_names import EXPLORATION_NAMES
from tidyacre.plans.homes import DECADE_BINS, with_readable_values
from tidyacre.plans.splits import (
    write_county_tables,
    write_scaled_county_tables,
    write_scaled_splits,
    write_splits,
)
from tidyacre.sources.workspace import materialise, output_folder

# Los Angeles is the reference category and has no dummy column.
COUNTY_DUMMIES = {"OC": "county_oc", "VC": "county_vc"}

DERIVED_TYPES = {
    "bed_and_bath": "double",
    "year_built_binned": "bigint",
    "county_oc": "int",
    "county_vc": "int",
    "pw_build": "boolean",
    "pw_build_encoded": "bigint",
}
PREPARED_TYPES = {
    **{
        EXPLORATION_NAMES.get(name, name): dtype
        for name, dtype in DENSE_EXTRACT_TYPES.items()
    },
    "county": "string",
    **DERIVED_TYPES,
    "split": "string",
}

# In square feet. Apartments report their whole complex's lot, so sizes this large are not meaningful.
MAX_LOT_SIZE = 200_000

# Columns filtered for outliers (in this order) and columns to scale.
OUTLIER_COLUMNS = (
    "bedrooms",
    "bathrooms",
    "area",
    "tax_value",
    "tax_amount",
    "lot_size",
)
COLUMNS_TO_SCALE = (
    "bedrooms",
    "bathrooms",
    "area",
    "year_built",
    "lot_size",
    "latitude",
    "longitude",
    "bed_and_bath",
)


def with_exploration_columns(extract_df: DataFrame) -> DataFrame:
    """Rename the extract's columns, decode their values and add the `DERIVED_TYPES` columns."""
    renamed_df = rename_columns(extract_df, EXPLORATION_NAMES)
    homes_df = with_readable_values(renamed_df).withColumns(
        {
            "year_built_binned": DECADE_BINS.label("year_built").cast("bigint"),
            **indicators("county", COUNTY_DUMMIES),
        }
    )
    return select_columns(homes_df, [*renamed_df.columns, *DERIVED_TYPES])


def prepare_for_exploration(
    extract_df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Remove outliers, prune sparse rows and columns, and split. Returns the retained columns.

    The extract is materialised once, so each later fit reads only the columns it needs.
    Passing `columns` narrows the materialised table without changing which rows are returned.
    """
    homes_df = with_exploration_columns(extract_df).filter(
        col("lot_size") < MAX_LOT_SIZE
    )
    homes_df = with_non_null_count(homes_df, ["row_key"])
    if columns is not None:
        homes_df = select_columns(
            homes_df,
            dict.fromkeys(["row_key", *OUTLIER_COLUMNS, *columns, NON_NULL_COUNT_COL]),
        )
    homes_df = remove_outliers(materialise(homes_df), OUTLIER_COLUMNS)
    return split_exact(
        fit_pruning(homes_df, ignore=["row_key"]).transform(homes_df), "row_key"
    )


def load_exploration_homes(
    spark: SparkSession,
    source: str,
    cache: str | None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Load the extract and prepare it for exploration, reading or populating `cache` if given."""
    lot_size_filter = col("lotsizesquarefeet") < MAX_LOT_SIZE
    return prepare_for_exploration(
        load_extract(spark, source, cache, lot_size_filter), columns
    )


@job
def property_explore_columns(
    spark: SparkSession, source: str, cache: str | None = None
) -> DataFrame:
    """Rename and decode the extract's columns; add county dummies, decade bins and a post-war flag.

    Returns every sale in the extract, before any row or column is dropped.
    """
    return with_exploration_columns(load_extract(spark, source, cache))


@job
def property_prep_explore(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Build the three exploration splits from the source or cache and write `<output>/splits`.

    Drops homes with oversized lots or outliers, then sparse rows and columns. Nothing is imputed,
    so nulls remain. Pruned columns are returned as all-null columns.
    """
    prepared_df = load_exploration_homes(spark, source, cache)
    written_df = write_splits(
        prepared_df, output_folder(spark, output, "property_prep_explore")
    )
    return conform_to_schema(written_df, PREPARED_TYPES)


@job
def property_explore_scaled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Write the exploration splits with eight features min-max scaled using the training ranges.

    The scaler is saved to `<output>/scaler`. The result includes original and scaled features.
    """
    prepared_df = load_exploration_homes(spark, source, cache)
    output_dir = output_folder(spark, output, "property_explore_scaled")
    return write_scaled_splits(prepared_df, COLUMNS_TO_SCALE, output_dir)[0]


@job
def property_county_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Partition the three exploration splits by county into nine tables.

    Writes to `<output>/county_tables`. The split is not stratified by county, so split proportions
    within a county are not exact.
    """
    prepared_df = load_exploration_homes(spark, source, cache)
    written_df = write_county_tables(
        prepared_df, output_folder(spark, output, "property_county_tables")
    )
    return add_missing_columns(written_df, PREPARED_TYPES).select(
        "row_key", "table_name", "split", "county", "parcel_id", "log_error"
    )


@job
def property_county_tables_scaled(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Write the nine county tables, scaled by a single scaler fitted on the full training split.

    Nothing is fitted per county, so scaled values are comparable across counties.
    """
    prepared_df = load_exploration_homes(spark, source, cache)
    output_dir = output_folder(spark, output, "property_county_tables_scaled")
    return write_scaled_county_tables(prepared_df, COLUMNS_TO_SCALE, output_dir)[0]
