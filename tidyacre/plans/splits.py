"""Writers for train/validate/test splits, optionally scaled or partitioned by county."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidyacre.operators.relational import add_missing_columns, select_columns
from tidyacre.operators.scaling import MinMaxScaler, fit_scaler
from tidyacre.operators.splitting import (
    SPLITS,
    TRAIN,
    assign_segment_tables,
    only,
    segment_table_names,
    split_shapes,
)
from tidyacre.sources.commits import save_fitted
from tidyacre.sources.sinks import write_partitions, write_table
from tidyacre.sources.workspace import materialize_summary

COUNTY_ORDER = ("VC", "LA", "OC")

log = logging.getLogger(__name__)


def write_splits(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `<folder>/splits/split=train` and its two siblings, and return the stored rows."""
    return write_partitions(df, f"{output_dir}/splits", "split", SPLITS)


def write_county_tables(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `<output_dir>/county_tables` with one partition per split and county (e.g. `train_VC`).

    Rows without a county are dropped. Returns the written rows with their `table_name`.
    """
    labelled_df = assign_segment_tables(
        add_missing_columns(df, {"county": "string"}), "county", COUNTY_ORDER
    )
    table_names = segment_table_names(COUNTY_ORDER)
    return write_partitions(
        labelled_df, f"{output_dir}/county_tables", "table_name", table_names
    )


def fit_scaler_on_train(prepared_df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
    """Fit a scaler on the full train split, skipping any columns that were pruned."""
    return fit_scaler(
        only(prepared_df, TRAIN), [c for c in columns if c in prepared_df.columns]
    )


def write_scaled_county_tables(
    prepared_df: DataFrame, columns: Sequence[str], output_dir: str
) -> tuple[DataFrame, MinMaxScaler]:
    """Write the nine county tables, scaled with a single scaler fitted on the train split.

    Returns each written row's key, split, county and `<column>_scaled` values, along with the
    scaler. The scaler is also saved to `<output_dir>/scaler`.
    """
    scaler = fit_scaler_on_train(prepared_df, columns)
    save_fitted(prepared_df.sparkSession, f"{output_dir}/scaler", scaler)
    written_df = write_county_tables(scaler.transform(prepared_df), output_dir)
    scaled_columns = (col(name).alias(f"{name}_scaled") for name in columns)
    padded_df = add_missing_columns(written_df, dict.fromkeys(columns, "double"))
    return padded_df.select("row_key", "split", "county", *scaled_columns), scaler


def write_scaled_splits(
    prepared_df: DataFrame, columns: Sequence[str], output_dir: str
) -> tuple[DataFrame, MinMaxScaler]:
    """Write the three splits with `columns` replaced by their scaled values.

    Returns each row's key, split, and original and scaled values, along with the scaler. The scaler
    is also saved to `<output_dir>/scaler`.
    """
    scaler = fit_scaler_on_train(prepared_df, columns)
    save_fitted(prepared_df.sparkSession, f"{output_dir}/scaler", scaler)
    write_splits(scaler.transform(prepared_df), output_dir)
    column_types = dict.fromkeys(
        [*columns, *(f"{name}_scaled" for name in columns)], "double"
    )
    padded_df = add_missing_columns(scaler.attach(prepared_df), column_types)
    return select_columns(padded_df, ["row_key", "split", *column_types]), scaler


def report_split_shapes(df: DataFrame, output_dir: str) -> None:
    """Log each split's numbers of rows and columns, and keep them in `<folder>/split_shapes`."""
    shapes = materialize_summary(split_shapes(df))
    for shape in shapes.collect():
        log.info("%s: %d rows, %d columns", *shape)
    write_table(shapes, f"{output_dir}/split_shapes")
