"""Writers for result tables. Reruns always overwrite and never append."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter

from tidyacre.functions.columns import quote
from tidyacre.session import run_concurrently
from tidyacre.sources.files import Files


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, provided `path` is empty or was written by this library.

    To prevent data loss from a mistyped path, a hidden marker file is created next to the folder
    before the first write. A non-empty folder without a marker raises `FileExistsError`.
    """
    fs, (parent, name) = Files(df.sparkSession), posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f".{name}.result")
    if not fs.exists(marker_path):
        if fs.names(path):
            raise FileExistsError(
                f"{path} is not empty and was not written as a result table"
            )
        fs.publish_text(marker_path, "")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputing `df`."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to `<folder>/<name>` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_partitions(
    df: DataFrame, path: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Write `df` partitioned by `column` in a single pass and read the full table back.

    Each `<path>/<column>=<value>` partition holds the remaining columns and can be read as a
    standalone table. Any of `values` without rows is written as an empty partition.
    """
    spark = df.sparkSession
    safe_overwrite_writer(df, path).partitionBy(column).parquet(path)
    written_partitions = Files(spark).names(path)
    for partition in (f"{column}={value}" for value in values):
        if partition not in written_partitions:
            df.drop(column).limit(0).write.parquet(f"{path}/{partition}")
    return (
        spark.read.schema(df.schema).parquet(path).selectExpr(*map(quote, df.columns))
    )
