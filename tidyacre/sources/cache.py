"""A read-through CSV cache for slow sources. Entries include their schema and never expire."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyacre.sources.commits import CommitLog, unique_name
from tidyacre.sources.csv_files import read_written_csv, write_csv

log = logging.getLogger(__name__)


def read_cache(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest committed data with its stored schema, or return None on a cache miss."""
    entry = CommitLog(spark, path).latest()
    if entry is None:
        return None
    log.info("reading the cache at %s", path)
    schema = StructType.fromJson(entry["schema"])
    return read_written_csv(spark, f"{path}/{entry['folder']}", schema)


def read_through_cache(
    spark: SparkSession,
    path: str,
    loader: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Read from the cache, populating it from `loader` on a miss or when `refresh` is set.

    A cache hit never calls `loader`. Readers continue to see the previous version during a refresh
    or after a failed one.
    """
    if not refresh and (cached_df := read_cache(spark, path)) is not None:
        return cached_df
    log.info("filling the cache at %s from the source", path)
    df, data_dir = loader(), unique_name("csv")
    write_csv(df, f"{path}/{data_dir}", keep_empty_text=True)
    CommitLog(spark, path).append({"folder": data_dir, "schema": df.schema.jsonValue()})
    return read_written_csv(spark, f"{path}/{data_dir}", df.schema)
