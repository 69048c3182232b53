"""Storage for intermediate results that survives executor loss."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidyacre.sources.files import Files

MAX_IN_MEMORY_ROWS = 50_000

log = logging.getLogger(__name__)


def shared_folder(spark: SparkSession) -> str:
    """The library's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave that setting out; its warehouse folder then serves.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tidyacre"


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return `output` if given, otherwise a unique path for the job under the shared folder."""
    folder = output or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def materialise(df: DataFrame) -> DataFrame:
    """Materialise `df` as a temporary Parquet table that is deleted when the application exits.

    Unlike caching, this avoids recomputation after executor loss and lets each later scan read only
    the columns it needs.
    """
    spark = df.sparkSession
    path = (
        Files(spark).new_temporary_folder(f"{shared_folder(spark)}/intermediate")
        + "/rows"
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_summary(df: DataFrame, max_rows: int = MAX_IN_MEMORY_ROWS) -> DataFrame:
    """Materialise a summary in memory, falling back to Parquet if it exceeds `max_rows`."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return materialise(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Intended for narrow inputs to iterative fits."""
    already_cached = df.storageLevel != StorageLevel.NONE
    try:
        yield df if already_cached else df.persist()
    finally:
        if not already_cached:
            df.unpersist()
