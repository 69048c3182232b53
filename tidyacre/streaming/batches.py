"""Helpers for running streams with the available-now trigger and exactly-once micro-batch sinks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidyacre.operators.relational import select_columns
from tidyacre.session import create_local_df
from tidyacre.sources.files import Files
from tidyacre.sources.sinks import write_tables
from tidyacre.sources.stored_table import VersionedTable

_BATCH_NAME_PATTERN = re.compile(r"(?:batch=)?(\d+)(?:\.compact)?")


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's output tables are inconsistent with its checkpoint."""


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, tables: Mapping[str, int]
) -> None:
    """Process all available data, then stop.

    `tables` maps each output table's path to its last batch ID. The checkpoint is stored next to
    the first table. Batch IDs are scoped to a checkpoint, so every table is tagged with the
    checkpoint's stream ID. A table that belongs to another stream, or is behind or ahead of the
    checkpoint, raises `CheckpointMismatch`, since resuming would silently drop or duplicate rows.
    """
    fs = Files(spark)
    checkpoint = f"{next(iter(tables))}_checkpoint"
    committed_id, started_id = (
        last_batch(spark, f"{checkpoint}/{log}") for log in ("commits", "offsets")
    )
    stream_id = _stream_id(fs, checkpoint, uuid.uuid4().hex)
    for path, batch_id in tables.items():
        if (
            not committed_id <= batch_id <= started_id
            or _stream_id(fs, path, stream_id) != stream_id
        ):
            raise CheckpointMismatch(
                f"{path} does not belong to the checkpoint {checkpoint} as it now is; "
                "restore both from the same moment, or start again with a new output folder"
            )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_batches_into(
    table: VersionedTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    other_tables: Mapping[str, int] | None = None,
) -> None:
    """Call `process_batch` for each micro-batch not yet committed to `table`.

    `process_batch` must commit the batch ID to `table` as its final step. Spark replays a batch if
    the query stopped before checkpointing it, so batches already in the table are skipped. If there
    are no input files yet, an empty batch is processed to create a readable table.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            process_batch(batch_df, batch_id)

    tables = {table.path: table.last_batch(), **(other_tables or {})}
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_if_new),
        tables,
    )
    if not table.exists():
        process_batch(create_local_df(stream_df.sparkSession, [], stream_df.schema), -1)


def append_batch(tables: Mapping[str, DataFrame], folder: str, batch_id: int) -> None:
    """Append a batch to each table idempotently: a replay overwrites the batch's own partition."""
    write_tables(
        {f"{name}/batch={batch_id}": df for name, df in tables.items()}, folder
    )


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows that a stream has appended to the table at `path`."""
    return select_columns(spark.read.schema(schema).parquet(path), schema.names)


def last_batch(spark: SparkSession, folder: str) -> int:
    """Return the highest batch ID in an append-only table or Spark metadata log, or -1 if none."""
    matches = map(_BATCH_NAME_PATTERN.fullmatch, Files(spark).names(folder))
    return max((int(match[1]) for match in matches if match), default=-1)


def _stream_id(fs: Files, folder: str, default_id: str) -> str:
    path = f"{folder}/_stream_id"
    if not fs.exists(path):
        fs.publish_text(path, default_id)
    return fs.read_text(path)
