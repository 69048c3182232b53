"""SparkSession setup and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the CLI or tests.

    This is only a convenience: jobs run in any session and never modify its configuration.
    If `master` is omitted, the value passed to `spark-submit` is used.
    """
    builder = (
        SparkSession.builder.appName("tidyacre")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the call site of every expression triples the time to build a wide plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Data preparation jobs exceed the default codegen cache size of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, such as fitted values.

    Using Arrow produces a local relation whose exact size is known to the optimizer and that can
    be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on actual file size for file sources."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
