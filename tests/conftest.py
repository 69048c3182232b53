from __future__ import annotations

import inspect
import os
import uuid
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from tests.awkward_tables import write_edge_case_tables
from tests.support import connect, disable_broadcast_joins
from tidyacre.jobs import all_jobs
from tidyacre.session import build_session, create_local_df
from tidyacre.sources.catalog import Table
from tidyacre.sources.workspace import materialize_summary
from tidyacre.statements import build_statement


@dataclass(frozen=True)
class JobRun:
    """A completed job's result rows, output directory and the names of the source tables it read."""

    rows: DataFrame
    output: str
    tables_read: list[str]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory taking a DDL schema and rows (or scalars for a single column)."""

    def create_df(schema: str, rows) -> DataFrame:
        return create_local_df(
            spark, (r if isinstance(r, tuple) else (r,) for r in rows), schema
        )

    return create_df


@pytest.fixture(scope="session")
def small_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def source(small_source, tmp_path_factory) -> str:
    """Return a directory containing the small source tables with edge cases injected."""
    source_dir = tmp_path_factory.mktemp("source")
    write_edge_case_tables(small_source, source_dir)
    return str(source_dir)


@pytest.fixture(scope="session")
def database(source):
    return connect(source)


@pytest.fixture
def embedded_database(spark) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the driver JVM."""
    spark.sparkContext._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(scope="session")
def expected(database):
    """Return a function that runs a named SQL statement and returns a pandas DataFrame."""
    return lambda name: database.sql(build_statement(name)).df()


@pytest.fixture(scope="session")
def run(spark, source, tmp_path_factory):
    """Return a function that runs a job on the edge-case tables, cached for the session.

    Broadcast joins are disabled to exercise the query plans used for large tables.
    """

    @cache
    def run_job(name: str) -> JobRun:
        job = all_jobs()[name]
        output = str(tmp_path_factory.mktemp(name))
        candidate_options = {"output": output, "files_per_batch": 1}
        options = {
            k: v
            for k, v in candidate_options.items()
            if k in inspect.signature(job).parameters
        }
        read_patch = mock.patch.object(
            Table, "read", autospec=True, side_effect=Table.read
        )
        with disable_broadcast_joins(spark), read_patch as read_spy:
            result_df = materialize_summary(job(spark, source, **options))
        return JobRun(
            result_df, output, [call.args[0].name for call in read_spy.call_args_list]
        )

    return run_job
