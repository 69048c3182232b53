"""Test that streams recover on restart and that results do not depend on batching or row order."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_parquet_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    best_reference_cost,
    connect,
    squared_distance_matrix,
)
from tidyacre.jobs import all_jobs
from tidyacre.plans.stored_extract import IncrementalExtract, property_extract_merge
from tidyacre.sources.catalog import (
    CUSTOMERS,
    LOOKUPS,
    PLACE_LINES,
    PLACES,
    PROPERTIES,
    SALES,
)
from tidyacre.sources.commits import CommitLog
from tidyacre.statements import build_statement
from tidyacre.streaming import customers, places, sales
from tidyacre.streaming.batches import CheckpointMismatch


@pytest.fixture
def inbox(small_source, tmp_path) -> Path:
    """Create a source directory with only the static tables; tests add the streaming inputs."""
    for table in (PROPERTIES, *LOOKUPS):
        write_parquet_files(tmp_path / "inbox", table.name, read(small_source, table))
    return tmp_path / "inbox"


def read(source: str, table) -> pa.Table:
    return pq.read_table(f"{source}/{table.name}.parquet")


def fail_after(func):
    def call_then_raise(*args):
        func(*args)
        raise OSError("made-up outage")

    return call_then_raise


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_parcel_last_sale", SALES),
        ("stream_county_monthly_error", SALES),
        ("stream_property_extract", SALES),
        ("stream_customer_profile", CUSTOMERS),
        ("stream_place_csv_ingest", PLACE_LINES),
    ],
)
def test_rows_are_processed_exactly_once_on_failure_before_or_after_commit(
    spark, small_source, inbox, tmp_path, monkeypatch, name, table
):
    job = all_jobs()[name]
    rows = read(small_source, table)
    output = str(tmp_path / "output")
    write_parquet_files(inbox, table.name, rows.slice(200))
    job(spark, str(inbox), output)
    write_parquet_files(inbox, table.name, rows.slice(100, 100))
    for commit in (lambda *_: None, CommitLog.append):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(CommitLog, "append", fail_after(commit))
            job(spark, str(inbox), output)
    write_parquet_files(inbox, table.name, rows.slice(0, 100))
    assert_matches_sql(
        job(spark, str(inbox), output), connect(str(inbox)), build_statement(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name.startswith("stream_")]
)
def test_existing_output_without_checkpoint_is_rejected(
    spark, source, run, tmp_path, name
):
    output_copy = tmp_path / "copy"
    shutil.copytree(
        run(name).output, output_copy, ignore=shutil.ignore_patterns("*_checkpoint")
    )
    with pytest.raises(CheckpointMismatch):
        all_jobs()[name](spark, source, str(output_copy))


def test_table_and_checkpoint_must_be_from_same_query_and_batch(
    spark, small_source, inbox, tmp_path
):
    def run_stream(output: str):
        return sales.stream_parcel_last_sale(spark, str(inbox), str(tmp_path / output))

    rows = read(small_source, SALES)
    write_parquet_files(inbox, SALES.name, rows.slice(100))
    run_stream("now"), run_stream("another run")
    shutil.copytree(tmp_path / "now", tmp_path / "earlier")
    write_parquet_files(inbox, SALES.name, rows.slice(0, 100))
    expected = run_stream("now").collect()
    for table, checkpoint in [
        ("earlier", "now"),
        ("now", "earlier"),
        ("another run", "earlier"),
    ]:
        for run_dir, subdir in (
            (table, "last_sales"),
            (checkpoint, "last_sales_checkpoint"),
        ):
            shutil.copytree(
                tmp_path / run_dir / subdir, tmp_path / f"{table} mixed" / subdir
            )
        with pytest.raises(CheckpointMismatch):
            run_stream(f"{table} mixed")
    assert_same_rows(run_stream("earlier"), expected)


def test_new_sales_of_late_arriving_parcel_are_counted(
    spark, small_source, inbox, tmp_path
):
    def append_row(table, row: dict) -> None:
        rows = pa.Table.from_pylist([row], read(small_source, table).schema)
        write_parquet_files(inbox, table.name, rows)

    sale = {"parcelid": 1, "transactiondate": date(2017, 1, 1)}
    append_row(SALES, {"row_key": 1, **sale})
    assert sales.stream_county_monthly_error(spark, str(inbox), str(tmp_path)).isEmpty()
    append_row(PROPERTIES, {"parcelid": 1, "id": 1, "fips": 6037.0})
    append_row(SALES, {"row_key": 2, **sale})
    assert (
        sales.stream_county_monthly_error(spark, str(inbox), str(tmp_path))
        .first()
        .n_sales
        == 1
    )


def test_fences_are_not_refitted_and_batch_replay_is_idempotent(
    spark, small_source, inbox, tmp_path, monkeypatch
):
    rows = read(small_source, SALES)
    output = str(tmp_path / "output")
    write_parquet_files(inbox, SALES.name, rows)
    initial = sales.stream_outlier_routing(spark, str(inbox), output).collect()
    outlier_fields = {"logerror": 3.0, "transactiondate": date(2017, 1, 1)}
    outliers = [{"row_key": -index, **outlier_fields} for index in range(5000)]
    write_parquet_files(inbox, SALES.name, pa.Table.from_pylist(outliers, rows.schema))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(sales, "append_batch", fail_after(sales.append_batch))
        sales.stream_outlier_routing(spark, str(inbox), output)
    routed_df = sales.stream_outlier_routing(spark, str(inbox), output)
    assert_same_rows(
        routed_df, initial + [(sale["row_key"], 3.0, "high") for sale in outliers]
    )
    assert spark.read.parquet(f"{output}/clean").count() == sum(
        r.route == "kept" for r in initial
    )


def test_segment_model_is_not_refitted_on_restart(spark, small_source, inbox, tmp_path):
    rows = read(small_source, CUSTOMERS)
    output = str(tmp_path / "output")
    write_parquet_files(inbox, CUSTOMERS.name, rows)
    initial = customers.stream_customer_segment_scoring(
        spark, str(inbox), output
    ).collect()
    outlier = {"customer_id": 1, "age": 40, "annual_income": 1e6, "spending_score": 50}
    write_parquet_files(
        inbox, CUSTOMERS.name, pa.Table.from_pylist([outlier], rows.schema)
    )
    scored_df = customers.stream_customer_segment_scoring(spark, str(inbox), output)
    assert_same_rows(scored_df.where("customer_id <> 1"), initial)
    assert scored_df.where("customer_id = 1").first().annual_income_scaled > 1


def test_centroids_are_robust_to_sorted_input_and_restart(
    spark, small_source, inbox, tmp_path, monkeypatch
):
    rows = read(small_source, PLACES).sort_by("longitude")
    output = str(tmp_path / "output")
    write_parquet_files(inbox, PLACES.name, rows.slice(0, 1))
    assert places.stream_place_clusters(spark, str(inbox), output).count() == 1
    write_parquet_files(inbox, PLACES.name, rows.slice(1), files=3)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(CommitLog, "append", fail_after(CommitLog.append))
        places.stream_place_clusters(spark, str(inbox), output, files_per_batch=1)
    actual = np.array(
        places.stream_place_clusters(spark, str(inbox), output, 1).collect()
    )
    points = rows.to_pandas()[["latitude", "longitude"]].dropna().to_numpy()
    assert list(actual[:, 1]) == [len(points)] * 3
    assert squared_distance_matrix(points, actual[:, 2:]).min(
        axis=1
    ).sum() <= 1.05 * best_reference_cost(points, 3)


def test_centroids_are_not_published_when_grid_is_too_coarse(
    spark, small_source, tmp_path
):
    with pytest.raises(StreamingQueryException, match="raise max_cells"):
        places.stream_place_clusters(spark, small_source, str(tmp_path), max_cells=8)
    assert places.stream_place_clusters(spark, small_source, str(tmp_path)).count() == 3


def test_stream_without_input_files_returns_empty_result(spark, inbox):
    for table in (SALES, CUSTOMERS):
        (inbox / f"{table.name}.parquet").mkdir()
    assert sales.stream_parcel_last_sale(spark, str(inbox)).isEmpty()
    assert sales.stream_outlier_routing(spark, str(inbox)).isEmpty()
    assert customers.stream_customer_segment_scoring(spark, str(inbox)).isEmpty()
    profile_df = customers.stream_customer_profile(spark, str(inbox))
    assert [row.n_filled for row in profile_df.collect()] == [0, 0, 0]


def test_jobs_sharing_output_directory_use_separate_checkpoints(
    spark, small_source, tmp_path
):
    for name in ("stream_parcel_last_sale", "stream_county_monthly_error"):
        result_df = all_jobs()[name](spark, small_source, str(tmp_path))
        assert_matches_sql(result_df, connect(small_source), build_statement(name))


def test_incremental_extract_tracks_latest_sales_of_parcel(
    spark, table, small_source, tmp_path
):
    parcel_id = (
        connect(small_source).sql(build_statement("residential_roll")).fetchall()[0][0]
    )
    extract = IncrementalExtract(spark, small_source, str(tmp_path))

    def merge_sale_and_get_keys(row_key: int, sale_date: date) -> set[int]:
        extract.merge(table(SALES.schema, [(row_key, parcel_id, 0.1, sale_date)]))
        return {row.row_key for row in extract.read().collect()}

    assert merge_sale_and_get_keys(1, date(2017, 3, 1)) == {1}
    assert merge_sale_and_get_keys(2, date(2017, 6, 1)) == {2}
    assert merge_sale_and_get_keys(3, date(2017, 6, 1)) == {2, 3}
    assert merge_sale_and_get_keys(3, date(2017, 7, 1)) == {3}
    assert merge_sale_and_get_keys(4, date(2018, 2, 1)) == set()
    assert merge_sale_and_get_keys(5, date(2017, 9, 1)) == set()


def test_small_batch_reads_only_affected_bucket(spark, table, small_source, tmp_path):
    extract = IncrementalExtract(spark, small_source, str(tmp_path))
    extract.merge(SALES.read(spark, small_source))
    key_df = table("parcelid BIGINT", [extract.read().first().parcelid])
    (bucket_file,) = extract.table.read(key_df).inputFiles()
    # Corrupt all other buckets so that reading any of them fails the test.
    for file in tmp_path.rglob("*.parquet"):
        if not bucket_file.endswith(str(file)):
            file.write_bytes(b"unreadable")
    extract.merge(
        table(SALES.schema, [(-1, key_df.first().parcelid, 0.1, date(2018, 9, 1))])
    )
    assert [row.row_key for row in extract.table.read(key_df).collect()] == [-1]


def test_extract_merge_is_idempotent(spark, source, run):
    output = run("property_extract_merge").output
    rerun_df = property_extract_merge(spark, source, output)
    assert {row.change_kind for row in rerun_df.collect()} == {"kept"}
    stored_df = IncrementalExtract(spark, source, f"{output}/extract").read()
    assert_same_rows(stored_df, run("property_acquire").rows.collect())
