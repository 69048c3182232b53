import csv
from datetime import date, datetime
from itertools import product
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan, settings
from tidyacre.operators.outliers import Fence
from tidyacre.operators.scaling import MinMaxScaler
from tidyacre.sources import workspace
from tidyacre.sources.cache import read_cache, read_through_cache
from tidyacre.sources.catalog import CUSTOMERS, PLACES, PROPERTIES
from tidyacre.sources.commits import load_fitted, save_fitted
from tidyacre.sources.csv_files import read_csv, read_written_csv, write_csv
from tidyacre.sources.database import read_query
from tidyacre.sources.sinks import write_table
from tidyacre.sources.stored_table import VersionedTable


def make_failing_df(spark):
    return spark.range(100, numPartitions=2).selectExpr(
        "if(id < 99, id, raise_error('cut')) AS id"
    )


def test_cache_round_trip_preserves_values_and_types(spark, table, tmp_path):
    timestamp = datetime(2017, 3, 26, 2, 30, 0, 123456)
    rows = [
        (t, 2**63 - 1, 0.1 + 0.2, date(2017, 1, 2), timestamp, True, t)
        for t in EDGE_CASE_TEXTS
    ]
    rows += [(None,) * 7, ("x", -(2**63), -inf, None, None, False, None)]
    for number, day in (
        (5e-324, date.min),
        (2e23, date(1582, 10, 10)),
        (1.7e308, date.max),
    ):
        rows.append(("edge", 0, number, day, None, None, None))
    df = table(
        "a STRING, b BIGINT, c DOUBLE, d DATE, e TIMESTAMP_NTZ, f BOOLEAN, g STRING",
        rows,
    )
    read_through_cache(spark, str(tmp_path), lambda: df)
    cached_df = read_cache(spark, str(tmp_path))
    assert cached_df.dtypes == df.dtypes
    assert sorted(map(tuple, cached_df.collect()), key=str) == sorted(rows, key=str)


def test_cache_round_trip_preserves_special_characters(spark, table, tmp_path):
    characters = 'a ,"\\\n\r\t\0#\ufeff\u2028'
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product(characters, repeat=size)
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = table("first STRING, number INT, last STRING", rows)
    assert_same_rows(read_through_cache(spark, str(tmp_path), lambda: df), rows)


def test_single_column_cache_preserves_null_and_blank_rows(spark, table, tmp_path):
    df = table("a STRING", ["x", None, "", " "])
    assert_same_rows(read_through_cache(spark, str(tmp_path), lambda: df), df.collect())


def test_cache_hit_skips_source_and_refresh_reloads_it(spark, tmp_path):
    path = str(tmp_path)
    assert read_through_cache(spark, path, lambda: spark.range(3)).count() == 3
    assert (
        read_through_cache(
            spark, path, lambda: pytest.fail("the source was read")
        ).count()
        == 3
    )
    assert (
        read_through_cache(spark, path, lambda: spark.range(0), refresh=True).count()
        == 0
    )
    assert read_cache(spark, path).count() == 0


def test_cache_ignores_partial_writes(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(Exception, match="cut"):
        read_through_cache(spark, path, lambda: make_failing_df(spark))
    assert read_cache(spark, path) is None
    read_through_cache(spark, path, lambda: spark.range(3))
    with pytest.raises(Exception, match="cut"):
        read_through_cache(spark, path, lambda: make_failing_df(spark), refresh=True)
    assert read_cache(spark, path).count() == 3


def test_exported_files_are_standard_csv(spark, table, tmp_path):
    df = table(
        "text STRING, x DOUBLE", [(text, nan) for text in [*EDGE_CASE_TEXTS, None]]
    ).coalesce(1)
    write_csv(spark.range(5), str(tmp_path))
    write_csv(df, str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [
            ["text", "x"],
            *([t, ""] for t in [*EDGE_CASE_TEXTS, ""]),
        ]
    reloaded_df = read_written_csv(spark, str(tmp_path), df.schema)
    assert [row.text for row in reloaded_df.collect()] == [
        text or None for text in [*EDGE_CASE_TEXTS, None]
    ]


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    # Synthetic file whose last row determines three of the column types.
    (tmp_path / "a.csv").write_text(
        "whole,real,flag,code,void,note\n"
        "1,2,True,01,NA,plain\n"
        "N/A,null,,02,,NULL\n"
        '-3,1e-3,false,3D,NaN,"a, ""b"""\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [t for _, t in df.dtypes] == ["bigint", "double", "boolean"] + ["string"] * 3
    assert df.collect() == [
        (1, 2.0, True, "01", None, "plain"),
        (None, None, None, "02", None, None),
        (-3, 0.001, False, "3D", None, 'a, "b"'),
    ]


def test_source_directory_supports_csv_files(spark, tmp_path):
    # Synthetic file with two places.
    (tmp_path / "places.csv").write_text(
        'Name,Latitude,Longitude,Language\r\n"007, Upper",1, 2.5,French\r\nNA,N/A,,null\r\n'
    )
    places_df = PLACES.read(spark, str(tmp_path))
    assert places_df.schema == PLACES.schema
    assert places_df.collect() == [("007, Upper", 1.0, 2.5, "French"), (None,) * 4]


def test_common_null_markers_do_not_break_numeric_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,nan\nn/a,2.5\n#N/A,None\n")
    assert read_csv(spark, str(tmp_path)).collect() == [
        (1, None),
        (None, 2.5),
        (None, None),
    ]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    # Synthetic files with one place each.
    csv_dir = tmp_path / "places.csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        "place_name,LONGITUDE,note,latitude,Language\nA,20,-,10,French\n"
    )
    assert PLACES.read(spark, str(tmp_path)).collect() == [("A", 10.0, 20.0, "French")]
    (csv_dir / "b.csv").write_text(
        "place_name,latitude,note,longitude,Language\nB,10,-,20,French\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        PLACES.read(spark, str(tmp_path)).collect()
    with pytest.raises(KeyError, match="lacks columns: main_language"):
        read_csv(spark, str(csv_dir / "a.csv"), PLACES.schema)


def test_properties_export_preserves_codes_resembling_null_markers(
    spark, source, tmp_path
):
    df = PROPERTIES.read(spark, source).filter(
        "propertyzoningdesc IN ('NA', 'null', 'NaN', '007')"
    )
    write_csv(df, f"{tmp_path}/{PROPERTIES.name}.csv")
    assert df.count() >= 4
    assert_same_rows(PROPERTIES.read(spark, str(tmp_path)), df.collect())


def test_predicate_is_pushed_down_and_excludes_nan(spark, source, embedded_database):
    predicate = col("annual_income") > 90
    columns = ["customer_id", "annual_income"]
    expected = (
        CUSTOMERS.read(spark, source).filter(predicate).select(*columns).collect()
    )
    file_df = CUSTOMERS.read(spark, source, columns, predicate)
    assert "GreaterThan(annual_income,90.0)" in get_physical_plan(file_df)
    assert_same_rows(file_df, expected)
    CUSTOMERS.read(spark, source).write.jdbc(embedded_database, CUSTOMERS.name)
    jdbc_df = CUSTOMERS.read(spark, embedded_database, columns, predicate)
    assert_same_rows(spark.read.parquet(*jdbc_df.inputFiles()), expected)


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "part-0.parquet").read_text() == "keep me"


def test_jdbc_source_matches_file_source(spark, source, embedded_database):
    customers_df = CUSTOMERS.read(spark, source)
    customers_df.write.jdbc(embedded_database, CUSTOMERS.name)
    jdbc_df = CUSTOMERS.read(spark, embedded_database)
    assert len(jdbc_df.inputFiles()) > 1
    assert jdbc_df.dtypes == customers_df.dtypes
    assert_same_rows(jdbc_df, customers_df.collect())


def test_partitioned_jdbc_read_returns_all_rows_and_hides_password(
    spark, table, embedded_database
):
    # Dummy credentials; the embedded database accepts any.
    credentials = {
        "spark.tidyacre.jdbc.user": "app",
        "spark.tidyacre.jdbc.password": "made-up-word",
    }
    table("N BIGINT", [None, 1, 5, 5, 90]).write.jdbc(embedded_database, "numbers")
    with settings(spark, credentials):
        df = read_query(
            spark, embedded_database, "SELECT n FROM numbers", "N", connections=4
        )
    assert_same_rows(df, [(None,), (1,), (5,), (5,), (90,)])
    assert "made-up-word" not in get_physical_plan(df)
    assert read_query(
        spark, embedded_database, "SELECT n FROM numbers WHERE n < 0", "N"
    ).isEmpty()


def test_versioned_table_applies_upserts_and_deletes_across_compaction(
    spark, table, tmp_path
):
    target = VersionedTable(spark, str(tmp_path), ["key"], buckets=1, max_change_sets=3)
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: "c", 3: "d"}, [1]),
        ({1: "e"}, [3]),
        ({}, [2]),
        ({4: "f"}, [9]),
    ]
    expected, snapshots = {}, []
    for batch_id, (upserts, deletes) in enumerate(batches):
        upserts_df = table("key INT, v STRING", upserts.items())
        target.merge(upserts_df, table("key INT", deletes), batch_id)
        expected = {
            key: v for key, v in (expected | upserts).items() if key not in deletes
        }
        snapshots.append((target.read(), expected))
        assert target.last_batch() == batch_id
    for snapshot_df, expected_rows in snapshots:
        assert_same_rows(snapshot_df, expected_rows.items())
    unused = target.unused_folders()
    assert len(unused) == 4
    assert not any(
        folder in file for folder in unused for file in target.read().inputFiles()
    )


def test_small_merges_read_and_rewrite_only_affected_bucket(spark, table, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ["id"])
    key_df = spark.range(7, 8)
    target.replace(spark.range(1000).withColumn("v", lit(0)))
    initial_files = set(target.read().inputFiles())
    (bucket_file,) = target.read(key_df).inputFiles()
    for version in range(1, 12):
        target.merge(key_df.withColumn("v", lit(version)))
    assert initial_files - set(target.read().inputFiles()) == {bucket_file}
    assert (
        target.read(key_df).collect() == [(7, 11)]
        and len(target.read(key_df).inputFiles()) == 2
    )
    assert target.read().agg(count("*"), F.sum("v")).first() == (1000, 11)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), ["id"])
    target.replace(spark.range(200, 203))
    with pytest.raises(Exception, match="cut"):
        target.merge(make_failing_df(spark), spark.range(200, 201))
    assert_same_rows(target.read(), [(200,), (201,), (202,)])


def test_fitted_objects_round_trip(spark, tmp_path):
    path = str(tmp_path / "odd [name] *")
    assert load_fitted(spark, path, Fence) is None
    for fence in (Fence("x"), Fence("y", 0.1 + 0.2, 1, -inf, 2)):
        save_fitted(spark, path, fence)
        assert load_fitted(spark, path, Fence) == fence
    with pytest.raises(TypeError):
        load_fitted(spark, path, MinMaxScaler)


def test_intermediate_tables_are_materialised_in_shared_directory(spark):
    shared_dir = Path(workspace.shared_folder(spark).removeprefix("file:"))
    assert all(
        str(shared_dir) in file
        for file in workspace.materialise(spark.range(3)).inputFiles()
    )
    assert not workspace.materialize_summary(spark.range(3), max_rows=3).inputFiles()
    over_limit_df = workspace.materialize_summary(spark.range(4), max_rows=3)
    assert over_limit_df.inputFiles() and over_limit_df.count() == 4


def test_cached_unpersists_on_exit_unless_already_persisted(spark):
    with workspace.cached(spark.range(17)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk
    persisted_df = spark.range(17).persist()
    with workspace.cached(spark.range(17)):
        pass
    assert persisted_df.storageLevel.useDisk
    persisted_df.unpersist()


def test_shared_directory_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.shared_folder(session) == "hdfs:///shared/tidyacre"
