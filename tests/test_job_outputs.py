"""Test the output tables and fitted models written by jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, get_physical_plan
from tidyacre.operators.relational import drop_null_rows
from tidyacre.operators.scaling import MinMaxScaler
from tidyacre.operators.splitting import SPLITS, split_sizes
from tidyacre.plans import (
    acquisition,
    customers,
    exploration,
    modelling,
    roll_cleaning,
    study,
)
from tidyacre.sources.cache import read_through_cache
from tidyacre.sources.catalog import LAND_USE, PROPERTIES
from tidyacre.sources.commits import load_fitted


def test_exploration_splits_have_expected_columns_and_sizes(spark, run):
    job = run("property_prep_explore")
    sizes = split_sizes(job.rows.count())
    for split in SPLITS:
        output_df = spark.read.parquet(f"{job.output}/splits/split={split}")
        assert output_df.columns == job.rows.columns[:-1]
        assert output_df.count() == sizes[split]


def test_modelling_tables_have_no_nulls(spark, run):
    job = run("property_prep_model")
    for name in ("unsplit", "splits"):
        output_df = spark.read.parquet(f"{job.output}/{name}")
        assert (
            drop_null_rows(output_df).count()
            == output_df.count()
            == job.rows.count()
            > 0
        )


def test_scaled_splits_replace_features_and_preserve_other_columns(spark, run):
    job = run("property_explore_scaled")
    unscaled_df = run("property_prep_explore").rows
    output_df = spark.read.parquet(f"{job.output}/splits")
    scaler = load_fitted(spark, f"{job.output}/scaler", MinMaxScaler)
    assert list(scaler.columns) == list(exploration.COLUMNS_TO_SCALE)
    assert_same_rows(output_df, scaler.transform(unscaled_df).collect())


def test_rows_with_an_infinite_feature_are_quarantined(spark, run):
    job = run("property_model_scaled")
    prepared_df = run("property_prep_model").rows
    quarantined_df = spark.read.parquet(f"{job.output}/quarantine")
    assert quarantined_df.count() == prepared_df.count() - job.rows.count() > 0


@pytest.mark.parametrize(
    "name",
    [
        "property_county_tables",
        "property_county_tables_scaled",
        "property_model_county_tables",
    ],
)
def test_county_partitions_are_readable_independently(spark, run, name):
    job = run(name)
    partition_dirs = sorted(Path(job.output, "county_tables").glob("table_name=*"))
    assert len(partition_dirs) == 9
    output_df = spark.read.parquet(str(partition_dirs[0]))
    assert {"county", "split", "tax_amount"} <= set(output_df.columns)
    assert (
        output_df.count() == job.rows.where("split = 'test' AND county = 'LA'").count()
    )


def test_exploration_report_profiles_only_train_split(spark, run):
    report_dir = run("property_exploration_report").output
    train = (
        run("property_prep_explore")
        .rows.where("split = 'train'")
        .drop("split")
        .toPandas()
    )

    def read_report(name):
        return spark.read.parquet(f"{report_dir}/{name}").toPandas()

    assert read_report("split_shapes").set_index("split").n_rows["train"] == len(train)
    assert dict(read_report("null_counts").set_index("column_name").n_missing) == dict(
        train.isna().sum()
    )
    counts_by_column = {
        **read_report("histograms").groupby("column_name").n_values.sum(),
        **read_report("value_counts").groupby("column_name").n_rows.sum(),
    }
    assert counts_by_column == dict(train.count())
    with_log_error = train.dropna(subset="log_error")
    for group_column, count in (
        read_report("error_boxes").groupby("grouped_by").n_values.sum().items()
    ):
        assert count == with_log_error[group_column].count()
    for feature, count in (
        read_report("error_scatter").groupby("feature").n_rows.sum().items()
    ):
        assert count == with_log_error[feature].count()
    with_coords = with_log_error.dropna(subset=["latitude", "longitude"])
    assert read_report("error_map").n_rows.sum() == len(with_coords)
    assert sorted(read_report("labelled_train").row_key) == sorted(train.row_key)
    assert (
        list(read_report("preview").sort_values("row_no").row_key)
        == sorted(train.row_key)[:5]
    )
    for name in ("county_elbow", "best_features"):
        standalone_df = run(f"property_{name}").rows
        assert_same_rows(
            spark.read.parquet(f"{report_dir}/{name}"), standalone_df.collect()
        )


def test_best_features_are_returned_in_candidate_order(run):
    scores_df, names = study.best_features(
        run("property_prep_explore").rows.where("split = 'train'")
    )
    selected = {row.feature for row in scores_df.collect() if row.selected}
    assert names == [name for name in study.CANDIDATE_FEATURES if name in selected]
    assert len(names) == 3


def test_pruned_and_complete_outputs_match_reports(spark, run):
    pruning_job = run("sparse_pruning")
    complete_rows_job = run("complete_rows_after_pruning")
    retained_columns = [
        row.column_name for row in pruning_job.rows.collect() if row.kept
    ]
    pruned_df = spark.read.parquet(f"{pruning_job.output}/pruned")
    complete_df = spark.read.parquet(f"{complete_rows_job.output}/complete")
    assert (
        pruned_df.columns
        == complete_df.columns
        == [c for c in PROPERTIES.columns if c in retained_columns]
    )
    assert pruned_df.count() == pruning_job.rows.first().rows_kept
    assert (
        complete_df.count()
        == complete_rows_job.rows.where("outcome = 'complete'").count()
    )


def test_sparse_pruning_drops_all_columns_for_key_only_rows(spark, table, tmp_path):
    key_only_rows = [(key, key, *[None] * 33) for key in range(4)]
    table(PROPERTIES.schema, key_only_rows).write.parquet(
        f"{tmp_path}/{PROPERTIES.name}.parquet"
    )
    report_df = roll_cleaning.sparse_pruning(spark, str(tmp_path), f"{tmp_path}/output")
    assert {(row.kept, row.rows_kept) for row in report_df.collect()} == {(False, 0)}
    assert spark.read.parquet(f"{tmp_path}/output/pruned").isEmpty()


def test_land_use_dummies_are_stored_as_columns(spark, run):
    job = run("land_use_dummies")
    encoded = spark.read.parquet(f"{job.output}/encoded").toPandas()
    counts = job.rows.toPandas().hot_column.value_counts()
    assert dict(encoded.filter(like="propertylandusedesc_").sum()) == dict(counts)


def test_land_uses_differing_only_in_case_get_distinct_dummy_columns(
    spark, table, tmp_path
):
    land_uses = list(enumerate(["Bungalow", "Condominium", "condominium"]))
    table(LAND_USE.schema, land_uses).write.parquet(
        f"{tmp_path}/{LAND_USE.name}.parquet"
    )
    parcels = [(key, key, *[None] * 32, key) for key, _ in land_uses]
    table(PROPERTIES.schema, parcels).write.parquet(
        f"{tmp_path}/{PROPERTIES.name}.parquet"
    )
    result_df = roll_cleaning.land_use_dummies(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    encoded_by_parcel = {
        row.parcelid: row
        for row in spark.read.parquet(f"{tmp_path}/output/encoded").collect()
    }
    dummy_names = dict(spark.read.parquet(f"{tmp_path}/output/dummy_names").collect())
    assert len({name.lower() for name in dummy_names.values()}) == 2
    for row in result_df.where("parcelid > 0").collect():
        assert row.hot_column == dummy_names[row.propertylandusedesc]
        assert encoded_by_parcel[row.parcelid][row.hot_column] == 1
    with pytest.raises(ValueError, match="more than 2 values"):
        roll_cleaning.land_use_dummies(spark, str(tmp_path), max_categories=2)


def test_saved_scaler_reproduces_output_without_refitting(spark, source, run):
    job = run("roll_minmax_scaling")
    scaler = load_fitted(spark, f"{job.output}/scaler", MinMaxScaler)
    scaled_df = scaler.attach(PROPERTIES.read(spark, source)).select(
        "parcelid", *scaler.scaled_names
    )
    assert_same_rows(scaled_df, job.rows.drop("in_fit").collect())


def test_malformed_lines_are_quarantined_with_raw_text(spark, run, database):
    job = run("place_csv_ingest")
    raw_lines = dict(database.sql("FROM place_lines").fetchall())
    malformed_rows = job.rows.where("status <> 'ok'").collect()
    assert_same_rows(
        spark.read.parquet(f"{job.output}/quarantine"),
        [(row.line_no, raw_lines[row.line_no], row.status) for row in malformed_rows],
    )


def test_rerun_overwrites_splits(spark, source, tmp_path):
    customers.customer_modeling(spark, source, str(tmp_path))
    row_count = customers.customer_modeling(
        spark, source, str(tmp_path), scale=True
    ).count()
    output_df = spark.read.parquet(f"{tmp_path}/splits")
    assert output_df.count() == row_count
    assert output_df.where("split = 'train'").agg(
        F.min("age"), F.max("age")
    ).first() == (0, 1)
    shapes_df = spark.read.parquet(f"{tmp_path}/split_shapes")
    assert_same_rows(
        shapes_df, [(split, size, 5) for split, size in split_sizes(row_count).items()]
    )


def test_cached_extract_loads_without_source(spark, source, run, tmp_path):
    cache_dir = str(tmp_path / "cache")
    missing_source = str(tmp_path / "nowhere")
    acquisition.property_acquire_model(spark, source, cache_dir)
    assert not Path(cache_dir).exists()
    acquisition.property_acquire(spark, source, cache_dir)
    for job in (acquisition.property_acquire, acquisition.property_acquire_model):
        cached_df = job(spark, missing_source, cache_dir)
        uncached_df = run(job.__name__).rows
        assert cached_df.dtypes == uncached_df.dtypes
        assert_same_rows(cached_df, uncached_df.collect())
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        acquisition.property_acquire_model(
            spark, missing_source, cache_dir, use_cache=False
        )


def test_exploration_caches_full_extract(spark, source, run, tmp_path):
    scores_df = study.property_best_features(spark, source, str(tmp_path))
    assert_same_rows(scores_df, run("property_best_features").rows.collect())
    cached_df = acquisition.property_acquire(spark, "unused", str(tmp_path))
    assert cached_df.count() == run("property_acquire").rows.count()


def test_exploration_pushes_down_lot_size_filter_and_prunes_columns(
    spark, source, monkeypatch
):
    materialise = exploration.materialise
    captured_dfs = []
    monkeypatch.setattr(
        exploration,
        "materialise",
        lambda df: captured_dfs.append(df) or materialise(df),
    )
    exploration.load_exploration_homes(spark, source, None, ["county"])
    assert "LessThan(lotsizesquarefeet,200000.0)" in get_physical_plan(captured_dfs[0])
    assert len(captured_dfs[0].columns) == 9


def test_pruned_columns_are_restored_as_typed_nulls(spark, run, tmp_path):
    null_columns = dict.fromkeys(["fips", "yearbuilt"], lit(None).cast("double"))
    cache_dir = str(tmp_path / "cache")
    read_through_cache(
        spark, cache_dir, lambda: run("property_acquire").rows.withColumns(null_columns)
    )
    prepared_df = exploration.property_prep_explore(
        spark, "unused", str(tmp_path), cache_dir
    )
    assert prepared_df.dtypes == run("property_prep_explore").rows.dtypes
    assert prepared_df.agg(F.count("county"), F.count("year_built_binned")).first() == (
        0,
        0,
    )
    assert "county" not in spark.read.parquet(f"{tmp_path}/splits").columns


def test_pruning_required_column_raises_with_column_name(run):
    extract_df = run("property_acquire_model").rows.withColumn(
        "unitcnt", lit(None).cast("double")
    )
    with pytest.raises(KeyError, match="unitcnt"):
        modelling.filter_homes(extract_df)
