"""Test clustering jobs against a reference k-means implementation on the same points."""

import numpy as np
import pandas as pd
from pytest import approx

from tests.support import (
    assert_good_clustering,
    assert_same_rows,
    best_reference_cost,
    squared_distance_matrix,
    reference_kmeans,
)
from tidyacre.operators.clustering.kmeans import Clustering
from tidyacre.plans.customers import FEATURE_COLUMNS
from tidyacre.sources.commits import load_fitted

SCALED_TOLERANCE, DEGREE_TOLERANCE = 0.001, 0.01
LOCATION = ["latitude", "longitude"]


def min_max(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna().astype(float)
    return (pdf - pdf.min()) / (pdf.max() - pdf.min())


def extract_centres(pdf: pd.DataFrame) -> np.ndarray:
    centres = (
        pdf.dropna(subset="cluster_id")
        .filter(regex="cluster_id|centre_")
        .drop_duplicates()
    )
    assert sorted(centres.cluster_id) == list(range(len(centres)))
    return centres.sort_values("cluster_id").filter(like="centre_").to_numpy()


def assert_good_elbow(
    pdf: pd.DataFrame, points: pd.DataFrame, tolerance: float
) -> None:
    assert sorted(pdf.k.unique()) == [1, 2, 3, 4, 5, 6]
    assert pdf.sort_values("k").wcss.is_monotonic_decreasing
    assert (pdf.n_rows == len(points)).all()
    for k, clusters in pdf.sort_values("cluster_id").groupby("k"):
        labels, distances = assert_good_clustering(
            points, extract_centres(clusters), k, tolerance
        )
        assert list(clusters.n_members) == list(np.bincount(labels))
        assert list(clusters.wcss) == approx([distances.sum()] * k)


def test_customer_segments(run, expected):
    points = min_max(
        expected("customer_acquire").set_index("customer_id")[list(FEATURE_COLUMNS)]
    )
    result = run("customer_segments").rows.toPandas().set_index("customer_id")
    assert len(result) == len(points)
    result = result.loc[points.index]
    assert np.allclose(result.filter(like="_scaled"), points)
    labels, _ = assert_good_clustering(
        points, extract_centres(result), 5, SCALED_TOLERANCE
    )
    assert (result.cluster_id == labels).all()


def test_customer_segment_profiles(run, expected):
    customers = (
        run("customer_segments").rows.toPandas().merge(expected("customer_acquire"))
    )
    customers["female"] = customers.gender.map({"Female": 1, "Male": 0})
    segments = customers.groupby("cluster_id")
    expected_profiles = pd.concat(
        [segments.size(), segments[[*FEATURE_COLUMNS, "female"]].mean()], axis=1
    )
    assert_same_rows(
        run("customer_segment_profiles").rows, expected_profiles.itertuples()
    )


def test_customer_elbow(run, expected):
    points = min_max(expected("customer_acquire")[list(FEATURE_COLUMNS)])
    assert_good_elbow(
        run("customer_segment_elbow").rows.toPandas(), points, SCALED_TOLERANCE
    )


def test_streaming_customer_segments_match_batch(run, expected):
    stream_df = run("stream_customer_segment_scoring").rows
    batch_df = run("customer_segments").rows
    batch_by_id = {row[0]: row for row in batch_df.select(*stream_df.columns).collect()}
    ids = expected("customer_acquire").customer_id
    assert_same_rows(
        stream_df, [batch_by_id.get(key, (key, None, None, None, None)) for key in ids]
    )


def test_place_elbow(run, expected):
    points = expected("place_language_clusters")[[*LOCATION, "language_code"]].dropna()
    assert_good_elbow(run("place_elbow").rows.toPandas(), points, DEGREE_TOLERANCE)


def test_geographic_clusters(spark, run, expected):
    job = run("place_geo_clusters")
    lines = expected("place_csv_ingest")
    result = job.rows.toPandas()
    assert sorted(result.line_no) == sorted(lines[lines.status == "ok"].line_no)
    with_coords = result.dropna(subset=LOCATION)
    labels, _ = assert_good_clustering(
        with_coords[LOCATION], extract_centres(result), 3, DEGREE_TOLERANCE
    )
    assert (
        with_coords.cluster_id == labels
    ).all() and result.cluster_id.count() == len(with_coords)
    in_bounds = (with_coords.latitude.abs() <= 90) & (
        with_coords.longitude.abs() <= 180
    )
    assert (
        spark.read.parquet(f"{job.output}/cluster_map").toPandas().n_rows.sum()
        == in_bounds.sum()
    )


def test_mixed_clusters(spark, run, expected):
    job = run("place_mixed_clusters")
    features = [*LOCATION, "language_code"]
    result = job.rows.toPandas()
    assert len(result) == len(expected("place_language_clusters"))
    complete_rows = result.dropna(subset=features)
    labels, costs = assert_good_clustering(
        complete_rows[features], extract_centres(result), 2, DEGREE_TOLERANCE
    )
    assert (
        complete_rows.cluster_id == labels
    ).all() and result.squared_distance.count() == len(complete_rows)
    assert np.allclose(complete_rows.squared_distance, costs)
    assert load_fitted(spark, f"{job.output}/clustering", Clustering).wcss == approx(
        costs.sum()
    )


def test_warm_start(run, expected):
    places = expected("place_language_clusters").dropna(subset=LOCATION)
    points = places[LOCATION].to_numpy()
    centres, labels = reference_kmeans(
        points, places.groupby("language_code")[LOCATION].mean()
    )
    costs = np.bincount(labels, np.square(points - centres[labels]).sum(axis=1))
    expected_rows = zip(range(3), np.bincount(labels), *centres.T, costs)
    assert_same_rows(run("place_warm_start_clusters").rows, expected_rows)


def test_streaming_kmeans_cost_is_close_to_reference(run, expected):
    points = expected("place_language_clusters")[LOCATION].dropna().to_numpy()
    result = run("stream_place_clusters").rows.toPandas()
    centres = extract_centres(result)
    assert list(result.n_points) == [len(points)] * 3
    assert centres.tolist() == sorted(centres.tolist())
    assert squared_distance_matrix(points, centres).min(
        axis=1
    ).sum() <= 1.05 * best_reference_cost(points, 3)


def test_city_territories(run, expected):
    parcels = expected("parcel_locations")
    initial_centres = parcels.groupby("regionidcity")[["y", "x"]].mean()
    centres, labels = reference_kmeans(
        parcels[["y", "x"]].to_numpy(), initial_centres, iterations=10
    )
    same_city_labels = labels[initial_centres.index[labels] == parcels.regionidcity]
    counts = (
        np.bincount(assignments, minlength=len(initial_centres))
        for assignments in (labels, same_city_labels)
    )
    assert_same_rows(
        run("city_territory_clusters").rows,
        zip(initial_centres.index, *counts, *centres.T),
    )


def test_home_clusters_per_county(run, expected):
    features = ["yearbuilt", "bedroomcnt", "bathroomcnt"]
    points = min_max(
        expected("roll").merge(expected("counties")).set_index("county")[features]
    )
    result = run("county_home_clusters").rows.toPandas().sort_values("cluster_id")
    assert set(result.county) == {"LA", "OC", "VC"}
    for county, clusters in result.groupby("county"):
        county_points = points.loc[county]
        labels, distances = assert_good_clustering(
            county_points, extract_centres(clusters), 3, SCALED_TOLERANCE
        )
        assert list(clusters.n_members) == list(np.bincount(labels))
        assert list(clusters.county_rows) == [len(county_points)] * 3
        assert list(clusters.wcss) == approx([distances.sum()] * 3)


def test_county_clusters_minimise_wcss(run, expected):
    result = run("property_county_clusters").rows.toPandas()
    homes = result.merge(expected("property_prep_explore"), on=["row_key", "split"])
    train = homes[homes.split == "train"]
    assert (
        len(homes) == len(result)
        and result.cluster_id.count() == train.cluster_id.count()
    )
    points = train[["county_vc", "county_oc"]]
    centres = points.groupby(train.cluster_id).mean()
    labels, distances = assert_good_clustering(points, centres, 2, 1e-12)
    assert (train.cluster_id == labels).all()
    assert distances.sum() == approx(
        expected("property_county_elbow").set_index("k").wcss[2]
    )
    assert result.county_mapped.equals(result.county.map({"LA": 0, "OC": 1, "VC": 2}))
