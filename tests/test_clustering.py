from math import inf, nan

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from tests.support import (
    assert_good_clustering,
    assert_same_rows,
    squared_distance_matrix,
    get_physical_plan,
    disable_broadcast_joins,
)
from tidyacre.operators.clustering import kmeans, seeding, territories
from tidyacre.operators.clustering.silhouette import with_silhouette

XY = ["x", "y"]


def make_blobs(n_clusters: int, dimensions: int = 2, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 12, (n_clusters, dimensions))
    return np.repeat(centres, 150, axis=0) + rng.normal(
        size=(n_clusters * 150, dimensions)
    )


@pytest.fixture
def plane(table):
    return lambda points: table("x DOUBLE, y DOUBLE", map(tuple, points))


def test_elbow_sweep_with_three_distinct_points(table):
    df = table("x DOUBLE", [0, 0, 1, 1, 10, 10, None, nan, inf])
    sweep = kmeans.fit_kmeans_sweep(df, ["x"], kmeans.ELBOW_KS)
    assert [model.wcss for model in sweep.values()] == approx(
        [364 / 3, 1, 0, 0, 0, 0], abs=1e-12
    )
    assert sweep[6].centres == [[0], [1], [10]]
    labels = [row.cluster_id for row in sweep[2].assign(df).collect()]
    assert labels == [0, 0, 0, 0, 1, 1, None, None, None]


def test_clusters_few_distinct_points_optimally(plane):
    model = kmeans.fit_kmeans(plane([(0, 0)] + [(0, 1)] * 1000 + [(1, 0)] * 100), XY, 2)
    assert model.sizes == [1000, 101]


def test_returns_no_clusters_without_valid_points(plane):
    model = kmeans.fit_kmeans(plane([(nan, 1)]), XY, 3)
    assert (len(model.centres), model.wcss) == (0, 0)
    assert model.assign(plane([(1, 1)]), ["cx", "cy"]).first() == (
        1,
        1,
        None,
        None,
        None,
        None,
    )


def test_fit_is_as_good_as_mllib_and_independent_of_order_and_partitioning(plane):
    points = make_blobs(5)
    model = kmeans.fit_kmeans(plane(points), XY, 5)
    assert_good_clustering(points, model.centres, 5, 5e-4)
    refitted_model = kmeans.fit_kmeans(plane(points[::-1]).repartition(3), XY, 5)
    assert np.allclose(refitted_model.centres, model.centres, rtol=0, atol=1e-12)
    vectors = VectorAssembler(inputCols=XY, outputCol="features").transform(
        plane(points)
    )
    assert model.wcss <= 1.001 * KMeans(k=5, seed=1).fit(vectors).summary.trainingCost


def test_finds_all_clusters_despite_extreme_outlier(plane):
    points = np.vstack([make_blobs(3), [[1e9, -1e9]]])
    assert_good_clustering(
        points, kmeans.fit_kmeans(plane(points), XY, 4).centres, 4, 5e-4
    )


def test_separates_points_closer_than_grid_resolution(table):
    model = kmeans.fit_kmeans(table("x DOUBLE", [-180, 0.3, 0.1 + 0.2]), ["x"], 3)
    assert model.centres == [[-180], [0.3], [0.1 + 0.2]]


def test_clusters_high_dimensional_points(table):
    points = make_blobs(4, dimensions=20)
    df = table(", ".join(f"f{axis} DOUBLE" for axis in range(20)), map(tuple, points))
    assert_good_clustering(
        points, kmeans.fit_kmeans(df, df.columns, 4).centres, 4, 5e-4
    )


def test_adds_centres_when_seeding_returns_fewer_than_k(plane):
    points = np.array([(0, 0), (0, 1), (5, 0), (5, 1), (20, 0), (20, 1)])
    sweep = kmeans.fit_kmeans_sweep(
        plane(points), XY, [2, 3], kmeans.KMeansSettings(max_cells=2)
    )
    assert sweep[3].centres == [[0, 0.5], [5, 0.5], [20, 0.5]]


def test_raises_when_fit_does_not_converge(plane):
    single_iteration_settings = kmeans.KMeansSettings(
        max_iterations=1, max_cells=9, max_grids=1
    )
    with pytest.raises(RuntimeError, match="not settled after 1 iterations"):
        kmeans.fit_kmeans(plane(make_blobs(6)), XY, 4, single_iteration_settings)


def test_reaggregating_summary_preserves_total_sum_of_squares(plane):
    points = make_blobs(5) + 1e7
    summary = kmeans.point_table(plane(points), XY)
    for max_cells in (100, 10):
        seeds = seeding.seed_centres(
            summary, [1], kmeans.KMeansSettings(max_cells=max_cells)
        )
        assert seeds.cost + seeds.hidden == approx(
            points.var(axis=0).sum() * len(points)
        )
        summary = seeds.summary


def test_warm_start_preserves_centre_order_and_empty_clusters(plane):
    df = plane([(0, 0), (2, 0), (5, 0), (10, 0)])
    model = kmeans.fit_kmeans_from(df, XY, [(10, 0), (99, 99), (0, 0)])
    assert model.centres == [[7.5, 0], [99, 99], [1, 0]]
    assert (model.sizes, model.costs) == ([2, 0, 2], [12.5, 0, 2])
    single_iteration_model = kmeans.fit_kmeans_from(
        df, XY, [(0, 0), (1, 0)], max_iterations=1
    )
    assert single_iteration_model.costs == approx([0, np.var([2, 5, 10]) * 3])


def test_silhouette_matches_pairwise_reference(run):
    rows = run("customer_segment_silhouette").rows
    segments = run("customer_segments").rows.select(rows.columns[:5])
    assert_same_rows(rows.select(segments.columns), segments.collect())
    customers = rows.toPandas()
    points = customers.iloc[:, 1:4].to_numpy()
    labels = customers.cluster_id.to_numpy()
    for row, distances in zip(
        customers.itertuples(), squared_distance_matrix(points, points)
    ):
        same_cluster = labels == row.cluster_id
        cohesion = distances[same_cluster].sum() / (same_cluster.sum() - 1)
        separation, label = min(
            (distances[labels == n].mean(), n) for n in set(labels[~same_cluster])
        )
        assert row[-4:] == approx(
            (
                cohesion,
                label,
                separation,
                (separation - cohesion) / max(cohesion, separation),
            )
        )


def test_silhouette_handles_singletons_single_cluster_and_empty_input(table):
    df = table("x DOUBLE, cluster_id INT", [(0, 0), (2, 0), (10, 1)])
    expected = [
        (0.0, 0, 4.0, 1, 100.0, 0.96),
        (2.0, 0, 4.0, 1, 64.0, 0.9375),
        (10.0, 1, 0.0, 0, 82.0, 0.0),
    ]
    assert_same_rows(with_silhouette(df, ["x"]), expected)
    assert with_silhouette(df.where("x = 10"), ["x"]).collect() == [
        (10, 1, 0, None, None, None)
    ]
    assert with_silhouette(df.limit(0), ["x"]).isEmpty()


def test_cluster_assignment_avoids_python_udfs_and_shuffles(spark):
    plan = get_physical_plan(
        kmeans.Clustering(["id"], [[0.0], [9.0]]).assign(spark.range(10))
    )
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("max_shipped", [1000, 5], ids=["shipped", "grid"])
def test_nearest_centre_is_exact_for_both_lookup_strategies(table, max_shipped):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 12, (25, 2)).astype(float)
    points = np.vstack([rng.integers(-3, 15, (300, 2)), [[40, -30]]]).astype(float)
    labelled = territories.attach_nearest(
        table(
            "id INT, x DOUBLE, y DOUBLE",
            [(i, *point) for i, point in enumerate(points)],
        ),
        table(
            "centre INT, centre_x DOUBLE, centre_y DOUBLE",
            [(label, *centre) for label, centre in enumerate(centres)][::-1],
        ),
        "id",
        max_shipped,
    )
    assert "NestedLoop" not in get_physical_plan(
        labelled
    ) and "Cartesian" not in get_physical_plan(labelled)
    expected = enumerate(squared_distance_matrix(points, centres).argmin(axis=1))
    assert_same_rows(labelled.select("id", "centre"), expected)


def test_salts_skewed_grid_cell(spark, table, monkeypatch):
    materialise, plans = territories.materialise, []
    monkeypatch.setattr(
        territories,
        "materialise",
        lambda df: plans.append(get_physical_plan(df)) or materialise(df),
    )
    points = spark.range(5000).selectExpr("id", "id / 1e4 AS x", "0D AS y")
    centres = table(
        "centre INT, centre_x DOUBLE, centre_y DOUBLE", [(0, 0, 0), (1, 100, 100)]
    )
    with disable_broadcast_joins(spark):
        labelled = territories.attach_nearest(points, centres, "id", max_shipped=1)
    assert labelled.where("centre = 0").count() == 5000
    assert "_salt" in plans[-1]


def test_null_group_keys_produce_no_territories(table):
    points = table("id INT, city INT, x DOUBLE, y DOUBLE", [(1, None, 0, 0)])
    centres = territories.group_centres(points, "city")
    assert territories.attach_nearest(points, centres, "id").first().centre is None
    assert territories.refine_groups(points, "city", "id", 2).isEmpty()
    assert territories.grouping_inertia(points, ["city"]).collect() == [
        ("city", 0, 0, 0, 0)
    ]
