"""Compare the study's chart data cell by cell with a pandas reference implementation."""

import numpy as np
import pandas as pd

from tests.support import assert_same_rows


def reference_histogram(values: np.ndarray) -> list[tuple]:
    low, high = values.min(), values.max()
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_indices = np.minimum((10 * (values - low) / (high - low)).astype(int), 9)
    edges = np.linspace(low, high, 11)
    return [
        (n, None, edges[n], edges[n + 1], int((bin_indices == n).sum()))
        for n in range(10)
    ]


def test_train_histograms(run):
    prepared_df = run("property_prep_explore").rows.drop("row_key")
    homes, expected = prepared_df.toPandas(), []
    train = homes[homes.split == "train"]
    for name, dtype in prepared_df.drop("split").dtypes:
        values = train[name].dropna()
        if dtype == "string":
            categories = enumerate(sorted(set(homes[name].dropna())))
            bins = [
                (n, label, None, None, int((values == label).sum()))
                for n, label in categories
            ]
        else:
            numbers = (
                values.to_numpy().astype("datetime64[D]") if dtype == "date" else values
            )
            bins = reference_histogram(np.asarray(numbers).astype(float))
        expected += [(name, *bin_row, len(train)) for bin_row in bins]
    assert_same_rows(run("property_train_histograms").rows, expected)


def test_cluster_map(run):
    scaled_df = run("property_explore_scaled").rows.select(
        "row_key", "longitude_scaled", "latitude_scaled"
    )
    homes = run("property_county_clusters").rows.toPandas().merge(scaled_df.toPandas())
    homes = homes.dropna(subset=["longitude", "latitude"])
    cells = [
        np.floor(homes[name] * 100).astype(int) for name in ("longitude", "latitude")
    ]
    expected = []
    for key, group in homes.groupby([homes.county.fillna("other"), *cells]):
        train = group[group.split == "train"]
        train_stats = (None, None, None)
        if len(train):
            (cluster,) = set(train.cluster_id)
            train_stats = (
                int(cluster),
                train.longitude_scaled.mean(),
                train.latitude_scaled.mean(),
            )
        expected.append((*key, len(group), len(train), *train_stats))
    assert_same_rows(run("property_cluster_map").rows, expected)


def test_error_by_year_and_decade(run):
    homes = run("property_prep_explore").rows.toPandas()
    cells = pd.concat(
        [homes.year_built_binned, homes.year_built, homes.log_error * 50], axis=1
    )
    cells = np.floor(cells.dropna()).astype(int).assign(train=homes.split == "train")
    counts = cells.groupby(list(cells)[:3]).train.agg(["size", "sum"]).reset_index()
    assert_same_rows(run("error_year_decade_grid").rows, counts.to_numpy().tolist())
