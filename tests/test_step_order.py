"""Test the step order of both preparation pipelines on synthetic data with hand-computed results."""

from datetime import date

from tidyacre.plans.acquisition import (
    EXTRACT_TYPES,
    MODELLING_EXCLUDED_COLUMNS,
    SPARSE_COLUMNS,
)
from tidyacre.plans.exploration import prepare_for_exploration
from tidyacre.plans.modelling import OUTLIER_COLUMNS, impute_homes, filter_homes

SCHEMA = ", ".join(map(" ".join, EXTRACT_TYPES.items()))
DEFAULTS_BY_TYPE = {"bigint": 1, "double": 1.0, "string": "x", "date": date(2017, 1, 1)}
MEASURES = (*OUTLIER_COLUMNS, "structuretaxvaluedollarcnt")


def home(key: int, **changes) -> dict:
    """Build a home record whose measures cycle 2, 3, 4 by key: quartiles 2 and 4, fences -1 and 7."""
    record = {name: DEFAULTS_BY_TYPE[dtype] for name, dtype in EXTRACT_TYPES.items()}
    record |= dict.fromkeys(SPARSE_COLUMNS) | dict.fromkeys(MEASURES, 2.0 + key % 3)
    return record | {"row_key": key, "fips": 6037.0, "yearbuilt": 1990.0} | changes


def make_sparse_home(key: int, **changes) -> dict:
    """Build a home record with only its key and measures, which both pipelines drop as sparse."""
    record = home(key, **changes)
    return dict.fromkeys(record) | {
        name: record[name] for name in ("row_key", *MEASURES)
    }


def make_extract_df(table, homes: list[dict]):
    return table(SCHEMA, [tuple(record.values()) for record in homes])


def keys(df) -> set[int]:
    return {row.row_key for row in df.select("row_key").collect()}


# Home 20 has 8 bedrooms, above the upper fence of 7 for the 12 typical homes. With the six sparse
# 8-bedroom rows included, the quartiles of all 19 are 3 and 8, and the fence rises to 15.5.
HOMES_WITH_SPARSE_ROWS = [
    *map(home, range(12)),
    home(20, bedroomcnt=8.0),
    *(make_sparse_home(key, bedroomcnt=8.0) for key in range(30, 36)),
]


def test_exploration_removes_outliers_before_dropping_sparse_rows(table):
    assert keys(
        prepare_for_exploration(make_extract_df(table, HOMES_WITH_SPARSE_ROWS))
    ) == {*range(12), 20}
    projected_df = prepare_for_exploration(
        make_extract_df(table, HOMES_WITH_SPARSE_ROWS), columns=[]
    )
    assert keys(projected_df) == {*range(12), 20}


def test_modelling_drops_sparse_rows_before_removing_outliers(table):
    extract_df = make_extract_df(table, HOMES_WITH_SPARSE_ROWS).drop(
        *MODELLING_EXCLUDED_COLUMNS
    )
    assert keys(filter_homes(extract_df).homes) == set(range(12))


def test_exploration_drops_oversized_lots_before_fitting_fences(table):
    # If included in the fit, these rows would raise the fence just as the sparse rows do.
    large_lots = [
        home(key, bedroomcnt=8.0, lotsizesquarefeet=200_000.0) for key in range(30, 36)
    ]
    extract_df = make_extract_df(table, HOMES_WITH_SPARSE_ROWS[:13] + large_lots)
    assert keys(prepare_for_exploration(extract_df)) == set(range(12))


def test_modelling_derives_features_before_imputation(table):
    homes = [
        *map(home, range(12)),
        home(20, yearbuilt=None),
        home(21, structuretaxvaluedollarcnt=None),
        home(22, regionidzip=None, unitcnt=None),
        home(23, unitcnt=2.0),
    ]
    for record in homes:
        if record["structuretaxvaluedollarcnt"]:
            record["structuretaxvaluedollarcnt"] = 100.0 + record["row_key"]
    prepared = impute_homes(
        filter_homes(make_extract_df(table, homes).drop(*MODELLING_EXCLUDED_COLUMNS))
    )
    # Homes 20 and 21 are imputed after age and value per square foot are derived. They still count
    # towards the tertiles: for 0, 100 to 111, 120 and 122, the bin edges are 103.67 and 108.33.
    tertiles = {row.row_key: row.tax_value_encoded for row in prepared.homes.collect()}
    assert tertiles == {**dict(enumerate([0] * 4 + [1] * 5 + [2] * 3)), 22: 2}
    assert prepared.fills["year_built"] == 1990
