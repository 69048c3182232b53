"""Deterministic train / validation / test splits, stored in a `split` column.

Rows are assigned by a seeded hash of their key. Unlike `randomSplit`, the assignment is independent
of row order and partitioning, and is stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, when, xxhash64

from tidyacre.functions.columns import as_column
from tidyacre.operators.order_statistics import order_statistics

TRAIN, VALIDATE, TEST = SPLITS = ("train", "validate", "test")
SEED = 123
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.3


def split_sizes(
    count: int,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = VALIDATION_FRACTION,
) -> dict[str, int]:
    """Return the row count of each split.

    `test_fraction` applies to all rows and `val_fraction` to the remainder. Both sizes round up.
    """
    n_test = math.ceil(count * _as_fraction(test_fraction))
    n_val = math.ceil((count - n_test) * _as_fraction(val_fraction))
    return {TRAIN: count - n_test - n_val, VALIDATE: n_val, TEST: n_test}


def split_exact(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Assign splits that exactly match `split_sizes`. `key` must be unique and non-null.

    Avoids a sort by searching only for the two hash thresholds, in passes that read just the key.
    The thresholds are close to those of `split_stable`, so two passes suffice for a trillion rows.
    Distinct BIGINT keys have no hash collisions, so there are no ties at a threshold.
    """

    def get_threshold_ranks(count: int) -> list[int]:
        sizes = split_sizes(count, test_fraction, val_fraction)
        return [sizes[TEST] - 1, sizes[TEST] + sizes[VALIDATE] - 1]

    key_hash = _draw(key, seed)
    expected_thresholds = list(
        map(float, _expected_hash_thresholds(test_fraction, val_fraction))
    )
    ranked = order_statistics(
        df.select(key_hash.alias("value")), [], get_threshold_ranks, expected_thresholds
    ).get(())
    thresholds = (
        [ranked.at[rank] for rank in get_threshold_ranks(ranked.count)]
        if ranked
        else [0, 0]
    )
    return df.withColumn("split", _assign_split(key_hash, *thresholds))


def split_stable(
    df: DataFrame,
    key: str,
    seed: int = SEED,
    test_fraction: float = TEST_FRACTION,
    val_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Assign splits using fixed hash thresholds.

    Sizes are approximate, but adding or removing rows never changes another row's split. No scan
    is needed, so this also works on streaming DataFrames.
    """
    thresholds = _expected_hash_thresholds(test_fraction, val_fraction)
    return df.withColumn("split", _assign_split(_draw(key, seed), *thresholds))


def only(df: DataFrame, split: str) -> DataFrame:
    """Filter to one split and drop the `split` column."""
    return df.filter(col("split") == split).drop("split")


def split_shapes(df: DataFrame) -> DataFrame:
    """Return `n_rows` and `n_columns` for all three splits, including empty ones."""
    counts_df = df.agg(*(count_if(col("split") == name).alias(name) for name in SPLITS))
    shapes_df = counts_df.unpivot([], list(SPLITS), "split", "n_rows")
    return shapes_df.withColumn("n_columns", lit(len(df.columns) - 1))


def segment_table_names(segments: Sequence[str]) -> list[str]:
    """Return a `<split>_<segment>` table name for every combination, in split order."""
    return [f"{split}_{segment}" for split in SPLITS for segment in segments]


def assign_segment_tables(
    df: DataFrame, column: str, segments: Sequence[str]
) -> DataFrame:
    """Add a `table_name` column (see `segment_table_names`) and drop rows outside `segments`."""
    segment = as_column(column)
    assigned_df = df.withColumn("table_name", concat_ws("_", "split", segment))
    return assigned_df.filter(segment.isin(*segments))


def _expected_hash_thresholds(test_fraction: float, val_fraction: float) -> list[int]:
    """Return the expected upper hash bounds of the test and validation splits."""
    test_prob = _as_fraction(test_fraction)
    holdout_prob = test_prob + (1 - test_prob) * _as_fraction(val_fraction)
    return [math.floor(prob * 2**64) - 2**63 for prob in (test_prob, holdout_prob)]


def _draw(key: str, seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), as_column(key))


def _assign_split(key_hash: Column, test_max: int, val_max: int) -> Column:
    return (
        when(key_hash <= test_max, TEST)
        .when(key_hash <= val_max, VALIDATE)
        .otherwise(TRAIN)
    )


def _as_fraction(fraction: float) -> Fraction:
    if not 0 < fraction < 1:
        raise ValueError(f"a share must lie strictly between 0 and 1: {fraction}")
    return Fraction(str(fraction))
