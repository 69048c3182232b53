"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidyacre.operators.relational import dedupe_column_names
from tidyacre.session import estimated_bytes, create_local_df

MAX_LOOKUP_BYTES = 16 * 2**20

# Fraction of rows sampled to detect hot keys. Affects partition balance, never the result.
SKEW_SAMPLE_FRACTION = 0.01
# A key is hot if its rows exceed this fraction of an average shuffle partition.
HOT_KEY_PARTITION_FRACTION = 1 / 4
# Target size of each salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_PARTITION_FRACTION = 1 / 16


def join_many_to_one(
    facts: DataFrame,
    dimensions: Sequence[DataFrame],
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to dimension tables of any size that have at most one row per join key.

    Hot keys are salted with a hash of `spread_by`, a column that distinguishes their rows, and the
    matching dimension row is replicated to each salt bucket. The salt is deterministic, so task
    retries are safe. All dimensions share a single shuffle of `facts`. Salting is skipped if every
    dimension is within Spark's auto-broadcast threshold, since `facts` is then not shuffled.

    Hot keys are detected from a sample of `facts` unless `key_counts` is provided.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    join_keys = list(keys)
    threshold = (
        facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if any(estimated_bytes(dimension) > threshold for dimension in dimensions):
        hot_keys = find_hot_keys(facts, keys, key_counts)
        if hot_keys is not None:
            salt = pmod(xxhash64(spread_by), "_slices").cast("int")
            all_salts = explode(sequence(lit(0), col("_slices") - 1))
            facts = (
                _with_salt_bucket_count(facts, hot_keys, keys)
                .withColumn("_salt", salt)
                .drop("_slices")
            )
            dimensions = [
                _with_salt_bucket_count(dimension, hot_keys, keys)
                .withColumn("_salt", all_salts)
                .drop("_slices")
                for dimension in dimensions
            ]
            join_keys.append("_salt")
    for dimension in dimensions:
        facts = facts.join(dimension, join_keys, how)
    return facts.drop("_salt")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (`_slices`), or None if there are none.

    Null is treated as a regular key. The threshold allows at most four hot keys per shuffle
    partition, regardless of table size. `counts` must have the key columns followed by a count.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if counts is None:
        counts = (
            df.select(*keys).sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
        )
    counts = counts.toDF(*keys, "_n")
    partition_ratio = col("_n") * num_partitions / counts.agg(F.sum("_n")).scalar()
    hot_keys = counts.filter(
        (col("_n") > 1) & (partition_ratio > HOT_KEY_PARTITION_FRACTION)
    ).select(
        *keys,
        ceil(partition_ratio / SALT_BUCKET_PARTITION_FRACTION)
        .cast("int")
        .alias("_slices"),
    )
    rows = hot_keys.collect()
    return create_local_df(df.sparkSession, rows, hot_keys.schema) if rows else None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table that has one row per key and is expected to be small.

    Broadcasts it if it is within `MAX_LOOKUP_BYTES`; otherwise falls back to `join_many_to_one`.
    """
    if estimated_bytes(lookup_df) <= MAX_LOOKUP_BYTES:
        return df.join(broadcast(lookup_df), list(keys), how)
    return join_many_to_one(df, [lookup_df], keys, spread_by, how)


def attach_columns(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Left-join the columns of `other` to `df` on a key that is unique in both.

    All rows of `df` are preserved, and its columns take precedence when names collide.
    """
    return dedupe_column_names(df.join(other, key, "left"))


def _with_salt_bucket_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = [f"_hot_{position}" for position in range(len(keys))]
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, aliases)]
    joined_df = df.join(
        broadcast(hot_keys.toDF(*aliases, "_slices")), conditions, "left"
    ).drop(*aliases)
    return joined_df.withColumn("_slices", coalesce("_slices", lit(1)))
