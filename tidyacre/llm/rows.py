"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tidyacre.functions.columns import as_column, deduplicate_names
from tidyacre.sources.workspace import materialise


def text_or_empty(text: Column | str) -> Column:
    return coalesce(as_column(text), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return deduplicate_names([*df.columns, name])[-1]


def uniform(seed: int, *keys: Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def first_per_key(df: DataFrame, key: Column, order_by: Column) -> DataFrame:
    """Return the first row per key. Each task shuffles only one row per key, avoiding skew."""
    rank_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample the `size` rows with the lowest hashes from a narrow table, however it is partitioned.

    Filtering before the sort limits the rows sent to a single task to roughly `size`, regardless
    of the number of partitions.
    """
    sample_key = uniform(seed, *map(as_column, df.columns))
    fraction = (1.25 * size + 200) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(size)


def fetch_texts(
    examples: DataFrame, docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Materialise (id, label, text) rows for an (id, label) sample from `bounded_sample`.

    Ids with no matching document are dropped. If an id has several texts, the maximum is used.
    """
    texts = docs.select(
        as_column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    matched = texts.join(broadcast(examples), "id")
    return materialise(matched.groupBy("id", "label").agg(F.max("text").alias("text")))
