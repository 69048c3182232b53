"""Exact deduplication by two-pass Bloom filtering, with DataFrame functions only.

The first pass builds a filter of the hashes that may occur more than once. In the second, only rows
that match the filter are shuffled and compared by SHA-256; the rest are known to be unique. The
filter size bounds the broadcast. A smaller filter shuffles more rows but gives the same result.

Texts are compared without normalisation, and null is treated as an empty string. Empty input gives
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, spark_partition_id, unhex

from tidyacre.functions.columns import as_column
from tidyacre.llm.bloom import MAX_FILTER_BYTES, build_duplicate_key_filter
from tidyacre.llm.rows import first_per_key, text_or_empty
from tidyacre.sources.workspace import materialise


def group_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: Column | str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and binary `sha256` for each row of `docs`.

    The largest id in each group of identical texts is kept, with null ids ranked last. Rows with
    the same id and text each count towards `group_size` and get the same `kept` flag. Other columns
    are ignored. Pass an expression as `text` to normalise before comparing.
    """
    digests = materialise(
        docs.select(
            as_column(id_col).alias("id"),
            _sha256(text).alias("sha256"),
            spark_partition_id().alias("part"),
        )
    )
    key = col("sha256")
    candidates, unique = build_duplicate_key_filter(
        digests, key, max_filter_bytes
    ).split(digests, key)

    # Pre-aggregate by input partition to avoid skew from large groups; only subtotals are combined.
    group_window = Window.partitionBy("sha256")
    group_stats = (
        candidates.groupBy("sha256", "part")
        .agg(F.max("id").alias("id"), count("*").alias("size"))
        .select(
            "sha256",
            "part",
            F.max("id").over(group_window).alias("keep_id"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    singletons = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(
        candidates.join(group_stats, ["sha256", "part"])
    ).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        "sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: Column | str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate `docs` by text, preserving all columns regardless of their names.

    The row with the largest id is kept, with null ids ranked last. If several rows have the same id
    and text, only one is kept.
    """
    key = text_or_empty(text)
    candidates, unique = build_duplicate_key_filter(docs, key, max_filter_bytes).split(
        docs, key
    )
    return unique.union(
        first_per_key(candidates, _sha256(text), as_column(id_col).desc())
    )


def _sha256(text: Column | str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))
