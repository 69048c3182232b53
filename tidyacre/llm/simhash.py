"""Near-duplicate detection using SimHash and multi-index hashing.

Texts are scanned once to compute 64-bit fingerprints. The fingerprints are deduplicated, linked
when they are within a small Hamming distance, and grouped into connected components. The search is
exact: it produces the same groups as an all-pairs comparison.

Null or blank text has fingerprint zero, which is linked like any other. Empty input gives an empty
result. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing",
2012.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    call_function,
    col,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tidyacre.functions.columns import as_column
from tidyacre.llm.bloom import MAX_FILTER_BYTES, build_key_filter
from tidyacre.llm.components import connected_components
from tidyacre.llm.rows import first_per_key, text_or_empty, unique_column_name
from tidyacre.operators.joins import join_many_to_one
from tidyacre.sources.workspace import materialise

HASH_SEED = 42
SHINGLES_PER_BLOCK = 2**15

# Two 32-bit segments give roughly one fingerprint per bucket for up to billions of documents.
SEGMENTS, SEGMENT_BITS = 2, 32


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, `fingerprint` (as a long) and `component_id` for each row of `docs`.

    `component_id` is the smallest id reachable through fingerprints that differ in at most
    `max_distance` bits, and is null only if all those ids are null. Duplicate rows are preserved
    and get the same result. Other columns are ignored.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    doc_fingerprints = materialise(
        docs.select(as_column(id_col).alias("id"), fingerprint)
    )
    distinct = materialise(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )

    roots = connected_components(
        link_fingerprints(distinct.select("fingerprint"), max_distance)
    )
    linked = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint")
    min_ids = linked.groupBy("root").agg(F.min("id").alias("id"))
    component_ids = join_many_to_one(
        linked.drop("id"), [min_ids], ["root"], "fingerprint"
    ).drop("root")
    labels = (
        distinct.unionByName(component_ids)
        .groupBy("fingerprint")
        .agg(F.min("id").alias("label"))
    )
    return join_many_to_one(doc_fingerprints, [labels], ["fingerprint"], "id").select(
        col("id").alias(id_col), "fingerprint", col("label").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns regardless of their names.

    The row with the smallest id is kept, with nulls ordered last. Rows with the same id and text
    are deduplicated. A Bloom filter lets documents without duplicates skip the shuffle.
    """
    doc_id = as_column(id_col)
    text = text_or_empty(text_col)
    key = struct(doc_id.isNull(), doc_id.alias("id"), xxhash64(text))
    keyed = docs.select(key.alias("key"), text.alias("text"))
    duplicate_keys = materialise(
        group_near_duplicates(keyed, "key", "text", shingle_words, max_distance)
        .groupBy("key", (col("key") != col("component_id")).alias("dropped"))
        .count()
        .filter("dropped OR count > 1")
    )
    candidates, passthrough = build_key_filter(
        duplicate_keys, col("key"), max_filter_bytes
    ).split(docs, key)
    key_col = unique_column_name(docs, "key")
    candidates = first_per_key(
        candidates.withColumn(key_col, key), col(key_col), doc_id
    )
    keys_to_drop = duplicate_keys.filter("dropped")
    return passthrough.union(
        candidates.join(
            keys_to_drop, candidates[key_col] == keys_to_drop["key"], "anti"
        ).drop(key_col)
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a full text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 64
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct fingerprints within `max_distance` bits.

    By the pigeonhole principle, close fingerprints are even closer in at least one segment. Each
    fingerprint probes a small Hamming ball in each segment's index, and the candidates are
    verified against the full distance.

    Buckets larger than `max_bucket_size` would make the join quadratic, so each is replaced by a
    sentinel row. Fingerprints that match one are linked by `_link_through_hubs`, which is also
    exact.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    a, b = col("a"), col("b")
    segment_buckets = array(*(_bucket(b, lit(segment)) for segment in range(SEGMENTS)))
    entries = fingerprints.toDF("b").withColumn("bucket", explode(segment_buckets))
    hot_buckets = (
        entries.groupBy("bucket").count().filter(col("count") > max_bucket_size)
    )
    sentinels = materialise(hot_buckets.select("bucket"))
    index = entries.join(sentinels, "bucket", "anti").unionByName(
        sentinels, allowMissingColumns=True
    )

    # A pair that spans two buckets only needs to be probed from the lower one.
    segment = col("segment")
    flip_mask = col("flips")
    probes = (
        fingerprints.toDF("a")
        .select(
            "a", posexplode(_segment_probe_masks(max_distance)).alias("segment", "ball")
        )
        .select("a", "segment", explode("ball").alias("flips"))
        .withColumn("probed", _bucket(a.bitwiseXOR(flip_mask), segment))
        .filter(col("probed") >= _bucket(a, segment))
    )
    within_distance = bit_count(a.bitwiseXOR(b)).between(1, max_distance)
    join_condition = (col("probed") == col("bucket")) & (b.isNull() | within_distance)
    matches = materialise(probes.join(index, join_condition).select("a", "b"))
    hot_fingerprints = matches.filter(b.isNull()).select("a").distinct()
    return matches.filter(b.isNotNull()).union(
        _link_through_hubs(hot_fingerprints, max_distance)
    )


def _link_through_hubs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect close fingerprints in linear time, without pairwise comparisons.

    Two fingerprints are close if and only if some 64-bit point is within half the distance of both.
    All fingerprints within range of such a point are linked to one of them, the point's hub.
    """

    def explode_hamming_ball(radius: int) -> DataFrame:
        with_masks = fingerprints.withColumn(
            "flips", explode(_hamming_ball_masks(range(64), radius))
        )
        return with_masks.select("a", col("a").bitwiseXOR(col("flips")).alias("point"))

    hub_radius = max_distance // 2
    hubs = explode_hamming_ball(hub_radius).groupBy("point").agg(F.min("a").alias("b"))
    return (
        explode_hamming_ball(max_distance - hub_radius)
        .join(hubs, "point")
        .filter("a != b")
        .select("a", "b")
    )


def _segment_probe_masks(max_distance: int) -> Column:
    """Return the XOR masks of the Hamming ball to probe in each segment.

    A fingerprint outside all these balls differs in at least `max_distance + 1` bits.
    """
    return array(
        *(
            _hamming_ball_masks(
                range(n * SEGMENT_BITS, (n + 1) * SEGMENT_BITS),
                (max_distance - n) // SEGMENTS,
            )
            for n in range(SEGMENTS)
        )
    )


def _hamming_ball_masks(bits: Iterable[int], radius: int) -> Column:
    """Return all masks with at most `radius` of the given bits set."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    masks = np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)
    return expr(
        f"CAST(array({', '.join(f'{mask}L' for mask in masks)}) AS array<bigint>)"
    )


def _bucket(fingerprint: Column, segment: Column) -> Column:
    """Encode a segment's index and value as a single long bucket key."""
    shifted = call_function("shiftrightunsigned", fingerprint, segment * SEGMENT_BITS)
    return shifted.bitwiseAND(2**SEGMENT_BITS - 1) * SEGMENTS + segment


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(block := np.fromiter(islice(hashes, SHINGLES_PER_BLOCK), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(block)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
