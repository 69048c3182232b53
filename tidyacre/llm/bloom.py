"""Bloom filters built and probed with DataFrame functions only.

Each key hashes to one cell and sets three of its 21 lanes. While counting duplicates, a cell is a
64-bit integer with a 3-bit counter per lane, and the cells form a distributed table that grows with
the input. The broadcast filter needs only one bit per lane, so three cells are packed into a word,
and cells are folded together with bitwise OR to fit a size limit. Folding adds false positives but
never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from tidyacre.llm.rows import unique_column_name
from tidyacre.sources.workspace import materialise

# At two bytes per key, the false positive rate is about 2%.
MAX_FILTER_BYTES = 128 * 2**20
KEYS_PER_WORD = 4

LANES, LANE_BITS, PROBES = 21, 3, 3
ALL_LANES_MASK = sum(1 << LANE_BITS * lane for lane in range(LANES))
WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `word_count` words, stored as a (page, words) table. Empty pages are omitted."""

    pages: DataFrame
    word_count: int

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` by `key` into possible matches and definite non-matches, without a shuffle."""
        digest_col, page_col, words_col = (
            unique_column_name(df, name) for name in ("digest", "page", "words")
        )
        hashed = df.withColumn(digest_col, xxhash64(key))
        pages = self.pages.toDF(page_col, words_col)
        word_index, mask = _word_and_mask(
            col(digest_col), _lane_mask(col(digest_col)), self.word_count
        )
        word = get(words_col, (word_index % WORDS_PER_PAGE).cast("int"))
        might_contain = (_page_index(word_index) == col(page_col)) & (
            word.bitwiseAND(mask) == mask
        )
        return tuple(
            hashed.join(broadcast(pages), might_contain, how).drop(digest_col)
            for how in ("left_semi", "left_anti")
        )


def build_key_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of at most `max_bytes` containing every key in `df`."""
    cells = df.select(xxhash64(key).alias("cell")).withColumn(
        "lanes", _lane_mask(col("cell"))
    )
    return _fold_into_filter(cells, max_bytes // 8)


def build_duplicate_key_filter(
    df: DataFrame, key: Column, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter of at most `max_bytes` containing every duplicate key in `df`.

    Summing a cell's lane masks updates all its counters at once and allows partial aggregation
    before the shuffle. A duplicate key has a count of at least two in each of its lanes. If a cell
    has enough keys to overflow a counter, every used lane is treated as a duplicate.
    """
    word_count = _floor_power_of_two(df.count() // 2)
    digest = col("digest")
    counters = (
        df.select(xxhash64(key).alias("digest"))
        .groupBy(pmod(digest, lit(LANE_BITS * word_count)).alias("cell"))
        .agg(
            count("*").alias("keys"),
            try_sum(_lane_mask(digest)).alias("counts"),
            bit_or(_lane_mask(digest)).alias("used"),
        )
    )
    above_one = shiftright("counts", 1).bitwiseOR(shiftright("counts", 2))
    lanes = when(col("keys") < 2**LANE_BITS, above_one.bitwiseAND(ALL_LANES_MASK))
    duplicate_cells = counters.select(
        "cell", lanes.otherwise(col("used")).alias("lanes")
    )
    duplicate_cells = materialise(duplicate_cells.filter(bit_count("lanes") >= PROBES))
    return _fold_into_filter(duplicate_cells, min(word_count, max_bytes // 8))


def _fold_into_filter(cells: DataFrame, max_words: int) -> BloomFilter:
    word_count = _floor_power_of_two(min(2 * cells.count() // KEYS_PER_WORD, max_words))
    word_index, mask = _word_and_mask(col("cell"), col("lanes"), word_count)
    entry = struct(col("word") % WORDS_PER_PAGE, "bits")
    offsets = sequence(lit(0).cast("long"), lit(WORDS_PER_PAGE - 1))
    words = transform(
        offsets, lambda offset: zeroifnull(try_element_at("filled", offset))
    )
    pages = (
        cells.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy(_page_index(col("word")).alias("page"))
        .agg(map_from_entries(collect_list(entry)).alias("filled"))
        .select("page", words.alias("words"))
    )
    return BloomFilter(materialise(pages), word_count)


def _lane_mask(digest: Column) -> Column:
    """Return a mask with the lowest bit set in three lanes, one in each third of a cell."""
    span = LANES // PROBES
    lanes = (pmod(F.hash(digest, lit(n)), lit(span)) + n * span for n in range(PROBES))
    bits = (_shift_left(lit(1).cast("long"), lane * LANE_BITS) for lane in lanes)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _word_and_mask(
    cell: Column, lanes: Column, word_count: int
) -> tuple[Column, Column]:
    """Return a cell's word index and bit mask. A hash and its cell index give the same result."""
    shift = pmod(cell, lit(LANE_BITS)).cast("int")
    return pmod(cell, lit(word_count)), _shift_left(lanes, shift)


def _page_index(word_index: Column) -> Column:
    return floor(word_index / WORDS_PER_PAGE)


def _shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit.bit_length() - 1, 0)
