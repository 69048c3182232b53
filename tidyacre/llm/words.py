"""Tokenisation helpers for batches of text, using Arrow and NumPy arrays.

These helpers run on executors. They process blocks of a few megabytes and handle each distinct
word only once per block. A text over the block size gets its own block and is never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tidyacre.llm.rows import text_or_empty

MAX_BLOCK_BYTES = 3 * 2**20
MAX_BLOCK_ROWS = 4096


class Words(NamedTuple):
    """Dictionary-encoded words in text order: word `i` is `distinct[code[i]]`, from `row[i]`."""

    distinct: pa.Array
    code: np.ndarray
    row: np.ndarray


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls and invalid UTF-8 so the text is safe for Arrow's string functions."""
    return make_valid_utf8(text_or_empty(text))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, dtype: str
) -> Column:
    """Apply `func` to blocks of texts, returning one value per text. Nulls are treated as empty."""

    @arrow_udf(dtype)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in _block_slices(texts)])

    return map_blocks(sanitise_text(text))


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `mapInArrow` batches into blocks based on the size of their `text` column."""
    return (batch[block] for batch in batches for block in _block_slices(batch["text"]))


def normalise_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace anything other than letters and combining marks with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    encoded = words.filter(non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy())


def lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or -1 if it is not found."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()


def character_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """Return all character n-grams and the index of the word each one came from.

    Words are padded with a space on both sides so that prefixes and suffixes are distinguishable.
    """
    lengths = pc.utf8_length(words).to_numpy() + 2
    utf8_bytes = np.frombuffer(f" {'  '.join(words.to_pylist())} ".encode(), np.uint8)
    # Every byte except a UTF-8 continuation byte starts a character.
    char_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    counts = np.maximum(lengths - n + 1, 0)
    starts = _concat_ranges(np.cumsum(lengths) - lengths, counts)
    widths = char_offsets[starts + n] - char_offsets[starts]
    offsets = np.append(0, np.cumsum(widths))
    data = utf8_bytes[_concat_ranges(char_offsets[starts], widths)]
    ngrams = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return ngrams.cast(words.type), np.repeat(np.arange(len(words)), counts)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _block_slices(texts: pa.Array) -> Iterator[slice]:
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(texts):
        stop_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + MAX_BLOCK_BYTES, "right")) - 1
        )
        stop = min(max(stop_by_bytes, start + 1), start + MAX_BLOCK_ROWS)
        yield slice(start, stop)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        start = stop
