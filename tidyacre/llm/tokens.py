"""Encode full texts as token ids using a `tokenizers` definition."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidyacre.llm.words import lookup_indices, split_words

# The cache holds about a million words. When full, it evicts the newer half, which contains the
# rarer words. Eviction costs time but does not affect the token ids.
MAX_REMEMBERED_BYTES = 32 * 2**20
WORDS_PER_ARRAY = 4096

# A plain word consists of Latin, Greek or Cyrillic letters with optional trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
PUNCTUATION = '!"#$%&()*+,./:;?'


class Encoder:
    """Fast, caching encoder that matches the tokenizer's output with `add_special_tokens=False`.

    A tokenizer that drops whitespace encodes words independently, so token ids are cached per word.
    Plain words are passed directly to its model, which takes a third of the time. Both
    optimisations are first validated against the tokenizer, falling back to encoding whole texts.
    """

    def __init__(
        self, definition: str, id_type: np.dtype = np.dtype(np.uint32)
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _drops_white_space(self._tokenizer)
        self._spelling = _build_normalisation_map(self._tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words = split_words(texts)
            id_lists = self._recall(words.distinct).take(words.code)
            row_idx = words.row
        else:
            id_lists = pa.array(map(self._tokenize, texts.to_pylist()), self._ids.type)
            row_idx = np.arange(len(texts))
        counts = np.bincount(
            row_idx, pc.list_value_length(id_lists).to_numpy(), len(texts)
        )
        return id_lists.flatten().to_numpy(), counts.astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for the given distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Look up cached words in the input, so the hash table is built on the smaller side.
        words = words.cast(self._words.type)
        input_idx = lookup_indices(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, *self._encode_words(uncached_words)])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        char_map = self._spelling
        model_tokenize = self._tokenizer.model.tokenize
        plain_word_regex = char_map and re.compile(
            f"([{''.join(map(chr, char_map))}]+)([{PUNCTUATION}]*)"
        )
        encode_punctuation = lru_cache(self._tokenize)

        def encode_word(word: str) -> list[int]:
            if not (match := plain_word_regex and plain_word_regex.fullmatch(word)):
                return self._tokenize(word)
            letters, punctuation = match.groups()
            return [
                token.id for token in model_tokenize(letters.translate(char_map))
            ] + encode_punctuation(punctuation)

        for start in range(0, len(words), WORDS_PER_ARRAY):
            batch = words[start : start + WORDS_PER_ARRAY].to_numpy(
                zero_copy_only=False
            )
            yield pa.array(map(encode_word, batch), self._ids.type)

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    probe = " a b  c\td\ne\vf\fg\rh . , 1 2 "
    tokens_are_single_words = all(
        [token] == token.split() for token in _added_tokens(tokenizer)
    )
    return tokens_are_single_words and _pre_tokenize(tokenizer, probe) == probe.split()


def _build_normalisation_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter to its normalised form, or return an empty map if that depends on context."""
    probe_results = {
        ord(letter): _pre_tokenize(tokenizer, f"a{letter}a") for letter in LETTERS
    }
    char_map = {
        code: parts[0][1:-1] for code, parts in probe_results.items() if len(parts) == 1
    }
    word = "".join(map(chr, char_map))
    is_consistent = all(
        _pre_tokenize(tokenizer, word + p) == [word.translate(char_map), p]
        for p in PUNCTUATION
    )
    overlaps_added_tokens = any(
        set(token) <= set(LETTERS + PUNCTUATION) for token in _added_tokens(tokenizer)
    )
    return char_map if is_consistent and not overlaps_added_tokens else {}


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]
