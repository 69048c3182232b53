"""Language identification by word-based backoff.

A word found in any language profile is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known character n-grams. Each text is
assigned the language with the highest total over all its words. See Jauhiainen et al., "HeLI, a
Word-Based Backoff Method for Language Identification", 2016.

Words are lower-cased runs of letters. They are counted over all labelled documents on the cluster,
and only the most frequent entries are collected to the driver. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidyacre.functions.columns import as_column
from tidyacre.llm.words import (
    character_ngrams,
    normalise_letters,
    map_texts,
    lookup_indices,
    split_words,
    text_blocks,
    sanitise_text,
)
from tidyacre.operators.joins import lookup_join
from tidyacre.sources.workspace import materialise, materialize_summary

UNDETERMINED = "und"
# Sentinel `size` for profile entries that are whole words rather than n-grams.
WHOLE_WORD_SIZE = 0
# Entries below this frequency are pruned. Entries missing from a language score a tenth of it.
MIN_FREQUENCY = 1e-6
UNSEEN_FREQUENCY = MIN_FREQUENCY / 10

_COUNTS_SCHEMA = "language string, size long, entry string, count long"


def build_language_profiles(
    docs: DataFrame,
    label_col: str = "lang",
    text_col: str = "text",
    longest_ngram: int = 4,
) -> DataFrame:
    """Compute the relative `frequency` of each word and n-gram within its `language` and `size`.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    Save the result to build a `LanguageModel` later without recomputing the counts.
    """
    labelled = docs.select(
        as_column(label_col).cast("string").alias("language"),
        sanitise_text(text_col).alias("text"),
    ).filter("language IS NOT NULL")
    words = _sum_counts(labelled.mapInArrow(_count_words, _COUNTS_SCHEMA))
    ngrams = _sum_counts(
        words.mapInArrow(partial(_count_ngrams, longest=longest_ngram), _COUNTS_SCHEMA)
    )
    counts = words.union(ngrams)
    totals = materialize_summary(
        counts.groupBy("language", "size").agg(F.sum("count").alias("total"))
    )
    return (
        lookup_join(counts, totals, ["language", "size"], spread_by="entry")
        .select(
            "language",
            "size",
            "entry",
            (col("count") / col("total")).alias("frequency"),
        )
        .filter(col("frequency") >= MIN_FREQUENCY)
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Maps entries of one size to their languages and log gains over `UNSEEN_FREQUENCY`."""

    entries: pa.Array
    languages: pa.ListArray
    gains: pa.ListArray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    levels: dict[int, _NgramIndex]

    @classmethod
    def from_profiles(
        cls, profiles: DataFrame, max_entries: int = 400_000
    ) -> LanguageModel:
        """Build a model from the `max_entries` most frequent entries; rarer words use backoff.

        The limit bounds the data collected and sent to every task, at about 30 bytes per entry.
        """
        order = (desc("frequency"), "language", "size", "entry")
        table = profiles.orderBy(*order).limit(max_entries).toArrow()
        languages = pc.unique(table["language"]).sort()
        table = table.append_column("index", pc.index_in(table["language"], languages))
        table = table.append_column(
            "gain", pc.ln(pc.divide(table["frequency"], UNSEEN_FREQUENCY))
        )
        levels = {}
        for size in pc.unique(table["size"]).to_pylist():
            grouped = table.filter(pc.field("size") == size).group_by(
                "entry", use_threads=False
            )
            postings = grouped.aggregate([("index", "list"), ("gain", "list")])
            levels[size] = _NgramIndex(
                *(column.combine_chunks() for column in postings.columns)
            )
        return cls(languages.to_pylist(), levels)

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted `language` and a confidence `score` from 0 to 1.

        The result is `und` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties, such as for an unknown script, go to the first language in sort order.
        """
        return map_texts(self._identify, text, "language string, score double")

    def _identify(self, texts: pa.Array) -> pa.Array:
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = self._evidence(texts)[has_letters]
            best_idx[has_letters] = logits.argmax(axis=1)
            score[has_letters] = 1 / np.exp(logits - logits.max(axis=1)[:, None]).sum(
                axis=1
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["language", "score"]
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Sum each text's word scores per language, damped because words are not independent."""
        words = split_words(normalise_letters(texts))
        totals = [
            np.bincount(words.row, scores[words.code], len(texts))
            for scores in self._word_scores(words.distinct)
        ]
        counts = np.bincount(words.row, minlength=len(texts))
        return np.column_stack(totals) / np.sqrt(np.maximum(counts, 1))[:, None]

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for size in sorted(
            self.levels, key=lambda size: (size != WHOLE_WORD_SIZE, -size)
        ):
            level = self.levels[size]
            entries = words.take(unscored)
            word_idx = np.arange(len(unscored))
            if size != WHOLE_WORD_SIZE:
                entries, word_idx = character_ngrams(entries, size)
            entry_idx = lookup_indices(entries, level.entries)
            word_idx = word_idx[entry_idx >= 0]
            entry_idx = entry_idx[entry_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            languages = level.languages.take(entry_idx)
            word_idx = word_idx[pc.list_parent_indices(languages).to_numpy()]
            gains = (
                level.gains.take(entry_idx).flatten().to_numpy()
                / match_counts[word_idx]
            )
            np.add.at(
                scores, (languages.flatten().to_numpy(), unscored[word_idx]), gains
            )
            unscored = unscored[match_counts == 0]
        return scores


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        for language in pc.unique(block["language"]):
            texts = block["text"].filter(pc.equal(block["language"], language))
            words = split_words(normalise_letters(texts))
            vocab_size = len(words.distinct)
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, vocab_size),
                    "size": pa.repeat(WHOLE_WORD_SIZE, vocab_size),
                    "entry": words.distinct,
                    "count": np.bincount(words.code),
                }
            )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    for words in batches:
        for size in range(1, longest + 1):
            ngrams, word_idx = character_ngrams(words["entry"], size)
            ngram_counts = pa.table(
                {
                    "language": words["language"].take(word_idx),
                    "size": pa.repeat(size, len(ngrams)),
                    "entry": ngrams,
                    "count": words["count"].take(word_idx),
                }
            ).filter(pc.field("entry") != " ")
            grouped = ngram_counts.group_by(
                ["language", "size", "entry"], use_threads=False
            )
            totals = grouped.aggregate([("count", "sum")])
            yield from totals.rename_columns(ngram_counts.column_names).to_batches()


def _sum_counts(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy("language", "size", "entry")
    return materialise(grouped.agg(F.sum("count").alias("count")))
