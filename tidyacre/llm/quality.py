"""Document quality classification using k-nearest neighbours in a latent semantic space.

The features are words, word shapes and repetition counts, so all-caps text, symbol noise, menus and
keyword stuffing look similar across languages. A truncated SVD of the labelled examples projects
term frequencies to low-dimensional vectors. The example vectors are broadcast, documents are
compared with all of them in batches, and the nearest neighbours cast similarity-weighted votes.
Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tidyacre.functions.columns import as_column
from tidyacre.llm.rows import bounded_sample, fetch_texts
from tidyacre.llm.words import (
    Words,
    map_texts,
    lookup_indices,
    split_words,
    text_blocks,
    sanitise_text,
)
from tidyacre.sources.workspace import materialise

# A word shape collapses each run of capitals, other letters or digits into a single character.
WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
# Features in addition to the vocabulary: consecutive duplicate words, repeated bigrams, and a
# constant end-of-text marker.
EXTRA_FEATURE_COUNT = 3
DOCUMENTS_PER_MATMUL = 128


@dataclass(frozen=True)
class QualityModel:
    """Serialisable model holding the latent basis and the labelled examples as unit vectors."""

    vocabulary: list[str]
    basis: list[list[float]]
    examples: list[list[float]]
    labels: list[int]
    neighbours: int
    sharpness: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the weighted fraction (0 to 1) of the text's nearest examples that have label 1.

        Examples tied with the k-th neighbour are included. Null is treated as empty text, which is
        most similar to the shortest examples. The score is 0.5 if no example is similar to the
        text, including when the model has no examples.
        """
        arrays = map(np.array, (self.basis, self.examples, self.labels))
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (
                pa.array(self.vocabulary, pa.string()),
                *arrays,
                self.neighbours,
                self.sharpness,
            )
        )
        return map_texts(
            lambda texts: _predict_knn_scores(texts, *broadcast_model.value),
            text,
            "double",
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 8192,
    max_terms: int = 512,
    dimensions: int = 32,
    neighbours: int = 15,
    sharpness: float = 100.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on documents labelled 0 or 1 in `labels`, ignoring other labels and null ids.

    At most `max_examples` documents are sampled. This bounds the data collected to the driver
    (together with `max_terms`) and the broadcast size (together with `dimensions`). Votes are
    weighted by cosine similarity raised to the power `sharpness`, so a few close examples of a
    rare kind of low-quality text outweigh many distant ones.
    """
    labelled_ids = labels.select(
        as_column(id_col).alias("id"), as_column(label_col).alias("label")
    )
    sample = bounded_sample(
        labelled_ids.filter(col("label").isin(0, 1)), max_examples, seed
    )
    texts = fetch_texts(sample, docs, id_col, text_col).withColumn(
        "text", sanitise_text("text")
    )

    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "term string, documents long"
    )
    doc_frequencies = materialise(
        partial_counts.groupBy("term").agg(F.sum("documents").alias("total"))
    )
    # Split the vocabulary evenly between words and shapes, or boilerplate words would fill it.
    words, shapes = (
        doc_frequencies.filter(col("term").startswith(" ") == is_shape)
        .orderBy(desc("total"), "term")
        .limit(max_terms // 2)
        for is_shape in (False, True)
    )
    vocabulary = words.union(shapes).toArrow()["term"].combine_chunks().sort()

    weights = map_texts(
        partial(_term_weight_arrays, vocabulary=vocabulary), "text", "array<float>"
    )
    table = texts.select("id", "label", weights.alias("weights")).toArrow()
    table = table.sort_by([("id", "ascending"), ("label", "ascending")])
    matrix = (
        pc.list_flatten(table["weights"])
        .to_numpy()
        .reshape(-1, len(vocabulary) + EXTRA_FEATURE_COUNT)
    )
    matrix = matrix.astype(np.float64)
    _, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    basis = eigenvectors[:, ::-1][:, : min(dimensions, len(matrix))]
    examples = (_embed(matrix, basis).tolist(), table["label"].to_pylist())
    return QualityModel(
        vocabulary.to_pylist(), basis.tolist(), *examples, neighbours, sharpness
    )


def _predict_knn_scores(
    texts: pa.Array,
    vocabulary: pa.Array,
    basis: np.ndarray,
    examples: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
    sharpness: float,
) -> pa.Array:
    scores = np.full(len(texts), 0.5)
    if not len(labels):
        return pa.array(scores)
    vectors = _embed(_term_weights(texts, vocabulary), basis)
    kth_idx = max(len(labels) - neighbours, 0)
    for start in range(0, len(texts), DOCUMENTS_PER_MATMUL):
        block = slice(start, start + DOCUMENTS_PER_MATMUL)
        similarities = vectors[block] @ examples.T
        kth_similarity = np.partition(similarities, kth_idx, axis=1)[:, [kth_idx]]
        row_idx, neighbour_idx = np.nonzero(similarities >= kth_similarity - 1e-12)
        weights = np.maximum(similarities[row_idx, neighbour_idx], 0) ** sharpness
        total_votes = np.bincount(row_idx, weights)
        positive_votes = np.bincount(row_idx, weights * labels[neighbour_idx])
        np.divide(positive_votes, total_votes, out=scores[block], where=total_votes > 0)
    return pa.array(scores)


def _extract_terms(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased words and their shapes, which are distinguished by a leading space."""
    shapes = words
    for pattern, replacement in WORD_SHAPE_PATTERNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return pc.utf8_lower(words), pc.utf8_replace_slice(shapes, 0, 0, " ")


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per block of texts."""
    for block in text_blocks(batches):
        words = split_words(block["text"])
        for terms in _extract_terms(words.distinct):
            encoded = terms.dictionary_encode()
            term_ids = encoded.indices.to_numpy().astype(np.int64)[words.code]
            term_doc_pairs, _ = np.unique(
                term_ids * len(block) + words.row, return_counts=True
            )
            doc_counts = np.bincount(term_doc_pairs // len(block))
            yield pa.record_batch({"term": encoded.dictionary, "documents": doc_counts})


def _term_weights(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative term frequencies."""
    words = split_words(texts)
    vocab_size = len(vocabulary)
    counts = np.zeros(len(texts) * vocab_size)
    for terms in _extract_terms(words.distinct):
        term_ids = lookup_indices(terms, vocabulary)[words.code]
        counts += np.bincount(
            (words.row * vocab_size + term_ids)[term_ids >= 0], minlength=len(counts)
        )
    counts = np.column_stack(
        [counts.reshape(len(texts), vocab_size), *_extra_features(words, len(texts))]
    )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _extra_features(words: Words, texts: int) -> list[np.ndarray]:
    same_text = words.row[1:] == words.row[:-1]
    row_idx = words.row[1:][same_text]
    prev_word = words.code[:-1][same_text]
    next_word = words.code[1:][same_text]
    base = max(len(words.distinct), 1)
    bigram_keys = np.sort((row_idx * base + prev_word) * base + next_word)
    repeated_bigram_rows = (
        bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // base**2
    )
    return [
        np.bincount(row_idx[prev_word == next_word], minlength=texts),
        np.bincount(repeated_bigram_rows, minlength=texts),
        np.ones(texts),
    ]


def _term_weight_arrays(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    return pa.array(list(_term_weights(texts, vocabulary).astype(np.float32)))


def _embed(weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    vectors = weights @ basis
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
