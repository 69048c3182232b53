"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields toxic examples but few clean ones. Non-negative PU learning needs no negative
labels: it estimates the loss on clean texts as the loss on all texts minus the contribution of
toxic ones, and clamps that estimate at zero. See Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.

The model is linear over binary features called cues: words and word prefixes that Spark extracts
from the examples. Weights are non-negative, so adding harmless text cannot lower a toxicity score.
Scoring is a single pass over each full text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, explode, greatest, lit

from tidyacre.functions.columns import as_column
from tidyacre.llm.rows import bounded_sample, fetch_texts
from tidyacre.llm.words import (
    normalise_letters,
    map_texts,
    split_words,
    text_blocks,
    sanitise_text,
)

PREFIX_LENGTHS = range(3, 8)
# Minimum number of toxic examples per candidate cue, and number of top cues taken per example.
LEAST_EXAMPLES, NOMINATIONS = 3, 24
MAX_CANDIDATES = 100_000

STEPS, LEARNING_RATE = 400, 0.1
# The logit of a text without cues.
BIAS = -4.0
# L1 penalty per unit of weight, relative to the cost of one false negative.
WEIGHT_PENALTY = 0.05
# Fraction of cue occurrences dropped in each step, so that each cue is predictive on its own.
DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Cues and their weights. Every cue starts with a space; whole-word cues also end with one."""

    cues: list[str]
    weights: list[float]

    def score(self, text: Column | str = "text") -> Column:
        """Return a score from 0 to 1, where 0.5 or more means toxic.

        Null and empty texts score near 0, like any other text without a cue.
        """
        return map_texts(
            partial(self._score, matcher=_build_matcher(self.cues)), text, "double"
        )

    def _score(self, texts: pa.Array, matcher: ahocorasick.Automaton) -> pa.Array:
        row_idx, cue_idx = _flatten_with_row_indices(_find_cues(texts, matcher))
        return pa.array(
            _sigmoid(
                BIAS + np.bincount(row_idx, np.take(self.weights, cue_idx), len(texts))
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_toxic: int = 5_000,
    max_unlabelled: int = 25_000,
    max_cues: int = 4_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on `docs`, given confirmed toxic ids in `positives` and the toxic class prior `prior`.

    Samples up to `max_toxic` positives and up to `max_unlabelled` of all documents, excluding null
    ids. Texts stay on the executors; only their matches against at most `max_cues` cues are
    collected to the driver. With no toxic examples, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")

    def sample_ids(df: DataFrame, max_rows: int, is_toxic: bool) -> DataFrame:
        ids = df.select(as_column(id_col).alias("id"), lit(is_toxic).alias("label"))
        return bounded_sample(ids.filter("id IS NOT NULL"), max_rows, seed)

    sample = sample_ids(positives, max_toxic, True).union(
        sample_ids(docs, max_unlabelled, False)
    )
    examples = fetch_texts(sample, docs, id_col, text_col).withColumn(
        "text", sanitise_text("text")
    )
    cues = _select_cues(examples, prior, max_cues)
    if not cues:
        return ToxicityModel([], [])
    table = examples.select(
        "label", "id", _cue_indices_column(cues).alias("cues")
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("id", "ascending")])
    matches = table["cues"].combine_chunks()
    is_toxic = table["label"].to_numpy()
    weights = minimise_risk(*_flatten_with_row_indices(matches), is_toxic, prior, seed)
    nonzero_idx = np.flatnonzero(weights)
    return ToxicityModel(
        [cues[index] for index in nonzero_idx], weights[nonzero_idx].tolist()
    )


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id"
) -> ToxicityModel:
    """Fit from a labelled random sample of documents, where label 1 means confirmed toxic.

    The fraction of ones is the class prior. Zeros are used only to estimate the prior; their
    documents are treated as unlabelled, like those with a null label.
    """
    is_toxic = as_column(label_col).cast("int") == 1
    (prior,) = labels.agg(avg(is_toxic.cast("double"))).first()
    return fit_toxicity_model(
        docs, labels.filter(is_toxic), prior or 0.0, id_col=id_col
    )


def minimise_risk(
    row_idx: np.ndarray,
    cue_idx: np.ndarray,
    is_toxic: np.ndarray,
    prior: float,
    seed: int = 0,
) -> np.ndarray:
    """Fit the cue weights by minimising the non-negative PU risk with Adam.

    Example `row_idx[i]` contains cue `cue_idx[i]`, and `is_toxic` marks the toxic examples.

    With the sigmoid loss, the risk is `prior * mean(1 - score)` over the toxic examples, plus the
    risk on clean texts: `mean(score)` over the unlabelled examples minus `prior * mean(score)` over
    the toxic ones. The second term is clamped at zero, because it can only go negative by
    overfitting the toxic examples.
    """
    toxic_coef = prior * is_toxic / is_toxic.sum()
    unlabelled_coef = ~is_toxic / (~is_toxic).sum()
    clean_coef = unlabelled_coef - toxic_coef
    penalty = WEIGHT_PENALTY * prior / is_toxic.sum()
    rng = np.random.default_rng(seed)
    weights, avg_grad, avg_sq_grad = np.zeros((3, cue_idx.max() + 1))
    for step in range(STEPS):
        keep_mask = rng.random(len(cue_idx)) >= DROPOUT
        scores = _sigmoid(
            BIAS + np.bincount(row_idx, weights[cue_idx] * keep_mask, len(is_toxic))
        )
        score_grad = clean_coef * (clean_coef @ scores > 0) - toxic_coef
        grad = (
            np.bincount(
                cue_idx, (score_grad * scores * (1 - scores))[row_idx] * keep_mask
            )
            + penalty
        )
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        lr = LEARNING_RATE * (1 - step / STEPS)
        weights = np.maximum(
            weights - lr * avg_grad / (np.sqrt(avg_sq_grad) + 1e-12), 0
        )
    return weights


def _select_cues(examples: DataFrame, prior: float, max_cues: int) -> list[str]:
    """Select the cues that reduce the risk most as single-feature classifiers, best first.

    Only the top cues of each toxic example are kept. Otherwise the words of one heavily duplicated
    text could crowd out the cues of all other examples.
    """
    num_toxic, num_unlabelled = examples.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    if not num_toxic or not num_unlabelled:
        return []
    counts = examples.mapInArrow(_count_cues, "cue string, toxic long, unlabelled long")
    true_pos_frac = prior * F.sum("toxic") / num_toxic
    false_pos_frac = greatest(
        F.sum("unlabelled") / num_unlabelled - true_pos_frac, lit(0.0)
    )
    ranked = (
        counts.groupBy("cue")
        .agg(
            F.sum("toxic").alias("examples"),
            (true_pos_frac - false_pos_frac).alias("gain"),
        )
        .filter((col("examples") >= LEAST_EXAMPLES) & (col("gain") > 0))
        .orderBy(desc("gain"), "cue")
    )
    candidates = ranked.limit(MAX_CANDIDATES).toArrow()["cue"].to_pylist()
    top_ranks = explode(F.slice(_cue_indices_column(candidates), 1, NOMINATIONS)).alias(
        "rank"
    )
    selected = (
        examples.filter("label")
        .select(top_ranks)
        .distinct()
        .orderBy("rank")
        .limit(max_cues)
    )
    return [candidates[rank] for (rank,) in selected.collect()]


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and unlabelled examples containing each candidate cue."""
    for block in text_blocks(batches):
        words = split_words(normalise_letters(block["text"]))
        num_rows = len(block)
        is_toxic = block["label"].to_numpy(zero_copy_only=False)
        word_idx, word_rows = _distinct_occurrences(words.code, words.row, num_rows)
        for cues in _extract_cues(words.distinct):
            encoded = cues.dictionary_encode(null_encoding="encode")
            cue_idx, cue_rows = _distinct_occurrences(
                encoded.indices.to_numpy()[word_idx], word_rows, num_rows
            )
            counts = {
                "cue": encoded.dictionary,
                "toxic": np.bincount(
                    cue_idx[is_toxic[cue_rows]], minlength=len(encoded.dictionary)
                ),
                "unlabelled": np.bincount(
                    cue_idx[~is_toxic[cue_rows]], minlength=len(encoded.dictionary)
                ),
            }
            yield pa.record_batch(counts).drop_null()


def _extract_cues(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word cues, then one array per prefix length, null for words too short."""
    yield pc.binary_join_element_wise("", words, "", " ")
    left_padded = pc.binary_join_element_wise("", words, " ")
    lengths = pc.utf8_length(words)
    for prefix_length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(left_padded, 0, prefix_length + 1)
        yield pc.if_else(pc.greater_equal(lengths, prefix_length), prefixes, None)


def _distinct_occurrences(
    codes: np.ndarray, row_idx: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    packed_pairs, _ = np.unique(
        codes.astype(np.int64) * num_rows + row_idx, return_counts=True
    )
    return np.divmod(packed_pairs, num_rows)


def _cue_indices_column(cues: Sequence[str]) -> Column:
    return map_texts(
        partial(_find_cues, matcher=_build_matcher(cues)), "text", "array<int>"
    )


def _build_matcher(cues: Sequence[str]) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for index, cue in enumerate(cues):
        matcher.add_word(cue, index)
    matcher.make_automaton()
    return matcher


def _find_cues(texts: pa.Array, matcher: ahocorasick.Automaton) -> pa.Array:
    """Return the sorted, distinct indices of the cues found in each text."""
    matches = [
        (
            sorted({index for _, index in matcher.iter(f" {text} ")})
            if len(matcher)
            else []
        )
        for text in normalise_letters(texts).to_pylist()
    ]
    return pa.array(matches, pa.list_(pa.int32()))


def _flatten_with_row_indices(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
