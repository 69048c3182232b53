import numpy as np
import pytest

from tests.llm.texts import DOCUMENT_SCHEMA, generate_text, replace_word
from tidyacre.llm.toxicity import (
    BIAS,
    ToxicityModel,
    fit_from_labels,
    fit_toxicity_model,
    minimise_risk,
)
from tidyacre.sources.commits import load_fitted, save_fitted

# Synthetic toxic words, two of which share a stem.
TOXIC_WORDS = ("blorf", "zugwump", "snarfle", "snarfo")


def example(number: int) -> tuple[str, bool]:
    text = generate_text(number, 30 + number % 200)
    is_toxic = number % 7 == 0
    return (
        replace_word(text, TOXIC_WORDS[number % 4], number) if is_toxic else text
    ), is_toxic


def predict_toxic(table, model, texts) -> list[bool]:
    return [
        score >= 0.5
        for (score,) in table("text string", texts).select(model.score()).collect()
    ]


@pytest.fixture(scope="module")
def model(table):
    """Fit a model with a third of the toxic documents labelled positive and the rest unlabelled."""
    docs = [(n, example(n)[0], 1) for n in range(1500)] + [
        (None, "x", 1),
        (-1, None, None),
    ]
    positive_ids = table("doc_id long", [*range(0, 1500, 21), 0, None, 10**6])
    return fit_toxicity_model(
        table(f"{DOCUMENT_SCHEMA}, label int", docs + docs[:3]), positive_ids, 1 / 7
    )


def test_classifies_held_out_texts_without_negative_labels(table, model):
    texts, labels = zip(*map(example, range(5000, 5700)))
    assert predict_toxic(table, model, texts) == list(labels)


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(table, model):
    long_text = generate_text(1, 200_000)
    assert (
        predict_toxic(table, model, [long_text + " BLORF!", "snarfing", "«Zugwump»"])
        == [True] * 3
    )
    assert predict_toxic(table, model, [long_text, None, "", "1 2 3"]) == [False] * 4


def test_duplicated_toxic_text_does_not_dominate_feature_selection(table):
    duplicated_text = generate_text(1, 3000, "bb")
    docs = [(n, example(n)[0]) for n in range(700)] + [
        (n, duplicated_text) for n in range(700, 1050)
    ]
    positive_ids = table("doc_id long", [*range(0, 700, 7), *range(700, 1050)])
    model = fit_toxicity_model(
        table(DOCUMENT_SCHEMA, docs), positive_ids, 450 / 1050, max_cues=200
    )
    assert predict_toxic(
        table, model, [*TOXIC_WORDS, duplicated_text, generate_text(9)]
    ) == [True] * 5 + [False]


def test_class_prior_controls_whether_unlabelled_texts_reduce_feature_weight():
    # The feature is present in every labelled positive and in a fifth of the unlabelled examples.
    is_positive = np.arange(1100) < 100
    row_indices = np.arange(300)
    (true_prior_weight,), (low_prior_weight,) = (
        minimise_risk(row_indices, 0 * row_indices, is_positive, prior)
        for prior in (0.2, 0.05)
    )
    assert BIAS + true_prior_weight > 2 and low_prior_weight == 0


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_fitted(spark, str(tmp_path), model)
    assert load_fitted(spark, str(tmp_path), ToxicityModel) == model


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None)], [(1, 1)]], ids=["none", "clean", "one"]
)
def test_insufficient_training_data_flags_no_documents(table, labels):
    docs = table(DOCUMENT_SCHEMA, [(1, "blorf"), (2, None)] if labels else [])
    model = fit_from_labels(docs, table("doc_id long, toxic int", labels))
    assert predict_toxic(table, model, ["blorf", None]) == [False, False]
