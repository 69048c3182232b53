import numpy as np
import pytest
from pytest import approx

from tests.llm.texts import DOCUMENT_SCHEMA, SYLLABLES, generate_text
from tidyacre.llm.quality import EXTRA_FEATURE_COUNT, QualityModel, fit_quality_model
from tidyacre.sources.commits import load_fitted, save_fitted

LABEL_SCHEMA = "doc_id long, quality int"
# Each transform generates a different kind of synthetic low-quality text.
LOW_QUALITY_TRANSFORMS = (
    lambda words: " ".join(word.upper() + "!!!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(word for word in words[:6] for _ in range(15)),
    lambda words: " ".join(words[:7] * 12),
)


def example(number: int) -> tuple[str, int]:
    text = generate_text(number, 40 + number % 90, list(SYLLABLES)[number % 3])
    return (
        (text, 1)
        if number % 5
        else (
            LOW_QUALITY_TRANSFORMS[number // 5 % len(LOW_QUALITY_TRANSFORMS)](
                text.split()
            ),
            0,
        )
    )


def scores(table, model, texts) -> list[float]:
    return [
        score
        for (score,) in table("text string", texts).select(model.score()).collect()
    ]


@pytest.fixture(scope="module")
def model(table):
    docs = [(n, example(n)[0], "own") for n in range(300)] + [
        (300, None, None),
        (None, "x", None),
    ]
    labels = [(n, example(n)[1]) for n in range(300)] + [
        (300, 0),
        (1, 1),
        (2, None),
        (999, 1),
    ]
    docs = table(f"{DOCUMENT_SCHEMA}, label string", docs + docs[:5])
    return fit_quality_model(docs, table(LABEL_SCHEMA, labels), max_examples=200)


def test_classifies_held_out_texts_by_quality(table, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    assert tuple(int(score >= 0.5) for score in scores(table, model, texts)) == labels
    assert 190 < len(model.labels) <= 200


def test_scores_full_text_and_handles_null_and_empty_text(table, model):
    mostly_low_quality_text = (
        generate_text(1, 2000)
        + " "
        + LOW_QUALITY_TRANSFORMS[0](generate_text(2, 200_000).split())
    )
    long_text_score, null_score, empty_score = scores(
        table, model, [mostly_low_quality_text, None, ""]
    )
    assert long_text_score < 0.5
    assert null_score == approx(empty_score) and 0 <= empty_score <= 1


def test_knn_votes_are_similarity_weighted_and_include_ties(table):
    # The text "a" lies on the first axis, so its cosine similarities are 1, 0.6, 0.6 and 0.1.
    examples = [[1, 0], [0.6, 0.8], [0.6, -0.8], [0.1, 0.995]]
    model = QualityModel(
        ["a", "b"],
        np.eye(2 + EXTRA_FEATURE_COUNT, 2).tolist(),
        examples,
        [1, 0, 1, 1],
        2,
        2,
    )
    assert scores(table, model, ["a", "unknown"]) == approx([1.36 / 1.72, 0.5])


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_fitted(spark, str(tmp_path), model)
    assert load_fitted(spark, str(tmp_path), QualityModel) == model


def test_empty_training_data_yields_neutral_scores(table):
    model = fit_quality_model(table(DOCUMENT_SCHEMA, []), table(LABEL_SCHEMA, []))
    assert scores(table, model, ["a", None]) == [0.5, 0.5]
    assert scores(table, model, []) == []
