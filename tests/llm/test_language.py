import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.llm.texts import SYLLABLES, generate_text
from tests.support import assert_same_rows, get_physical_plan
from tidyacre.llm.language import LanguageModel, build_language_profiles
from tidyacre.llm.words import character_ngrams

LABELLED_SCHEMA = "lang string, text string"
PROFILE_SCHEMA = "language string, size long, entry string, frequency double"


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (language, generate_text(n, 60, language))
        for language in SYLLABLES
        for n in range(20)
    ]
    return LanguageModel.from_profiles(
        build_language_profiles(table(LABELLED_SCHEMA, rows))
    )


def identify(table, model, texts):
    return [
        tuple(prediction)
        for (prediction,) in table("text string", texts)
        .select(model.identify())
        .collect()
    ]


def test_ngrams_use_characters_not_bytes():
    ngrams, word_indices = character_ngrams(pa.array(["a", "é😀c"]), 4)
    assert (ngrams.to_pylist(), word_indices.tolist()) == ([" é😀c", "é😀c "], [1, 1])


def test_profiles_count_words_and_ngrams(table):
    rows = [("x", "Ab, ab; b"), ("x", "b"), ("y", None), ("y", "12"), (None, "zz")]
    profiles = build_language_profiles(
        table(LABELLED_SCHEMA, rows), longest_ngram=2
    ).drop("language")
    words_and_unigrams = [
        (0, "ab", 0.5),
        (0, "b", 0.5),
        (1, "a", 1 / 3),
        (1, "b", 2 / 3),
    ]
    bigrams = [(2, " a", 0.2), (2, "ab", 0.2), (2, "b ", 0.4), (2, " b", 0.2)]
    assert_same_rows(profiles, words_and_unigrams + bigrams)


def test_scoring_backs_off_from_words_to_progressively_shorter_ngrams(table):
    entries = [
        ("x", 0, "abc", 0.01),
        ("y", 3, "abc", 0.5),
        ("z", 1, "a", 0.5),
        ("x", 1, "a", 0.25),
    ]
    model = LanguageModel.from_profiles(table(PROFILE_SCHEMA, entries))
    predictions = identify(table, model, ["ABC!", "abcd", "ad", "ad ad ad ad", "q"])
    assert [language for language, _ in predictions] == ["x", "y", "z", "z", "x"]
    assert [score for _, score in predictions[2:]] == approx(
        [2 / 3, 4 / 5, 1 / 3], rel=1e-5
    )


def test_identifies_unseen_texts_using_all_words(table, model):
    cases = [
        (language, generate_text(n, 8, language))
        for language in SYLLABLES
        for n in range(100, 140)
    ]
    cases.append(
        ("cc", generate_text(0, 100_000, "aa") + " " + generate_text(0, 400_000, "cc"))
    )
    predictions = identify(table, model, [text for _, text in cases])
    assert [language for language, _ in predictions] == [
        language for language, _ in cases
    ]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_texts_without_letters_are_undetermined(table, model):
    assert identify(table, model, [None, "", " 12 ?! ", "\u0301"]) == [("und", 0.0)] * 4


def test_scoring_handles_invalid_utf8_and_does_not_shuffle(spark, model):
    # Deliberately invalid UTF-8 before a synthetic word, in a table with conflicting column names.
    docs = spark.range(1).selectExpr(
        "string(X'FF206B616B6F') AS text", "1 AS language", "2 AS score"
    )
    predictions = docs.select(model.identify().alias("found")).select("found.*")
    assert predictions.first().language == "aa" and math.isfinite(
        predictions.first().score
    )
    assert "Exchange" not in get_physical_plan(docs.select(model.identify(col("text"))))


def test_handles_empty_training_data_and_empty_input(table, model):
    empty_model = LanguageModel.from_profiles(
        build_language_profiles(table(LABELLED_SCHEMA, []))
    )
    assert identify(table, empty_model, ["word"]) == [("und", 0.0)]
    assert identify(table, model, []) == []
