import random
import re

import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.support import get_physical_plan
from tidyacre.llm.queries import URL_RULES
from tidyacre.llm.url_filter import (
    UrlModel,
    fit_url_model,
    classify_urls,
    label_from_lists,
    lexical_features,
    url_host,
    url_path,
)
from tidyacre.sources.commits import load_fitted, save_fitted

LABELLED_SCHEMA = "url string, blocked boolean"


def example(number: int) -> tuple[str, bool]:
    """Generate a labelled URL. Blocked URLs have a random host, many parameters or a bad TLD."""
    rng = random.Random(number)
    name = rng.choice(["news", "library", "town-hall"])
    suffix = rng.choice(["test", "example"])
    host = f"{name}.{suffix}"
    query = rng.choice(["", "?page=2"])
    kind = number % 9
    if kind == 0:
        host = f"x{rng.getrandbits(40)}.{suffix}"
    elif kind == 1:
        query = "?" + "&".join(
            f"{letter}=1" for letter in "abcdefg"[: rng.randint(4, 7)]
        )
    elif kind == 2:
        host = f"{name}.invalid"
    return f"https://{host}/articles/{rng.randrange(10_000)}{query}", kind < 3


@pytest.fixture(scope="module")
def model(table):
    rows = [
        *map(example, range(900)),
        (None, True),
        ("https://a.test/", None),
        example(0),
    ]
    return fit_url_model(table(LABELLED_SCHEMA, rows), max_examples=600)


def test_classifies_held_out_urls_by_lexical_features(table, model):
    classified_df = classify_urls(
        table(LABELLED_SCHEMA, map(example, range(1000, 1500))).repartition(1),
        [],
        model,
    )
    assert all(
        (row.verdict == "block") == row.blocked for row in classified_df.collect()
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|Join", get_physical_plan(classified_df)
    )


def test_longest_matching_rule_overrides_other_rules_and_model(table, model):
    cases = {
        "http://WWW.Example.ORG/es/x?y": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "a://x123456789012.org/?a&b&c&d&e": ("x123456789012.org", "/", "org/", "allow"),
        "https://com/de/": ("com", "/de/", "com/de/", "block"),
        "x/y://É.com/fr/\n://z": ("É.com", "/fr/\n://z", "com/fr/", "allow"),
        "https://example.org?/es/": ("example.org", "", None),
        "https://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
        "http://a.net/" + "x" * 10**5: ("a.net", "/" + "x" * 10**5, None),
    }
    pages = table("url string, host int, verdict int", [(url, 0, 0) for url in cases])
    for row in classify_urls(pages, URL_RULES, model).collect():
        expected = cases.pop(row.url)
        predicted = "block" if row.block_probability > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (*expected, predicted)[:4]
    assert not cases


def test_lexical_features(table):
    features = lexical_features(col("url"), url_host("url"), url_path("url"))
    urls = table("url string", ["h://a-1.a-1./x/y22/?p=1&q#z&z", ""])
    full, empty = (
        row.asDict() for row in urls.withColumns(features).drop("url").collect()
    )
    expected = {
        "length": 29,
        "host_length": 8,
        "path_length": 7,
        "query_length": 5,
        "parameters": 2,
    }
    expected |= {
        "host_depth": 2,
        "path_depth": 2,
        "host_hyphens": 2,
        "host_entropy": 2.0,
    }
    expected |= {"digit_ratio": 5 / 29, "host_digit_ratio": 0.25}
    assert {name: full[name] for name in expected} == approx(expected)
    assert not any(empty.values())


def test_labels_use_rules_before_host_keywords(table):
    urls = [
        "a://spam.org/",
        "a://x.com/de/",
        "a://my-spam.net/",
        "a://spammed.net/spam",
        None,
    ]
    labels = table("url string", urls).select(
        label_from_lists("url", URL_RULES, ["spam"])
    )
    assert [label for (label,) in labels.collect()] == [False, True, True, False, False]


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    save_fitted(spark, str(tmp_path), model)
    assert load_fitted(spark, str(tmp_path), UrlModel) == model


@pytest.mark.parametrize("rows", [[], [(None, False)]], ids=["no labels", "one label"])
def test_only_rules_block_when_trained_on_fewer_than_two_classes(table, rows):
    model = fit_url_model(table(LABELLED_SCHEMA, rows), trees=2)
    classified_df = classify_urls(
        table("url string", ["a://x.com/de/", "a://x.net/"]), URL_RULES, model
    )
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"]
    assert classify_urls(table(LABELLED_SCHEMA, []), URL_RULES, model).isEmpty()
