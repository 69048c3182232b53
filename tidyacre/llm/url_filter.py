"""URL filtering with rules and gradient-boosted trees, using only DataFrame functions.

A short list of rules takes precedence. All other URLs are classified by trees over lexical
features: lengths, depth, digit ratios, entropies, parameter counts and suffix statistics. MLlib
trains the trees on labelled URLs. They are stored as plain data and evaluated in a column
expression, so inference is a projection with no shuffle or Python UDF.

A URL that is null or has no `://` has an empty host and path, and is classified like any other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_overlap,
    avg,
    coalesce,
    concat,
    count,
    desc,
    exp,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from tidyacre.functions.columns import as_column
from tidyacre.llm.rows import bounded_sample, text_or_empty
from tidyacre.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"
# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 20

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NODES_TYPE = (
    "array<struct<feature int, threshold double, low int, high int, value double>>"
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the path prefix `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and the suffix statistics they were trained with.

    `nodes` holds all trees and `roots` their root indices; a leaf points to itself. `suffixes` maps
    a top-level domain or file extension to its block rate and its share of the labelled URLs.
    """

    nodes: list[dict[str, float]]
    roots: list[int]
    depth: int
    suffixes: dict[str, list[float]]
    block_rate: float

    def block_probability(self, url: Column | str = "url") -> Column:
        """Return the block probability from 0 to 1; exactly 0.5 if there was no training data."""
        nodes = _nested_literal(self.nodes, _NODES_TYPE)

        def compute_margin(features: Column) -> Column:
            def descend(node_idx: Column, _: Column) -> Column:
                is_low = (
                    features[nodes[node_idx]["feature"]] <= nodes[node_idx]["threshold"]
                )
                return when(is_low, nodes[node_idx]["low"]).otherwise(
                    nodes[node_idx]["high"]
                )

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                leaf = aggregate(array_repeat(lit(0), self.depth), root, descend)
                return acc + nodes[leaf]["value"]

            return aggregate(
                _nested_literal(self.roots, "array<int>"), lit(0.0), add_tree_prediction
            )

        return 1 / (
            1
            + exp(
                -2
                * _let(
                    _build_features(url, self.suffixes, self.block_rate), compute_margin
                )
            )
        )


def fit_url_model(
    labelled_urls: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    *,
    trees: int = 16,
    depth: int = 3,
    max_examples: int = 20_000,
    max_suffixes: int = 256,
    seed: int = 0,
) -> UrlModel:
    """Fit on labelled URLs, where true means block. Rows with a null label are ignored.

    Suffix statistics are computed over all labelled rows; suffixes outside the `max_suffixes` most
    frequent are treated as unseen. The trees are trained on at most `max_examples` rows.
    """
    df = labelled_urls.select(
        text_or_empty(url_col).alias("url"),
        as_column(label_col).cast("boolean").cast("double").alias("label"),
    ).filter("label IS NOT NULL")
    num_rows, block_rate = df.agg(count("*"), avg("label")).first()
    if not num_rows:
        return UrlModel([], [], depth, {}, 0.5)

    smoothed_rate = (F.sum("label") + SUFFIX_SMOOTHING * block_rate) / (
        count("*") + SUFFIX_SMOOTHING
    )
    top_suffixes = (
        df.select(
            explode(array(*_extract_suffixes(url_host("url"), url_path("url")))),
            "label",
        )
        .groupBy("col")
        .agg(smoothed_rate, (count("*") / num_rows).alias("share"))
        .orderBy(desc("share"), "col")
        .limit(max_suffixes)
    )
    suffix_stats = {suffix: stats for suffix, *stats in top_suffixes.collect()}

    sample = bounded_sample(df, max_examples, seed)
    features = _build_features("url", suffix_stats, block_rate)
    examples = materialise(sample.select("label", features.alias("x")))
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=3, seed=seed
    ).fit(examples.withColumn("features", array_to_vector("x")))
    nodes: list[dict[str, float]] = []
    roots = [
        _flatten_tree(tree._java_obj.rootNode(), weight, nodes)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]
    return UrlModel(nodes, roots, depth, suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` columns.

    A matching rule determines the verdict. Otherwise it is `block` if the probability exceeds
    `threshold`. Existing columns with these names are replaced; empty input gives empty output.
    """
    rule = longest_matching_rule(url_col, rules)
    probability = model.block_probability(url_col)
    prediction = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {
            "host": url_host(url_col),
            "path": url_path(url_col),
            "rule": rule["rule"],
            "verdict": coalesce(rule["verdict"], prediction),
            "block_probability": probability,
        }
    )


def label_from_lists(
    url: Column | str, rules: Sequence[Rule], terms: Sequence[str]
) -> Column:
    """Derive a weak training label for a crawl that has no manual labels.

    Uses the matching rule's verdict, falling back to whether any word of the host is in `terms`.
    """
    has_blocked_term = arrays_overlap(
        split(url_host(url), "[^a-z]+"), _nested_literal(terms, "array<string>")
    )
    return coalesce(
        longest_matching_rule(url, rules)["verdict"] == BLOCK, has_blocked_term
    )


def longest_matching_rule(url: Column | str, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule as a struct with `rule` and `verdict` fields, or null.

    Ties go to the rule listed first.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = _nested_literal(
        [rule._asdict() | {"rule": rule.host + rule.path} for rule in sorted_rules],
        "array<struct<rule string, verdict string, host string, path string>>",
    )

    def find_first_match(parts: Column) -> Column:
        def matches(rule: Column) -> Column:
            is_subdomain = parts["host"].endswith(concat(lit("."), rule["host"]))
            host_matches = (parts["host"] == rule["host"]) | is_subdomain
            return host_matches & parts["path"].startswith(rule["path"])

        return get(F.filter(rule_array, matches), 0)

    return _let(_parse_url(url), find_first_match)


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lower-casing ASCII only."""
    host = regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the features computed from the URL string alone."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
    }


def _build_features(
    url: Column | str, suffix_stats: dict[str, list[float]], block_rate: float
) -> Column:
    stats_map = _nested_literal(suffix_stats, "map<string, array<double>>")
    default_stats = lit([block_rate, 0.0])

    def assemble_features(parts: Column) -> Column:
        host, path = parts["host"], parts["path"]
        lexical = lexical_features(parts["url"], host, path).values()
        stats = (
            coalesce(try_element_at(stats_map, s), default_stats)
            for s in _extract_suffixes(host, path)
        )
        return concat(array(*(value.cast("double") for value in lexical)), *stats)

    return _let(_parse_url(url), assemble_features)


def _parse_url(url: Column | str) -> Column:
    return struct(
        text_or_empty(url).alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )


def _extract_suffixes(host: Column, path: Column) -> list[Column]:
    """Return the top-level domain and the dot-prefixed file extension."""
    extension = lower(regexp_extract(path, r"\.(\w{1,8})\z", 1))
    return [substring_index(host, ".", -1), concat(lit("."), extension)]


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = 1 - length(replace(text, character)) / length(text)
        return acc - _let(frequency, lambda p: p * log2(p))

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return get(transform(array(value), body), 0)


def _nested_literal(value: object, dtype: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses once by constant folding."""
    return from_json(lit(json.dumps(value)), dtype)


def _flatten_tree(node, weight: float, nodes: list[dict[str, float]]) -> int:
    """Append an MLlib tree to `nodes` in post-order and return the index of its root."""
    if node.numDescendants():
        low, high = (
            _flatten_tree(c, weight, nodes)
            for c in (node.leftChild(), node.rightChild())
        )
        feature = node.split().featureIndex()
        threshold = node.split().threshold()
    else:
        low = len(nodes)
        high = len(nodes)
        feature = 0
        threshold = 0.0
    value = weight * node.prediction()
    nodes.append(
        dict(feature=feature, threshold=threshold, low=low, high=high, value=value)
    )
    return len(nodes) - 1
