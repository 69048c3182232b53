import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, shiftleft, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.texts import DOCUMENT_SCHEMA, generate_text, replace_word
from tests.support import assert_same_rows, disable_broadcast_joins
from tidyacre.llm.components import connected_components
from tidyacre.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    simhash,
)


def plain_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_matches_reference_on_edge_case_texts(table):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a a a a b",
        "É é\u00a0x\x1cy\x85 z\vq\fr",
        "\0 a",
    ]
    texts.append(generate_text(0, 40_000))
    fingerprints = table("text string", texts).select(simhash("text")).collect()
    assert [value % 2**64 for (value,) in fingerprints] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 64), (1, 2), (2, 999), (2, 3), (3, 4)]
)
def test_linked_components_match_all_pairs_comparison(table, max_distance, max_bucket):
    rng, fingerprints = random.Random(1), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 1, 2, 3, 4]))
            )
            fingerprints.add(fingerprint - 2**63)
    edges = link_fingerprints(
        table("fingerprint long", fingerprints), max_distance, max_bucket
    ).collect()
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(a, b) <= max_distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, similar_pairs)


def test_skewed_bucket_is_linked_without_pairwise_comparison(spark):
    # All fingerprints share their low 32 bits, so pairwise comparison would take 400 million steps.
    skewed_df = spark.range(20_000).select(
        shiftleft(xxhash64("id"), 32).alias("fingerprint")
    )
    fingerprint = skewed_df.first()[0]
    edges = link_fingerprints(
        skewed_df.union(spark.range(1).select(lit(fingerprint ^ 3 << 40))), 2
    )
    assert {fingerprint, fingerprint ^ 3 << 40} in [
        set(edge) for edge in edges.collect()
    ]


def test_connected_components_of_long_chain_and_star_graph(spark, table):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1400)]
    edges += [(-1, -2), (-2, -1), (7000, 7000)]
    roots = connected_components(table("x long, y long", edges)).collect()
    nodes = {node for edge in edges[:-1] for node in edge}
    assert sorted(node for node, _ in roots) == sorted(nodes)
    assert len({root for _, root in roots}) == 3
    assert reference_connected_components(
        nodes, roots
    ) == reference_connected_components(nodes, edges[:-1])


def test_near_duplicate_groups_match_brute_force(spark, table):
    texts = [replace_word(generate_text(n % 8, 900), "edit", n * 37) for n in range(60)]
    texts += [generate_text(99)] * 30 + [None, "", "alone"]
    rows = [*enumerate(texts), (3, texts[3])]
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = {
        doc_id: min(group)
        for group in reference_connected_components(fingerprints, similar_pairs)
        for doc_id in group
    }
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    with disable_broadcast_joins(spark):
        actual_df = group_near_duplicates(table(DOCUMENT_SCHEMA, rows)).select(
            "doc_id", "component_id"
        )
        assert_same_rows(
            actual_df, [(doc_id, component_ids[doc_id]) for doc_id, _ in rows]
        )


def test_dedup_keeps_one_complete_row_per_group(table):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (4, text, 1, 1),
        (2, text.upper(), 2, 2),
        (None, text, 3, 3),
        (None, other_text, 4, None),
    ]
    rows += [(7, "twice", 5, 5)] * 2 + [(8, None, 6, 6), (9, " ", 7, 7)]
    deduped_df = drop_near_duplicates(
        table(f"{DOCUMENT_SCHEMA}, key int, fingerprint int", rows)
    )
    assert deduped_df.columns == ["doc_id", "text", "key", "fingerprint"]
    assert_same_rows(deduped_df, [rows[1], rows[3], rows[4], rows[6]])


def test_empty_input_returns_empty_output(table):
    assert drop_near_duplicates(table(DOCUMENT_SCHEMA, [])).isEmpty()
