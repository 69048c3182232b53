import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, explode, size, when

from tests.llm.texts import DOCUMENT_SCHEMA
from tests.support import assert_same_rows, get_physical_plan
from tidyacre.llm.bloom import build_key_filter, build_duplicate_key_filter
from tidyacre.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates

LONG_TEXT = "x" * 2_000_000


def test_keeps_largest_id_and_treats_null_text_as_empty(table):
    rows = [
        (1, "a"),
        (5, "a"),
        (None, "a"),
        (2, "A"),
        (3, "a "),
        (4, None),
        (6, ""),
        (None, "b"),
    ]
    rows += [(7, LONG_TEXT), (8, LONG_TEXT + "y"), (9, "é"), (9, "é")]
    groups = group_exact_duplicates(table(DOCUMENT_SCHEMA, rows))
    expected = [(5, 3, False), (5, 3, True), (5, 3, False), (2, 1, True), (3, 1, True)]
    expected += [
        (6, 2, False),
        (6, 2, True),
        (None, 1, True),
        (7, 1, True),
        (8, 1, True),
    ]
    expected += [(9, 2, True)] * 2
    digests = (hashlib.sha256((text or "").encode()).digest() for _, text in rows)
    assert_same_rows(
        groups, [(row[0], *e, d) for row, e, d in zip(rows, expected, digests)]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups))


def test_dedup_keeps_one_complete_row_per_text(table):
    schema = f"{DOCUMENT_SCHEMA}, digest int, page string, words int, place int"
    rows = [(1, "a", 1, "p", 1, 1), (2, "a", 2, None, 2, 2), (None, "a", 3, "r", 3, 3)]
    rows += [(3, None, 4, "s", 4, 4)] * 2 + [(None, "b", 5, "t", 5, 5)]
    deduped_df = drop_exact_duplicates(table(schema, rows))
    assert deduped_df.columns == ["doc_id", "text", "digest", "page", "words", "place"]
    assert_same_rows(deduped_df, [rows[1], rows[3], rows[5]])


def test_empty_input_returns_empty_output(table):
    assert group_exact_duplicates(table(DOCUMENT_SCHEMA, [])).isEmpty()
    assert drop_exact_duplicates(table(DOCUMENT_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("max_bytes", [8, 2**20], ids=["saturated", "roomy"])
def test_result_is_independent_of_bloom_filter_size(spark, max_bytes):
    text = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 2500).cast("string"))
    docs = spark.range(3000, numPartitions=5).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    expected_df = docs.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("n")
    )
    groups = group_exact_duplicates(docs, max_filter_bytes=max_bytes)
    joined_df = docs.join(expected_df, "text").select("doc_id", "keep_id", "n")
    assert_same_rows(
        groups.select("doc_id", "keep_id", "group_size"), joined_df.collect()
    )
    deduped_df = drop_exact_duplicates(docs, max_filter_bytes=max_bytes)
    assert_same_rows(deduped_df, expected_df.select("keep_id", "text").collect())


def test_duplicate_key_filter_flags_all_duplicates_with_few_false_positives(spark):
    # Each key n < 40 occurs n + 1 times to exercise every counter overflow case.
    copies = array_repeat(
        "id", when(col("id") < 40, col("id") + 1).otherwise(1).cast("int")
    )
    df = spark.range(50_000).select(explode(copies).alias("key"))
    key = col("key")
    candidates_df, unique_df = build_duplicate_key_filter(df, key).split(df, key)
    assert unique_df.where(key.between(1, 39)).isEmpty()
    assert candidates_df.where(key >= 40).count() < 0.05 * 50_000
    assert candidates_df.count() + unique_df.count() == df.count()
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_key_filter_respects_size_limit_without_false_negatives(spark):
    key = col("id")
    bloom = build_key_filter(spark.range(8000), key, max_bytes=2**14)
    candidates_df, unmatched_df = bloom.split(spark.range(100_000), key)
    assert bloom.pages.agg(F.sum(size("words"))).first()[0] * 8 <= 2**14
    assert unmatched_df.agg(F.min("id")).first()[0] >= 8000
    assert candidates_df.count() < 8000 + 0.03 * 92_000
