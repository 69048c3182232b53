"""End-to-end tests for the queries and the corpus pipeline, run on the small test datasets."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import WORD_TOKENIZER
from tests.llm.test_simhash import plain_simhash
from tests.llm.texts import generate_text
from tests.support import assert_matches_sql, connect
from tidyacre.llm import queries

SOURCE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read(table_name: str, source_dir=SOURCE) -> pd.DataFrame:
    return pd.read_parquet(f"{source_dir}/{table_name}.parquet")


def held_out(scored_df, fold: int, num_folds: int) -> pd.DataFrame:
    rows = scored_df.toPandas()
    assert sorted(rows.doc_id) == sorted(read("documents").doc_id)
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % num_folds == fold for doc_id in rows.doc_id
    ]
    assert rows.score.between(0, 1).all()
    return rows[rows.held_out]


def test_url_verdicts(spark):
    verdicts = queries.url_verdicts(spark, SOURCE).toPandas()
    assert sorted(verdicts.page_id) == sorted(read("pages").page_id)
    model_verdicts = verdicts[verdicts.rule.isna()]
    should_block = model_verdicts.host.str.contains("casino|bets|pills|adult|ads-|spam")
    assert (
        should_block.any()
        and ((model_verdicts.verdict == "block") == should_block).mean() > 0.98
    )


def test_document_languages(spark):
    rows = held_out(queries.document_languages(spark, SOURCE), 1, 3).merge(
        read("documents")
    )
    assert (rows.lang_pred == rows.lang).mean() > 0.99


def test_quality_scores(spark):
    rows = held_out(queries.quality_scores(spark, SOURCE), 1, 3).merge(read("labels"))
    assert (rows.predicted == rows.quality).mean() > 0.98


def test_toxicity_scores(spark):
    rows = held_out(queries.toxicity_scores(spark, SOURCE), 0, 5).merge(read("labels"))
    flag_rates = rows.groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.02 and flag_rates[1] > 0.6


def test_exact_copy_groups(spark):
    groups = queries.exact_copy_groups(spark, SOURCE)
    assert_matches_sql(groups, connect(SOURCE), queries.EXACT_DUPLICATE_GROUPS_SQL)


def test_near_copy_groups(spark, small_source):
    rows = queries.near_copy_groups(spark, small_source).toPandas()
    rows = rows.merge(read("documents", small_source))
    assert list(rows.fingerprint) == [
        f"{plain_simhash(text):016x}" for text in rows.text
    ]


def test_embedding_neighbours(spark):
    matrix = np.stack(read("embeddings").sort_values("vec_id").embedding)
    assert (
        compute_recall(queries.embedding_neighbours(spark, SOURCE).toPandas(), matrix)
        >= 0.9
    )


def test_packed_pieces(spark, small_source):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    docs = read("documents", small_source)
    ids_by_doc = {
        doc_id: tokenizer.encode(text).ids + [1]
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    pieces = queries.packed_pieces(spark, small_source).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (
            piece.ids_crc32 == zlib.crc32(expected_ids)
            and piece.offset + piece.length <= 2048
        )


def test_page_archive(spark, tmp_path):
    pages = pd.DataFrame({"page_id": [4, 2, 9], "url": "u", "html": ["é", "é", None]})
    pages.to_parquet(tmp_path / "pages.parquet")
    accent_digest, empty_digest = (
        base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("é", "")
    )
    assert sorted(queries.page_archive(spark, str(tmp_path)).collect()) == [
        (2, 2, accent_digest, "response", None),
        (4, 2, accent_digest, "revisit", 2),
        (9, 0, empty_digest, "response", None),
    ]


@pytest.mark.parametrize("query", [queries.source_mixture, queries.packed_pieces])
def test_sampling_is_deterministic_after_shuffle_output_loss(
    spark, small_source, query
):
    result = query(spark, small_source)
    baseline = result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert baseline and sorted(result.collect()) == sorted(baseline)


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    pieces = corpus_pipeline.run(spark, SOURCE, str(tmp_path)).toPandas()
    docs, labels = read("documents"), read("labels")
    non_toxic, exact_deduped, near_deduped, mixed, _ = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(stage_output) == list(docs)
        for stage_output in (non_toxic, exact_deduped, near_deduped, mixed)
    )
    retention_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.25
    assert sorted(exact_deduped.doc_id) == sorted(
        non_toxic.groupby("text").doc_id.max()
    )
    assert set(near_deduped.doc_id) <= set(exact_deduped.doc_id) and len(
        near_deduped
    ) > 0.95 * len(exact_deduped)
    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id) and mixed.doc_id.duplicated().any()
    )
    assert sorted(pieces[pieces.start == 0].doc_id) == sorted(mixed.doc_id)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_input(
    spark, table, small_source, name, stage
):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, generate_text(0, 100_000), "a"),
        *[(3, "twice", None)] * 2,
    ]
    conflicting_cols = (
        "score",
        "key",
        "id",
        "digest",
        "copy",
        "shuffle_key",
        "rate",
        "ids",
        "length",
    )
    schema = ", ".join(
        [
            "doc_id long, text string, source string",
            *(f"{c} int" for c in conflicting_cols),
        ]
    )
    docs = table(schema, [(*row, *range(len(conflicting_cols))) for row in rows])
    result = stage(spark, docs, small_source)
    output_rows = result.collect()
    if name != "packing":
        assert result.dtypes == docs.dtypes and set(output_rows) <= set(docs.collect())
    assert output_rows and stage(spark, docs.limit(0), small_source).isEmpty()
