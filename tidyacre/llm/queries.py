"""Queries that run each corpus operator on a full source table with production settings.

A source folder contains these Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding). The classifier queries hold out one fold of the documents, so accuracy can be evaluated
from their output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, format_string, lower, substring_index

from tidyacre.llm.exact_dedup import group_exact_duplicates
from tidyacre.llm.language import LanguageModel, build_language_profiles
from tidyacre.llm.mixing import mix_sources, compute_sampling_rates
from tidyacre.llm.neighbours import nearest_neighbours
from tidyacre.llm.packing import explode_pieces, pack_documents
from tidyacre.llm.quality import fit_quality_model
from tidyacre.llm.simhash import group_near_duplicates
from tidyacre.llm.toxicity import fit_from_labels
from tidyacre.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_from_lists,
)
from tidyacre.llm.warc.pages import (
    RESPONSE,
    REVISIT,
    archive_pages,
    parse_page_id,
    sha1_base32,
)
from tidyacre.llm.warc.source import read_warc
from tidyacre.sources.workspace import output_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Hostname keywords that indicate gambling, adult content, drug sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)
THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Matching rules take precedence, with a boosted tree model as the fallback. The model is trained
    on URLs labelled by the rules and a blocklist of hostname keywords.
    """
    pages = read_table(spark, source, "pages").select("page_id", "url")
    labelled = pages.withColumn(
        "blocked", label_from_lists("url", URL_RULES, BLOCKED_HOST_WORDS)
    )
    return classify_urls(pages, URL_RULES, fit_url_model(labelled)).drop("url")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = LanguageModel.from_profiles(
        build_language_profiles(docs.filter("NOT held_out"))
    )
    return docs.withColumn("found", model.identify("text")).selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    return _build_prediction_report(docs, held_out, model.score("text"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the location of each piece."""
    return pack_for_training(
        read_table(spark, source, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each piece with its token ids and their checksum.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = explode_pieces(
        pack_documents(docs, tokenizer_path, end_id=END_OF_DOCUMENT)
    )
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def source_mixture(
    spark: SparkSession,
    source: str,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so that no source dominates."""
    docs = read_table(spark, source, "documents")
    rates = compute_sampling_rates(docs, temperature=temperature, epochs=epochs)
    return mix_sources(docs, rates, seed=seed)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for vectors whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    groups = group_exact_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the documents."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, source, "labels")
    model = fit_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    return _build_prediction_report(docs, held_out, model.score("text"))


def page_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and list the archived records.

    For response records, the length and digest are computed from the payload read back. Revisit
    records have no payload, so both values come from their headers.
    """
    folder = output_folder(spark, output, "page_archive")
    archive_pages(read_table(spark, source, "pages"), folder)

    def read_records(
        record_type: str, columns: list[str], length: Column, digest: Column
    ) -> DataFrame:
        columns = ["record_id", "record_type", "refers_to", *columns]
        return read_warc(
            spark, folder, columns, where=col("record_type") == record_type
        ).select(
            parse_page_id("record_id").alias("page_id"),
            length.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            parse_page_id("refers_to").alias("refers_to"),
        )

    header_values = (
        col("http_content_length"),
        substring_index("payload_digest", ":", -1),
    )
    responses = read_records(
        RESPONSE, ["payload"], F.length("payload"), sha1_base32("payload")
    )
    return responses.union(
        read_records(REVISIT, ["http_content_length", "payload_digest"], *header_values)
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by hashing the id, so assignments stay stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_prediction_report(
    docs: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
