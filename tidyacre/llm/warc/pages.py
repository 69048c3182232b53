"""Archiving web pages so that each distinct payload is stored once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sha1,
    transform,
    translate,
    when,
)

from tidyacre.functions.columns import as_column
from tidyacre.llm.bloom import MAX_FILTER_BYTES, build_duplicate_key_filter
from tidyacre.llm.rows import text_or_empty
from tidyacre.llm.warc.source import write_warc
from tidyacre.operators.joins import join_many_to_one
from tidyacre.sources.workspace import materialise

RESPONSE, REVISIT = "response", "revisit"
# The standard's name for a revisit whose payload equals that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DIGEST_PREFIX = "sha1:"

# The digits that `conv` writes in base 32, and those of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    fetched: datetime | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    **options: int,
) -> None:
    """Write one record per row, dated `fetched` or now, with the html in UTF-8 as its payload.

    Of equal payloads of at least `min_revisit_bytes`, the smallest integer id gets a response, and
    the others a revisit that refers to it and states the payload's digest and length. Only pages
    that a Bloom filter suspects of being repeats are shuffled. `options` go to `write_warc`.

    Null html is an empty payload and a null URL is `about:blank`. A row with a null id is always a
    response, and rows that repeat both id and payload get the same record. Other columns are
    ignored, and an empty table gives an archive without records.
    """
    payload = col("payload")
    size = col("http_content_length")
    rows = pages.select(
        as_column(id_col).alias("id"),
        make_valid_utf8(coalesce(as_column(url_col), lit("about:blank"))).alias(
            "target_uri"
        ),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    described = {
        "payload_digest": concat(lit(DIGEST_PREFIX), sha1_base32(payload)),
        "http_content_length": length(payload).cast("long"),
    }
    suspects, unique = build_duplicate_key_filter(
        rows, payload, max_filter_bytes
    ).split(rows, payload)
    suspects = materialise(suspects.withColumns(described))
    firsts = suspects.groupBy("payload_digest").agg(F.min("id").alias("first"))
    matched = join_many_to_one(suspects, [firsts], ["payload_digest"], "id")

    again = (col("id") != col("first")) & (size >= min_revisit_bytes)
    date = (
        (fetched or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = unique.withColumns(described).unionByName(
        matched, allowMissingColumns=True
    )
    fields = {
        "record_type": when(again, REVISIT).otherwise(RESPONSE),
        "record_id": _format_record_id(col("id")),
        "date": lit(date),
        "refers_to": when(again, _format_record_id(col("first"))),
        "profile": when(again, IDENTICAL_PAYLOAD_PROFILE),
        "http_status": lit(200),
        "http_content_type": lit("text/html; charset=utf-8"),
        "payload": when(again, None).otherwise(payload),
    }
    write_warc(records.withColumns(fields).drop("id", "first"), path, **options)


def parse_page_id(record_id: Column | str) -> Column:
    """The page that a record id of `archive_pages` stands for; null for any other id."""
    return regexp_extract(as_column(record_id), r"^<urn:page:(-?\d+)>$", 1).try_cast(
        "long"
    )


def sha1_base32(data: Column | str) -> Column:
    """The SHA-1 digest as archives write it: 32 upper-case base-32 digits."""
    # Ten hexadecimal digits are eight in base 32.
    quarters = regexp_extract_all(sha1(as_column(data)), lit(".{10}"), 0)
    digits = transform(quarters, lambda quarter: lpad(conv(quarter, 16, 32), 8, "0"))
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def _format_record_id(page_id: Column) -> Column:
    return format_string("<urn:page:%s>", page_id)
