import base64
import gzip
import hashlib
import io
import re
import shutil

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.texts import generate_text
from tests.support import assert_same_rows, get_physical_plan
from tidyacre.llm.warc.pages import archive_pages, parse_page_id
from tidyacre.llm.warc.records import format_record, read_records
from tidyacre.llm.warc.source import read_warc
from tidyacre.llm.warc.streams import gzip_member, open_range

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic third-party records. The second has a WARC record nested in its payload.
NESTED_RECORD = b"WARC/1.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
HTTP_MESSAGE = (
    b"HTTP/1.1 404 Not Found\r\ncontent-type: text/plain\r\n\r\n" + NESTED_RECORD
)
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: a\r\n b\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.test/\r\n"
    b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    % (len(HTTP_MESSAGE), HTTP_MESSAGE),
]


def digest(html: str | None) -> str:
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    )


def parse_records(data: bytes, predicate=lambda _: True, with_payload=True):
    stream = open_range(io.BufferedReader(io.BytesIO(data)), 0, len(data))
    return list(read_records(stream, predicate, with_payload))


@pytest.fixture(scope="module")
def archive(table, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive é%20")
    rows = [
        (n, f"http://site{n % 3}.test/{n}", generate_text(n % 200, 200))
        for n in range(300)
    ]
    archive_pages(
        table(PAGE_SCHEMA, rows).coalesce(2),
        str(archive_dir),
        file_bytes=40_000,
        split_bytes=3000,
    )
    return archive_dir


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, table, tmp_path):
    large_html = "é\r\n\r\nWARC/1.1\r\n\0" * 200_000
    rows = [
        (3, "http://a/", large_html),
        (-2, " http://b/\r\nX: é", large_html),
        (5, None, None),
        (6, "", ""),
    ]
    rows += [(None, "n", large_html), (7, "r", "again"), (7, "r", "again")]
    archive_pages(
        table(f"{PAGE_SCHEMA}, payload int", [(*row, 0) for row in rows]), str(tmp_path)
    )
    actual_df = read_warc(spark, str(tmp_path)).select(
        parse_page_id("record_id"),
        "payload_digest",
        "http_content_length",
        "target_uri",
        "record_type",
        parse_page_id("refers_to"),
        col("payload").cast("string"),
    )
    records = [
        ("http://a/", "revisit", -2, ""),
        ("%20http://b/%0D%0AX: é", "response", None, large_html),
        ("about:blank", "response", None, ""),
        ("", "revisit", 5, ""),
        ("n", "response", None, large_html),
        *[("r", "response", None, "again")] * 2,
    ]
    page_metadata = (
        (page_id, digest(html), len((html or "").encode())) for page_id, _, html in rows
    )
    assert_same_rows(
        actual_df, [(*page, *record) for page, record in zip(page_metadata, records)]
    )


def test_min_revisit_bytes_empty_input_and_existing_archive(spark, table, tmp_path):
    pages = table(
        PAGE_SCHEMA, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    archive_pages(pages, str(tmp_path / "some"), min_revisit_bytes=3)
    revisits = read_warc(spark, str(tmp_path / "some"), where="record_type = 'revisit'")
    assert revisits.select(parse_page_id("record_id")).collect() == [(4,)]
    archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).isEmpty()
    with pytest.raises(Exception, match="already holds an archive"):
        archive_pages(pages, str(tmp_path / "some"))


def test_splitting_and_combining_files_preserves_all_records(spark, archive):
    for size, min_partitions, max_partitions in ((2000, 50, 200), (10**9, 1, 1)):
        records = read_warc(spark, str(archive), ["record_id"], partition_bytes=size)
        rows = records.select(
            parse_page_id("record_id"), spark_partition_id()
        ).collect()
        assert sorted(page_id for page_id, _ in rows) == list(range(300))
        assert (
            min_partitions
            <= max(partition for _, partition in rows) + 1
            <= max_partitions
        )


def test_ignores_files_from_failed_task_attempts(spark, archive):
    shutil.copy(next(archive.glob("*.warc.gz")), archive / "lost-attempt.warc.gz")
    assert read_warc(spark, str(archive), ["record_id"]).count() == 300


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit' AND target_uri LIKE 'http://site1%'",
        "refers_to != '<urn:page:7>' AND NOT contains(target_uri, '22')",
        "refers_to IS NULL AND http_status IN (200, 301) AND http_content_length > 1200",
        "NOT refers_to <=> '<urn:page:7>' AND length(payload) < 1200",
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, archive, condition):
    unfiltered_df = read_warc(spark, str(archive)).drop("headers")
    expected_df = spark.createDataFrame(
        unfiltered_df.toArrow(), unfiltered_df.schema
    ).filter(condition)
    pushdown_df = read_warc(spark, str(archive), unfiltered_df.columns, where=condition)
    residual_filters = " ".join(
        re.findall(r"Filter (.*)", get_physical_plan(pushdown_df))
    )
    assert set(re.findall(r"(\w+)#", residual_filters)) <= {"payload"}
    assert 0 < expected_df.count() < 300
    assert_same_rows(pushdown_df, expected_df.collect())


def test_dataframe_is_reusable_with_different_filters(spark, archive):
    records = read_warc(spark, str(archive), ["record_type"])
    responses, revisits = (
        records.filter(col("record_type") == t) for t in ("response", "revisit")
    )
    assert (revisits.count(), records.count()) == (100, 300)
    assert responses.union(revisits).count() == 300


def test_reads_plain_and_gzipped_third_party_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "by-record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    actual_df = read_warc(spark, str(tmp_path), partition_bytes=50).select(
        "record_type",
        col("headers")["x-note"],
        "http_status",
        "http_content_type",
        "payload",
    )
    expected = [
        ("warcinfo", "a b", None, None, b"info"),
        ("response", None, 404, "text/plain", NESTED_RECORD),
    ]
    assert_same_rows(actual_df, expected * 3)
    assert (
        read_warc(
            spark, str(tmp_path), ["http_status"], where="http_status = 404"
        ).count()
        == 3
    )


def test_skipped_payloads_are_not_decompressed():
    fields = {"record_id": "<urn:x>", "date": "2020-01-01T00:00:00Z"}
    large = format_record(
        {
            **fields,
            "record_type": "resource",
            "payload": generate_text(0, 9000).encode(),
        }
    )
    small = format_record({**fields, "record_type": "metadata", "payload": b"kept"})
    first = gzip_member(large, 6)
    second = gzip_member(small, 6)
    assert gzip.decompress(first + second) == large + small
    # Deliberately corrupt the end of the first payload.
    corrupted = first[:-500] + b"\xff" * 500 + second
    (metadata_record,) = parse_records(
        corrupted, lambda record: record["record_type"] == "metadata"
    )
    assert (
        metadata_record["payload"] == b"kept"
        and len(parse_records(corrupted, with_payload=False)) == 2
    )
    with pytest.raises(Exception, match="decompress|cut short|expected the start"):
        parse_records(corrupted)


@pytest.mark.parametrize("with_payload", [True, False])
@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda record: gzip_member(record, 1)]
)
def test_truncated_file_raises_eof_error(pack, with_payload):
    with pytest.raises(EOFError):
        parse_records(
            b"".join(map(pack, THIRD_PARTY_RECORDS))[:-12], with_payload=with_payload
        )
