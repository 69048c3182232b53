"""Parse WARC records into rows and serialise rows as WARC records."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any
from urllib.parse import quote

from tidyacre.llm.warc.streams import GzipStream, PlainStream

Record = dict[str, Any]

# Maps column names to WARC header field names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    "file": "string",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_content_type": "string",
    "http_content_length": "long",
    "payload": "binary",
}
HTTP_RESPONSE = "application/http; msgtype=response"

_MAX_HEADER_BYTES = 2**24
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
# Characters that would terminate a header field early or be stripped from it.
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")


def read_records(
    stream: PlainStream | GzipStream,
    predicate: Callable[[Record], bool],
    with_payload: bool,
) -> Iterator[Record]:
    """Yield the records whose headers satisfy `predicate`, skipping all other payloads.

    The payload is the raw body for an HTTP message, and the whole content block otherwise.
    `headers` holds all WARC fields, keyed by lower-case name.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")
        headers, _ = _read_fields(stream, _MAX_HEADER_BYTES)
        remaining = _parse_unsigned_int(headers.get("content-length"))
        if remaining is None:
            raise ValueError("a record has no valid Content-Length")
        record = {
            column: headers.get(name.lower()) for column, name in HEADER_COLUMNS.items()
        }
        record.update(headers=headers, content_length=remaining)
        if (record["content_type"] or "").lower().startswith("application/http"):
            start_line = stream.readline(min(remaining, _MAX_HEADER_BYTES))
            http_fields, bytes_read = _read_fields(
                stream, min(remaining - len(start_line), _MAX_HEADER_BYTES)
            )
            remaining -= len(start_line) + bytes_read
            status = _STATUS_LINE.match(start_line)
            record["http_status"] = int(status[1]) if status else None
            record["http_content_type"] = http_fields.get("content-type")
            record["http_content_length"] = _parse_unsigned_int(
                http_fields.get("content-length")
            )

        is_match = predicate(record)
        if is_match and with_payload:
            record["payload"] = stream.read(remaining)
        else:
            stream.skip(remaining)
        if is_match:
            yield record


def format_record(record: Mapping[str, Any]) -> bytes:
    """Serialise a record, wrapping its payload in an HTTP response if `http_status` is set.

    Null fields are omitted. Control characters and leading or trailing spaces in a field are
    percent-encoded.
    """
    for column in ("record_type", "record_id", "date"):
        if record.get(column) is None:
            raise ValueError(f"a record needs a {column}")
    fields = {name: record.get(column) for column, name in HEADER_COLUMNS.items()}
    block = record.get("payload") or b""
    if record.get("http_status") is not None:
        http_fields = {
            "Content-Type": record.get("http_content_type"),
            "Content-Length": record.get("http_content_length"),
        }
        block = (
            _format_fields(f"HTTP/1.1 {record['http_status']} ", http_fields) + block
        )
        fields["Content-Type"] = HTTP_RESPONSE
    return (
        _format_fields("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _read_fields(
    stream: PlainStream | GzipStream, limit: int
) -> tuple[dict[str, str], int]:
    """Parse header fields up to a blank line and return them with the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while line := stream.readline(limit - bytes_read):
        bytes_read += len(line)
        if not line.strip():
            break
        if line[:1] in b" \t" and name:
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            raw_name, _, value = line.partition(b":")
            name = raw_name.strip().lower().decode(errors="replace")
            fields[name] = value.strip().decode(errors="replace")
    return fields, bytes_read


def _format_fields(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (
        f"{name}: {_UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in fields.items()
        if value is not None
    )
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def _parse_unsigned_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None
