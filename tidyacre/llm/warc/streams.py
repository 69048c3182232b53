"""Byte streams over archive files that support skipping unneeded payloads."""

from __future__ import annotations

import io
import struct
import zlib

# A record's gzip header, with the "sl" (skip lengths) extra field suggested by the WARC standard.
# It holds the member's compressed and uncompressed sizes, so a reader can seek to the next record.
_HEADER_LAYOUT = "<4s6s6sII"
_HEADER_SIZE = struct.calcsize(_HEADER_LAYOUT)
_MAGIC_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_NO_TIME_OR_SYSTEM = b"\0\0\0\0\0\xff"
_SKIP_LENGTHS_FIELD = b"\x0c\0sl\x08\0"

_HEADER_CHUNK = 2**10
_PAYLOAD_CHUNK = 2**20
_INPUT_CHUNK = 2**13


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores its size."""
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    body = compressor.compress(record) + compressor.flush() + trailer
    header_prefix = (_MAGIC_WITH_EXTRA, _NO_TIME_OR_SYSTEM, _SKIP_LENGTHS_FIELD)
    return (
        struct.pack(
            _HEADER_LAYOUT, *header_prefix, _HEADER_SIZE + len(body), len(record)
        )
        + body
    )


def open_range(
    file: io.BufferedReader, start: int, end: int
) -> PlainStream | GzipStream:
    """Open a stream between two record boundaries of a file, detecting gzip compression."""
    file.seek(start)
    return (GzipStream if file.peek(2)[:2] == b"\x1f\x8b" else PlainStream)(file, end)


class PlainStream:
    def __init__(self, file: io.BufferedReader, end: int) -> None:
        self._file, self._end = file, end

    def readline(self, limit: int) -> bytes:
        return self._file.readline(min(limit, self._end - self._file.tell()))

    def read(self, size: int) -> bytes:
        return self._file.read(self._available(size))

    def skip(self, size: int) -> None:
        self._file.seek(self._available(size), io.SEEK_CUR)

    def _available(self, size: int) -> int:
        if self._file.tell() + size > self._end:
            raise EOFError("the last record is cut short")
        return size


class GzipStream:
    """A stream over concatenated gzip members, decompressed lazily."""

    def __init__(self, file: io.BufferedReader, end: int) -> None:
        self._file, self._end = file, end
        self._inflater = None
        self._input, self._output = b"", bytearray()
        # The current member's end offset, if its header has one, and remaining uncompressed bytes.
        self._member_end, self._member_left = None, 0

    def readline(self, limit: int) -> bytes:
        while b"\n" not in self._output and len(self._output) < limit:
            if not self._inflate(_HEADER_CHUNK):
                break
        return self._take(self._output.find(b"\n", 0, limit) + 1 or limit)

    def read(self, size: int) -> bytes:
        while len(self._output) < size:
            if not self._inflate(size - len(self._output)):
                raise EOFError("the last record is cut short")
        return self._take(size)

    def skip(self, size: int) -> None:
        """Skip the rest of a record. Only its trailing CRLFs may follow the `size` bytes."""
        trailing_bytes = len(self._output) + self._member_left - size
        if self._member_end and 0 <= trailing_bytes <= len(b"\r\n\r\n"):
            self._file.seek(self._member_end)
            self._inflater, self._input, self._member_end = None, b"", None
            self._output.clear()
            return
        while size:
            size -= len(self.read(min(size, _PAYLOAD_CHUNK)))

    def _take(self, size: int) -> bytes:
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def _inflate(self, size: int) -> bool:
        """Decompress up to `size` bytes into the output buffer; return False at end of range."""
        while self._inflater or self._open_member():
            compressed = self._input or self._file.read(_INPUT_CHUNK)
            data = self._inflater.decompress(compressed, size)
            if self._inflater.eof:
                self._inflater, self._input = None, self._inflater.unused_data
            elif compressed or data:
                self._input = self._inflater.unconsumed_tail
            else:
                raise EOFError("the last record is cut short")
            if data:
                self._member_left -= len(data)
                self._output += data
                return True
        return False

    def _open_member(self) -> bool:
        start = self._file.tell() - len(self._input)
        if start > self._end:
            raise EOFError("the last record is cut short")
        if start == self._end:
            return False
        if len(self._input) < _HEADER_SIZE:
            self._input += self._file.read(_INPUT_CHUNK)
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        header = self._input[:_HEADER_SIZE].ljust(_HEADER_SIZE)
        magic, _, extra_field, compressed_size, uncompressed_size = struct.unpack(
            _HEADER_LAYOUT, header
        )
        if (magic, extra_field) == (_MAGIC_WITH_EXTRA, _SKIP_LENGTHS_FIELD):
            self._member_end, self._member_left = (
                start + compressed_size,
                uncompressed_size,
            )
        return True
