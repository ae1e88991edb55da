"""Encode WARC 1.1 records as one gzip member each, and locate them from any byte offset in a file."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_MAX_HEADER_BYTES = 16 << 20
# Maximum size of a deflate stored block, the longest run of bytes copied to the output verbatim.
_STORED_BLOCK_BYTES = 65_535
_DECOMPRESS_CHUNK_BYTES = 8 << 10
_SCAN_CHUNK_BYTES = 256 << 10


class Record(NamedTuple):
    """A WARC record with lowercase header names. ``offset`` and ``end`` are byte offsets in the compressed file."""

    headers: dict[str, str]
    block: bytes
    offset: int
    end: int


class CorruptRecord(NamedTuple):
    """An offset where a record was expected but the data is truncated or invalid."""

    offset: int


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE]),
        level,
        mtime=0,
    )


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the start line."""
    fields = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


class Archive:
    """Reader for a seekable, gzip-compressed WARC file."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def records_in(self, start: int, end: int) -> Iterator[Record | CorruptRecord]:
        """Yield the records that start in this byte range, reading past ``end`` if needed to complete them.

        Ranges that partition the file yield every valid or corrupt record exactly once. To guarantee this, a range
        also reads the few records past its end that the next range cannot verify because corruption closely follows.
        """
        offset = self._first_trusted(start, end) if start else 0
        while offset < self._size and (offset < end or not self._is_trusted(offset)):
            record = self._record_at(offset)
            yield record or CorruptRecord(offset)
            offset = record.end if record else self._first_trusted(offset + 1, end)

    def _first_trusted(self, start: int, end: int) -> int:
        """Scan the range for gzip magic bytes and return the first verified record offset, or the file size if none."""
        for chunk_start in range(start, end, _SCAN_CHUNK_BYTES):
            self._file.seek(chunk_start)
            chunk = self._file.read(
                min(_SCAN_CHUNK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            for match in re.finditer(GZIP_MAGIC, chunk):
                if self._is_trusted(chunk_start + match.start()):
                    return chunk_start + match.start()
        return self._size

    def _is_trusted(self, offset: int) -> bool:
        """Check that ``offset`` starts a top-level record rather than one from an archive nested in a payload.

        Deflate may store such a payload verbatim, but splits it into blocks. A chain of valid gzip members
        is therefore top-level if it is longer than a stored block or reaches the end of the file.
        """
        position = offset
        while position < self._size and position - offset <= _STORED_BLOCK_BYTES:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at ``offset``. Return None if its WARC headers, length or checksum are invalid."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        headers = None
        block_start = 0
        length = _MAX_HEADER_BYTES
        while not decompressor.eof and len(content) <= length:
            if not (compressed := self._file.read(_DECOMPRESS_CHUNK_BYTES)):
                return None
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if headers is None and (header_end := content.find(BLANK_LINE)) >= 0:
                headers = parse_headers(content[:header_end])
                block_start = header_end + len(BLANK_LINE)
                length_match = re.fullmatch(
                    r"[0-9]{1,18}", headers.get("content-length", "")
                )
                if not (
                    _VERSION.match(content) and "warc-type" in headers and length_match
                ):
                    return None
                length = block_start + int(length_match[0]) + len(BLANK_LINE)
        if headers is None or len(content) != length:
            return None
        end = self._file.tell() - len(decompressor.unused_data)
        return Record(
            headers, bytes(content[block_start : -len(BLANK_LINE)]), offset, end
        )
