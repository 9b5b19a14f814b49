"""Read byte-range splits of WARC files in tasks, uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_CHUNK_BYTES = 8 << 10


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


class FileSplit:
    """A buffered byte range of an open archive. A record may extend arbitrarily far beyond it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(min(end + _CHUNK_BYTES, self._size) - start, start)
        self._is_compressed = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each span that parses as a complete record."""
        magic = _GZIP_MAGIC if self._is_compressed else _PLAIN_MAGIC
        find_end = self._member_end if self._is_compressed else self._plain_end
        position = -1
        limit = self._end - self._start + len(magic) - 1
        while (position := self._held.find(magic, position + 1, limit)) >= 0:
            if next_offset := find_end(self._start + position):
                yield self._start + position, next_offset

    def record(self, offset: int, next_offset: int) -> tuple[bytes, bytes]:
        """Read a candidate record's header and content block."""
        record = self._read(offset, next_offset - offset)
        if self._is_compressed:
            record = zlib.decompress(record, GZIP_WBITS)
        header, _, body = record.partition(BLANK_LINE)
        return header, body[: -len(BLANK_LINE)]

    def _plain_end(self, offset: int) -> int | None:
        head = self._read(offset, _CHUNK_BYTES)
        while BLANK_LINE not in head and offset + len(head) < self._size:
            head = self._read(offset, 2 * len(head))
        length = _parse_record_length(head)
        if (
            length
            and self._read(offset + length - len(BLANK_LINE), len(BLANK_LINE))
            == BLANK_LINE
        ):
            return offset + length
        return None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        head = b""
        n_decompressed = 0
        while not decompressor.eof:
            compressed = self._read(offset, _CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if BLANK_LINE not in head:
                head += decompressed
            if not compressed or not _PLAIN_MAGIC.startswith(head[: len(_PLAIN_MAGIC)]):
                return None
            offset = offset + len(compressed)
            n_decompressed = n_decompressed + len(decompressed)
        return (
            offset - len(decompressor.unused_data)
            if _parse_record_length(head) == n_decompressed
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        buffer_offset = offset - self._start
        if length <= 0:
            return b""
        if buffer_offset >= 0 and buffer_offset + length <= len(self._held):
            return self._held[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)


def _parse_record_length(head: bytes) -> int | None:
    """Return the total record length implied by the header, including both blank lines."""
    header_length = head.find(BLANK_LINE) + len(BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(head, 0, header_length)
    return (
        header_length + int(length_match[1]) + len(BLANK_LINE) if length_match else None
    )
