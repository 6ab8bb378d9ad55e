"""Locate and parse candidate records in a byte range of an uncompressed or per-record gzipped WARC file."""

import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"

_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\s:]+:[^\r\n]*\r\n|[ \t][^\r\n]*\r\n)*+)")
_TYPICAL_HEADER_BYTES = 2**10
_INFLATE_CHUNK_BYTES = 2**13


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, a lazy block reader, and the next record's offset."""

    fields: dict[str, str]
    read_block: Callable[[], bytes]
    successor: int


def _parse_record(read: Callable[[int, int], bytes], offset: int) -> Record | None:
    """Parse the record at ``offset``, or return None if its header is malformed or its Content-Length is wrong."""
    read_size = _TYPICAL_HEADER_BYTES
    while (header := _HEADER.match(buffer := read(offset, offset + read_size))) and len(
        buffer
    ) == read_size:
        if b"\n" in buffer[header.end() :]:
            break
        read_size *= 4
    if not header or not buffer.startswith(b"\r\n", header.end()):
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_start = offset + header.end() + 2
    block_end = block_start + int(fields["content-length"])
    if read(block_end, block_end + len(BLANK_LINE)) != BLANK_LINE:
        return None
    return Record(
        fields, lambda: read(block_start, block_end), block_end + len(BLANK_LINE)
    )


class PlainRange:
    """A byte range of an open file, buffered in memory. Reads past the buffer fall back to the file."""

    magic = b"WARC/1."

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._held = file.read_at(
            min(end + _TYPICAL_HEADER_BYTES, self._size) - start, start
        )

    def magic_offsets(self) -> list[int]:
        """Return every file offset in the range where the magic bytes occur, including inside payloads."""
        limit = self._end - self._start + len(self.magic) - 1
        return [
            self._start + m.start()
            for m in re.compile(re.escape(self.magic)).finditer(self._held, 0, limit)
        ]

    def record_at(self, offset: int) -> Record | None:
        """Return the well-formed record starting at ``offset``, or None."""
        return _parse_record(self._read, offset)

    def _read(self, start: int, end: int) -> bytes:
        if end - self._start <= len(self._held):
            return self._held[start - self._start : end - self._start]
        return (
            self._file.read_at(min(end, self._size) - start, start)
            if start < self._size
            else b""
        )


class GzippedRange(PlainRange):
    """A byte range of a file where each record is a separate gzip member, as written by crawlers."""

    magic = b"\x1f\x8b\x08"

    def record_at(self, offset: int) -> Record | None:
        decompressor, decompressed, position = (
            zlib.decompressobj(16 + zlib.MAX_WBITS),
            bytearray(),
            offset,
        )

        def read(start: int, end: int) -> bytes:
            nonlocal position
            while (
                len(decompressed) < end
                and not decompressor.eof
                and position < self._size
            ):
                compressed = self._read(position, position + _INFLATE_CHUNK_BYTES)
                decompressed.extend(decompressor.decompress(compressed))
                position += len(compressed)
            return bytes(decompressed[start:end])

        try:
            record = _parse_record(read, 0)
            fills_member = (
                record
                and not read(record.successor, record.successor + 1)
                and decompressor.eof
            )
        except zlib.error:
            return None
        return (
            record._replace(successor=position - len(decompressor.unused_data))
            if fills_member
            else None
        )
