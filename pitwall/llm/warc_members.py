"""Serialize WARC records (ISO 28500) as gzip members, and locate them from any file offset."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_VERSION_BYTES = 16
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_FIRST_READ, _BUFFER_BYTES = 1 << 12, 1 << 20
# Maximum size in bytes of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK = 65_535


class Member(NamedTuple):
    """The byte range ``start:end`` of a file: one record, or corrupt data if ``fields`` is None."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def pack_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting null fields and escaping control characters."""
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode()
    return gzip.compress(header + block + b"\r\n\r\n", level, mtime=0)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, _, value in pairs}, b"".join(
        body
    )


class Archive:
    """A splittable reader for gzipped WARC files: any byte range can be read independently."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records that start in ``start:end``, reading past ``end`` to finish the last.

        Adjacent splits resolve their shared boundary identically, so splits that partition a file
        cover each byte exactly once, in either a record or a corrupt range.
        """
        position = self._boundary(start, end)
        stop = self._boundary(end, self._size) if position < end else position
        while position < stop:
            member = self._next_member(position, stop)
            if not member or member.start > position:
                yield Member(position, member.start if member else stop)
            if not member:
                return
            yield member
            position = member.end

    def _boundary(self, offset: int, limit: int) -> int:
        """Return the first confirmed record boundary at or after ``offset``, or ``limit`` if none.

        A payload may be a nested archive whose members deflate stores verbatim. These stay
        contiguous for at most one stored block, so a longer run of members must be top-level.
        """
        if offset == 0:
            return 0
        limit = min(limit, self._size)
        while first := self._next_member(offset, limit):
            last = first
            while last and last.end < min(
                first.start + _MAX_STORED_BLOCK + 1, self._size
            ):
                offset, last = last.end, self._member_at(last.end)
            if last:
                return first.start
        return limit

    def _next_member(self, offset: int, limit: int) -> Member | None:
        """Scan for gzip magic bytes to find the first valid record starting in ``offset:limit``."""
        while offset < limit:
            magic_pos = self._read(offset, _FIRST_READ + len(_MAGIC)).find(_MAGIC)
            if 0 <= magic_pos < limit - offset and (
                member := self._member_at(offset + magic_pos)
            ):
                return member
            offset += _FIRST_READ if magic_pos < 0 else magic_pos + 1
        return None

    def _member_at(self, start: int) -> Member | None:
        """Return the record at ``start``, or None if its version, gzip CRC or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        position, prefix = start, b""
        while not decompressor.eof:
            compressed = self._read(
                position, min(_FIRST_READ + position - start, _BUFFER_BYTES)
            )
            position += len(compressed)
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error:
                return None
            prefix += chunks[-1][: _VERSION_BYTES - len(prefix)]
            if not compressed or (
                len(prefix) == _VERSION_BYTES and not _VERSION.match(prefix)
            ):
                return None
        fields, body = split_message(b"".join(chunks))
        length = fields.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip()
        ):
            return None
        return Member(
            start, position - len(decompressor.unused_data), fields, body[: int(length)]
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        buffer_offset = offset - self._buffer_start
        if size <= 0:
            return b""
        if buffer_offset < 0 or buffer_offset + size > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffer_start, buffer_offset = offset, 0
        return self._buffer[buffer_offset : buffer_offset + size]
