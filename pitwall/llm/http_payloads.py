"""Decode raw HTTP response payloads captured by a crawler into text (RFC 9110, 9112)."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Mapping

_CHUNK_HEAD = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = rb"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(_CHARSET, re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta\s[^>]*?" + _CHARSET, re.IGNORECASE)
# HTML requires a page to declare its character set within this many bytes.
_DECLARATION_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode pages with these charset labels using a superset encoding.
_ENCODING_OVERRIDES = {"ascii": "cp1252", "iso8859-1": "cp1252", "gb2312": "gb18030"}
_GZIP_MAGIC = b"\x1f\x8b"
# zlib wbits values to try per content encoding; servers often omit the zlib wrapper for "deflate".
_WBITS_BY_ENCODING = {
    "gzip": [16 + zlib.MAX_WBITS],
    "deflate": [zlib.MAX_WBITS, -zlib.MAX_WBITS],
}


def response_text(fields: Mapping[str, str], payload: bytes) -> str | None:
    """Dechunk, decompress and decode ``payload`` using its declared charset.

    Charset precedence is the byte order mark, the ``content-type`` header, a ``<meta>`` tag, then
    UTF-8. Undecodable bytes are replaced, and a truncated payload yields partial text. Returns
    None if the compression is unsupported or the compressed data is corrupt.
    """
    if "chunked" in fields.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    body = _decompress(
        payload, fields.get("content-encoding", "").lower().removeprefix("x-")
    )
    if body is None:
        return None
    charset_matches = (
        _HEADER_CHARSET.search(fields.get("content-type", "").encode()),
        _META_CHARSET.search(body, 0, _DECLARATION_BYTES),
    )
    bom_encodings = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    for charset in bom_encodings + [
        match[1].decode() for match in charset_matches if match
    ]:
        try:
            encoding = codecs.lookup(charset).name
            text = body.decode(_ENCODING_OVERRIDES.get(encoding, encoding), "replace")
        except (LookupError, UnicodeError):
            continue
        # Round-trip through UTF-8 to replace lone surrogates, which string columns cannot store.
        return text.encode(errors="replace").decode()
    return body.decode(errors="replace")


def _decode_chunked(payload: bytes) -> bytes:
    """Dechunk the payload if needed. Some crawlers already do this but leave the header set."""
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEAD.match(payload, position):
        position = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(payload[chunk_header.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity") or (
        encoding == "gzip" and not payload.startswith(_GZIP_MAGIC)
    ):
        return payload
    for wbits in _WBITS_BY_ENCODING.get(encoding, []):
        try:
            return zlib.decompressobj(wbits).decompress(payload)
        except zlib.error:
            continue
    return None
