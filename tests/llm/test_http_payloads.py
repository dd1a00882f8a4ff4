"""Tests for decoding crawled HTTP responses. All payloads, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pitwall.llm.http_payloads import response_text
from pitwall.llm.warc import read_pages
from pitwall.llm.warc_members import pack_record
from tests.support import assert_rows_equal

PAGE = "<p>Café – 5 €</p>"
META = '<meta charset="koi8-r">привет'
CHUNKED = {"transfer-encoding": "chunked"}
GZIPPED = {"content-encoding": "gzip"}


def encode_chunked(body: bytes, chunk_size: int = 5) -> bytes:
    chunks = [
        *(
            body[start : start + chunk_size]
            for start in range(0, len(body), chunk_size)
        ),
        b"",
    ]
    return b"".join(b"%x;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


def content_type_headers(charset: str) -> dict[str, str]:
    return {"content-type": f"text/html; charset={charset}"}


@pytest.mark.parametrize(
    ("fields", "payload", "expected"),
    [
        ({}, b"", ""),
        ({}, b"a\xffb", "a�b"),
        (
            CHUNKED | GZIPPED,
            encode_chunked(gzip.compress(PAGE.encode(), mtime=0)),
            PAGE,
        ),
        (CHUNKED | GZIPPED, PAGE.encode(), PAGE),
        (CHUNKED, b"3\r\nabc\r\nff\r\nde", "abcde"),
        ({"content-encoding": "deflate"}, zlib.compress(PAGE.encode()), PAGE),
        (
            {"content-encoding": "Deflate"},
            zlib.compress(PAGE.encode(), wbits=-15),
            PAGE,
        ),
        ({"content-encoding": "br"}, b"\x0b\x02", None),
        (GZIPPED, b"\x1f\x8b damaged", None),
        (content_type_headers("ISO-8859-1"), PAGE.encode("cp1252"), PAGE),
        (content_type_headers("latin1"), PAGE.encode("utf-16"), PAGE),
        (content_type_headers("utf-8"), META.encode(), META),
        (content_type_headers("unheard-of"), META.encode("koi8-r"), META),
        (content_type_headers("hex"), PAGE.encode(), PAGE),
        (content_type_headers("utf-7"), b"+2AA-", "?"),
    ],
    ids=lambda value: "",
)
def test_response_text_decodes_payload(fields, payload, expected):
    assert response_text(fields, payload) == expected


@given(st.text(), st.integers(1, 40))
def test_chunked_encoding_round_trips_for_any_chunk_size(text, chunk_size):
    page = f"<p>{text}"
    assert (
        response_text(
            CHUNKED | content_type_headers("utf-8"),
            encode_chunked(page.encode(), chunk_size),
        )
        == page
    )


def test_read_pages_decodes_third_party_crawl(spark, tmp_path):
    def make_record(warc_type, url, http_headers, payload):
        fields = {
            "WARC-Type": warc_type,
            "WARC-Target-URI": url,
            "Content-Type": "application/http",
        }
        return pack_record(
            fields, f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload, 6
        )

    gzip_headers = "Content-Type: Text/HTML; charset=latin1\r\nContent-Encoding: gzip"
    records = [
        make_record(
            "response", "a", gzip_headers, gzip.compress(PAGE.encode("cp1252"))
        ),
        make_record(
            "response", "b", "Content-Type: text/html\r\nContent-Encoding: br", b"\x0b"
        ),
        make_record("response", "c", "Content-Type: image/png", b"\x89PNG"),
        make_record("revisit", "d", gzip_headers, b""),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    assert_rows_equal(
        read_pages(spark, str(tmp_path)), [(None, "a", PAGE), (None, "b", None)]
    )
