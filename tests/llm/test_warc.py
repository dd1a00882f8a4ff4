"""WARC round-trip tests across split sizes. All archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from itertools import accumulate, pairwise
from random import Random

import duckdb
import pyarrow as pa
import pytest

from pitwall.llm.queries import archived_pages
from pitwall.llm.warc import read_archives, write_archives
from pitwall.llm.warc_members import Archive, pack_record
from pitwall.sql_definitions import sql_definition
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, write_corpus
from tests.support import assert_rows_equal, collect_sorted_rows

RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
PAGES = [
    *EDGE_CASE_ROWS,
    *((n, "é" * 500, f"http://example.org/{n}") for n in (201, 203, 202, 203, None)),
    *((n, "x" * 999) for n in (204, 205)),
    (206, RECORD_LIKE_PAYLOAD, "http://example.org/\r\nPage-ID: 1"),
]


def make_warc_record(block, level=6):
    return pack_record({"WARC-Type": "resource"}, block, level)


def read_members_by_split(content, split_bytes):
    byte_ranges = [
        (start, start + split_bytes) for start in range(0, len(content), split_bytes)
    ]
    return [
        member
        for bounds in byte_ranges
        for member in Archive(pa.BufferReader(content)).members(*bounds)
    ]


@pytest.mark.parametrize("split", [977, 4_096, 70_001, 10**7])
def test_records_are_read_exactly_once_despite_nested_archives(split):
    rng = Random(1)
    nested_archive = b"".join(make_warc_record(rng.randbytes(3_000)) for _ in range(50))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 300,
        nested_archive,
        *map(rng.randbytes, range(0, 9_000, 500)),
        make_warc_record(b"x"),
    ]
    records = [make_warc_record(block, level=0) for block in blocks]
    members = read_members_by_split(b"".join(records), split)
    assert [member.block for member in members] == blocks
    assert [member.end for member in members] == list(accumulate(map(len, records)))


@pytest.mark.parametrize("split", [1, 50, 10**6])
def test_corruption_is_reported_without_losing_valid_records(split):
    parts = [
        b"junk",
        make_warc_record(b"a"),
        make_warc_record(b"lost")[:-3],
        make_warc_record(b"b"),
        gzip.compress(b"no record"),
    ]
    content = b"".join(
        [*parts, make_warc_record(b"c"), make_warc_record(b"cut off")[:30]]
    )
    members = read_members_by_split(content, split)
    assert [member.fields and member.block for member in members] == [
        None,
        b"a",
        None,
        b"b",
        None,
        b"c",
        None,
    ]
    assert all(previous.end == current.start for previous, current in pairwise(members))
    assert (members[0].start, members[-1].end) == (0, len(content))


def test_payloads_and_references_round_trip_with_small_splits(spark, tmp_path):
    rows = [*PAGES, *((n, generate_text(n, 900)) for n in range(300, 340))]
    output_dir = str(tmp_path / "ü [1]")
    assert write_archives(make_df(spark, "pages", rows), output_dir) == len(rows)
    records_df = read_archives(spark, output_dir, split_bytes=100_000)
    records = records_df.collect()
    payloads = {row.warc_fields["warc-record-id"]: row.payload for row in records}
    restored = [
        (
            row.page_id,
            (
                payloads[row.warc_fields["warc-refers-to"]]
                if row.refers_to
                else row.payload
            ),
        )
        for row in records
    ]
    assert records_df.rdd.getNumPartitions() > len({row.file for row in records})
    assert sorted(restored, key=str) == sorted(
        ((r[0], (r[1] or "").encode()) for r in rows), key=str
    )


def test_reads_third_party_archive(spark, tmp_path):
    http_response = b"HTTP/1.0 404 Not Found\nServer: made-up\n\ngone"
    folded_header = b"Content-Type: application/http;\r\n msgtype=response"
    warc_header = b"WARC/1.0\r\nwarc-type: response\r\n" + folded_header
    content = b"%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        warc_header,
        len(http_response),
        http_response,
    )
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "payload_digest", "http_fields.server"
    )
    assert_rows_equal(
        records_df, [(None, hashlib.sha1(b"gone").hexdigest(), "made-up")]
    )


@pytest.mark.parametrize("source", ["odd", "sample"])
def test_archived_pages_matches_sql_definition(spark, tmp_path, sample_dir, source):
    data_dir = write_corpus(tmp_path, pages=PAGES) if source == "odd" else sample_dir
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(sql_definition("archived_pages")).to_arrow_table()
    assert_rows_equal(archived_pages(spark, data_dir), collect_sorted_rows(expected))
