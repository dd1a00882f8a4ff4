"""Write pages to WARC archives, and read archives of any size in byte-range splits."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitwall.filesystem import escape_glob
from pitwall.llm.http_payloads import response_text
from pitwall.llm.tasks import (
    Batches,
    prepare_output_folder,
    create_file,
    map_batches,
    open_file,
)
from pitwall.llm.warc_members import Archive, Member, pack_record, split_message
from pitwall.scratch import materialize, scratch_scope

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "warc_fields": pa.map_(pa.string(), pa.string()),
        "http_fields": pa.map_(pa.string(), pa.string()),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES, _BATCH_RECORDS = 8 << 20, 2048
_SPLIT_BYTES = 16 << 20
_DECODE_BATCH_SIZE = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 6,
) -> int:
    """Write one WARC record per row to an empty ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the others as revisit records without a payload. Ids are stored
    in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``. Each task writes one ``.warc.gz``
    file, with one gzip member per record. Records are timestamped with ``date`` (default: now).

    Only the ``page_id``, ``url`` and ``html`` columns are used. Null HTML becomes an empty payload,
    and a page is never split across records. Null ids and URLs are omitted from the record, and
    null ids sort lowest. Duplicate rows are all written, and rows tied for the largest id all
    become responses. Empty input produces no files.
    """
    folder_uri = prepare_output_folder(pages.sparkSession, folder)
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        if (first := next(batches, None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with create_file(folder_uri, name) as file:
            for batch in chain([first], batches):
                for start in range(0, len(batch), _BATCH_RECORDS):
                    for page in batch.slice(start, _BATCH_RECORDS).to_pylist():
                        file.write(pack_record(*_build_record(page, timestamp), level))
                n_records += len(batch)
        yield pa.record_batch({"records": [n_records]})

    with scratch_scope():
        counts_df = map_batches(
            _with_originals(pages, min_revisit_bytes), write_partition, "records long"
        )
        return counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read ``.warc.gz`` files at or under ``path`` as one :data:`RECORD_SCHEMA` row per record.

    Each task scans a split of about ``split_bytes`` for its first record and reads the records that
    start in that split, so no index is needed. ``payload`` is the raw body after the HTTP headers,
    returned with its size and hex SHA-1. Revisit records have no payload and report the declared
    size and digest of the original. Corrupt byte ranges, such as those in a truncated file or one
    gzipped as a whole, produce a row of type ``damaged``. Empty files and folders produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(escape_glob(path))
        .select(F.col("_metadata.file_path").alias("file"), "length")
        .where("length > 0")
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits_df = files_df.select("file", F.explode(split_starts).alias("start"))

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["file"]) as file:
                members = Archive(file).members(
                    split["start"], split["start"] + split_bytes
                )
                yield from _members_to_batches(split["file"], members)

    repartitioned_df = splits_df.repartition(max(splits_df.count(), 1))
    return map_batches(
        repartitioned_df, read_splits, from_arrow_schema(RECORD_SCHEMA).toDDL()
    )


def read_pages(
    spark: SparkSession, path: str, *, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each HTML response from :func:`read_archives`.

    :func:`~pitwall.llm.http_payloads.response_text` dechunks, decompresses and decodes each
    payload; ``html`` is null if that fails. Revisit records duplicate a response and are skipped.
    Records from other WARC writers have a null ``page_id``.
    """

    def decode_payloads(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                part = batch.slice(start, _DECODE_BATCH_SIZE)
                headers = map(dict, part["http_fields"].to_pylist())
                texts = map(response_text, headers, part["payload"].to_pylist())
                html = pa.array(texts, pa.string())
                yield part.select(["page_id", "url"]).append_column("html", html)

    records_df = read_archives(spark, path, split_bytes=split_bytes)
    is_html = F.lower(F.col("http_fields")["content-type"]).contains("html")
    responses_df = records_df.where((F.col("record_type") == "response") & is_html)
    payloads_df = responses_df.select("page_id", "url", "http_fields", "payload")
    return map_batches(
        payloads_df, decode_payloads, "page_id long, url string, html string"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one record per page, with ``original`` set to the referenced response for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    records_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        # Deduplicate on SHA-256: the SHA-1 that WARC stores is vulnerable to collision attacks.
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id())
    originals_df = (
        records_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    # Materialize so Spark knows the size and can broadcast a small table instead of shuffling pages.
    joined_df = records_df.join(
        materialize(originals_df, "originals"), "content", "left"
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "content"
    )


def _record_id() -> Column:
    """Build a name-based UUID, so a revisit can reference an original that is not yet written."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(page: dict, timestamp: str) -> tuple[dict[str, object], bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": timestamp,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if not original:
        return fields, http_header + payload
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": timestamp,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields, http_header


def _members_to_batches(file_uri: str, members: Iterator[Member]) -> Batches:
    rows, batch_bytes = [], 0
    for member in members:
        rows.append({"file": file_uri, **_member_to_row(member)})
        batch_bytes += len(member.block)
        if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _member_to_row(member: Member) -> dict[str, object]:
    location = {"offset": member.start, "stored_bytes": member.end - member.start}
    fields = member.fields
    if fields is None:
        return location | {"record_type": "damaged"}
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        split_message(member.block) if is_http else ({}, member.block)
    )
    if fields.get("warc-type") == "revisit":
        size = _parse_int(http_fields.get("content-length"))
        payload = None
        digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return location | {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "warc_fields": fields,
        "http_fields": http_fields,
    }


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _digest_to_hex(digest: str) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest to lowercase hex, or return None if invalid."""
    if match := re.fullmatch("(?ia)sha1:([a-z2-7]{32})", digest):
        return base64.b32decode(match[1], casefold=True).hex()
    return (
        digest[-40:].lower() if re.fullmatch("(?ia)sha1:[0-9a-f]{40}", digest) else None
    )
