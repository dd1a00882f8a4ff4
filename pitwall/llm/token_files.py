"""Read and write token ids as range-coded binary files.

A token folder contains ``shard-NNNNNN.tok`` files, sorted by ascending ``doc_id``, and a Parquet
``index`` with one row per block. The index is written last and marks the folder as complete. A
shard is a sequence of independently decodable blocks, each containing whole documents:

    magic "TOK1", CRC-32 of the rest of the block                       2 x 4 bytes
    vocabulary size, document count, table bytes, encoded id bytes      4 x 4 bytes
    CRC-32 of the token ids as 32-bit integers                          4 bytes
    table: all document ids, all null flags, all token counts           zlib of 64-bit integers
    token ids, encoded by :mod:`pitwall.llm.range_coder`

All integers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import filesystem
from pitwall.llm import range_coder
from pitwall.llm.arrays import counts_to_offsets, iter_batch_slices
from pitwall.llm.tasks import (
    Batches,
    prepare_output_folder,
    create_file,
    map_batches,
    open_file,
    to_valid_utf8,
    batches_or_none,
)
from pitwall.llm.vocabularies import TextEncoder, get_tokenizer_path
from pitwall.scratch import materialize, scratch_scope

TOKENIZER = "byte_bpe_50k.json"

_MAGIC = b"TOK1"
_SEAL = struct.Struct("<4sI")
_HEADER = struct.Struct("<5I")
_INDEX_SCHEMA = "shard long, offset long, bytes long, start long, n_tokens long"
_ENCODE_BATCH_BYTES = 1 << 17
_BLOCKS_PER_TASK = 32


class Block(NamedTuple):
    """A batch of tokenized documents: document ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    counts: np.ndarray
    ids: np.ndarray


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Path | str | None = None,
    *,
    end_id: int = 0,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to an empty ``folder``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. All rows, including duplicates, are
    written in ascending order of integer ``doc_id``, with nulls first and ties broken by text hash.
    A null or empty text produces only ``end_id``. Other columns are ignored. A block is flushed
    after the document that brings it to at least ``block_tokens`` tokens. Each non-empty shuffle
    partition produces one shard, and empty input produces an empty index.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer or get_tokenizer_path(TOKENIZER)).read_text(
        encoding="utf-8"
    )
    # Workers retain a broadcast value while it is in use, so tasks can reuse the encoder's cache.
    broadcast_encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_json))
    folder_uri = prepare_output_folder(spark, folder)

    def write_shard(batches: Batches) -> Batches:
        if (batches := batches_or_none(batches)) is None:
            return
        encoder = broadcast_encoder.value
        shard = TaskContext.get().partitionId()
        vocab_size = max(encoder.vocabulary_size, end_id + 1)
        sizes, n_tokens = [], []
        with create_file(folder_uri, _shard_name(shard)) as file:
            for block in _rechunk_blocks(
                _encode_batches(batches, encoder, end_id), block_tokens
            ):
                sizes.append(file.write(pack_block(block, vocab_size)))
                n_tokens.append(len(block.ids))
        yield pa.record_batch(
            [
                [shard] * len(sizes),
                counts_to_offsets(sizes)[:-1],
                sizes,
                counts_to_offsets(n_tokens)[:-1],
                n_tokens,
            ],
            ["shard", "offset", "bytes", "start", "n_tokens"],
        )

    keyed_df = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    texts_df = sorted_df.select("doc_id", to_valid_utf8("text").alias("text"))
    with scratch_scope():
        index_df = materialize(
            map_batches(texts_df, write_shard, _INDEX_SCHEMA), "token-blocks"
        )
        _with_global_starts(index_df).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the blocks of a token folder in parallel. A checksum mismatch fails the job.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``
    and ``ids``, a binary value of little-endian unsigned 32-bit integers.
    """
    folder_uri = filesystem.qualified_uri(spark, folder).rstrip("/")

    def read_blocks(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            uri = f"{folder_uri}/{_shard_name(entry['shard'])}"
            with open_file(uri) as file:
                packed = file.read_at(entry["bytes"], entry["offset"])
            try:
                block = unpack_block(packed)
            except ValueError as error:
                raise ValueError(f"{uri} at byte {entry['offset']}: {error}") from error
            offsets = counts_to_offsets(block.counts)
            ids = [part.tobytes() for part in np.split(block.ids, offsets[1:-1])]
            yield pa.record_batch(
                [
                    block.doc_ids,
                    entry["start"] + offsets[:-1],
                    block.counts,
                    pa.array(ids),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(
        filesystem.escape_glob(f"{folder}/index")
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index_df.count() // _BLOCKS_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(index_df.repartition(n_partitions), read_blocks, schema)


def pack_block(block: Block, vocab_size: int) -> bytes:
    """Serialize a block to its on-disk format."""
    columns = [
        block.doc_ids.fill_null(0),
        block.doc_ids.is_null().cast(pa.int64()),
        block.counts,
    ]
    table = zlib.compress(np.concatenate(columns).astype("<i8"))
    encoded = range_coder.encode(block.ids, vocab_size)
    checksum = zlib.crc32(block.ids.astype("<u4"))
    header = _HEADER.pack(
        vocab_size, len(block.counts), len(table), len(encoded), checksum
    )
    body = header + table + encoded
    return _SEAL.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(packed: bytes) -> Block:
    """Deserialize a block, verifying the checksums of both the stored bytes and the decoded ids."""
    body = packed[_SEAL.size :]
    if len(body) < _HEADER.size or _SEAL.unpack_from(packed) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise ValueError("the token block is damaged")
    vocab_size, n_docs, table_bytes, encoded_bytes, checksum = _HEADER.unpack_from(body)
    table = zlib.decompress(body[_HEADER.size : _HEADER.size + table_bytes])
    doc_ids, null_flags, counts = np.frombuffer(table, "<i8").reshape(3, n_docs)
    ids = range_coder.decode(
        body[-encoded_bytes:], int(counts.sum()), vocab_size
    ).astype("<u4")
    if zlib.crc32(ids) != checksum:
        raise ValueError("the token block decodes to other ids than were written")
    return Block(pa.array(doc_ids, mask=null_flags > 0), counts, ids)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.tok"


def _encode_batches(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[Block]:
    for batch in batches:
        for part in iter_batch_slices(batch["text"], _ENCODE_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][part])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield Block(batch["doc_id"][part], np.diff(offsets) + 1, terminated_ids)


def _rechunk_blocks(blocks: Iterator[Block], block_tokens: int) -> Iterator[Block]:
    """Regroup whole documents into blocks, flushing each once it reaches ``block_tokens``."""
    buffer: list[Block] = []
    remaining_tokens = block_tokens
    for doc_ids, counts, ids in blocks:
        while len(counts):
            n_docs = min(
                len(counts), np.searchsorted(np.cumsum(counts), remaining_tokens) + 1
            )
            n_tokens = counts[:n_docs].sum()
            buffer.append(Block(doc_ids[:n_docs], counts[:n_docs], ids[:n_tokens]))
            doc_ids = doc_ids[n_docs:]
            counts = counts[n_docs:]
            ids = ids[n_tokens:]
            remaining_tokens -= n_tokens
            if remaining_tokens <= 0:
                yield _concat_blocks(buffer)
                buffer, remaining_tokens = [], block_tokens
    if buffer:
        yield _concat_blocks(buffer)


def _concat_blocks(blocks: list[Block]) -> Block:
    doc_ids, counts, ids = zip(*blocks, strict=True)
    return Block(pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(ids))


def _with_global_starts(index_df: DataFrame) -> DataFrame:
    """Make ``start`` a global token offset. The unpartitioned window has only one row per shard."""
    shard_totals_df = index_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    joined_df = index_df.join(
        shard_totals_df.select("shard", shard_offset.alias("earlier")), "shard"
    )
    return joined_df.withColumn("start", F.col("start") + F.col("earlier")).drop(
        "earlier"
    )
