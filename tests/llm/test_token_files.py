"""Lossless round-trip tests for the tokenizer, range coder and token files."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import range_coder
from pitwall.llm.arrays import utf8_of
from pitwall.llm.queries import token_file_contents
from pitwall.llm.token_files import (
    TOKENIZER,
    Block,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from pitwall.llm.vocabularies import TextEncoder, get_tokenizer_path
from pitwall.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text, read_rows
from tests.support import assert_rows_equal, session_settings

VOCABULARY = 50_257
RANDOM = np.random.default_rng(3)
SEQUENCES = {
    "one id": np.array([VOCABULARY - 1]),
    "constant": np.zeros(70_001, int),
    "uniform": RANDOM.integers(VOCABULARY, size=50_000),
    "skewed": RANDOM.zipf(1.3, 300_000) % VOCABULARY,
    "rare surprises": (RANDOM.random(200_000) < 0.001) * (VOCABULARY - 1),
}
FRAGMENTS = [
    *" \n\t\r\xa0 　\x1c\x00'.<|é漢😀1",
    "  ",
    "s",
    "ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(get_tokenizer_path(TOKENIZER).read_text(encoding="utf-8"))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def split_by_offsets(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8)
)
def test_cached_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert split_by_offsets(*encoded) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Mixed  CASE, text", "", generate_text(1)]
    encoded = TextEncoder(tokenizer_path.read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert split_by_offsets(*encoded) == [
        encode_text(Tokenizer.from_file(str(tokenizer_path)), text) for text in texts
    ]


def test_small_word_cache_returns_correct_ids():
    cache = WordCache(slot_bits=3, pool_ids=2_000)
    for seed in range(20):
        words = [
            *generate_text(seed % 7, 50 * (seed % 5)).split(),
            "\0" * 24,
            "x" * 24,
            "x" * 25,
            "x\0",
        ]
        data, offsets = utf8_of(pa.array(words))
        assert split_by_offsets(*cache.get(data, offsets, utf8_of)) == split_by_offsets(
            data, offsets
        )


@pytest.mark.parametrize("ids", SEQUENCES.values(), ids=SEQUENCES)
def test_range_coder_round_trips(ids):
    decoded = range_coder.decode(
        range_coder.encode(ids, VOCABULARY), len(ids), VOCABULARY
    )
    assert np.array_equal(decoded, ids)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.sampled_from([1, 2, 300, 70_000]), st.lists(st.integers(0, 2**20), min_size=1)
)
def test_range_coder_round_trips_arbitrary_short_sequences(vocab_size, values):
    ids = np.array(values) % vocab_size
    decoded = range_coder.decode(
        range_coder.encode(ids, vocab_size), len(ids), vocab_size
    )
    assert np.array_equal(decoded, ids)


@pytest.mark.parametrize("order", [1, 2])
def test_compression_uses_each_context_order(order):
    """All 16 IDs are equally frequent, but 90% are determined by the ID ``order`` positions earlier."""
    ids = RANDOM.integers(16, size=200_000)
    for position in np.flatnonzero(RANDOM.random(len(ids)) < 0.9):
        ids[position] = (5 * ids[position - order] + 1) % 16
    assert 8 * len(range_coder.encode(ids, VOCABULARY)) / len(ids) < 1.5


def test_unpack_block_detects_truncation_and_bit_flips():
    packed = pack_block(
        Block(pa.array([7, None]), np.array([1, 3]), np.arange(4)), VOCABULARY
    )
    assert unpack_block(packed).doc_ids.to_pylist() == [7, None]
    for offset in range(len(packed)):
        for corrupted in (
            packed[:offset],
            packed[:offset] + bytes([packed[offset] ^ 1]) + packed[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                unpack_block(corrupted)


def test_edge_case_rows_round_trip_in_order_across_shards(spark, tokenizer, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n)) for n in range(300, 200, -1))]
    output_dir = tmp_path / "ü [1]"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_df(spark, "documents", rows),
            str(output_dir),
            end_id=9,
            block_tokens=900,
        )
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    assert len(list(output_dir.glob("*.tok"))) > 4
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ) == Counter((doc_id, *encode_text(tokenizer, text), 9) for doc_id, text in rows)
    with pytest.raises(FileExistsError):
        write_token_files(make_df(spark, "documents", rows), str(output_dir))


def test_sample_data_round_trips_with_matching_checksums(spark, tokenizer, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode_text(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(token_file_contents(spark, sample_dir), expected)
