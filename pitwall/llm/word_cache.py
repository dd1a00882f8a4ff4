"""A cache from words to token ids, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pitwall.llm.arrays import counts_to_offsets, to_string_array

Ragged = tuple[np.ndarray, np.ndarray]
Encode = Callable[[pa.Array], Ragged]

_KEY_BYTES = 24
# Masks, indexed by word length, that pad a key with 0xFF, a byte that never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.int64
)
_MULTIPLIER = 0x2545F4914F6CDD1D


class WordCache:
    """A direct-mapped cache of token ids for recently seen words.

    Each word hashes to one slot, which stores the word and the span of its ids in a shared pool. A
    collision evicts the existing entry, and words too long for a key are never cached. The cache is
    cleared when the pool is full, so memory usage is bounded: about 50 MB by default.
    """

    def __init__(self, slot_bits: int = 20, pool_ids: int = 1 << 22) -> None:
        self._slot_bits = slot_bits
        self._slots = np.zeros((1 << slot_bits, 4), np.int64)
        self._pool = np.empty(pool_ids, np.int32)
        self._used = 0

    def get(self, data: np.ndarray, offsets: np.ndarray, encode: Encode) -> Ragged:
        """Return ids for non-empty words in ragged UTF-8 ``data``, calling ``encode`` on misses."""
        if self._used + len(data) > len(self._pool):
            self._slots[:], self._used = 0, 0
            self._pool = np.empty(max(len(self._pool), len(data)), np.int32)
        lengths = np.diff(offsets)
        keys = _leading_bytes(data, offsets[:-1]) | _PADDING_MASKS.take(
            lengths, axis=0, mode="clip"
        )
        slots = self._slot_of(keys)
        entries = self._slots.take(slots, axis=0)
        spans = entries[:, 3].copy()
        key_diff = (
            entries[:, 0] ^ keys[:, 0]
            | entries[:, 1] ^ keys[:, 1]
            | entries[:, 2] ^ keys[:, 2]
        )

        misses = np.flatnonzero((key_diff != 0) | (spans == 0))
        spans[misses] = self._add_to_pool(
            to_string_array(data, offsets).take(misses), encode
        )
        to_insert = misses[lengths[misses] < _KEY_BYTES]
        to_insert = to_insert[np.unique(slots[to_insert], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [keys[to_insert], spans[to_insert]]
        )

        counts = spans & 0xFFFFFFFF
        id_offsets = counts_to_offsets(counts)
        pool_indices = np.repeat((spans >> 32) - id_offsets[:-1], counts) + np.arange(
            id_offsets[-1]
        )
        return self._pool.take(pool_indices), id_offsets

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _MULTIPLIER
        for part in (keys[:, 1], keys[:, 2]):
            hashes = (hashes ^ hashes >> 32 ^ part) * _MULTIPLIER
        return hashes >> (64 - self._slot_bits) & (len(self._slots) - 1)

    def _add_to_pool(self, words: pa.Array, encode: Encode) -> np.ndarray:
        """Encode words into the pool and return their spans, packed as ``start << 32 | count``."""
        dict_encoded = words.dictionary_encode()
        ids, offsets = encode(dict_encoded.dictionary)
        spans = (self._used + offsets[:-1]) << 32 | np.diff(offsets)
        self._pool[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        return spans[dict_encoded.indices.to_numpy()]


def _leading_bytes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read ``_KEY_BYTES`` bytes from each start offset as three 64-bit integers."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    windows = np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))
    return windows[starts].view(np.int64).reshape(-1, 3)
