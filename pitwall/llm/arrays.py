"""Array helpers for vectorized text processing inside a task.

A *ragged* array is a flat array plus ``offsets``: segment ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment. Empty segments sum to 0."""
    dtype = np.result_type(values.dtype, np.int64)
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def utf8_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of non-null strings as a ragged array."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 ``data`` and ``offsets``, without copying ``data``."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(offsets, np.int64))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_ragged_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Convert non-null Arrow lists to a ragged array."""
    return lists.flatten(), counts_to_offsets(pc.list_value_length(lists).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text on ASCII whitespace and return the non-empty words as a ragged array."""
    parts, offsets = to_ragged_array(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(non_empty), counts_to_offsets(non_empty)[offsets]


def iter_batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``batch_bytes`` each. Empty input gives one empty slice."""
    _, offsets = utf8_of(texts)
    split_points = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


class WordCache:
    """Caches a function's results for the first ``capacity`` bytes of distinct words.

    Frequent words tend to appear early, so the hit rate is high without an eviction policy.
    """

    def __init__(self, value_type: pa.DataType, capacity: int) -> None:
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def get(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return the value for each word, calling ``compute`` on the distinct uncached words."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.large_string())]
        ).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, compute(encoded.dictionary[num_cached:])]
        )
        num_to_cache = (
            np.searchsorted(utf8_of(encoded.dictionary)[1], self._capacity, "right") - 1
        )
        self._words, self._values = (
            encoded.dictionary[:num_to_cache],
            values[:num_to_cache],
        )
        return values.take(encoded.indices[num_cached:])
