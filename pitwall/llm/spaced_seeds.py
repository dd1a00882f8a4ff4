"""Spaced seeds (Ma, Tromp and Li, 2002): hashes of word windows that skip fixed positions."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import regex

from pitwall.llm.arrays import to_list_array, counts_to_offsets, parent_indices

_MULTIPLIER = 0x9E3779B97F4A7C15
_SEPARATOR, _WORD_PART, _WORD_BY_ITSELF = range(3)
_WORDS_AT_ONCE = 1 << 16
MAX_CONTEXT = 32


@dataclass(frozen=True)
class SeedFamily:
    """A lossless family of seed masks, where 1 samples a word and 0 skips it.

    For any ``substitutions`` changed words in a ``window``, at least one mask fits in the window
    without sampling any of them. This is validated on construction. The default masks also tolerate
    any single substitution in an eight-word text.
    """

    window: int = 14
    substitutions: int = 3
    masks: tuple[str, ...] = (
        "111111",
        "11101011",
        "11010111",
        "111001011",
        "11001000111",
    )

    def __post_init__(self) -> None:
        if not all(regex.fullmatch("1([01]*1)?", mask) for mask in self.masks):
            raise ValueError("A mask consists of 0 and 1, and begins and ends with 1")
        if max(map(len, self.masks)) > self.window or self.context > MAX_CONTEXT:
            raise ValueError("The masks are too long or too short for this window")
        placements = self._placements()
        for changed in combinations(range(self.window), self.substitutions):
            if not any(sampled.isdisjoint(changed) for _, sampled in placements):
                raise ValueError(f"No mask tolerates substitutions at {changed}")

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """Number of words spanned by all windows that contain a seed."""
        return self.lead + self.window

    @property
    def agreeing(self) -> int:
        """Minimum number of matching words in a window."""
        return self.window - self.substitutions

    def needed(self, num_words: int) -> int:
        """Return how many of a text's words must match, allowing one mismatch if the masks do."""
        if num_words > self.window:
            return self.agreeing
        placements = [
            sampled for _, sampled in self._placements() if max(sampled) < num_words
        ]
        allows_mismatch = (
            bool(placements)
            and not set.intersection(*placements)
            and self.substitutions > 0
        )
        return min(num_words - allows_mismatch, self.agreeing)

    def full_masks(self, min_words: int) -> list[list[int]]:
        """Return each seed mask's full-overlap patterns as bitmasks over the seed's context.

        Each minimal set of matching positions in a window, or in a shorter text of at least
        ``min_words``, is listed once, under the first mask that fits it. Entries for line seeds
        shorter than ``min_words`` come last. Those seeds already cover their entire overlap.
        """
        patterns = {
            (0, *rest)
            for length in range(min_words, self.window + 1)
            for rest in combinations(range(1, length), self.needed(length) - 1)
        }
        placements = self._placements()
        bitmasks = [[] for _ in self.masks]
        for pattern in map(set, sorted(patterns)):
            mask_index, sampled = next(
                entry for entry in placements if entry[1] <= pattern
            )
            bitmasks[mask_index].append(
                sum(1 << self.lead + pos - min(sampled) for pos in pattern)
            )
        return bitmasks + [
            [(1 << length) - 1 << self.lead] for length in range(1, min_words)
        ]

    def _placements(self) -> list[tuple[int, set[int]]]:
        """Return the mask index and sampled positions for every shift of each mask in a window."""
        return [
            (mask_index, {shift + pos for pos, bit in enumerate(mask) if bit == "1"})
            for mask_index, mask in enumerate(self.masks)
            for shift in range(self.window - len(mask) + 1)
        ]


class SeededTexts:
    """A batch of texts as odd 32-bit word hashes, each text padded with an even ``pad_value``."""

    def __init__(self, texts: pa.Array, family: SeedFamily, pad_value: int) -> None:
        hashes, offsets, is_line_start = _hash_words(texts)
        self._family, self._filler = family, pad_value
        self._lengths = np.diff(offsets)
        self._starts = offsets[:-1] + family.window * np.arange(1, len(texts) + 1)
        self._words = np.full(
            len(hashes) + family.window * (len(texts) + 1), pad_value, np.uint64
        )
        positions = np.arange(len(hashes)) + family.window * (
            parent_indices(offsets) + 1
        )
        self._words[positions] = hashes
        self._opens_line = np.zeros(len(self._words), bool)
        self._opens_line[positions] = is_line_start

    def seeds(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of positions, hashes and mask indices wherever a mask fits in a text."""
        for batch_start in range(0, len(self._words), _WORDS_AT_ONCE):
            results = [
                self._masked(index, batch_start)
                for index in range(len(self._family.masks))
            ]
            yield tuple(map(np.concatenate, zip(*results, strict=True)))

    def line_seeds(
        self, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield seeds like :meth:`seeds` for each run of whole lines of up to ``max_words`` words.

        Seed indices continue after the mask indices, with one index per word count.
        """
        for batch_start in range(0, len(self._words), _WORDS_AT_ONCE):
            positions = batch_start + np.flatnonzero(
                self._opens_line[batch_start : batch_start + _WORDS_AT_ONCE]
            )
            hash_state = np.zeros(len(positions), np.uint64)
            results = []
            for offset in range(max_words):
                word = self._words[positions + offset]
                next_pos = positions + offset + 1
                hash_state = (hash_state ^ word) * np.uint64(_MULTIPLIER)
                is_line_end = self._opens_line[next_pos] | (
                    self._words[next_pos] == self._filler
                )
                is_complete = is_line_end & (word != self._filler)
                indices = np.full(
                    is_complete.sum(), len(self._family.masks) + offset, np.int16
                )
                results.append(
                    (
                        positions[is_complete],
                        _mix_bits(hash_state[is_complete]).view(np.int64),
                        indices,
                    )
                )
            if results:
                yield tuple(map(np.concatenate, zip(*results, strict=True)))

    def _masked(
        self, mask_index: int, start: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = self._family.masks[mask_index]
        words = self._words[start : start + _WORDS_AT_ONCE + len(mask) - 1]
        num_windows = max(len(words) - len(mask) + 1, 0)
        hash_state = np.full(num_windows, int(mask, 2), np.uint64) * np.uint64(
            _MULTIPLIER
        )
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            hash_state ^= words[offset : offset + num_windows]
            hash_state *= np.uint64(_MULTIPLIER)
        is_word = words != self._filler
        positions = np.flatnonzero(is_word[:num_windows] & is_word[len(mask) - 1 :])
        hashes = _mix_bits(hash_state[positions]).view(np.int64)
        return start + positions, hashes, np.full(len(positions), mask_index, np.int16)

    def describe(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each position's text index, offset in that text, text length and context words."""
        text_index = np.searchsorted(self._starts, positions, "right") - 1
        width = self._family.context
        context_words = self._words[
            positions[:, None] + np.arange(width) - self._family.lead
        ]
        contexts = to_list_array(
            context_words.astype(np.int32).ravel(),
            np.arange(len(positions) + 1) * width,
        )
        return (
            text_index,
            positions - self._starts[text_index],
            self._lengths[text_index],
            contexts,
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each case-folded run of letters and digits.

    Return the hashes, their per-text offsets, and a mask marking the first word of each line.
    """
    casefolded = [f"\n{text.casefold()}" for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(casefolded).encode("utf-32-le"), np.uint32)
    char_classes = _build_character_classes().take(code_points)
    continues_word = (char_classes[1:] == _WORD_PART) & (
        char_classes[:-1] == _WORD_PART
    )
    starts = np.flatnonzero((char_classes[1:] != _SEPARATOR) & ~continues_word) + 1
    batch_bounds = [*starts[::_WORDS_AT_ONCE], len(code_points)]
    hashes = np.empty(len(starts), np.uint64)
    for index, (low, high) in enumerate(pairwise(batch_bounds)):
        batch = slice(index * _WORDS_AT_ONCE, (index + 1) * _WORDS_AT_ONCE)
        word_chars = code_points[low:high] * (char_classes[low:high] != _SEPARATOR)
        hashes[batch] = (
            _mix_bits(_polynomial_hashes(word_chars, starts[batch] - low)) >> 32 | 1
        )
    line_breaks = np.flatnonzero(
        (code_points == ord("\n")) | (code_points == ord("\r"))
    )
    is_line_start = np.zeros(len(starts) + 1, bool)
    is_line_start[np.searchsorted(starts, line_breaks)] = True
    return (
        hashes,
        np.searchsorted(starts, counts_to_offsets(list(map(len, casefolded)))),
        is_line_start[:-1],
    )


def _polynomial_hashes(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash per word, rescaled so that each word starts at the same power."""
    powers = np.cumprod(np.full(len(code_points), _MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(code_points), pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    return np.add.reduceat(powers * code_points, starts) * inverses[starts]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * np.uint64(_MULTIPLIER)
    return values ^ values >> 29


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point. Han and kana use no spaces, so each such character is a word."""
    code_point_bytes = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = code_point_bytes.decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(characters), _SEPARATOR, np.uint8)
    for char_class, pattern in (
        (_WORD_PART, r"[\p{L}\p{M}\p{N}]+"),
        (_WORD_BY_ITSELF, r"[\p{Han}\p{Hiragana}\p{Katakana}]+"),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
