"""Vectorized line and word statistics for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    to_ragged_array,
    split_words,
    segment_sums,
    utf8_of,
)

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

_MARKUP = SYMBOLS + "~^=@/\\{}_+"
_SENTENCE_END = r"""[.!?…。！？।؟]["'”’»)]*\s*$"""
_BOILERPLATE_PATTERN = (
    r"(?i)©|all rights reserved|cookies|privacy policy|terms of (use|service)|log in|sign (in|up)"
    r"|subscribe|newsletter|javascript|click here|read more|share this|skip to"
)
_SHORT_LINE, _LONG_LINE, _LONG_WORD = 25, 80, 28


class TextLines:
    """The non-blank lines of non-null texts. ``offsets[i : i + 2]`` is the line range of text i."""

    def __init__(self, texts: pa.Array) -> None:
        lines, offsets = to_ragged_array(pc.split_pattern(texts, "\n"))
        words, word_offsets = split_words(lines)
        self.has_word = np.diff(word_offsets) > 0
        self.offsets = counts_to_offsets(self.has_word)[offsets]
        self._lines = lines.filter(self.has_word)
        self._word_offsets = word_offsets[np.append(self.has_word, True)]
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._word_ids = encoded.indices.to_numpy().astype(int)

        self.words = np.diff(self._word_offsets)
        self.word_chars = self._per_line(pc.utf8_length(self._vocabulary).to_numpy())
        self.symbols = self._per_line(self._occurrences(SYMBOLS))
        line_ids = self._lines.dictionary_encode().indices.to_numpy()
        self.is_duplicate = pd.Index(
            parent_indices(self.offsets) * len(line_ids) + line_ids
        ).duplicated()

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return segment_sums(line_values, self.offsets)

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by n-grams of size ``REPEAT_WINDOW`` repeated within each text.

        N-grams are grouped one word at a time and pruned as soon as their prefix is unique.
        """
        offsets = self._word_offsets[self.offsets]
        text_ids = parent_indices(offsets)
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + REPEAT_WINDOW <= offsets[1:][text_ids]
        )
        group_ids = text_ids[starts]
        for shift in range(REPEAT_WINDOW):
            group_ids, _ = pd.factorize(
                group_ids * len(self._vocabulary) + self._word_ids[starts + shift]
            )
            is_repeated = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_repeated]
            group_ids = group_ids[is_repeated]
        is_covered = np.zeros(len(text_ids), bool)
        for shift in range(REPEAT_WINDOW):
            is_covered[starts + shift] = True
        return segment_sums(is_covered, offsets)

    def features(self) -> np.ndarray:
        """Return per-line features in [0, 1]. Only boilerplate matching is language-specific."""
        word_bytes = pc.binary_length(self._vocabulary).to_numpy()
        upper, lower, digits, punctuation = map(
            self._occurrences,
            (
                string.ascii_uppercase,
                string.ascii_lowercase,
                string.digits,
                string.punctuation,
            ),
        )
        word_flags = (
            self._occurrences(_MARKUP) > 0,
            self._occurrences("!") > 0,
            punctuation == word_bytes,
            digits > 0,
            (upper > 1) & (lower == 0),
            (upper == 1) & (lower > 0),
            upper + lower + digits + punctuation >= _LONG_WORD,
        )
        repeats_previous = np.diff(self._word_ids, prepend=-1) == 0
        repeats_previous[self._word_offsets[:-1]] = False
        counts = [
            *map(self._per_line, word_flags),
            segment_sums(repeats_previous, self._word_offsets),
        ]
        line_bytes = pc.binary_length(self._lines).to_numpy()
        is_sentence = self._matches(_SENTENCE_END)
        is_short = line_bytes <= _SHORT_LINE
        return np.column_stack(
            [
                np.ones(len(line_bytes)),
                is_short,
                is_short & ~is_sentence,
                line_bytes >= _LONG_LINE,
                is_sentence,
                (line_bytes < _LONG_LINE) & self._matches(_BOILERPLATE_PATTERN),
                self.is_duplicate,
                # Smooth the ratios: 1 flagged word in 2 is weaker evidence than 10 in 20.
                *(count / (self.words + 2) for count in counts),
            ]
        )

    def _occurrences(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each distinct word."""
        data, offsets = utf8_of(self._vocabulary)
        return segment_sums(
            np.isin(np.arange(256), list(characters.encode())).take(data), offsets
        )

    def _per_line(self, vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values.take(self._word_ids), self._word_offsets)

    def _matches(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self._lines, pattern).to_numpy(
            zero_copy_only=False
        )
