"""Forward-backward algorithm over all subword segmentations of words (Kudo, 2018)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from pitwall.llm.arrays import parent_indices, utf8_of


class PieceTrie:
    """Byte trie for finding all piece occurrences. The vocabulary must include all single bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._children = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def find(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return match starts, ends and piece ids. A match at ``i`` must end by ``limits[i]``."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        matches = []
        for length in count(1):
            node = self._children.get_indexer(node << 8 | data[start + length - 1]) + 1
            piece_ids = self._piece_at[node]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (start[matched], start[matched] + length, piece_ids[matched])
            )
            active = np.flatnonzero((node > 0) & (start + length < limits[start]))
            if not active.size:
                break
            start, node = start[active], node[active]
        return [np.concatenate(column) for column in zip(*matches, strict=True)]


class Lattice:
    """Segmentation lattice for a batch of words: a state per byte boundary, an edge per piece."""

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = utf8_of(words)
        word_indices = parent_indices(offsets)
        start, end, self._piece = trie.find(data, offsets[1:][word_indices])
        self._word = word_indices[start]
        # A word of n bytes has n + 1 states.
        self._source, self._target = start + self._word, end + self._word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._states = len(data) + len(words)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return log likelihoods marginalised over all segmentations, with shape (words, models).

        ``log_probs`` has shape (pieces, models).
        """
        return self._forward(log_probs)[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model's ``log_probs``."""
        log_alpha = self._forward(log_probs)
        remaining_bytes = self._last[self._word] - self._source
        log_beta = self._sweep(self._target, self._source, remaining_bytes, log_probs)
        edge_log_probs = (
            log_alpha[self._source] + log_probs[self._piece] + log_beta[self._target]
        )
        edge_posteriors = np.exp(edge_log_probs - log_alpha[self._last][self._word])
        return np.bincount(
            self._piece, edge_posteriors * word_counts[self._word], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        depth = self._target - self._first[self._word]
        return self._sweep(self._source, self._target, depth, log_probs)

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        depth: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute log-sum-exp over the paths into each state, advancing all words byte by byte."""
        order = np.lexsort(
            (target, depth.astype(np.min_scalar_type(depth.max(initial=0))))
        )
        source = source[order]
        target = target[order]
        piece_ids = self._piece[order]
        edge_bounds = np.flatnonzero(np.diff(target, prepend=-1, append=-1))
        state_bounds = np.flatnonzero(
            np.diff(depth[order[edge_bounds[:-1]]], prepend=0, append=0)
        )
        state_scores = np.zeros((self._states, *log_probs.shape[1:]))
        for low, high in pairwise(state_bounds):
            starts = edge_bounds[low:high]
            edges = slice(edge_bounds[low], edge_bounds[high])
            path_scores = state_scores.take(source[edges], 0) + log_probs.take(
                piece_ids[edges], 0
            )
            state_scores[target[starts]] = np.logaddexp.reduceat(
                path_scores, starts - edges.start
            )
        return state_scores
