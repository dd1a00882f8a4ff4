"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are passed as a ragged array: a feature matrix with one row per item, and ``offsets``.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from pitwall.llm.arrays import parent_indices


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. A label sequence's score sums ``features @ weights`` over items labelled true,
    plus ``transitions[a, b]`` for each transition from label a to label b."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 0.1,
        num_iterations: int = 150,
    ) -> ChainCrf:
        """Maximise the L2-regularised conditional log-likelihood using AdaGrad."""
        successors = np.setdiff1d(np.arange(len(labels)), offsets)
        pair_counts = np.bincount(
            2 * labels[successors - 1] + labels[successors], minlength=4
        )
        observed = np.append(labels @ features, pair_counts)
        params = np.zeros(len(observed))
        squared_grad_sum = np.full(len(observed), 1e-9)
        for _ in range(num_iterations):
            marginals, pair_counts = cls(params[:-4], params[-4:].reshape(2, 2)).expect(
                features, offsets
            )
            gradient = (
                observed
                - np.append(marginals @ features, pair_counts)
                - l2_penalty * params
            )
            squared_grad_sum += gradient**2
            params += 2 * gradient / np.sqrt(squared_grad_sum)
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def expect(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal P(true) and expected transition counts via forward-backward."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        positions = np.arange(len(features)) - offsets[parent_indices(offsets)]
        steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]
        log_alpha = emissions.copy()
        log_beta = np.zeros_like(emissions)
        for idx in steps:
            log_alpha[idx] += np.logaddexp.reduce(
                log_alpha[idx - 1, :, None] + self.transitions, 1
            )
        for idx in reversed(steps):
            next_scores = (emissions[idx] + log_beta[idx])[:, None, :]
            log_beta[idx - 1] = np.logaddexp.reduce(self.transitions + next_scores, 2)
        log_z = np.logaddexp.reduce(log_alpha + log_beta, 1)
        idx = np.flatnonzero(positions)
        pair_scores = (
            log_alpha[idx - 1, :, None]
            + self.transitions
            + (emissions + log_beta)[idx, None, :]
        )
        marginals = np.exp(log_alpha[:, 1] + log_beta[:, 1] - log_z)
        return marginals, np.exp(pair_scores - log_z[idx, None, None]).sum(axis=0)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties resolve to true.

        With two labels it is enough to track the score ``margin`` of the best path ending in true
        over the best path ending in false.
        """
        (stay_false, to_true), (to_false, stay_true) = self.transitions.tolist()
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(offsets.tolist()):
            for i in range(start + 1, end):
                margin = margins[i - 1]
                margins[i] += max(to_true, margin + stay_true) - max(
                    stay_false, margin + to_false
                )
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins[i] >= threshold
                threshold = to_true - stay_true if labels[i] else stay_false - to_false
        return np.array(labels, bool)
