"""Weak supervision: learn from noisy labeler votes without ground truth (Ratner et al., 2016).

Examples are distinct rows weighted by ``counts``, so the input stays small for any corpus size.
"""

from __future__ import annotations

import numpy as np

_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
# Accuracy bounds: assume every labeler is better than chance and none is perfect.
_LEAST_RELIABILITY, _MOST_RELIABILITY = 0.65, 0.97
_EM_STEPS, _NEWTON_STEPS = 100, 30
_L2_PENALTY = 1.0


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, the inverse of :func:`sigmoid`."""
    return np.log(probability / (1 - probability))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def estimate_labeler_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    ``votes`` has one column per labeler, with values 1, -1 or 0 (abstain). The class prior is
    uniform, so only agreement and disagreement between labelers affect the estimates.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        posterior = sigmoid(votes @ log_odds(accuracies))
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / total_votes
        accuracies = estimate.clip(_LEAST_RELIABILITY, _MOST_RELIABILITY)
    return accuracies


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with L2 regularization toward ``prior``."""
    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - soft_labels)) @ features + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
