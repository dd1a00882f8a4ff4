"""A small classification tree (CART), stored as arrays that are serialized with each task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A split must correctly classify about this many more samples, or it is treated as noise.
_MIN_GAIN = 4


@dataclass(frozen=True)
class DecisionTree:
    """Node i routes a row to ``left[i]`` if ``row[feature[i]] <= threshold[i]``, else ``left[i] + 1``.

    A leaf points to itself. ``share`` is the fraction of positive training samples at each node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, min_leaf_size: int = 15
    ) -> DecisionTree:
        """Split greedily by Gini impurity, breadth first, until no split exceeds the minimum gain."""
        queue, nodes = [np.arange(len(samples))], []
        for indices in queue:
            if split := _best_split(samples[indices], labels[indices], min_leaf_size):
                nodes.append((*split, len(queue), labels[indices].mean()))
                left_mask = samples[indices, split[0]] <= split[1]
                queue += [indices[left_mask], indices[~left_mask]]
            else:
                nodes.append((0, np.inf, len(nodes), labels[indices].mean()))
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the majority class of each sample's leaf. Ties resolve to true."""
        node = np.zeros(len(samples), int)
        index = np.arange(len(samples))
        while (self.left[node] != node).any():
            node = self.left[node] + (
                samples[index, self.feature[node]] > self.threshold[node]
            )
        return self.share[node] >= 0.5


def _best_split(
    samples: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[int, float] | None:
    count, positives = len(labels), labels.sum()
    best = None
    min_impurity = positives * (count - positives) / count - _MIN_GAIN
    for feature, column in enumerate(samples.T):
        values, bin_ids = np.unique(column, return_inverse=True)
        n_left = np.cumsum(np.bincount(bin_ids))[:-1]
        pos_left = np.cumsum(np.bincount(bin_ids, labels))[:-1]
        n_right = count - n_left
        pos_right = positives - pos_left
        impurity = (
            pos_left * (n_left - pos_left) / n_left
            + pos_right * (n_right - pos_right) / n_right
        )
        impurity[np.minimum(n_left, n_right) < min_leaf_size] = np.inf
        if impurity.min(initial=np.inf) < min_impurity:
            index = impurity.argmin()
            best = (feature, (values[index] + values[index + 1]) / 2)
            min_impurity = impurity[index]
    return best
