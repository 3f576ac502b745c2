"""Gradient-boosted regression trees for small yes-or-no training sets."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Log-loss boosting of trees with ``2 ** depth`` leaves.

    All nodes of one level share a feature and a threshold, so a leaf's number
    is the row of answers read as bits.
    """

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.3):
        self.rounds, self.depth, self.rate = rounds, depth, rate
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Learn from ``rows`` (examples by features) and 0 or 1 ``labels``."""
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        odds = np.full(len(rows), self.start)
        splits = [(f, t) for f in range(rows.shape[1])
                  for t in np.unique(np.quantile(rows[:, f], np.linspace(0.05, 0.95, 12))) if t < rows[:, f].max()]
        answers = np.array([rows[:, f] > t for f, t in splits])
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = labels - chance, chance * (1 - chance)
            leaf, chosen = np.zeros(len(rows), np.int64), []
            for _ in range(self.depth):
                gains = []
                for answer in answers:
                    side = leaf * 2 + answer
                    gain = np.bincount(side, slope) ** 2 / (np.bincount(side, curve) + 1)
                    gains.append(gain.sum())
                chosen.append(int(np.argmax(gains)))
                leaf = leaf * 2 + answers[chosen[-1]]
            size = 2 ** self.depth
            values = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
            odds += values[leaf]
            self.trees.append((np.array([splits[c][0] for c in chosen]), np.array([splits[c][1] for c in chosen]), values))
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of 1 for every row."""
        total = np.full(len(rows), self.start)
        for features, limits, values in self.trees:
            leaf = np.zeros(len(rows), np.int64)
            for feature, limit in zip(features, limits, strict=True):
                leaf = leaf * 2 + (rows[:, feature] > limit)
            total += values[leaf]
        return total
