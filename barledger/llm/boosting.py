"""Gradient-boosted decision trees for yes-or-no questions over small feature tables."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of fixed depth on binned features, fitted to logistic loss with Newton steps."""

    depth: int = 3
    rounds: int = 60
    rate: float = 0.2
    ridge: float = 1.0
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(x.shape[1])]
        binned = self._binned(x)
        share = np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.base = float(np.log(share / (1 - share)))
        score = np.full(len(y), self.base)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(binned, p - y, np.maximum(p * (1 - p), 1e-6))
            self.trees.append(tree)
            score += self._leaves(tree, binned)
        return self

    def _grow(self, binned, slope, curve):
        """Splits every node of a level at its best feature and bin; values sit in the leaves."""
        features, cuts = np.zeros(2 ** self.depth - 1, int), np.full(2 ** self.depth - 1, BINS)
        node = np.zeros(len(binned), int)
        for level in range(self.depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for j in range(binned.shape[1]):
                cell = (node - first) * (BINS + 1) + binned[:, j]
                g, h = (np.bincount(cell, w, width * (BINS + 1)).reshape(width, -1).cumsum(axis=1) for w in (slope, curve))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + self.ridge) + (total_g - g) ** 2 / (total_h - h + self.ridge)
                        - total_g ** 2 / (total_h + self.ridge))
                cut = gain.argmax(axis=1)
                value = gain[np.arange(width), cut]
                better = np.flatnonzero(value > best)
                best[better], features[first + better], cuts[first + better] = value[better], j, cut[better]
            node = self._step(features, cuts, node, binned)
        leaf = node - (2 ** self.depth - 1)
        g, h = (np.bincount(leaf, w, 2 ** self.depth) for w in (slope, curve))
        return features, cuts, -self.rate * g / (h + self.ridge)

    @staticmethod
    def _step(features, cuts, node, binned):
        return 2 * node + 1 + (binned[np.arange(len(node)), features[node]] > cuts[node])

    def _leaves(self, tree, binned):
        features, cuts, values = tree
        node = np.zeros(len(binned), int)
        for _ in range(self.depth):
            node = self._step(features, cuts, node, binned)
        return values[node - len(features)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        binned = self._binned(x)
        return 1 / (1 + np.exp(-sum((self._leaves(t, binned) for t in self.trees), np.full(len(x), self.base))))
