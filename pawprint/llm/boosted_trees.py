"""Gradient-boosted trees grown on histograms, kept as arrays so that numpy walks all rows at once."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic-loss trees of one depth; node i of a tree has the children 2i + 1 and 2i + 2."""

    def __init__(self, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, l2: float = 2.0) -> None:
        self.depth, self.bins, self.rate, self.l2 = depth, bins, rate, l2
        self.feature = np.zeros((trees, 2**depth - 1), np.int64)
        self.threshold = np.full((trees, 2**depth - 1), np.inf)
        self.leaf = np.zeros((trees, 2**depth))
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learns from rows ``x`` and labels ``y`` (0 or 1). Without rows, every score is 0.5."""
        if not len(x):
            return self
        n, width = x.shape
        cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.bins)[1:-1])) for f in range(width)]
        codes = np.stack([np.searchsorted(cuts[f], x[:, f]) for f in range(width)], 1)  # code > c: above cuts[c]
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        margin = np.full(n, self.start)
        for tree in range(len(self.leaf)):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
            node = np.zeros(n, np.int64)
            for level in range(self.depth):
                self._split(tree, level, node, codes, cuts, gradient, weight)
                at = 2**level - 1 + node
                node = 2 * node + (x[np.arange(n), self.feature[tree, at]] > self.threshold[tree, at])
            g, h = (np.bincount(node, v, 2**self.depth) for v in (gradient, weight))
            self.leaf[tree] = self.rate * g / (h + self.l2)
            margin += self.leaf[tree, node]
        return self

    def _split(self, tree: int, level: int, node: np.ndarray, codes: np.ndarray, cuts: list[np.ndarray],
               gradient: np.ndarray, weight: np.ndarray) -> None:
        """Chooses the feature and cut of each node of a level from histograms of gradients."""
        nodes = 2**level
        best = np.full(nodes, 1e-6)
        for f, points in enumerate(cuts):
            if not len(points):
                continue
            g, h = (np.bincount(node * self.bins + codes[:, f], v, nodes * self.bins).reshape(nodes, self.bins)
                    for v in (gradient, weight))
            left_g, left_h = np.cumsum(g, 1), np.cumsum(h, 1)
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            gain = (left_g**2 / (left_h + self.l2) + (all_g - left_g)**2 / (all_h - left_h + self.l2)
                    - all_g**2 / (all_h + self.l2))[:, :len(points)]
            cut = gain.argmax(1)
            better = np.flatnonzero(gain[np.arange(nodes), cut] > best)
            best[better] = gain[better, cut[better]]
            self.feature[tree, nodes - 1 + better] = f
            self.threshold[tree, nodes - 1 + better] = points[cut[better]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))
