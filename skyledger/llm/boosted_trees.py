"""Gradient-boosted decision trees for yes/no labels on a table that fits one process."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Trees of fixed depth fitted to the log loss, each to the errors of those before it."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        codes = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
        inner, leaves = 2**self.depth - 1, 2**self.depth
        self.feature = np.zeros((self.trees, inner), np.int32)
        self.cut = np.full((self.trees, inner), np.inf)
        self.leaf = np.zeros((self.trees, leaves))
        score = np.zeros(len(labels))
        for tree in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), np.int64)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                at = np.full((width, 2), -1)
                for f, code in enumerate(codes):
                    cell = node * BINS + code
                    g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(axis=1) for v in (slope, bend))
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    top = gain[:, : len(cuts[f])].argmax(axis=1)
                    value = gain[np.arange(width), top]
                    better = value > best
                    best[better], at[better] = value[better], np.column_stack((np.full(width, f), top))[better]
                right = np.zeros(len(labels), np.int64)
                for n, (f, c) in enumerate(at):
                    if f >= 0:
                        self.feature[tree, first + n], self.cut[tree, first + n] = f, cuts[f][c]
                        right[(node == n) & (codes[f] > c)] = 1
                node = 2 * node + right
            g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
            self.leaf[tree] = self.rate * g / (h + 1)
            score += self.leaf[tree][node]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a yes for every row."""
        score, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (rows[every, feature[at]] > cut[at])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))
