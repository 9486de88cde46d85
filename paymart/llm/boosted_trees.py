"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: a feature and a border for each inner node, a value for each leaf."""

    features: np.ndarray
    borders: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, at = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, border, value in zip(self.features, self.borders, self.values):
            node = np.zeros(len(rows), np.int64)
            while inner and node[0] < inner if len(node) else False:
                node = 2 * node + 1 + (rows[at, feature[node]] > border[node])
            out += value[node - inner]
        return out


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss; splits are sought at quantiles of each feature."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    inner, width = 2**depth - 1, rows.shape[1]
    share = labels.mean().clip(0.01, 0.99)
    model = BoostedTrees(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    )
    odds, at = np.full(len(rows), model.start), np.arange(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (nodes, width, BINS)
            g, h = (np.bincount(place.ravel(), np.repeat(x, width), np.prod(shape)).reshape(shape).cumsum(axis=2) for x in (slope, curve))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
            gain[:, :, -1] = (all_g**2 / (all_h + 1))[:, :, 0]  # no split
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // BINS, best % BINS
            model.features[tree, first : first + nodes] = feature
            border = np.where(cut < BINS - 1, edges[feature, np.minimum(cut, BINS - 2)], np.inf)
            model.borders[tree, first : first + nodes] = border
            own = node - first
            node = 2 * node + 1 + (rows[at, feature[own]] > border[own])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        model.values[tree] = value
        odds += value[leaf]
    return model
