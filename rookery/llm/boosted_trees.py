"""Gradient-boosted decision trees on histograms, for a yes/no label.

Features are cut into at most ``BINS`` ranges once; each split is then chosen
from sums of gradients per range instead of from sorted values. Trees are
complete binary trees of one depth, stored as flat arrays (feature, threshold,
leaf value), so scoring walks all rows down all levels with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """``features`` and ``thresholds``: one row of inner nodes per tree, children of i at 2i + 1 and 2i + 2."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.prior)
        at = np.arange(len(rows))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        least_weight: float = 2.0, smoothing: float = 1.0) -> BoostedTrees:
    """Fit to the logistic loss. Without rows, every score is one half."""
    n, width = rows.shape
    inner = (1 << depth) - 1
    share = (labels.sum() + 0.5) / (n + 1)
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not n:
        return model
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS)[1:-1])) for k in range(width)]
    binned = np.stack([np.searchsorted(edges[k], rows[:, k]) for k in range(width)], axis=1)
    cells = binned + np.arange(width) * BINS
    total = np.full(n, model.prior)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            where = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            sums = [np.bincount(where, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                    for v in (gradient, weight)]
            (g, w), (g_all, w_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (w + smoothing) + (g_all - g) ** 2 / (w_all - w + smoothing) - g_all ** 2 / (w_all + smoothing)
            gain[(w < least_weight) | (w_all - w < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            feature, cut = np.divmod(best, BINS)
            for k in range(count):
                own = edges[feature[k]]
                if gain[k, feature[k], cut[k]] > 1e-9 and cut[k] < len(own):
                    model.features[tree, first + k], model.thresholds[tree, first + k] = feature[k], own[cut[k]]
            node = 2 * node + 1 + (rows[np.arange(n), model.features[tree, node]] > model.thresholds[tree, node])
        leaf = node - inner
        model.leaves[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        total += model.leaves[tree, leaf]
    return model
