"""Gradient-boosted trees over feature histograms, for two classes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees as flat arrays, one row per tree.

    Node i has the children 2i + 1 and 2i + 2; a value above the node's threshold goes to
    the second. All rows of a batch descend one level at a time.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smoothing: float = 5.0
) -> BoostedTrees:
    """Fit by logistic loss. Each feature is cut at its quantiles into ``bins`` bins; a split
    is chosen from the sums of gradients and curvatures per bin. Without rows of both classes
    the score is a constant near their share."""
    n, n_features = x.shape
    base = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    inner = (1 << depth) - 1
    features, thresholds = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not 0 < y.sum() < n:
        return BoostedTrees(base, features[:0], thresholds[:0], leaves[:0])
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(n_features)], axis=1)
    place = binned + np.arange(n_features) * bins
    total = np.full(n, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, int)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (n_features * bins) + place).ravel()
            shape = (width, n_features, bins)
            g, h = (
                np.bincount(at, np.repeat(v, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2)
                for v in (gradient, curvature)
            )
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            feature, cut = np.divmod(best, bins - 1)
            features[tree, first : first + width] = feature
            thresholds[tree, first : first + width] = edges[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(n), features[tree, node]] > cut[node - first])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, curvature))
        leaves[tree] = rate * g / (h + smoothing)
        total += leaves[tree, leaf]
    return BoostedTrees(base, features, thresholds, leaves)
