"""Gradient-boosted trees on histograms of features, for yes-no labels.

Features are cut into bins once; a split is then chosen from sums per bin. All trees are complete and
of one depth, stored as flat arrays, so a batch of rows walks down all of them with a few lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` per tree and inner node (children of i are 2i+1 and 2i+2),
    ``value`` per tree and leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for rows of features; a missing value goes left."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees to the labels ``y`` (0 or 1) of the rows ``x``.

    Without rows, or with one label only, the model gives every row the same odds.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    features = x.shape[1]
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = np.quantile(x, quantiles, axis=0).T if len(x) else np.zeros((features, bins - 1))
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(features)], 1)
    slots = binned + np.arange(features) * bins
    score = np.full(len(x), base)
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * features * bins + slots).ravel()
            size = width * features * bins
            shape = (width, features, bins)
            g = np.bincount(at, np.repeat(slope, features), size).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(curve, features), size).reshape(shape).cumsum(2)
            right_g, right_h = g[:, :, -1:] - g, h[:, :, -1:] - h
            gain = g**2 / (h + penalty) + right_g**2 / (right_h + penalty)
            gain = (gain - g[:, :, -1:] ** 2 / (h[:, :, -1:] + penalty))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            splits = gain[np.arange(width), best] > 1e-9
            feature, cut = best // (bins - 1), best % (bins - 1)
            model.feature[tree, first : first + width] = feature
            model.threshold[tree, first : first + width] = np.where(splits, edges[feature, cut], np.inf)
            own = node - first
            right = splits[own] & (binned[np.arange(len(x)), feature[own]] > cut[own])
            node = 2 * node + 1 + right
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + penalty)
        model.value[tree] = value
        score += value[leaf]
    return model
