"""Gradient-boosted decision trees over binned features, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete binary trees of one depth: node i's children are 2i + 1 and 2i + 2; leaves hold log-odds."""

    start: float
    depth: int
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # a row goes right if its value is above
    leaf: np.ndarray       # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: all rows walk down a tree together, level by level."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1,
        smoothing: float = 5.0) -> Trees:
    """Fit to labels 0 and 1 by Newton steps on the logistic loss; the same rows give the same trees.

    Features are cut at their quantiles into `BINS` bins, and each split is the best of the bins' sums.
    Labels of one kind, or no rows, give a constant score.
    """
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(start, depth, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cut, column, "left") for cut, column in zip(cuts, rows.T)], axis=1)
    every, total = np.arange(len(rows)), np.full(len(rows), start)
    made = []
    for _ in range(trees):
        guess = 1 / (1 + np.exp(-total))
        slope, curve = labels - guess, guess * (1 - guess)
        feature, threshold, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.full(inner, BINS)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for column in range(rows.shape[1]):
                place = (node - first) * BINS + binned[:, column]
                g = np.bincount(place, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(place, curve, width * BINS).reshape(width, BINS).cumsum(1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + smoothing) + right_g ** 2 / (right_h + smoothing) - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
                cut = gain[:, :-1].argmax(1)
                won = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[won] = gain[won, cut[won]]
                feature[first + won], at[first + won], threshold[first + won] = column, cut[won], cuts[column][cut[won]]
            node = 2 * node + 1 + (binned[every, feature[node]] > at[node])
        g, h = np.bincount(node - inner, slope, leaves), np.bincount(node - inner, curve, leaves)
        leaf = rate * g / (h + smoothing)
        total += leaf[node - inner]
        made.append((feature, threshold, leaf))
    return Trees(start, depth, *(np.array(x) for x in zip(*made)))
