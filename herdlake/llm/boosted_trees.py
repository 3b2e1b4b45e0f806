"""Small gradient-boosted trees with monotonic constraints, kept as flat numpy node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: the children of node i are 2i + 1 and 2i + 2; leaves fill the last level."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        score, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, ridge: float = 1.0) -> Trees:
    """Fit log-loss trees; ``monotone`` has -1, 0 or 1 per feature: how label 1 may follow a rise in it.

    A constrained split must order its children's values, and both subtrees stay on their own side
    of the middle between them, so the whole score is monotonic in the feature.
    """
    rate_of_ones = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    codes = np.column_stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    score, inner = np.full(len(y), base), 2**depth - 1
    trees = []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        feature, threshold, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(2**depth)
        low, high, node = {0: -np.inf}, {0: np.inf}, np.zeros(len(y), np.int64)
        for at in range(inner):
            here = np.flatnonzero(node == at)
            split = _best_split(codes[here], slope[here], bend[here], cuts, monotone, low[at], high[at], ridge)
            left, right = 2 * at + 1, 2 * at + 2
            low[left] = low[right] = low[at]
            high[left] = high[right] = high[at]
            node[here] = left
            if split:
                feature[at], code, middle = split
                threshold[at] = cuts[feature[at]][code]
                node[here[codes[here, feature[at]] > code]] = right
                if monotone[feature[at]] > 0:
                    high[left] = low[right] = middle
                elif monotone[feature[at]] < 0:
                    low[left] = high[right] = middle
        for at in range(inner, 2 * inner + 1):
            here = node == at
            leaf[at - inner] = rate * np.clip(slope[here].sum() / (bend[here].sum() + ridge), low[at], high[at])
        score += leaf[node - inner]
        trees.append((feature, threshold, leaf))
    return Trees(base, *(np.array(a) for a in zip(*trees, strict=True)))


def _best_split(codes, slope, bend, cuts, monotone, low, high, ridge) -> tuple[int, int, float] | None:
    """The feature, bin and middle value of the split with the largest gain that keeps the constraints."""
    best, found = 1e-6, None
    g, h = slope.sum(), bend.sum()
    for f, cut in enumerate(cuts):
        if not len(cut) or len(codes) < 2:
            continue
        left_g = np.cumsum(np.bincount(codes[:, f], slope, len(cut) + 1))[:-1]
        left_h = np.cumsum(np.bincount(codes[:, f], bend, len(cut) + 1))[:-1]
        left, right = (np.clip(a / (b + ridge), low, high) for a, b in ((left_g, left_h), (g - left_g, h - left_h)))
        gain = left_g**2 / (left_h + ridge) + (g - left_g) ** 2 / (h - left_h + ridge) - g**2 / (h + ridge)
        gain[(right - left) * monotone[f] < 0] = 0
        at = int(gain.argmax())
        if gain[at] > best:
            best, found = gain[at], (f, at, float((left[at] + right[at]) / 2))
    return found
