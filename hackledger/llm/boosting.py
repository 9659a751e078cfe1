"""Gradient-boosted decision trees for small tables of numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees as arrays: ``feature`` and ``cut`` of each inner node and ``value`` of each leaf, level by level."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total, depth = np.full(len(x), self.start), int(np.log2(self.value.shape[1])) if self.value.size else 0
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), int)
            for _ in range(depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            total += value[node - (len(value) - 1)]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _best_split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    best, choice = 1e-9, (0, np.inf)
    gain = lambda g, h: g * g / (h + 1.0)
    whole = gain(slope.sum(), bend.sum())
    for f, at in enumerate(cuts):
        if not len(at):
            continue
        place = np.searchsorted(at, x[:, f])
        g, h = (np.cumsum(np.bincount(place, v, len(at) + 1))[:-1] for v in (slope, bend))
        score = gain(g, h) + gain(slope.sum() - g, bend.sum() - h) - whole
        if score.max() > best:
            best, choice = score.max(), (f, float(at[score.argmax()]))
    return choice


def boost(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
          weight: np.ndarray | None = None) -> BoostedTrees:
    """Fit trees to 0/1 labels with the logistic loss. With one label only, the chance is that label's smoothed share.

    A row with ``weight`` w counts as w equal rows.
    """
    weight = np.ones(len(y)) if weight is None else weight
    share = ((weight * y).sum() + 0.5) / (weight.sum() + 1)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(np.unique(y)) < 2:
        return BoostedTrees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 33), method="lower"))[:-1] for f in range(x.shape[1])]
    total, grown = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = weight * (y - p), weight * p * (1 - p)
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for k in range(inner):
            mine = node == k
            if mine.any():
                feature[k], cut[k] = _best_split(x[mine], slope[mine], bend[mine], cuts)
                node[mine] = 2 * k + 1 + (x[mine, feature[k]] > cut[k])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1.0)
        total += value[leaf]
        grown.append((feature, cut, value))
    return BoostedTrees(start, *(np.stack(part) for part in zip(*grown)))
