"""Gradient-boosted trees for yes/no labels, kept as flat node arrays.

Training works on a bounded table of numbers; scoring is vectorised over rows and trees.
Chosen features can be constrained: the score then never rises (-1) or never falls (+1)
when such a feature grows and all others stay the same.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees in shared arrays. A leaf is its own child on both sides."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, table: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        node = np.tile(self.roots, (len(table), 1))
        rows = np.arange(len(table))[:, None]
        for _ in range(self.depth):
            node = np.where(table[rows, self.feature[node]] <= self.threshold[node],
                            self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit_trees(table: np.ndarray, label: np.ndarray, directions: tuple[int, ...], *, trees: int = 60,
              depth: int = 3, rate: float = 0.2, smoothing: float = 5.0, least_rows: int = 10,
              bins: int = 64) -> Trees:
    """Fit trees to ``label`` (0 or 1). ``directions`` has -1, 0 or 1 for each feature.

    Without rows every score is 0.5; with one kind of label, trees add nothing to its share.
    """
    rows, features = table.shape if len(table) else (0, len(directions))
    share = (label.sum() + 1) / (rows + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(table[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if rows else np.empty(0)
            for f in range(features)]
    binned = [np.searchsorted(cut, table[:, f]) if rows else np.empty(0, int) for f, cut in enumerate(cuts)]
    nodes: list[list[float]] = []
    roots = []
    score = np.full(rows, base)

    def leaf_value(gradient: float, weight: float, low: float, high: float) -> float:
        return min(max(-gradient / (weight + smoothing), low), high)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        own = len(nodes)
        g, h = gradient[members], weight[members]
        total_g, total_h = g.sum(), h.sum()
        value = leaf_value(total_g, total_h, low, high)
        nodes.append([0, np.inf, own, own, rate * value])
        best = (1e-6, -1, 0, 0.0, 0.0)
        if level < depth and len(members) >= 2 * least_rows:
            for f, cut in enumerate(cuts):
                if not len(cut):
                    continue
                held = binned[f][members]
                count, sum_g, sum_h = (np.cumsum(np.bincount(held, w, len(cut) + 1))[:-1] for w in (None, g, h))
                with_left = np.clip(-sum_g / (sum_h + smoothing), low, high)
                with_right = np.clip(-(total_g - sum_g) / (total_h - sum_h + smoothing), low, high)
                gain = -(sum_g * with_left + 0.5 * (sum_h + smoothing) * with_left ** 2
                         + (total_g - sum_g) * with_right
                         + 0.5 * (total_h - sum_h + smoothing) * with_right ** 2
                         - total_g * value - 0.5 * (total_h + smoothing) * value ** 2)
                allowed = (count >= least_rows) & (len(members) - count >= least_rows)
                allowed &= directions[f] * (with_right - with_left) >= 0
                gain = np.where(allowed, gain, 0)
                at = int(gain.argmax())
                if gain[at] > best[0]:
                    best = (gain[at], f, at, with_left[at], with_right[at])
        _, f, at, with_left, with_right = best
        if f >= 0:
            goes_left = binned[f][members] <= at
            middle = (with_left + with_right) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[directions[f]]
            left = grow(members[goes_left], level + 1, *bounds[0])
            right = grow(members[~goes_left], level + 1, *bounds[1])
            nodes[own][:4] = [f, cuts[f][at], left, right]
        elif rows:
            score[members] += nodes[own][4]
        return own

    for _ in range(trees if 0 < label.sum() < rows else 1):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = chance - label, chance * (1 - chance)
        roots.append(grow(np.arange(rows), 0, -np.inf, np.inf))
    if not 0 < label.sum() < rows:
        nodes[0][4] = 0.0
    feature, threshold, left, right, value = (np.array(x) for x in zip(*nodes, strict=True))
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value,
                 np.array(roots), depth, base)
