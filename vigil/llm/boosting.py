"""Gradient-boosted trees for binary labels, small enough to train on one bounded sample.

Trees are flattened into node arrays: scoring a block of rows walks all of
them down together with numpy indexing, and the same arrays can be written out
as a SQL expression. Chosen features can be held monotonic: with ``+1`` the
score never falls as the feature grows, with ``-1`` it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Trees:
    """Node arrays of all trees; a leaf points to itself and holds a value."""

    base: float
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    depth: int = 0

    def leaf(self, value: float) -> int:
        node = len(self.value)
        for array, x in ((self.feature, 0), (self.threshold, np.inf), (self.left, node),
                         (self.right, node), (self.value, value)):
            array.append(x)
        return node

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row of features."""
        feature, threshold = np.array(self.feature), np.array(self.threshold)
        left, right, value = np.array(self.left), np.array(self.right), np.array(self.value)
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[every, feature[at]] <= threshold[at], left[at], right[at])
            total += value[at]
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return sigmoid(self.margins(rows))

    def margin_column(self, features: list[Column]) -> Column:
        """The log-odds as a SQL expression over feature columns."""

        def branch(node: int) -> Column:
            if self.left[node] == node:
                return F.lit(float(self.value[node]))
            test = features[self.feature[node]] <= F.lit(float(self.threshold[node]))
            return F.when(test, branch(self.left[node])).otherwise(branch(self.right[node]))

        total = F.lit(float(self.base))
        for root in self.roots:
            total = total + branch(root)
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: list[int] | None = None,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    l2: float = 1.0,
    min_rows: int = 5,
    bins: int = 64,
) -> Trees:
    """Fit trees by second-order boosting on the logistic loss over binned features.

    Without rows, or with one label only, the result is the smoothed base
    rate. A split on a constrained feature is taken only if its sides are in
    order; their midpoint then bounds everything below, which keeps the whole
    tree monotonic.
    """
    positive = float(labels.sum())
    prior = (positive + 1) / (len(labels) + 2)
    model = Trees(base=float(np.log(prior / (1 - prior))), depth=depth)
    if positive in (0.0, float(len(labels))):
        return model
    monotone = monotone or [0] * rows.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)]
    margin = np.full(len(rows), model.base)

    for _ in range(trees):
        p = sigmoid(margin)
        slope, bend = labels - p, p * (1 - p)

        def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
            g, h = slope[members].sum(), bend[members].sum()
            best = (1e-6, None)
            if level < depth and len(members) >= 2 * min_rows:
                for f, e in enumerate(edges):
                    if not len(e):
                        continue
                    at = binned[f][members]
                    gl = np.cumsum(np.bincount(at, slope[members], len(e) + 1))[:-1]
                    hl = np.cumsum(np.bincount(at, bend[members], len(e) + 1))[:-1]
                    nl = np.cumsum(np.bincount(at, minlength=len(e) + 1))[:-1]
                    vl = np.clip(gl / (hl + l2), low, high)
                    vr = np.clip((g - gl) / (h - hl + l2), low, high)
                    gain = gl**2 / (hl + l2) + (g - gl)**2 / (h - hl + l2) - g**2 / (h + l2)
                    fits = (nl >= min_rows) & (len(members) - nl >= min_rows) & (monotone[f] * (vr - vl) >= 0)
                    gain = np.where(fits, gain, 0)
                    k = int(gain.argmax())
                    if gain[k] > best[0]:
                        best = (gain[k], (f, k, (vl[k] + vr[k]) / 2))
            if best[1] is None:
                value = float(np.clip(g / (h + l2), low, high)) * rate
                margin[members] += value
                return model.leaf(value)
            f, k, middle = best[1]
            node = model.leaf(0.0)
            goes_left = binned[f][members] <= k
            below, above = (low, high), (low, high)
            if monotone[f]:
                below, above = ((low, middle), (middle, high))[:: monotone[f]]
            model.feature[node], model.threshold[node] = f, float(edges[f][k])
            model.left[node] = grow(members[goes_left], level + 1, *below)
            model.right[node] = grow(members[~goes_left], level + 1, *above)
            return node

        model.roots.append(grow(np.arange(len(rows)), 0, -np.inf, np.inf))
    return model
