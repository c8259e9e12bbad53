"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Features are binned once by quantile; each tree level is chosen from per-bin sums
of gradients.  Trees are complete, so a row's way down is ``node = 2 * node + 1 +
(value > threshold)`` for all rows at once.  Fitting takes a bounded sample of
labelled rows (``labelled_sample``); scoring runs in Spark tasks, batch by batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is (trees, leaves)."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, min_weight: float = 2.0) -> BoostedTrees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1).

    Without any row every score is 0.5; with one class only, scores stay near that class.
    """
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, feature[:0], threshold[:0], leaf[:0])

    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)])
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS)
                h = np.bincount(cell, weight, width * BINS).reshape(width, BINS)
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain[(left_h < min_weight) | (all_h - left_h < min_weight)] = 0
                gain = gain[:, : len(cuts[f])]
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                better = top > best
                best[better] = top[better]
                feature[t, first : first + width][better] = f
                threshold[t, first : first + width][better] = cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (h + 1)
        score += leaf[t, node - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def matrix(rows) -> np.ndarray:
    """A series of equally long lists as a matrix; without rows it has one column."""
    return np.array(rows.tolist(), float) if len(rows) else np.empty((0, 1))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, teaches: Column, max_examples: int, doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with their ``label`` for at most about ``max_examples`` labelled rows where ``teaches`` holds.

    Rows are picked by a hash of the id, so the same rows teach in every run.  The
    picked labels are few by construction and are broadcast to the documents.
    """
    usable = labels.where(teaches & F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    share = max_examples / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return docs.join(F.broadcast(usable), docs[doc_id] == F.col("_id")).drop("_id")
