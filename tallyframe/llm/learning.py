"""Sparse linear models: bounded samples of labelled rows, and the learner that fits them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all if there are fewer, picked by a hash of ``key``.

    The same rows are picked on every run, whatever their order.  Rows without
    a label are left out.
    """
    sizes = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col(label) == value) & (place < int(1_000_000 * min(1.0, per_label / size))))
    return rows.where(chosen)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, size: int, epochs: int = 3,
                      rate: float = 0.3, l1: float = 0.5, l2: float = 1.0, seed: int = 0) -> np.ndarray:
    """Weights (``size`` x classes) of a multinomial logistic regression with elastic-net penalties.

    Follow-the-regularised-leader: each row moves the sum of gradients of its
    own features only, and a weight stays exactly zero until that sum exceeds
    the L1 penalty.  ``rows`` are (feature indices, values); ``targets`` are
    class probabilities, so soft labels work as well.  Index 0 of every class
    is a bias that all rows share.
    """
    z = np.zeros((size, targets.shape[1]), np.float32)
    n = np.zeros_like(z)
    order = np.random.default_rng(seed)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2)).astype(np.float32)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = x[:, None] * (softmax(x @ w) - targets[i])
            more = ni + g * g
            z[at] = zi + g - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[at] = more
    return weights(z, n)


def with_bias(at: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row for the learner: the bias first, then its features (whose indices are not 0)."""
    return np.concatenate([[0], at]), np.concatenate([[1], x]).astype(np.float32)


def held_out(key: Column, folds: int, part: int) -> Column:
    """Whether the CRC-32 of an id's decimal text falls into the part kept for evaluation; never null."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == part, F.lit(False))
