"""Pearson correlation of every pair of columns, each over the rows in which both have a value.

With hundreds of columns there are tens of thousands of pairs, too many for one
expression each.  Every task turns its rows into matrices and keeps, per pair,
the count, both means and the centred sums of squares and products.  These are
merged pair by pair, so what is shuffled depends on the number of columns and
tasks, not on the number of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import quoted


def _steps(width: int):
    """The function that summarises rows, and the one that merges summaries of a column's pairs.

    A summary has six numbers per pair: rows, mean of either column, squares of
    either column and products, all centred.  Both functions are made here so
    that Spark sends them whole and workers need not have this package.
    """

    def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = a[0] + b[0]
        share = b[0] / np.maximum(n, 1)
        x, y, both = b[1] - a[1], b[2] - a[2], a[0] * share
        return np.stack([n, a[1] + x * share, a[2] + y * share,
                         a[3] + b[3] + x * x * both, a[4] + b[4] + y * y * both, a[5] + b[5] + x * y * both])

    def summary(columns: np.ndarray) -> np.ndarray:
        """The summary of all pairs of ``columns``, in which NaN stands for NULL."""
        known = ~np.isnan(columns)
        alike = defaultdict(list)  # columns with values in the same rows share all their sums
        for i, rows in enumerate(np.packbits(known, axis=1)):
            alike[rows.tobytes()].append(i)
        blocks = list(alike.values())
        out = np.zeros((6, width, width))
        for k, first in enumerate(blocks):
            for second in blocks[k:]:
                rows = np.flatnonzero(known[first[0]] & known[second[0]])
                if not len(rows):
                    continue
                sides = []
                for block in (first, second):
                    values = columns[np.ix_(block, rows)]
                    start = values[:, :1].copy()  # subtracted first, so that equal values leave exactly zero
                    values -= start
                    middle = values.mean(axis=1, keepdims=True)
                    values -= middle
                    sides.append((values, start + middle, (values * values).sum(axis=1, keepdims=True)))
                (a, mean_a, squares_a), (b, mean_b, squares_b) = sides
                products = a @ b.T
                for own, other, numbers in (
                        (first, second, (len(rows), mean_a, mean_b.T, squares_a, squares_b.T, products)),
                        (second, first, (len(rows), mean_b, mean_a.T, squares_b, squares_a.T, products.T))):
                    for at, value in enumerate(numbers):
                        out[at][np.ix_(own, other)] = value
        return out

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((6, width, width))
        for batch in batches:
            if batch.num_rows:
                cells = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                total = merged(total, summary(np.ascontiguousarray(cells.reshape(-1, width).T)))
        for i in range(width - 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int32()), pa.array([total[:, i, i + 1:].ravel()], pa.list_(pa.float64()))], ["i", "sums"])

    def correlate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i = key[0].as_py()
        total = np.zeros((6, width - 1 - i))
        for batch in batches:
            for sums in batch.column("sums"):
                total = merged(total, sums.values.to_numpy().reshape(6, -1))
        n, _, _, squares_x, squares_y, products = total
        with np.errstate(all="ignore"):
            r = np.clip(products / np.sqrt(squares_x) / np.sqrt(squares_y), -1, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), i, np.int32)), pa.array(np.arange(i + 1, width, dtype=np.int32)),
             pa.array(n.astype(np.int64)), pa.array(r, mask=~np.isfinite(r))], ["i", "j", "n_rows", "correlation"])

    return summarise, correlate


def pair_correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per pair of numeric ``columns``: their names in the given order, common rows and correlation.

    Repeated rows count each time.  The correlation is NULL if either column has
    fewer than two distinct values in the common rows, or an infinite one.
    Pairs without common rows appear too, with 0 rows.
    """
    summarise, correlate = _steps(len(columns))
    cells = rows.select(F.array(*[F.col(quoted(c)).cast("double") for c in columns]).alias("cells"))
    # A row of NULLs adds nothing to any pair, but lets an empty table have its pairs too.
    cells = cells.union(rows.sparkSession.range(1).select(F.array(*[F.lit(None).cast("double")] * len(columns))))
    pairs = cells.mapInArrow(summarise, "i int, sums array<double>").groupBy("i").applyInArrow(
        correlate, "i int, j int, n_rows bigint, correlation double")
    name = lambda place: F.element_at(F.array(*map(F.lit, columns)), F.col(place) + 1)
    # Adding zero turns a rounded -0.0 into 0.0.
    return pairs.select(name("i").alias("first_column"), name("j").alias("second_column"), "n_rows",
                        (F.round("correlation", 4) + F.lit(0.0)).alias("correlation"))
