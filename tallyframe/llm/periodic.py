"""Runs of words that repeat with a fixed period, such as looping model output or stuck crawlers.

In a run every word comes back once in each period, so a word that occurs too
rarely to do so cannot be in any.  Such words split the text; in the pieces
other words have become rare, and split them again, until nothing changes.
Little is left of ordinary prose.  The pieces that survive are compared with
themselves at those lags where a stretch of words comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import utf8
from tallyframe.llm.workers import arrow_udf

#: A run has this many words at least, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Up to this lag a piece is compared with itself at every lag: half the least length of a run.
SHORT_LAG = LEAST_WORDS // 2
BASE = 0x5851F42D4C957F2D

Run = tuple[int, int, int]


def surviving(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the pieces in which every word occurs often enough to be part of a run."""
    pieces = [(0, len(words))]
    while pieces:
        start, end = pieces.pop()
        if end - start < LEAST_WORDS:
            continue
        _, word, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[word] < LEAST_PERIODS)
        if not len(rare):
            yield start, end
            continue
        cuts = np.concatenate(([-1], rare, [end - start]))
        long = np.flatnonzero(np.diff(cuts) > LEAST_WORDS)
        pieces += [(start + int(cuts[i]) + 1, start + int(cuts[i + 1])) for i in long]


def stretches(same: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of the stretches of ``least`` true values at least."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], same.view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The run of period ``lag`` around ``at``, looking ever further until a word differs."""
    def same(start: int, stop: int) -> np.ndarray:
        return words[start:stop] == words[start + lag:stop + lag]

    low, step = at, lag
    while low > 0:
        differ = np.flatnonzero(~same(max(0, low - step), low))
        if len(differ):
            low = max(0, low - step) + int(differ[-1]) + 1
            break
        low, step = max(0, low - step), 2 * step
    high, step, last = at, lag, len(words) - lag
    while high < last:
        differ = np.flatnonzero(~same(high, min(last, high + step)))
        if len(differ):
            high += int(differ[0])
            break
        high, step = min(last, high + step), 2 * step
    return low, high + lag


def rolling(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all beginnings of a piece, and the powers that cut them down to hashes of its parts."""
    powers = np.full(len(words) + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    # Each word is worth more the earlier it stands, so that sums of differences can be shifted onto each other.
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate((words.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    return sums, powers


def runs_in(words: np.ndarray) -> Iterator[Run]:
    """Start, length and smallest period of every run in a piece.

    A longer lag ``q`` shows at one of the positions that are multiples of a
    power of two up to ``q``: the next ``q`` words come back at once.  Hashes
    find these places, and comparing the words settles each.
    """
    n = len(words)
    covered = np.zeros(n + 1, np.int64)  # for each word, how far a known run reaches that holds it

    def cover(start: int, stop: int) -> None:
        np.maximum(covered[start:stop], stop, out=covered[start:stop])

    for lag in range(1, min(SHORT_LAG, n // LEAST_PERIODS) + 1):
        found = []
        for start, stop in stretches(words[:-lag] == words[lag:], max(LEAST_WORDS, LEAST_PERIODS * lag) - lag):
            if covered[start] < stop + lag:  # else it has a shorter period
                found.append((start, stop + lag))
                yield start, stop + lag - start, lag
        for run in found:
            cover(*run)
    if n < LEAST_PERIODS * (SHORT_LAG + 1):
        return
    sums, powers = rolling(words)
    scale = 8
    while scale <= n // LEAST_PERIODS:
        parts = (sums[scale:] - sums[:-scale]) * powers[n - scale::-1][:n - scale + 1]  # hash of the part at each place
        for at in range(0, n - 2 * max(scale, SHORT_LAG + 1) + 1, scale):
            first, last = max(scale, SHORT_LAG + 1), min(2 * scale - 1, (n - at) // 2)
            lags = first + np.flatnonzero(parts[at + first:at + last + 1] == parts[at])
            # What lies within a run of shorter period is no run of its own.
            lags = lags[at + 2 * lags > covered[at]]
            if len(lags) > 1:
                left = (sums[at + lags] - sums[at]) * powers[lags]
                lags = lags[left == sums[at + 2 * lags] - sums[at + lags]]
            for lag in lags.tolist():
                if at + 2 * lag <= covered[at] or not np.array_equal(words[at:at + lag], words[at + lag:at + 2 * lag]):
                    continue
                start, stop = extent(words, at, lag)
                cover(start, stop)
                if stop - start >= LEAST_PERIODS * lag:
                    yield start, stop - start, lag
        scale *= 2


def runs_of(words: list[bytes]) -> list[Run]:
    """Start, length and period of every run of a text, by start and then by period."""
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    found = [(start + at, length, period) for start, end in surviving(numbers)
             for at, length, period in runs_in(numbers[start:end])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats: of each run, its first period stays."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(gone).tolist()) if not n]


def find_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words) and of the ``text`` with each run cut to its first period.

    A run has 24 words and three periods at least.  Words are separated by ASCII
    white space, and by one space in the text that is left.  Null and empty
    texts have no runs.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,text:string>")
    def find(texts: pa.Array) -> pa.Array:
        runs, left = [], []
        for text in utf8(texts):
            words = text.split()
            found = runs_of(words)
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            left.append(b" ".join(collapsed(words, found)))
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(span)), pa.array(left, pa.binary()).cast(pa.string())],
                                          ["runs", "text"])

    return find(text)


def run_report(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of runs, the one with most periods, and digests of all runs and of the text that is left.

    Of runs with equally many periods, the first one counts.  Texts without runs
    have nulls for its start, length and period.
    """
    found = docs.select(F.col(id_column), find_runs(F.col(text)).alias("found")).select(id_column, "found.*")
    # Lengths and periods are whole numbers, so cross products compare their ratios exactly.
    better = lambda a, b: (a["length"] * b["period"] > b["length"] * a["period"]) | b.isNull()
    most = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"),
                       lambda best, run: F.when(better(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
