"""Word sequences that occurred earlier in the corpus.

A passage is removed if its window of words also starts earlier.  Sending every
window through a shuffle would move several times the corpus, so windows grow
level by level.  At each level a window is known by its anchor, the sequence of
that level's length with the smallest hash in it; equal windows have equal
anchors.  An anchor that one document alone has proves the same of its windows,
and they are settled.  The anchors of all others are sought again at twice the
length, until they are whole windows.  Those are compared by 128 bits.  No group
of equal windows is ever gathered: an aggregation finds the document that comes
first, and tells that document alone.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import read_table, utf8
from tallyframe.llm.workers import arrow_udf


NONE = np.empty(0, np.int64)


def lengths(window: int) -> list[int]:
    """The lengths of the levels, each at most twice the one before it; the last is the window."""
    levels = [window]
    while levels[0] > 5:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def doubled(hashes: np.ndarray, length: int, longer: int) -> np.ndarray:
    """Hashes of all sequences of ``longer`` words from those of ``length`` words; the two parts may overlap."""
    n = len(hashes) - (longer - length)
    out = (hashes[:n] ^ (hashes[:n] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[longer - length:]
    return out ^ (out >> np.uint64(32))


def grown(words: np.ndarray, wanted: list[int]) -> list[np.ndarray]:
    """Hashes of all sequences of each wanted length, from the hashes of a text's words."""
    hashes, length, found = words, 1, []
    for longer in [n for n in (2, 4) if n < wanted[0]] + wanted:
        hashes, length = doubled(hashes, length, longer), longer
        if longer in wanted:
            found.append(hashes)
    return found


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchors(words: np.ndarray, window: int, levels: int) -> list[np.ndarray]:
    """For each window of a text, its anchor at each of the first ``levels`` lengths; at the last length that is its own hash."""
    wanted = lengths(window)[:levels]
    return [smallest(h, window - n + 1).view(np.int64) for n, h in zip(wanted, grown(words, wanted))]


def second_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Another hash of each window, for which the words' own hashes are mixed first."""
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return grown(mixed ^ (mixed >> np.uint64(32)), lengths(window))[-1].view(np.int64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in ``known``, whose values ascend."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.searchsorted(known, values).clip(max=len(known) - 1)] == values


def settled(found: list[np.ndarray], alone: np.ndarray) -> np.ndarray:
    """Which windows have an anchor that their document alone has."""
    alone = np.sort(alone)
    return np.logical_or.reduce([among(anchor, alone) for anchor in found])


def first_places(values: np.ndarray) -> np.ndarray:
    """Where each distinct value occurs first."""
    ordered = np.sort(values)
    if (ordered[1:] != ordered[:-1]).all():  # most texts don't repeat themselves
        return np.arange(len(values))
    return np.unique(values, return_index=True)[1]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([NONE, *rows])))


def _numbers(lists: pa.Array) -> list[np.ndarray]:
    return [x.values.to_numpy() if x.is_valid else NONE for x in lists]


def sequence_digest(text: Column, window: int) -> Column:
    """128 bits for the words of a text in their order; null if it has no whole window."""

    @arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        words = [t.split() for t in utf8(texts)]
        return pa.array([xxhash.xxh3_128_digest(b" ".join(w)) if len(w) >= window else None for w in words], pa.binary())

    return digest(text)


def _anchors(window: int, level: int):
    @arrow_udf("array<long>")
    def distinct_anchors(texts: pa.Array, alone: pa.Array) -> pa.Array:
        """The distinct anchors at a level of each text's windows that aren't settled."""
        out = []
        for t, single in zip(utf8(texts), _numbers(alone)):
            words = t.split()
            if len(words) < window:
                out.append(NONE)
                continue
            *shorter, own = anchors(hashed(words), window, level)
            if shorter:
                own = own[~settled(shorter, single)]
            changes = np.ones(len(own), bool)
            changes[1:] = own[1:] != own[:-1]  # neighbours mostly share their anchor
            out.append(np.unique(own[changes]))
        return _lists(out)

    return distinct_anchors


def _windows(window: int):
    shorter = len(lengths(window)) - 1

    @arrow_udf("array<struct<h:long,g:long>>")
    def distinct_windows(texts: pa.Array, alone: pa.Array) -> pa.Array:
        """Two hashes of each distinct window that isn't settled."""
        both = []
        for t, single in zip(utf8(texts), _numbers(alone)):
            words = t.split()
            if len(words) < window:
                both.append((NONE, NONE))
                continue
            hashes = hashed(words)
            *found, own = anchors(hashes, window, shorter + 1)
            at = np.flatnonzero(~settled(found, single)) if shorter else np.arange(len(own))
            at = at[first_places(own[at])]
            both.append((own[at], second_hashes(hashes, window)[at] if len(at) else NONE))
        h, g = _lists([h for h, _ in both]), _lists([g for _, g in both])
        return pa.ListArray.from_arrays(h.offsets, pa.StructArray.from_arrays([h.values, g.values], ["h", "g"]))

    return distinct_windows


def _remover(window: int):
    shorter = len(lengths(window)) - 1

    @arrow_udf("struct<n_words:long,n_removed:long,text:string>")
    def remove(texts: pa.Array, copied: pa.Array, alone: pa.Array, first: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for t, copy, single, leading in zip(utf8(texts), copied.to_pylist(), _numbers(alone), _numbers(first)):
            words = t.split()
            n_words.append(len(words))
            if copy and len(words) >= window:
                words = []
            elif copy is not None and len(words) >= window:
                *found, own = anchors(hashed(words), window, shorter + 1)
                stays = among(own, np.sort(leading))  # 64 bits tell the windows of one text apart
                if shorter:
                    stays |= settled(found, single)
                starts = np.zeros(len(own), bool)
                starts[first_places(own)] = True  # within a text, the first of equal windows stays
                again = np.flatnonzero(~(stays & starts))
                if len(again):
                    change = np.zeros(len(words) + 1, np.int64)
                    change[again] += 1
                    change[again + window] -= 1
                    words = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "text"])

    return remove


def remove_repeats(docs: DataFrame, window: int = 20, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its ``id``, and ``unrepeated`` with word counts and the text that is left.

    A word is removed if it lies in a window that started earlier, in a document
    with a smaller id or in the same one.  Null and empty texts have no words.
    Rows with a null id keep all words and aren't compared; rows that share an
    id count as one document and don't remove each other's words.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("words"))
    # Whole copies are settled first, by one digest a document: only the first one is compared with others.
    leaders = rows.where("id is not null").select("id", sequence_digest(F.col("words"), window).alias("digest")).where(
        "digest is not null").groupBy("digest").agg(F.min("id").alias("leader")).select("leader").distinct()
    texts = rows.join(leaders, F.col("id") == F.col("leader"), "left").select(
        "id", "words", F.when(F.col("id").isNotNull(), F.col("leader").isNull()).alias("copied"))
    compared = F.when(~F.col("copied"), F.col("words"))

    none = F.array().cast("array<long>")
    narrowed = texts.withColumn("alone", none)
    for level in range(1, len(lengths(window))):
        found = narrowed.select("id", F.explode(_anchors(window, level)(compared, F.col("alone"))).alias("h"))
        alone = found.groupBy("h").agg(F.min("id").alias("alone_id"), F.count(F.lit(1)).alias("n")).where("n = 1").groupBy(
            "alone_id").agg(F.collect_list("h").alias("more"))  # no longer than its document
        narrowed = narrowed.join(alone, F.col("id") == F.col("alone_id"), "left").select(
            "id", "words", "copied", F.concat("alone", F.coalesce("more", none)).alias("alone"))

    windows = narrowed.select("id", F.inline(_windows(window)(compared, F.col("alone"))))
    first = windows.groupBy("h", "g").agg(F.min("id").alias("first_id")).groupBy("first_id").agg(F.collect_list("h").alias("first"))
    told = narrowed.join(first, F.col("id") == F.col("first_id"), "left")
    return told.select("id", _remover(window)(
        F.col("words"), F.col("copied"), F.col("alone"), F.col("first")).alias("unrepeated"))


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of what is left."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "unrepeated.n_words", "unrepeated.n_removed",
        F.sha2(F.col("unrepeated.text"), 256).alias("kept_sha256"))
