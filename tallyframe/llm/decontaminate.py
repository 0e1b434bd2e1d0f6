"""Passages of evaluation sets inside documents, by Wu-Manber search over words.

Every item is cut into windows of consecutive words, and all windows are
searched at once.  The search looks at the last two words under the current
position.  A shift table tells how far the next possible end of a window is,
so most words are never looked at; where a window may end, the bucket of these
two words names the candidates, and comparing all words confirms them.

Evaluation sets are small next to the corpus, yet their size is not trusted:
the tables are made for blocks of bounded size.  A task holds those of one block
at a time and searches many documents before it turns to the next, so the
documents are read once, however many blocks there are.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text import PLAIN_WORDS, free_name, read_table, utf8
from tallyframe.llm.workers import arrow_udf, received, send_value

FOUND = "struct<n_words:int,spans:array<struct<start:int,stop:int>>,items:array<string>>"

#: Text that a task searches for one block of the benchmark before it loads the next.
TURN_BYTES = 64_000_000


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(PLAIN_WORDS).split()


class WindowTables:
    """Wu-Manber tables for all windows of one length, over numbered words.

    Windows are positions in ``words``, not lists of their own.  Equal windows
    are kept once, and each bucket is in the order of the windows' words, so
    that a binary search finds the one that may match.
    """

    def __init__(self, items: list[tuple[int, array]], length: int) -> None:
        self.length = length
        sizes = np.array([len(words) for _, words in items])
        words = np.concatenate([*(np.frombuffer(words, np.int32) for _, words in items), np.zeros(length, np.int32)])
        windows = sizes - length + 1
        before = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
        _, first, same = np.unique(self._ranks(words, length)[before + np.arange(len(before))],
                                   return_index=True, return_inverse=True)
        first = first + before[first]

        self.mask = (1 << int(2 * len(first)).bit_length()) - 1
        shifts = np.full(self.mask + 1, min(length - 1, 255), np.uint8)
        slots = words[first].astype(np.int64) & self.mask  # of windows of one word
        for end in range(1, length):  # later ends overwrite earlier ones, whose shifts are longer
            slots = self._slot(words[first + end - 1].astype(np.int64), words[first + end])
            shifts[slots] = min(length - 1 - end, 255)
        order = np.argsort(slots, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        owners = np.unique(place[same] * len(items) + np.repeat(np.arange(len(items)), windows))
        owner_at = np.searchsorted(owners, np.arange(len(first) + 1) * len(items))

        self.shifts = shifts.tobytes()
        self.words, self.slots, self.first, self.owner_at = (
            array("i", x.astype(np.int32).tobytes()) for x in (words, slots[order], first[order], owner_at))
        self.owners = array("i", np.array([n for n, _ in items], np.int32)[owners % len(items)].tobytes())

    @staticmethod
    def _ranks(words: np.ndarray, length: int) -> np.ndarray:
        """For each position, the rank of the ``length`` words from there on: pairs of ranks give those of longer runs."""
        ranks, size = words.astype(np.int64), 1
        while size < length:
            step = min(size, length - size)
            ranks = np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)[1]
            size += step
        return ranks

    def _slot(self, before, last):
        return (before * 1_000_003 + last) & self.mask

    def find(self, words: list[bytes], numbers: dict[bytes, int]) -> Iterator[tuple[int, int]]:
        """Every occurrence: its first word, and the window's place in the tables."""
        length, shifts, number, mask = self.length, self.shifts, numbers.get, self.mask
        at, end = length - 1, len(words)
        while at < end:
            last = number(words[at])
            if last is None:  # no window holds this word
                at += length
                continue
            slot = last & mask
            if length > 1:
                before = number(words[at - 1])
                if before is None:
                    at += length - 1
                    continue
                slot = (before * 1_000_003 + last) & mask
                if shifts[slot]:
                    at += shifts[slot]
                    continue
            start = at - length + 1
            window = array("i", [number(w, -1) for w in words[start:at + 1]])
            low = bisect_left(self.slots, slot)
            high = bisect_right(self.slots, slot, low)
            place = bisect_left(self.first, window, low, high, key=lambda p: self.words[p:p + length])
            if place < high and self.words[self.first[place]:self.first[place] + length] == window:
                yield start, place
            at += 1


class WindowSearch:
    """Search for the windows of a block of items; an item of fewer words than a window, but not none, is one window."""

    def __init__(self, items: list[tuple[str | None, bytes]], length: int) -> None:
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        by_length: dict[int, list[tuple[int, array]]] = {}
        for n, (_, text) in enumerate(items):
            words = array("i", [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)])
            if words:
                by_length.setdefault(min(length, len(words)), []).append((n, words))
        # Short items would shorten every shift, so each length has tables of its own.
        self.tables = [WindowTables(group, size) for size, group in sorted(by_length.items())]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of all occurrences, and the names of the items that they come from."""
        spans, items = [], set()
        for table in self.tables:
            places = set()
            for start, place in table.find(words, self.numbers):
                spans.append((start, start + table.length))
                places.add(place)
            for place in places:
                items.update(table.owners[table.owner_at[place]:table.owner_at[place + 1]])
        return spans, {self.names[n] for n in items} - {None}


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def blocks_of(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The items in blocks of about ``block_bytes`` of text; the driver holds one at a time."""
    block, size = [], 0
    for name, item in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        item = bytes(item or b"")
        if block and size + len(item) > block_bytes:
            yield block
            block, size = [], 0
        block.append((name, item))
        size += len(item)
    yield block


@lru_cache(maxsize=1)
def _search(name: str) -> WindowSearch:
    """The tables of one block; a Python worker holds no others."""
    return received(name)


def gathered(batches: Iterator[pa.Array], least_bytes: int) -> Iterator[list[bytes]]:
    """Texts of one or more batches, of at least so many bytes unless they are the last."""
    texts, size = [], 0
    for batch in batches:
        texts += utf8(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _finder(blocks: list[str]):
    @arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Several blocks take turns in memory, so each turn searches many texts.
        for texts in gathered(batches, TURN_BYTES if len(blocks) > 1 else 0):
            n_words, spans, items = [0] * len(texts), [[] for _ in texts], [set() for _ in texts]
            for block in blocks:
                search = _search(block)
                for i, text in enumerate(texts):
                    words = words_of(text)
                    n_words[i] = len(words)
                    more, names = search.find(words)
                    if more:
                        spans[i] = joined(spans[i] + more)
                        items[i] |= names
            yield pa.array(
                [{"n_words": n, "spans": [{"start": a, "stop": b} for a, b in s], "items": sorted(names)}
                 for n, s, names in zip(n_words, spans, items)],
                pa.struct([
                    ("n_words", pa.int32()),
                    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    ("items", pa.list_(pa.string()))]))

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` with a column ``passages``: word count, word ranges inside any window, and items found.

    Ranges are counted in words, sorted and free of overlaps; items are sorted
    as text.  A null or empty text has no words.  Items without words match
    nothing; an item without an id marks words but isn't listed; repeated items
    count once.  All rows and other columns stay; if there is a column
    ``passages`` already, the new one gets a number at the end.
    """
    spark = docs.sparkSession
    blocks = [send_value(spark, WindowSearch(block, length)) for block in blocks_of(benchmark, item_id, item_text, block_bytes)]
    return docs.withColumn(free_name(docs, "passages"), _finder(blocks)(F.col(text)))


def covered(passages: Column) -> Column:
    """Words inside the ranges that ``find_passages`` found."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document: words, words that benchmark windows cover, and the items that they come from."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, length)
    n_hit = covered(F.col("passages"))
    return found.select(
        "doc_id",
        F.col("passages.n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its benchmark passages counted."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
