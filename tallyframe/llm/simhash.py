"""Near copies by SimHash: fingerprints that differ in a few bits only.

Close fingerprints must agree in some of their blocks (there are more blocks
than bits that may differ), so only fingerprints that share these blocks meet,
and counting their differing bits decides.  Equal fingerprints are reduced to
one before they are compared.  A bucket with very many fingerprints isn't
compared pair by pair: its members are linked through the fingerprints next to
them, which is exact as well and grows in proportion to the bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.text import LOWER, free_name, hex64, read_table, utf8
from tallyframe.llm.workers import arrow_udf
from tallyframe.session import shared_dir

SEED = 42


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], SEED) for i, j in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 14):  # bounded arrays, however long the text
        # A byte counts each bit, eight to a word; 255 rows at most are added before a byte could overflow.
        bits = np.unpackbits(hashes[k:k + (1 << 14)].view(np.uint8), bitorder="little").view("<u8").reshape(-1, 8)
        ones += np.add.reduceat(bits, range(0, len(bits), 255), axis=0).view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text as a signed 64-bit integer; null and empty texts have zero."""

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in utf8(texts)], pa.int64())

    return of(text)


def block_keys(value: Column, distance: int) -> Column:
    """One key for each way to choose the blocks that close fingerprints may share.

    There are two blocks more than bits that may differ, so two blocks at
    least are equal in any close pair.
    """
    blocks = distance + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for pair in combinations(range(blocks), 2):
        mask = sum(((1 << cuts[i + 1]) - (1 << cuts[i])) for i in pair)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return F.array(*[F.struct(F.lit(k).alias("table"), value.bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)])


def neighbours(value: Column, distance: int) -> Column:
    """The fingerprint itself and, for a distance of two or more, all that differ in half as many bits."""
    flips = [0]
    for n in range(1, distance // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(64), n)]
    flips = [f - (1 << 64) if f >= 1 << 63 else f for f in flips]
    return F.transform(F.array(*map(F.lit, flips)), lambda f: value.bitwiseXOR(f))


def close_links(prints: DataFrame, distance: int, crowded: int = 64) -> DataFrame:
    """Links ``a``-``b`` between distinct fingerprints that join the same groups as all close pairs.

    ``prints`` has one column ``value`` without repeats.  In buckets of up to
    ``crowded`` fingerprints all pairs are compared.
    """
    if distance % 2:
        raise ValueError("the distance must be even: crowded buckets are linked half way")
    keyed = prints.select("value", F.explode(block_keys(F.col("value"), distance)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    small = keyed.join(sizes.where(F.col("count") <= crowded), "key").select("key", "value")
    pairs = small.alias("x").join(small.alias("y"), "key").where("x.value < y.value").select(
        F.col("x.value").alias("a"), F.col("y.value").alias("b"))
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    # Two fingerprints with a neighbour in common are close, and all close ones have such a neighbour.
    many = keyed.join(sizes.where(F.col("count") > crowded), "key").select("value").distinct()
    near = many.select("value", F.explode(neighbours(F.col("value"), distance)).alias("middle"))
    least = near.groupBy("middle").agg(F.min("value").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = near.join(least, "middle").where(F.col("value") > F.col("b")).select(F.col("value").alias("a"), "b")
    return pairs.union(stars)


def group_near_copies(marked: DataFrame, value: str = "fingerprint", id_column: str = "doc_id",
                      distance: int = 2) -> DataFrame:
    """``marked`` with ``component``: the smallest id that links of close fingerprints reach.

    All rows and columns stay; should there be a column ``component``, the new
    one gets a number at the end.  Rows with equal fingerprints are always in
    one group; a null id is never the smallest unless a group has no other.
    """
    group, key = free_name(marked, "component"), free_name(marked, "grouped_value")
    values = marked.groupBy(F.col(value).alias("value")).agg(F.min(id_column).alias("first"))
    roots = connected_components(close_links(values.select("value"), distance), "a", "b")
    linked = values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "first", F.coalesce("root", "value").alias("root"))
    least = linked.groupBy("root").agg(F.min("first").alias("component"))
    groups = linked.join(least, "root").select(F.col("value").alias(key), F.col("component").alias(group))
    return marked.join(groups, marked[value].eqNullSafe(groups[key])).drop(key)


def near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` and ``component``.

    Null and empty texts have fingerprint zero and are linked like others.
    Fingerprints are written to the checkpoint folder, as they are read several
    times and cost more than all that follows.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    return group_near_copies(prints)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies(read_table(spark, root, "documents")).select(
        "doc_id", hex64(F.col("fingerprint")).alias("fingerprint"), F.col("component").alias("component_id"))
