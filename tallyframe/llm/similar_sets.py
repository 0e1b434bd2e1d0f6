"""Documents whose sets of word shingles overlap almost wholly, by a join of parity sketches.

A sketch has one bit for each of many positions; every shingle flips the bit
that its hash names.  What two sets have in common cancels out, so two sketches
never differ in more bits than the sets differ in shingles.  Similar sets of a
given size may differ in ``d`` shingles at most.  Their sketches have ``d + 1``
blocks, so one block at least is equal, and only documents that share a block
are compared, shingle by shingle.

``d`` grows with the sets, so each band of sizes has sketches of its own, and a
document whose partners may lie in the next band has sketches for both.

Equal sets are reduced to one before all this.  Of the documents that share a
block, each is compared with one in their middle.  What sets it apart from that
one is short, and two similar documents must have much of it in common; so the
others meet only if they share one of its rarer shingles and no links join them
yet.  Thousands of copies with small changes are never paired with each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.text import LOWER, long_lists, read_table, utf8
from tallyframe.llm.workers import arrow_udf
from tallyframe.session import fresh_subdir, shared_dir

#: Bits in a block of a sketch.
BITS = 64
#: Blocks with fewer bits set are found in unlike texts too, so the blocks behind them are looked at as well.
TELLING_BITS = 3
#: Blocks of the sketch that tells most unlike sets apart before their texts are compared.
SHORT_SKETCH = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * MIX
    return value ^ (value >> np.uint64(29))


def shingle_set(text: bytes, shingle: int = 3) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; a text of fewer words is one shingle, one without words none."""
    words = text.translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    out = hashes[:len(words) - width + 1]
    for i in range(1, width):
        out = mixed(out) + hashes[i:len(words) - width + 1 + i]
    return np.unique(out)


def most_differing(largest: int, percent: int) -> int:
    """In how many shingles similar sets may differ if neither has more than ``largest``."""
    return 2 * largest * (100 - percent) // (100 + percent)


def bands(size: int, percent: int) -> list[int]:
    """The greatest size of each band that a set of ``size`` shingles belongs to; no partner lies in another one."""
    top = 1
    while top < size:
        top = top * 3 // 2 + 1
    # The next band is for pairs with a larger partner; the smaller set has ``percent`` of its shingles at least.
    return [top, top * 3 // 2 + 1] if size * 100 // percent > top else [top]


def sketch(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Parities of the shingles at each of ``blocks`` times 64 positions."""
    place = (hashes >> np.uint64(6)) % np.uint64(blocks) * np.uint64(BITS) + (hashes & np.uint64(BITS - 1))
    odd = np.bincount(place.astype(np.int64), minlength=blocks * BITS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<u8")


def chain_keys(blocks: list[int], allowed: int) -> list[bytes]:
    """What a chain of blocks may have in common with another one: the first block, and all but ``allowed`` bits of the rest."""
    bits = [(k, 1 << b) for k, block in enumerate(blocks[1:], 1) for b in range(BITS) if block >> b & 1]
    keys = []
    for n in range(allowed + 1):
        for gone in combinations(bits, n):
            left = list(blocks)
            for k, bit in gone:
                left[k] ^= bit
            keys.append(b"".join(block.to_bytes(8, "little") for block in left))
    return keys


def block_keys(hashes: np.ndarray, percent: int = 90) -> np.ndarray:
    """Keys of which any two similar but different sets have one in common."""
    out = [np.empty(0, np.uint64)]
    for top in bands(len(hashes), percent) if len(hashes) else []:
        blocks = most_differing(top, percent) + 1
        if blocks == 1:
            continue  # sets of this size are equal or not similar
        own = sketch(hashes, blocks)
        filled = np.bitwise_count(own)
        at = np.arange(blocks, dtype=np.uint64) + np.uint64(top << 32)
        telling = filled >= TELLING_BITS
        out.append(mixed(own[telling] + mixed(at[telling])))
        # With fewer differing bits than blocks, some equal block starts chains of any length in which fewer bits
        # differ than there are blocks.  Blocks with few bits set are joined with such a chain.
        for i in np.flatnonzero(~telling).tolist():
            length = min(blocks, 2 if filled[i] else 3)
            chain = [int(own[(i + k) % blocks]) for k in range(length)]
            seed = int(at[i])
            out.append(np.array([xxhash.xxh64_intdigest(k, seed) for k in chain_keys(chain, length - 1)], np.uint64))
    return np.unique(np.concatenate(out))


def _digest(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def _marks(shingle: int, percent: int):
    @arrow_udf("struct<n:long,digest:binary,keys:array<long>>")
    def marks(texts: pa.Array) -> pa.Array:
        """Size and digest of each text's set, and its keys."""
        sets = [shingle_set(t, shingle) for t in utf8(texts)]
        return pa.StructArray.from_arrays([
            pa.array(map(len, sets), pa.int64()), pa.array(map(_digest, sets), pa.binary()),
            long_lists([block_keys(s, percent).view(np.int64) for s in sets])], ["n", "digest", "keys"])

    return marks


def _prints(shingle: int):
    @arrow_udf("struct<n:long,bits:array<long>>")
    def prints(texts: pa.Array, digests: pa.Array) -> pa.Array:
        """Size and a short sketch of each text's set; null if the set has another digest."""
        sets = [shingle_set(t, shingle) for t in utf8(texts)]
        right = [_digest(s) == d for s, d in zip(sets, digests.to_pylist())]
        return pa.StructArray.from_arrays([
            pa.array([len(s) if r else None for s, r in zip(sets, right)], pa.int64()),
            long_lists([sketch(s, SHORT_SKETCH).view(np.int64) for s in sets])], ["n", "bits"])

    return prints


def telling_difference(own: np.ndarray, middle: np.ndarray, percent: int) -> tuple[bool, int, np.ndarray]:
    """Whether two sets are similar, in how many shingles they differ, and those that tell ``own`` from ``middle``.

    Take two similar sets that aren't both similar to the middle.  What they
    have in common of their differences from it can't be less than
    ``len(difference) - len(telling) + 1``, so each has one of the other's
    telling shingles.  Shingles that the middle lacks are rare and come first.
    """
    added, lacking = np.setdiff1d(own, middle, True), np.setdiff1d(middle, own, True)
    size = len(added) + len(lacking)
    similar = size * (100 + percent) <= (len(own) + len(middle)) * (100 - percent)
    if similar:
        common = -(-size * percent // (100 + percent))
    else:
        common = max(1, size - (len(own) + len(own) * 100 // percent) * (100 - percent) // (100 + percent))
    return similar, size, np.concatenate((added, lacking))[:size - common + 1]


def _comparison(shingle: int, percent: int):
    @arrow_udf("struct<similar:boolean,n:long,size:long,telling:array<long>>")
    def compare(own: pa.Array, middle: pa.Array) -> pa.Array:
        out, last, center = [], None, None
        for text, other in zip(utf8(own), utf8(middle)):
            if other != last:  # rows with the same middle mostly follow each other
                last, center = other, shingle_set(other, shingle)
            hashes = shingle_set(text, shingle)
            out.append((len(hashes), *telling_difference(hashes, center, percent)))
        n, similar, size, telling = zip(*out) if out else ((), (), (), ())
        return pa.StructArray.from_arrays([
            pa.array(similar, pa.bool_()), pa.array(n, pa.int64()), pa.array(size, pa.int64()),
            long_lists([t.view(np.int64) for t in telling])], ["similar", "n", "size", "telling"])

    return compare


def compared(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs ``a``-``b`` with their comparison ``c``; ``a`` may be in very many pairs."""
    of_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("of_b")), "b")
    both = of_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("of_a")), "a")
    return both.select("a", "b", _comparison(shingle, percent)(F.col("of_b"), F.col("of_a")).alias("c"))


def around_middles(members: DataFrame) -> DataFrame:
    """Every member ``b`` of a key with the member ``a`` that shares most keys with others."""
    shared = members.groupBy("node").agg(F.sum("count").alias("shared"))
    known = members.join(shared, "node")
    middles = known.groupBy("key").agg(F.max(F.struct("shared", F.col("node").alias("a"))).alias("middle"))
    return known.join(middles, "key").select("middle.a", F.col("node").alias("b")).where("a != b").distinct()


def too_far(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``far``: whether their sketches differ in more bits than similar sets in shingles."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    return pairs.withColumn("far", differing * (100 + percent) > (F.col("n_a") + F.col("n_b")) * (100 - percent)).drop(
        "n_a", "n_b", "bits_a", "bits_b")


def meeting_pairs(around: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs around the same middle that may be similar, and that no links join yet."""
    known = around.join(roots, F.col("b") == F.col("linked"), "left").select(
        "a", F.col("b").alias("node"), F.coalesce("root", "b").alias("root"), "c.n", "c.size", F.posexplode("c.telling").alias("place", "hash"))
    open_places = known.groupBy("a", "hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    known = known.join(open_places.select("a", "hash"), ["a", "hash"], "left_semi")
    # The shingle must come early enough in both differences, given what these two need to have in common.
    common = f"(x.size + y.size - (x.n + y.n) * {100 - percent} div {100 + percent} + 1) div 2"
    return known.alias("x").join(known.alias("y"), ["a", "hash"]).where(
        f"x.node < y.node AND x.root != y.root AND x.place <= x.size - {common} AND y.place <= y.size - {common}").select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder by column, for tables of which most readers need a small part."""
    folder = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 90, id_column: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per row: its ``id``, ``n_shingles``, and ``component``, the smallest id that links reach.

    Rows are linked if their sets have ``percent`` hundredths of all their
    shingles in common.  Null texts and texts without words have an empty set
    and are linked with nothing.  Repeated rows are linked like others; a null
    id is never the smallest unless a group has no other.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    marked = stored(rows.select("id", _marks(shingle, percent)(F.col("text")).alias("m")).select(
        "id", "m.*", F.monotonically_increasing_id().alias("node")), "sets")
    least = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "node")).alias("least")
    leaders = marked.where("digest is not null").groupBy("digest").agg(least).select(
        "digest", F.col("least.id").alias("first_id"), F.col("least.node").alias("leader")).checkpoint()

    keyed = marked.join(leaders.select("leader"), F.col("node") == F.col("leader"), "left_semi").select(
        "node", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    members = keyed.join(sizes, "key").select("key", "node", "count").checkpoint()
    shared = members.select("node").distinct().join(leaders, F.col("node") == F.col("leader")).select("node", "first_id", "digest")
    texts = stored(rows.join(shared, F.col("id").eqNullSafe(F.col("first_id"))).select(
        "node", "text", _prints(shingle)(F.col("text"), F.col("digest")).alias("p")).where(
        "p.n IS NOT NULL").select("node", "text", "p.n", "p.bits"), "texts")  # rows may share an id, but not the text

    # A document alone around its middle has no others to meet, so it matters only if it may be similar to the middle.
    pairs = too_far(around_middles(members), texts, percent).checkpoint()
    company = pairs.groupBy("a").count().withColumnRenamed("count", "company")
    around = compared(pairs.join(company, "a").where("company > 1 OR NOT far").select("a", "b"), texts, shingle, percent).checkpoint()
    links = around.where("c.similar").select("a", "b")
    roots = connected_components(links, "a", "b").withColumnRenamed("node", "linked")
    meeting = too_far(meeting_pairs(around, roots, percent), texts, percent).where("NOT far").select("a", "b")
    others = compared(meeting, texts, shingle, percent).where("c.similar").select("a", "b")
    roots = connected_components(links.union(others), "a", "b").withColumnRenamed("node", "linked")

    grouped = leaders.join(roots, F.col("leader") == F.col("linked"), "left").select(
        F.col("digest").alias("same_set"), "first_id", F.coalesce("root", "leader").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    groups = grouped.join(smallest, "root").select("same_set", "component")
    return marked.select("id", "n", "digest").join(groups, F.col("digest") == F.col("same_set"), "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("same_set").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))


def similar_set_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its set of shingles and its group."""
    return similar_documents(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
