"""A Merkle manifest of a data set: one digest that stands for every row, and proofs for single rows.

Every row is a leaf, ordered by id within its group.  Eight neighbours become
one node, until one is left for each group; these are joined in the same way
into the root.  A proof is the digests beside the way from a leaf to the root.

The tree is persistent: a changed leaf makes a new version that copies the
nodes above it and shares all others.  Aligned blocks of 512 leaves are whole
subtrees, so a task copies the lower part of the way on its own.  The upper
part is the same for the whole block; it comes from the tree of the blocks,
which is built in the same way, and each version goes on along it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.workers import send_package
from tallyframe.session import shared_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes under one parent, and levels that one task builds.
FAN, LEVELS = 8, 3
BLOCK = FAN ** LEVELS

STEP = "array<struct<before:string,after:string>>"
Way = list[tuple[str, str]]


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: for each field its length in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(size: int) -> int:
    """Levels that a block has above its nodes, in a tree of ``size`` nodes."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FAN), levels + 1
    return levels


def build(nodes: list[str], levels: int) -> list[list[str]]:
    """All levels of a block, from its nodes up to its top."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([digest_of("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return out


def way_up(block: list[list[str]], at: int) -> Way:
    """The nodes before and after the way from a node to the top of its block."""
    way = []
    for level in block[:-1]:
        first = at - at % FAN
        way.append(("".join(level[first:at]), "".join(level[at + 1:first + FAN])))
        at //= FAN
    return way


def copied(digest: str, way: Way) -> str:
    """The top of the version in which the node at the start of the way has this digest."""
    for before, after in way:
        digest = digest_of(before + digest + after)
    return digest


def _sorted(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("position")
    return block, build(block["digest"].to_pylist(), levels_of(block["size"][0].as_py()))


def top_of_block(block: pa.Table) -> pa.Table:
    """One node for a whole block."""
    block, levels = _sorted(block)
    first = block.slice(0, 1)
    return pa.table({"tree": first["tree"], "position": first["block"], "digest": [levels[-1][0]],
                     "size": [max(1, -(-first["size"][0].as_py() // BLOCK))]})


def _beyond(above: pa.Table) -> tuple[Way, str, str]:
    upper = above.to_pylist()[0]
    return [(s["before"], s["after"]) for s in upper["way"]], upper["subroot"], upper["root"]


def ways_of_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """Every node of a block with its way to the root of its tree."""
    block, levels = _sorted(block)
    beyond, subroot, _ = _beyond(above)
    ways = [[{"before": b, "after": a} for b, a in way_up(levels, i) + beyond] for i in range(len(block))]
    return pa.table({"tree": block["tree"], "position": block["position"], "subroot": [subroot] * len(block),
                     "way": pa.array(ways, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def proofs_of_block(block: pa.Table, above: pa.Table) -> pa.Table:
    """Every leaf of a block with its proof, and the root of the version that holds it as it was found."""
    block, levels = _sorted(block)
    beyond, subroot, root = _beyond(above)
    proofs, folded = [], []
    for i, found in enumerate(block["found"].to_pylist()):
        way = way_up(levels, i) + beyond
        proofs.append(digest_of("".join(before + after for before, after in way)))
        folded.append(copied(found, way))
    n = len(block)
    return pa.table({"id": block["id"], "leaf": block["digest"], "subroot": [subroot] * n, "root": [root] * n,
                     "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})


def place(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``nodes`` with their ``position`` in their ``tree`` and its ``size``; and the size of the largest tree.

    Rows are sorted in ranges, however few trees there are; only the counts of
    each range are added up to number them.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number has the partition in its upper bits, and counts its rows in the lower 33.
    ranged = ranged.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "part", F.shiftright("row", 33)).checkpoint()
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.selectExpr(
        "tree AS of_tree", "part AS of_part", "first", "sum(n) OVER (PARTITION BY tree) AS size",
        "sum(n) OVER (PARTITION BY tree ORDER BY part) - n AS earlier").checkpoint()
    placed = ranged.join(parts, (F.col("tree") == F.col("of_tree")) & (F.col("part") == F.col("of_part"))).withColumn(
        "position", F.col("row") - F.col("first") + F.col("earlier")).drop("row", "part", "of_tree", "of_part", "first", "earlier")
    return placed, parts.agg(F.max("size")).first()[0] or 0


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.call_function("div", "position", F.lit(BLOCK)))


def tops(nodes: DataFrame) -> DataFrame:
    return in_blocks(nodes).select("tree", "position", "size", "digest", "block").groupBy("tree", "block").applyInArrow(
        top_of_block, "tree string, position long, digest string, size long").checkpoint()


def ways(nodes: DataFrame, largest: int) -> DataFrame:
    """For every node its tree's top, ``subroot``, and the ``way`` there."""
    if largest <= 1:
        return nodes.select("tree", "position", F.col("digest").alias("subroot"), F.array().cast(STEP).alias("way"))
    above = ways(tops(nodes), -(-largest // BLOCK)).withColumn("root", F.lit(""))
    return in_blocks(nodes).select("tree", "position", "size", "digest", "block").groupBy("tree", "block").cogroup(
        above.groupBy("tree", "position")).applyInArrow(
        ways_of_block, f"tree string, position long, subroot string, way {STEP}")


def audit(docs: DataFrame, found: dict[str, Column], fields: tuple[str, ...] = FIELDS, group: str = "lang",
          order: str = "doc_id") -> DataFrame:
    """Builds the manifest of ``docs`` and checks every row as it was ``found`` against it.

    ``found`` has the present value of fields that may have changed.  Per row:
    ``id``, ``leaf``, ``subroot`` of its group, ``root``, digest of its proof, the
    root that the found row leads to, and whether that is the right one.  Null
    is a group of its own, and the first.  Rows that share an id are ordered by
    their digests, so equal rows may swap their proofs.  An empty table has no
    root and gives no rows.
    """
    shared_dir(docs.sparkSession)
    send_package(docs.sparkSession)
    leaves = docs.select(
        F.col(order).alias("id"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(f) for f in fields]).alias("digest"), row_digest([found.get(f, F.col(f)) for f in fields]).alias("found"))
    leaves, largest = place(leaves, ["id", "digest"])

    # The tree of each group over blocks of leaves, and the tree over all groups.
    above = ways(tops(leaves), -(-largest // BLOCK)).checkpoint()
    groups, n_groups = place(above.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"])
    groups = groups.checkpoint()
    beyond = groups.join(ways(groups, n_groups).select("position", F.col("subroot").alias("root"), F.col("way").alias("beyond")), "position")
    above = above.join(beyond.select(F.col("name").alias("tree"), "root", "beyond"), "tree").select(
        "tree", "position", "subroot", "root", F.concat("way", "beyond").alias("way"))

    result = T.StructType([T.StructField("id", docs.schema[order].dataType)] + [
        T.StructField(c, T.StringType()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")] + [
        T.StructField("verified", T.BooleanType())])
    return in_blocks(leaves).groupBy("tree", "block").cogroup(above.groupBy("tree", "position")).applyInArrow(proofs_of_block, result)
