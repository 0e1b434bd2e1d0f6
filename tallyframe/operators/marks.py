"""Sets of keys as small bitmaps, to leave out rows before a costly join.

A join shuffles every row that it is given.  Where few rows have a partner,
most of that is for nothing; a bitmap of hashed keys tells surely which rows
have none, at the same size however large the tables grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import quoted

#: Bits that keys are hashed to, in pieces of 32,768: 16 MB however many keys there are.
MARK_BITS = 1 << 27
PIECE = 1 << 15


def _place(key: Sequence[str]) -> Column:
    """Keys of different whole-number types share a place if they are equal."""
    return F.pmod(F.xxhash64(*[F.col(quoted(k)).cast("string") for k in key]), F.lit(MARK_BITS))


def key_marks(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The set of keys as a bitmap of hashed places, small enough to broadcast: ``piece`` and ``marks``."""
    places = keys.select(_place(key).alias("place")).selectExpr(f"place div {PIECE} AS piece", f"place % {PIECE} AS bit")
    return places.repartition("piece").groupBy("piece").agg(F.expr("bitmap_construct_agg(bit)").alias("marks"))


def _by_marks(df: DataFrame, marks: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    place = _place(key)
    bit = place % PIECE
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return df.join(F.broadcast(marks), (F.floor(place / PIECE) == F.col("piece")) & marked, how)


def maybe_among(df: DataFrame, marks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key may be among the marked ones: all that are, and a few others."""
    return _by_marks(df, marks, key, "left_semi")


def surely_not_among(df: DataFrame, marks: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows that ``maybe_among`` leaves out; their keys aren't among the marked ones."""
    return _by_marks(df, marks, key, "left_anti")
