"""Key audits of the raw extracts.

Identity rows whose key has no transaction vanish in the enrichment join,
and repeated keys multiply warehouse rows.  These audits find both, and tell
exact repeats of a transaction from conflicting rows under one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.profile import row_digest


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named table, repeated rows each counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(side: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Distinct side keys with no fact row, with how many side rows carry each.

    Both sides are reduced to distinct keys with map-side partial aggregation
    before the shuffle, so a key repeated on a third of all rows costs one
    row per partition, not a third of the data in one task.
    """
    side_keys = side.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    fact_keys = fact.select(key).distinct()
    return side_keys.join(fact_keys, key, "left_anti")


def duplicate_keys(raw: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: their row count and number of distinct rows.

    Rows compare on every column, NULLs equal.  Each is reduced to its key and a
    digest of 128 bits before anything is shuffled.
    """
    first, second = row_digest(raw.columns)
    rows = raw.select(key, first.alias("_first"), second.alias("_second")).groupBy(key, "_first", "_second").agg(F.count(F.lit(1)).alias("c"))
    return rows.groupBy(key).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
    ).where("n_rows >= 2")


def row_count_ratio(numerator: list[DataFrame], denominator: list[DataFrame],
                    names: tuple[str, str] = ("identity_rows", "txn_rows")) -> DataFrame:
    """Rows of one group of tables against another, and their ratio.

    Each table is counted on its own and the counts are stacked, so the
    result is one aggregate over a handful of rows rather than a join.
    """
    tagged = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).alias("side"), "n") for df in numerator] + \
             [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("side"), "n") for df in denominator]
    stacked = tagged[0]
    for t in tagged[1:]:
        stacked = stacked.unionByName(t)
    num = F.sum(F.when(F.col("side") == 0, F.col("n"))).cast("bigint")
    den = F.sum(F.when(F.col("side") == 1, F.col("n"))).cast("bigint")
    return stacked.agg(num.alias(names[0]), den.alias(names[1])).select(
        names[0], names[1],
        F.when(F.col(names[1]) > 0, F.col(names[0]) / F.col(names[1])).cast("double").alias("ratio"),
    )
