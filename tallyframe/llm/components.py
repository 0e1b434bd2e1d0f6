"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` that has a link to another node.

    The root is the smallest node that can be reached.  Large and small stars
    alternate (every node hands its smallest neighbour to the others), which
    needs a number of rounds that grows with the logarithm of the longest
    path.  Each round is written to the checkpoint folder, so that a lost
    executor costs one round at most.  Links with a null end are ignored.
    """
    shared_dir(links.sparkSession)  # sets a checkpoint folder for local sessions without one
    u, v = F.col("u"), F.col("v")
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()).where(u > v).distinct().checkpoint()
    before = None
    while True:
        # Large star: every larger neighbour of a node links to the smallest neighbour.
        both = links.union(links.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        links = both.where(v > u).join(least, "u").select(v.alias("u"), F.col("m").alias("v")).distinct()
        # Small star: every smaller neighbour, and the node itself, link to the smallest one.
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = links.join(least, "u").select(F.when(v == F.col("m"), u).otherwise(v).alias("u"), F.col("m").alias("v"))
        links = links.where(u > v).distinct().checkpoint()
        state = links.agg(F.count(u), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(u.alias("node"), v.alias("root"))
        before = state
