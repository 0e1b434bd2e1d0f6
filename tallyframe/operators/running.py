"""Running totals that don't need a group to fit into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_dir

PART = "_range"


def totals_before(rows: DataFrame, group: Sequence[str], order: Sequence[str], sums: Sequence[str] = (),
                  maxima: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``before_x`` for each named column: its sum, or maximum, over all earlier rows of the group.

    No two rows of a group may have the same place in the order.  Rows are
    sorted in ranges, each range is totalled on its own, and what lies in the
    earlier ranges of a group is added.  So a group that holds a third of all
    rows is spread like any other.  Without earlier rows, sums are 0 and maxima
    NULL.  NULL is a group of its own.
    """
    shared_dir(rows.sparkSession)
    # Written, so that both uses see the same ranges even if an executor is lost.
    ranged = rows.repartitionByRange(*group, *order).withColumn(PART, F.spark_partition_id()).checkpoint()
    totals = [(c, F.sum) for c in sums] + [(c, F.max) for c in maxima]
    parts = ranged.groupBy(*group, PART).agg(*[f(c).alias(c) for c, f in totals])
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # Only groups that a border cuts have earlier ranges, so few rows are left here.
    parts = parts.select(*[F.col(g).alias(f"_of_{g}") for g in group], F.col(PART).alias("_of_range"), F.lag(PART).over(
        Window.partitionBy(*group).orderBy(PART)).alias("_cut"), *[f(c).over(earlier).alias(f"_parts_{c}") for c, f in totals])
    parts = parts.where("_cut IS NOT NULL").drop("_cut")
    within = Window.partitionBy(PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = ranged.select("*", *[f(c).over(within).alias(f"_own_{c}") for c, f in totals])
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in group], F.col(PART) == F.col("_of_range"))
    zero = F.lit(0)
    return own.join(parts, same, "left").select(
        *[F.col(f"`{c}`") for c in rows.columns],
        *[(F.coalesce(f"_own_{c}", zero) + F.coalesce(f"_parts_{c}", zero)).alias(f"before_{c}") for c in sums],
        *[F.greatest(f"_own_{c}", f"_parts_{c}").alias(f"before_{c}") for c in maxima])
