"""What was known before: features that never look ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.time import SECONDS_PER_DAY
from tallyframe.operators.running import totals_before

#: Amounts are added as decimals, so that the order of the rows changes no sum.
AMOUNT = "decimal(38,6)"


def earlier_activity(events: DataFrame, key: list[str], owner: str, time: str, amount: str,
                     recent: int = SECONDS_PER_DAY) -> DataFrame:
    """For each event, what its ``owner`` did before: number, mean amount, seconds since, and the last ``recent`` seconds.

    Events with equal ``key`` are copies and count once.  Events of the same
    second don't see each other.  An event without owner or time has no
    history.  Every moment of an owner asks two questions of the time line: what
    came before it, and what came before its recent past; the difference is the
    recent activity.
    """
    events = events.select(*key, F.col(owner).alias("owner"), F.col(time).cast("bigint").alias("at"), F.col(amount).cast(AMOUNT).alias(
        "amount")).dropDuplicates(key)
    moments = events.where("owner IS NOT NULL AND at IS NOT NULL").groupBy("owner", "at").agg(
        F.count(F.lit(1)).alias("n"), F.count("amount").alias("n_amounts"), F.sum("amount").cast(AMOUNT).alias("amount"))
    # A question about the time before a moment stands in front of what happens then, hence the rank.
    questions = moments.select("owner", (F.col("at") - recent).alias("at"), F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("n"),
                               F.lit(0).cast("bigint").alias("n_amounts"), F.lit(0).cast(AMOUNT).alias("amount"), F.lit(None).cast("bigint").alias("seen"))
    line = moments.select("owner", "at", F.lit(1).alias("rank"), "n", "n_amounts", F.coalesce("amount", F.lit(0)).cast(AMOUNT).alias("amount"),
                          F.col("at").alias("seen")).union(questions)
    known = totals_before(line, ["owner"], ["at", "rank"], ["n", "n_amounts", "amount"], ["seen"])
    # Both answers to a moment meet again under its own time.
    answers = known.groupBy("owner", (F.col("at") + F.when(F.col("rank") == 0, recent).otherwise(0)).alias("at")).agg(*[
        F.max(F.when(F.col("rank") == rank, F.col(f"before_{c}"))).alias(f"{name}_{c}")
        for rank, name in ((0, "old"), (1, "all")) for c in ("n", "n_amounts", "amount", "seen")])
    zero = F.lit(0)
    return events.drop("amount").join(answers, ["owner", "at"], "left").select(
        *key, F.coalesce("all_n", zero).cast("bigint").alias("earlier_count"),
        F.when(F.col("all_n_amounts") > 0, F.col("all_amount").cast("double") / F.col("all_n_amounts")).alias("earlier_mean_amount"),
        (F.col("at") - F.col("all_seen")).alias("seconds_since_last"),
        F.coalesce(F.col("all_n") - F.col("old_n"), zero).cast("bigint").alias("day_count"),
        F.coalesce((F.col("all_amount") - F.col("old_amount")).cast("double"), F.lit(0.0)).alias("day_amount"))


def earlier_label_rate(counts: DataFrame, group: list[str], day: str = "day_index") -> DataFrame:
    """For each group and day, labelled and positive rows of its earlier days, and their ratio.

    ``counts`` has one row per group and day with ``n_labeled`` and ``n_positive``.
    """
    known = totals_before(counts, group, [day], ["n_labeled", "n_positive"])
    return known.select(
        *group, day, F.col("before_n_labeled").cast("bigint").alias("n_known"), F.col("before_n_positive").cast("bigint").alias("n_positive"),
        F.when(F.col("before_n_labeled") > 0, F.col("before_n_positive") / F.col("before_n_labeled")).cast("double").alias("label_rate"))
