"""Reports over the warehouse: label rates, volumes, day spans and holdouts.

All of them aggregate the weighted transactions (see
``assemble.weighted_facts``), where ``weight`` is how many warehouse rows a
transaction becomes, so every count equals the count over the warehouse
without materialising rows multiplied by repeated identity keys.  Labels are
three-valued: rates divide by labelled rows, and an unknown label is never
a negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec

WEIGHT = "weight"


def _labelled(spec: WarehouseSpec):
    return F.col(spec.label).isNotNull()


def _positive(spec: WarehouseSpec):
    return F.col(spec.label) == 1


def split_counts(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    return weighted.groupBy(spec.split_col).agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("row_count"))


def label_completeness(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    total = F.coalesce(F.sum(F.col(WEIGHT)), F.lit(0)).cast("bigint")
    labelled = F.coalesce(F.sum(F.when(_labelled(spec), F.col(WEIGHT))), F.lit(0)).cast("bigint")
    return weighted.agg(total.alias("total_rows"), labelled.alias("labelled_rows")).select(
        "total_rows", "labelled_rows", (F.col("total_rows") - F.col("labelled_rows")).alias("unlabelled_rows"))


def label_counts_by_split(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    return weighted.groupBy(spec.split_col, spec.label).agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("row_count"))


def match_coverage(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of warehouse rows with an identity match, all splits together."""
    rows = F.sum(F.col(WEIGHT))
    matched = F.sum(F.when(F.col(spec.flag_col), F.col(WEIGHT)).otherwise(0))
    return weighted.agg(F.when(rows > 0, matched / rows).cast("double").alias("coverage"))


def coverage_by_split(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    return weighted.groupBy(spec.split_col).agg(
        F.sum(F.col(WEIGHT)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(spec.flag_col), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("matched_rows"),
    ).withColumn("coverage", (F.col("matched_rows") / F.col("rows")).cast("double"))


def label_rate(weighted: DataFrame, by: list[str], spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled rows, positives and their ratio per group, over labelled rows only."""
    return (
        weighted.where(_labelled(spec))
        .groupBy(*by)
        .agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("n_labeled"),
             F.sum(F.when(_positive(spec), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("n_positive"))
        .withColumn("label_rate", (F.col("n_positive") / F.col("n_labeled")).cast("double"))
    )


def label_rate_by_slot(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    return label_rate(weighted, ["hour_slot"], spec)


def label_rate_by_identity(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    return label_rate(weighted, [spec.flag_col], spec)


def rate_spread(rates: DataFrame, key: str = "hour_slot") -> DataFrame:
    """Lowest and highest rate, where each occurs (smallest key on ties), and their ratio."""
    low = F.min(F.struct(F.col("label_rate"), F.col(key)))
    high = F.max(F.struct(F.col("label_rate"), (-F.col(key)).alias("neg")))
    return rates.agg(low.alias("lo"), high.alias("hi")).select(
        F.col("lo.label_rate").alias("min_rate"),
        F.col(f"lo.{key}").cast(rates.schema[key].dataType).alias(f"min_{key.split('_')[-1]}"),
        F.col("hi.label_rate").alias("max_rate"),
        (-F.col("hi.neg")).cast(rates.schema[key].dataType).alias(f"max_{key.split('_')[-1]}"),
        F.when(F.col("lo.label_rate") != 0, F.col("hi.label_rate") / F.col("lo.label_rate")).alias("spread"),
    )


def split_day_span(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """First and last day per split, and the gap to the split that starts before it.

    The window runs over one row per split.
    """
    spans = weighted.groupBy(spec.split_col).agg(
        F.min("day_index").alias("first_day"), F.max("day_index").alias("last_day"))
    before = Window.partitionBy(F.lit(0)).orderBy("first_day", spec.split_col)
    return spans.select(
        spec.split_col, "first_day", "last_day",
        (F.col("first_day").cast("int") - F.lag("last_day").over(before).cast("int")).alias("gap_days"),
    )


def daily_trend(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Volume and label rate per split and relative day."""
    return (
        weighted.groupBy(spec.split_col, "day_index")
        .agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("n_rows"),
             F.sum(F.when(_labelled(spec), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("n_labeled"),
             F.sum(F.when(_positive(spec), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("n_positive"))
        .withColumn("label_rate", F.when(F.col("n_labeled") > 0, F.col("n_positive") / F.col("n_labeled"))
                    .cast("double"))
    )


def hour_slot_volume(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per split and slot, and each slot's share of its split."""
    per_slot = weighted.groupBy(spec.split_col, "hour_slot").agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("n_rows"))
    split_total = F.sum("n_rows").over(Window.partitionBy(spec.split_col))
    return per_slot.withColumn("share", (F.col("n_rows") / split_total).cast("double"))


def empty_matches(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Per split: rows, matched rows and matches whose identity attributes are all NULL."""
    return weighted.groupBy(spec.split_col).agg(
        F.sum(F.col(WEIGHT)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(spec.flag_col), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("matched_rows"),
        F.sum("empty_weight").cast("bigint").alias("empty_matches"),
    )


def fold_of(cutoff: int) -> F.Column:
    return F.when(F.col("day_index") <= F.lit(cutoff), F.lit("fit")).otherwise(F.lit("validation"))


def day_holdout(labelled_rows: DataFrame, cutoff: int, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Labelled warehouse rows, repeats kept, cut into fit and validation folds by day.

    ``labelled_rows`` holds one row per warehouse row (see
    ``assemble.labelled_rows``).  Every fit row is earlier than every
    validation row; nothing is sampled.
    """
    return labelled_rows.select(F.col(spec.key), "day_index", F.col(spec.label), fold_of(cutoff).alias("fold"))


def holdout_summary(weighted: DataFrame, cutoff: int, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Size, positives, rate and day range of each holdout fold."""
    return (
        weighted.where(_labelled(spec))
        .groupBy(fold_of(cutoff).alias("fold"))
        .agg(F.sum(F.col(WEIGHT)).cast("bigint").alias("n_rows"),
             F.sum(F.when(_positive(spec), F.col(WEIGHT)).otherwise(0)).cast("bigint").alias("n_positive"),
             F.min("day_index").alias("first_day"), F.max("day_index").alias("last_day"))
        .select("fold", "n_rows", "n_positive",
                (F.col("n_positive") / F.col("n_rows")).cast("double").alias("label_rate"),
                "first_day", "last_day")
    )


def level_report(rows: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Volume, label rate and identity coverage per split, per day and per hour slot, from one pass over a stored warehouse.

    ``level`` is ``split``, ``day`` or ``slot``; ``bucket`` is the day or slot.
    """
    counts = rows.groupBy(spec.split_col, "day_index", "hour_slot").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(spec.label).alias("n_labeled"), F.count_if(_positive(spec)).alias("n_positive"),
        F.count_if(F.col(spec.flag_col)).alias("n_matched"))
    levels = counts.select("*", F.expr("""
        stack(3, 'split', CAST(NULL AS int), 'day', CAST(day_index AS int), 'slot', CAST(hour_slot AS int)) AS (level, bucket)"""))
    return levels.groupBy("level", spec.split_col, "bucket").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "n_labeled", "n_positive", "n_matched")]).select(
        "level", spec.split_col, "bucket", "n_rows", "n_labeled", "n_positive",
        F.try_divide("n_positive", "n_labeled").alias("label_rate"), "n_matched", (F.col("n_matched") / F.col("n_rows")).alias("coverage"))
