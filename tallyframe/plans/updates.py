"""A warehouse in parts, one per split and day, that later deliveries change only where they must.

Every version is a folder with the parts that it wrote and a list of all its
parts, many of which may lie in folders of earlier versions.  The list is
written last, so readers see the version before until an update is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.time import day_index
from tallyframe.operators import assemble
from tallyframe.plans import publish
from tallyframe.sources.extracts import Extracts

PARTS = "parts"


def _write(extracts: Extracts, out_root: str, kept: DataFrame | None = None) -> str:
    """Stores the warehouse of these extracts, and the list of its parts together with those kept."""
    spark, spec = extracts.spark, extracts.spec
    rows = assemble.warehouse(extracts)
    version = publish.new_version_path(out_root)
    # The day is stored twice: its folder names the part, its column keeps the rows complete.
    rows.withColumn("part_split", F.col(spec.split_col)).withColumn("part_day", F.col("day_index")).repartition(
        "part_split", "part_day", F.col(spec.key) % 8).write.partitionBy("part_split", "part_day").parquet(f"{version}/rows")
    stored = spark.read.schema(f"{rows.select(spec.flag_col).schema[0].name} boolean, part_split string, part_day smallint").parquet(f"{version}/rows")
    parts = stored.groupBy(F.col("part_split").alias(spec.split_col), F.col("part_day").alias("day_index")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(spec.flag_col).alias("n_matched")).withColumn("version", F.lit(version))
    (parts if kept is None else parts.unionByName(kept)).coalesce(1).write.parquet(f"{version}/{PARTS}")
    publish.mark_published(spark, version, rows.columns)
    return version


def parts_of(spark: SparkSession, version: str) -> DataFrame:
    """Split, day, rows, matched rows and storing version of every part."""
    return spark.read.parquet(f"{version}/{PARTS}")


def publish_parts(extracts: Extracts, out_root: str) -> str:
    """Stores and publishes the warehouse in parts; returns the version."""
    return _write(extracts, out_root)


def read_parts(spark: SparkSession, version: str) -> DataFrame:
    """All rows of a version, wherever its parts are stored."""
    columns = publish.published_columns(spark, version)
    parts = parts_of(spark, version).collect()  # one row per split and day
    stores: dict[str, list[str]] = {}
    for p in parts:
        stores.setdefault(p["version"], []).append(f"{p['version']}/rows/part_split={p[0]}/part_day={p['day_index']}")
    return reduce(DataFrame.unionByName, [spark.read.parquet(*folders) for folders in stores.values()]).select(
        *[F.col(f"`{c}`") for c in columns])


def touched_days(everything: Extracts, delivered: Extracts, split: str) -> DataFrame:
    """Days with delivered transactions, or with transactions of delivered identity rows."""
    spec = everything.spec
    times = lambda extracts: assemble.typed_fact(extracts, split, [spec.key, spec.time])
    late = times(everything).join(assemble.typed_side(delivered, split, [spec.key]), spec.key, "left_semi")
    return times(delivered).unionByName(late).select(day_index(spec.time)).distinct()


def update_parts(everything: Extracts, delivered: Extracts, out_root: str) -> str:
    """Publishes a version that also holds a later delivery, and rewrites only the days that it touches.

    ``everything`` holds all deliveries so far, this one included.  The result
    equals a full build from it.  An empty delivery keeps every part.
    """
    spark, spec = everything.spark, everything.spec
    before = publish.published_versions(spark, out_root)[-1]
    tables, touched = {}, []
    for split in spec.splits:
        days = [r[0] for r in touched_days(everything, delivered, split).collect()]  # a few hundred at most
        touched += [(split, day) for day in days]
        # Transactions of other days aren't typed or joined.
        day = F.call_function("div", F.col(spec.time).cast("bigint"), F.lit(86400))
        tables[spec.fact_name(split)] = everything.fact(split).where(day.isin(days))
    marks = spark.createDataFrame(touched, f"{spec.split_col} string, day_index smallint")
    kept = parts_of(spark, before).join(F.broadcast(marks), [spec.split_col, "day_index"], "left_anti")
    return _write(everything.replaced(tables), out_root, kept)


def update_report(spark: SparkSession, before: str, after: str, split_col: str = "dataset_split") -> DataFrame:
    """For each part of a version, whether it is new, rewritten or kept since an earlier one, and its rows in both."""
    named = lambda version, when: parts_of(spark, version).select(
        split_col, "day_index", F.col("n_rows").alias(f"rows_{when}"), F.col("n_matched").alias(f"matched_{when}"), F.col("version").alias(f"in_{when}"))
    both = named(after, "after").join(named(before, "before"), [split_col, "day_index"], "left")
    zero = F.lit(0)
    return both.select(split_col, "day_index", F.when(F.col("in_before").isNull(), "new").when(
        F.col("in_before") == F.col("in_after"), "kept").otherwise("rewritten").alias("action"),
        F.coalesce("rows_before", zero).alias("rows_before"), "rows_after", F.coalesce("matched_before", zero).alias("matched_before"), "matched_after")
