"""Warehouse gates, reported as rows.

The build checks three things before it publishes: rows per split equal the
expected counts exactly, labelled and unlabelled totals equal the expected
labelled and unlabelled counts, and the identity match share lies strictly
inside its bounds.  Each gate is a row ``(check, split, low, high, actual,
passed)``; ``enforce`` turns the first failing row into an error.  All three
gates come from one aggregate per split, which reads only the key, label and
match columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec

GATE_COLUMNS = ["check", "split", "low", "high", "actual", "passed"]


def split_stats(weighted: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Per split: warehouse rows, labelled rows and rows with an identity match."""
    w = F.col("weight")
    return weighted.groupBy(spec.split_col).agg(
        F.sum(w).alias("rows"),
        F.sum(F.when(F.col(spec.label).isNotNull(), w).otherwise(0)).alias("labelled"),
        F.sum(F.when(F.col(spec.flag_col), w).otherwise(0)).alias("matched"),
    )


def expected_frame(spark: SparkSession, expected: dict[str, int], spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    schema = T.StructType([T.StructField(spec.split_col, T.StringType(), False),
                           T.StructField("expected", T.LongType(), True)])
    return spark.createDataFrame([(k, int(v)) for k, v in expected.items()], schema)


def _gate(check: str, split, low, high, actual, passed):
    return F.struct(
        F.lit(check).alias("check"), split.cast("string").alias("split"),
        low.cast("double").alias("low"), high.cast("double").alias("high"),
        actual.cast("double").alias("actual"), F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def split_count_gate(stats: DataFrame, expected: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per split in the warehouse or in the expected map.

    A split missing from the warehouse counts 0 rows; a split without an
    expectation has NULL bounds.  Either fails.
    """
    joined = stats.join(expected, spec.split_col, "full")
    actual = F.coalesce(F.col("rows"), F.lit(0))
    return joined.select(
        F.lit("split_rows").alias("check"),
        F.col(spec.split_col).alias("split"),
        F.col("expected").cast("double").alias("low"),
        F.col("expected").cast("double").alias("high"),
        actual.cast("double").alias("actual"),
        F.coalesce(actual == F.col("expected"), F.lit(False)).alias("passed"),
    )


def _totals(spec: WarehouseSpec) -> list[tuple[str, Column]]:
    """Sums over all splits, from one row per split."""
    labelled_split = F.col(spec.split_col).isin(*spec.labelled_splits)
    unset = F.col("expected").isNull()
    return [
        ("rows", F.sum("rows")), ("labelled", F.sum("labelled")), ("matched", F.sum("matched")),
        ("exp_labelled", F.sum(F.when(labelled_split, F.col("expected")))),
        ("exp_unlabelled", F.sum(F.when(~labelled_split, F.col("expected")))),
        ("labelled_unset", F.sum(F.when(labelled_split & unset, 1).otherwise(0))),
        ("unlabelled_unset", F.sum(F.when(~labelled_split & unset, 1).otherwise(0))),
    ]


def _coverage_gate(rows: Column, matched: Column, bounds: tuple[float, float]) -> Column:
    low, high = map(F.lit, bounds)
    coverage = F.when(rows > 0, matched / rows)
    return _gate("coverage", F.lit(None), low, high, coverage, (coverage > low) & (coverage < high))


def _total_gates(totals: Column, bounds: tuple[float, float]) -> Column:
    """The gates on label completeness and coverage, from a struct of ``_totals``."""
    rows, labelled = (F.coalesce(totals[c], F.lit(0)) for c in ("rows", "labelled"))
    exp_l = F.when(totals["labelled_unset"] == 0, totals["exp_labelled"])
    exp_u = F.when(totals["unlabelled_unset"] == 0, totals["exp_unlabelled"])
    return F.array(
        _gate("labelled", F.lit(None), exp_l, exp_l, labelled, labelled == exp_l),
        _gate("unlabelled", F.lit(None), exp_u, exp_u, rows - labelled, (rows - labelled) == exp_u),
        _coverage_gate(rows, totals["matched"], bounds),
    )


def total_gates(stats: DataFrame, expected: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC,
                bounds: tuple[float, float] | None = None) -> DataFrame:
    """The label-completeness rows and the coverage row, from one small aggregate."""
    totals = stats.join(expected, spec.split_col, "full").agg(*[c.alias(n) for n, c in _totals(spec)])
    return totals.select(F.struct("*").alias("totals")).select(F.inline(_total_gates(F.col("totals"), bounds or spec.coverage_bounds)))


def coverage_gate(stats: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC, bounds: tuple[float, float] | None = None) -> DataFrame:
    """The coverage row alone; it needs no expected counts."""
    totals = stats.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("matched").alias("matched"))
    return totals.select(F.inline(F.array(_coverage_gate(F.col("rows"), F.col("matched"), bounds or spec.coverage_bounds))))


def gate_report(stats: DataFrame, expected: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC,
                bounds: tuple[float, float] | None = None) -> DataFrame:
    """All gate rows; every row is reported even when an earlier one fails.

    ``expected`` names one split at least.  The warehouse is aggregated once; all
    else happens on one row per split.
    """
    splits = Window.partitionBy(F.lit(0))
    joined = stats.join(expected, spec.split_col, "full").select(
        "*", F.struct(*[c.over(splits).alias(n) for n, c in _totals(spec)]).alias("totals"),
        F.row_number().over(splits.orderBy(spec.split_col)).alias("place"))
    actual, wanted = F.coalesce("rows", F.lit(0)), F.col("expected")
    own = F.array(_gate("split_rows", F.col(spec.split_col), wanted, wanted, actual, actual == wanted))
    whole = _total_gates(F.col("totals"), bounds or spec.coverage_bounds)
    return joined.select(F.inline(F.when(F.col("place") == 1, F.concat(own, whole)).otherwise(own)))


def enforce(report: DataFrame) -> list:
    """Raise ``ValueError`` on the first failing gate, in checking order.

    The report has one row per split plus three, so it is brought to the
    driver whole.
    """
    order = {"split_rows": 0, "labelled": 1, "unlabelled": 2, "coverage": 3}
    rows = sorted(report.collect(), key=lambda r: (order.get(r["check"], 9), r["split"] or ""))
    for r in rows:
        if not r["passed"]:
            raise ValueError(
                f"warehouse gate {r['check']}{'/' + r['split'] if r['split'] else ''} failed: "
                f"expected {r['low']}..{r['high']}, got {r['actual']}")
    return rows
