"""Key marks on rows made up for the test."""

from tallyframe.operators import assemble
from tallyframe.operators.marks import key_marks, maybe_among, surely_not_among
from tallyframe.sources.extracts import open_extracts


def test_marks_lose_no_key_and_leave_out_most_others(spark):
    rows = spark.range(20_000).selectExpr("CAST(id AS INT) AS k").union(spark.sql("SELECT CAST(NULL AS INT)"))
    keys = spark.range(0, 40_000, 100).selectExpr("id AS k").union(spark.sql("SELECT 100L"))
    marks = key_marks(keys, ["k"])
    near, others = ([r[0] for r in f(rows, marks, ["k"]).collect()] for f in (maybe_among, surely_not_among))
    assert set(range(0, 20_000, 100)) <= set(near) and len(near) < 250
    assert len(near) + len(others) == 20_001 and not set(near) & set(others)


def test_no_keys_leave_out_every_row(spark):
    marks = key_marks(spark.range(0).selectExpr("id AS k"), ["k"])
    rows = spark.range(5).selectExpr("id AS k")
    assert (maybe_among(rows, marks, ["k"]).count(), surely_not_among(rows, marks, ["k"]).count()) == (0, 5)


def test_transactions_without_identity_rows_are_not_joined(spark, sf001):
    plan = assemble.assemble_split(open_extracts(spark, sf001), "train")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
