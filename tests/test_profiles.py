"""Profiles and narrowing against brute-force Python on small made-up frames."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import ladder
from tallyframe.operators import keys, narrowing, profile

ROWS = [
    (1, "a", 0.0, True, None),
    (2, "A", -0.0, None, None),
    (2, " a", 1.5, False, None),
    (None, "a", float("nan"), True, None),
    (5, None, 1e30, True, None),
    (5, "a", 1.5, None, None),
]
SCHEMA = "k int, s string, d double, b boolean, e double"


@pytest.fixture()
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_null_counts_match_python(frame):
    got = {r[0]: (r[1], r[2]) for r in profile.null_counts(frame).collect()}
    for i, name in enumerate(frame.columns):
        nulls = sum(1 for row in ROWS if row[i] is None)
        assert got[name] == (nulls, len(ROWS))


def test_distinct_counts_match_python(frame):
    got = {r[0]: r[1] for r in profile.distinct_counts(frame).collect()}
    assert got == {"k": 3, "s": 3, "d": 4, "b": 2, "e": 0}


def test_approx_distinct_counts_are_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7919).alias("a"), F.col("id").cast("string").alias("b"),
                                      F.lit(None).cast("int").alias("c"))
    got = {r[0]: r[1] for r in profile.approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 7919) / 7919 < 0.05 and abs(got["b"] - 20000) / 20000 < 0.05 and got["c"] == 0


def test_numeric_profile_wholeness_and_empty_columns(frame):
    got = {r["column_name"]: r for r in profile.numeric_profile(frame, ["k", "d", "e"]).collect()}
    assert (got["k"]["min_value"], got["k"]["max_value"], got["k"]["all_whole"]) == (1.0, 5.0, True)
    assert got["d"]["all_whole"] is False
    assert "e" not in got


@pytest.mark.parametrize("values,expected", [
    ([None, None], "ALL_NULL"), ([1.0, 2.5], "DOUBLE"), ([0, 255, None], "UTINYINT"), ([0, 256], "SMALLINT"),
    ([-1, 0], "SMALLINT"), ([-100, 0], "SMALLINT"), ([-32768, 32767], "SMALLINT"), ([0, 32768], "INTEGER"),
    ([-32769, 0], "INTEGER"), ([-2147483648, 2147483647], "INTEGER"), ([0, 2147483648], "BIGINT"),
    ([0, 1e30], "DOUBLE"), ([float("inf"), 0], "DOUBLE"),
])
def test_ladder_boundaries(spark, values, expected):
    df = spark.createDataFrame([(v if v is None else float(v),) for v in values], "v double")
    prof = profile.numeric_profile(df, ["v"])
    rows = prof.select(ladder.recommend(F.col("min_value"), F.col("max_value"), F.col("all_whole"))).collect()
    assert (rows[0][0] if rows else "ALL_NULL") == expected


def test_roundtrip_counts_changed_values(spark):
    df = spark.createDataFrame([(1.0, 300.0, 2.5), (2.0, 40000.0, None), (None, -1.0, 1.0)], "a double, b double, c double")
    recs = spark.createDataFrame([("t", "a", "UTINYINT"), ("t", "b", "UTINYINT"), ("t", "c", "ALL_NULL")],
                                 "source string, column_name string, recommended_type string")
    got = {r["column_name"]: (r["changed_values"], r["passed"]) for r in narrowing.roundtrip_check(df, recs, "t").collect()}
    assert got == {"a": (0, True), "b": (3, False), "c": (2, False)}


def test_narrow_table_casts_and_drops(spark):
    df = spark.createDataFrame([(1.0, None, "x")], "a double, b double, s string")
    recs = spark.createDataFrame([("t", "a", "UTINYINT"), ("t", "b", "ALL_NULL")],
                                 "source string, column_name string, recommended_type string")
    out = narrowing.narrow_table(df, recs, "t")
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [("a", "smallint"), ("s", "string")]


def test_profiles_check_each_distinct_cell_once(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2.0",), (None,)], "c string")
    for prof, count in ((profile.text_profile(df), "n_cells"), (profile.cell_profile(df, {"c": "SMALLINT"}), "n_values")):
        assert re.search(r"keys=\[i#\d+, v#\d+\]", prof._jdf.queryExecution().executedPlan().toString())
        row = prof.first()
        assert (row["min_value"], row["max_value"], row["all_whole"], row[count]) == (1.0, 2.0, True, 3)


def test_text_profile_infers_types(spark):
    # made-up cells of five columns
    rows = [("T", "1", "1.5", "x", None), ("false", "-2", "2", "1", None), (None, "3", "1e3", "y", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    prof = profile.text_profile(df)
    positions = spark.createDataFrame(list(enumerate(df.columns)), "position int, column_name string")
    got = {r[0]: r[1] for r in positions.join(prof, "column_name", "left")
           .select("column_name", profile.inferred_kind()).collect()}
    assert got == {"a": "boolean", "b": "bigint", "c": "double", "d": "string", "e": "string"}


def test_duplicate_keys_tell_repeats_from_conflicts(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "b", "x"), (2, "b", "y"), (2, "b", "y"), (3, "c", None)]
    df = spark.createDataFrame(rows, "TransactionID bigint, u string, v string")
    got = sorted(tuple(r) for r in keys.duplicate_keys(df, "TransactionID").collect())
    assert got == [(1, 2, 1), (2, 3, 2)]


def test_orphan_keys(spark):
    side = spark.createDataFrame([(1,), (9,), (9,)], "TransactionID bigint")
    fact = spark.createDataFrame([(1,), (2,)], "TransactionID bigint")
    assert [tuple(r) for r in keys.orphan_keys(side, fact, "TransactionID").collect()] == [(9, 2)]


def test_row_count_ratio_without_denominator(spark):
    empty = spark.createDataFrame([], "TransactionID bigint")
    one = spark.createDataFrame([(1,)], "TransactionID bigint")
    r = keys.row_count_ratio([one], [empty]).first()
    assert (r[0], r[1], r[2]) == (1, 0, None)
    assert math.isclose(keys.row_count_ratio([one], [one, one]).first()[2], 0.5)
