import pytest
from pyspark.sql import functions as F

from tallyframe.operators import columns, narrowing, profile, values
from tallyframe.sources.extracts import open_extracts


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_wide_parquet_tables_are_read_in_pieces(spark, tmp_path):
    spark.range(3).select(*[(F.col("id") * k).alias(f"c{k}") for k in range(200)]).write.parquet(str(tmp_path / "wide"))
    wide = spark.read.parquet(str(tmp_path / "wide"))
    cells = profile.long_form(wide, wide.columns, "CAST({c} AS STRING)", first=5)
    assert plan_of(cells).count("Relation [") == 3
    assert sorted((r.i, int(r.v)) for r in cells.collect()) == sorted((k + 5, row * k) for k in range(200) for row in range(3))


def test_estimates_check_each_distinct_cell_once(spark, sf001):
    plan = plan_of(columns.approx_distinct_counts(open_extracts(spark, sf001)))
    assert "Aggregate [i#" in plan[plan.index("raise_error"):]


def test_transactions_are_counted_without_a_join(spark, sf001):
    extracts = open_extracts(spark, sf001)
    side = extracts.side("train")
    # One identity row is repeated twice for the test.
    extracts = extracts.replaced({"train_identity": side.union(side.limit(1)).union(side.limit(1))})
    once, again = values.counted_facts(extracts, "train")
    assert "Join" not in plan_of(once)
    total = lambda df: df.groupBy("ProductCD").agg(*[F.sum(c).alias(c) for c in values.COUNTS])
    whole = values.weighted_rows(extracts, "train")[0]
    key = ["ProductCD", *values.COUNTS]
    assert sorted(total(once.select(key).union(again.select(key))).collect()) == sorted(total(whole).collect())
    assert again.count() >= 1


@pytest.mark.parametrize("recommended, changed", [("UTINYINT", 7), ("SMALLINT", 4), ("DOUBLE", 0), ("ALL_NULL", 9)])
def test_roundtrip_weighs_distinct_numbers(spark, recommended, changed):
    counts = spark.createDataFrame([("c", 1.0, 2), ("c", 0.5, 4), ("c", -1.0, 3)], "column_name string, v double, n bigint")
    recs = spark.createDataFrame([("t", "c", recommended)], "source string, column_name string, recommended_type string")
    row = narrowing.roundtrip_of_counts(counts, recs, "t").first()
    assert (row.changed_values, row.passed) == (changed, changed == 0)
