"""Comparison of two versions on rows made up for the test."""

from tallyframe.operators.versions import compare_versions


def test_rows_compare_as_bags(spark):
    schema = "k long, a string, b string, n double"
    old = [(1, "x", None, 1.0), (2, "x", "y", 1.0), (3, None, None, None), (4, "p", "q", 1.0), (4, "r", "s", 1.0), (5, "x", "y", 0.5), (6, "o", "o", 1.0)]
    new = [(1, None, "x", 1.0), (2, "x", "y", 1.0), (3, None, None, None), (3, None, None, None), (4, "p", "s", 1.0), (4, "r", "q", 1.0), (5, "x ", "y", 0.5), (7, "o", "o", 1.0)]
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    # A value that moves to the next column; one copy more; values swapped between rows; a space; a key on one side only.
    expected = {1: (1, 1, ["a", "b"]), 3: (1, 2, ["a", "b", "n"]), 4: (2, 2, []), 5: (1, 1, ["a"]), 6: (1, 0, []), 7: (0, 1, [])}
    assert {r[0]: tuple(r)[1:] for r in compare_versions(a, b, ["k"]).collect()} == expected
    assert {r[0]: (r[2], r[1], r[3]) for r in compare_versions(b, a, ["k"]).collect()} == expected
    assert compare_versions(a, a, ["k"]).count() == 0


def test_only_keys_that_differ_are_compared_by_cell(spark):
    old = spark.range(1000).selectExpr("id AS k", "id AS a")
    result = compare_versions(old, old.selectExpr("k", "IF(k = 7, 0, a) AS a"), ["k"])
    assert [tuple(r) for r in result.collect()] == [(7, 1, 1, ["a"])]
    # Rows of other keys are left out before the join that shuffles all columns.
    assert "marks" in result._jdf.queryExecution().optimizedPlan().toString()
