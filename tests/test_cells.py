import pytest
from pyspark.sql import functions as F

from tallyframe.functions.cells import plainly_fits_sql, spelling_class_sql, violation_reason_sql
from tallyframe.operators.assemble import typed_scan
from tallyframe.operators.profile import cell_profile


def _one_column(spark, cells):
    return spark.createDataFrame([(c,) for c in cells], "c string")


@pytest.mark.parametrize("logical,cells,expected", [
    ("SMALLINT", ["315.0", "315", "-94.0", None, "+7"], [315, 315, -94, None, 7]),
    ("UTINYINT", ["0", "255.0", "128"], [0, 255, 128]),
    ("INTEGER", ["2147483647", "-2147483648.0"], [2147483647, -2147483648]),
    ("BIGINT", ["9223372036854775807", "-5.0"], [9223372036854775807, -5]),
    ("DOUBLE", ["49.95", "12.345", "117.0", ".5", "1e3"], [49.95, 12.345, 117.0, 0.5, 1000.0]),
    ("BOOLEAN", ["T", "F", "true", "FALSE", None], [True, False, True, False, None]),
    ("VARCHAR", [" mailbox.example", "MAILBOX.example\t"], [" mailbox.example", "MAILBOX.example\t"]),
])
def test_accepted_spellings(spark, logical, cells, expected):
    out = typed_scan(_one_column(spark, cells), {"c": logical})
    assert [r[0] for r in out.collect()] == expected


@pytest.mark.parametrize("logical,cell", [
    ("SMALLINT", "2.7"), ("UTINYINT", "256"), ("UTINYINT", "-1"), ("SMALLINT", "32768"),
    ("SMALLINT", "abc"), ("SMALLINT", " 5"), ("SMALLINT", "1d"), ("DOUBLE", "NaN"),
    ("DOUBLE", "twelve"), ("BOOLEAN", "yes"), ("BOOLEAN", "1"), ("INTEGER", "2147483648"),
])
def test_bad_cell_fails_the_job(spark, logical, cell):
    out = typed_scan(_one_column(spark, ["1", cell]), {"c": logical})
    with pytest.raises(Exception, match="does not fit"):
        out.collect()


def test_stored_integers_are_range_checked(spark):
    df = spark.createDataFrame([(1,), (2**31,)], "c bigint")
    with pytest.raises(Exception, match="does not fit INTEGER"):
        typed_scan(df, {"c": "INTEGER"}).collect()


def test_undeclared_column_is_refused(spark):
    with pytest.raises(ValueError, match="without a declared type"):
        typed_scan(_one_column(spark, ["1"]), {"other": "SMALLINT"})


@pytest.mark.parametrize("logical,cell,reason", [
    ("SMALLINT", "315.0", None), ("SMALLINT", "abc", "not_a_number"), ("SMALLINT", "2.7", "fractional"),
    ("SMALLINT", "315\n", "not_a_number"), ("SMALLINT", "315.00", "not_a_number"), ("SMALLINT", "1e3", "not_a_number"),
    ("UTINYINT", "255.00000000000000001", "fractional"), ("SMALLINT", "1e300", "out_of_range"),
    ("UTINYINT", "256", "out_of_range"), ("UTINYINT", "-1", "out_of_range"), ("DOUBLE", "x1", "not_a_number"),
    ("DOUBLE", "1.5", None), ("DOUBLE", "1.5\n", "not_a_number"), ("BOOLEAN", "yes", "not_boolean"), ("BOOLEAN", "True", None),
    ("VARCHAR", "anything", None), ("SMALLINT", None, None), ("BIGINT", "1e3", "not_a_number"),
    ("BIGINT", "9223372036854775807", None), ("BIGINT", "9223372036854775808", "out_of_range"),
    ("BIGINT", "-9223372036854775808", None), ("BIGINT", "-9223372036854775809", "out_of_range"),
])
def test_scan_refuses_exactly_the_cells_with_a_reason(spark, logical, cell, reason):
    df = _one_column(spark, [cell])
    assert df.select(F.expr(violation_reason_sql("c", logical))).first()[0] == reason
    scan = typed_scan(df, {"c": logical})
    if reason is None:
        assert (scan.first()[0] is None) == (cell is None)
    else:
        with pytest.raises(Exception, match="does not fit"):
            scan.collect()
        if logical != "BOOLEAN":
            with pytest.raises(Exception, match="column c does not fit"):
                cell_profile(df, {"c": logical}).collect()


def test_spelling_classes(spark):
    cells = [None, "315", "-94", "315.0", "-5.0", "49.95", "T", "F", "true", "FALSE", "M2"]
    got = [r[0] for r in _one_column(spark, cells).select(F.expr(spelling_class_sql("c"))).collect()]
    assert got == ["empty", "integer", "integer", "integer_dot_zero", "integer_dot_zero", "decimal",
                   "boolean_letter", "boolean_letter", "boolean_word", "boolean_word", "other"]


@pytest.mark.parametrize("logical,plain", [
    ("UTINYINT", ["0", "42", "99.0"]), ("SMALLINT", ["-94.0", "315"]), ("INTEGER", ["-2147.0", "214748364"]),
    ("BIGINT", ["922337203685477580"]), ("DOUBLE", ["49.95", "-1e3"]), ("BOOLEAN", ["T", "false"])])
def test_only_fitting_cells_pass_the_quick_test(spark, logical, plain):
    others = ["256", "-1", "40000", "3000000000", "9223372036854775808", "1.5", "1e3", "x", "", "1\n", "1.0\n", "T\n", " 1"]
    rows = _one_column(spark, plain + others).selectExpr(
        "c", f"{plainly_fits_sql('c', logical)} AS plain", f"{violation_reason_sql('c', logical)} AS reason").collect()
    assert all(r["reason"] is None for r in rows if r["plain"])
    assert {r["c"] for r in rows if r["plain"]} >= set(plain)


def test_wide_and_narrow_scans_type_alike(spark):
    # Spellings made up for the test, one type a column.
    types = {"a": "UTINYINT", "b": "BIGINT", "c": "DOUBLE", "d": "BOOLEAN", "e": "VARCHAR", "f": "INTEGER"}
    rows = [("007", "-9223372036854775808", "1e400", "tRuE", "", 5), ("+9.0", "+1.0", "-0.0", "F", " x", None), (None,) * 6, ("007", "3", "5.", "f", "ü", 7)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f bigint")
    wide, narrow = typed_scan(df, types), typed_scan(df, types, list(types))
    assert wide.dtypes == narrow.dtypes
    assert [repr(r) for r in wide.collect()] == [repr(r) for r in narrow.collect()]
    # No expression for each cell, so the plan of a wide scan stays small.
    assert "RLIKE" not in wide._jdf.queryExecution().toString().upper()


def test_wide_scans_hand_number_cells_over_as_one_text(spark):
    # Spellings made up for the test; the second row needs the check cell by cell.
    types = {"a": "UTINYINT", "b": "SMALLINT", "c": "INTEGER", "d": "DOUBLE", "e": "DOUBLE", "f": "VARCHAR"}
    ddl = ", ".join(f"{c} string" for c in types)
    rows = [("255.0", "-94", None, "1.5", "117.0", "x"), ("+7", "0.0", "12", None, ".5", None)]
    for some in ([rows[0]], rows):
        wide = typed_scan(spark.createDataFrame(some, ddl), types)
        assert [tuple(r) for r in wide.collect()] == [(255, -94, None, 1.5, 117.0, "x"), (7, 0, 12, None, 0.5, None)][:len(some)]
    assert "_packed_1" in wide._jdf.queryExecution().toString() and "_packed_2" not in wide._jdf.queryExecution().toString()


@pytest.mark.parametrize("cell", ["", ".0", "-", "-.0", "5.0.0", "5.", "5.00", "5\n", "5 ", "0x5", "5\x1f", "\x1f5", "5\x1f6", "\x1f\n\x1f5\x1f6", "\x1f5\x1f\n\x1f6"])
def test_packed_cells_stay_strict(spark, cell):
    # Corrupt cells made up for the test, some with the characters that part packed cells.
    for row in ((cell, "1"), ("1", cell)):
        with pytest.raises(Exception, match="does not fit"):
            typed_scan(spark.createDataFrame([row], "a string, b string"), {"a": "SMALLINT", "b": "INTEGER"}).collect()
