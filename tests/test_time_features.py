import pytest

from tallyframe.functions.time import day_index, hour_slot

VECTORS = [(0, 0, 0), (3599, 0, 0), (3600, 1, 0), (82800, 23, 0), (86399, 23, 0), (86400, 0, 1),
           (111600, 7, 1), (15811131, 23, 182), (18403224, 0, 213), (34214345, 23, 395)]


def test_slot_and_day_vectors(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in VECTORS], "TransactionDT bigint")
    got = [tuple(r) for r in df.select("TransactionDT", hour_slot("TransactionDT"), day_index("TransactionDT")).collect()]
    assert got == VECTORS
    schema = df.select(hour_slot("TransactionDT"), day_index("TransactionDT")).schema
    assert [f.dataType.simpleString() for f in schema.fields] == ["tinyint", "smallint"]


def test_negative_offsets_truncate_toward_zero(spark):
    df = spark.createDataFrame([(-3601,), (-1,)], "TransactionDT bigint")
    assert [tuple(r) for r in df.select(hour_slot(), day_index()).collect()] == [(-1, 0), (0, 0)]


def test_day_beyond_smallint_fails(spark):
    df = spark.createDataFrame([(32768 * 86400,)], "TransactionDT bigint")
    with pytest.raises(Exception):
        df.select(day_index()).collect()
