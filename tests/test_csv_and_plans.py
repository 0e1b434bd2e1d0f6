"""CSV scans, plan shape and the published layout."""

import os

import pytest

from tallyframe.plans import raw_jobs, warehouse_jobs
from tallyframe.sources.csv import read_conformed_csv, read_inferred_csv, read_typed_csv
from tallyframe.spec import WarehouseSpec

# Made-up identity rows with a drifted header.
DRIFTED = """TransactionID,id-01,id-35,DeviceType,DeviceInfo
7,315.0,T,mobile,"Phone, model A"
8,,false,,
9,-2,F,desktop,tab\there
"""


def test_inferred_scan_reads_every_cell(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text(DRIFTED)
    df = read_inferred_csv(spark, str(path))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types == {"TransactionID": "bigint", "id-01": "double", "id-35": "boolean",
                     "DeviceType": "string", "DeviceInfo": "string"}
    assert [tuple(r) for r in df.orderBy("TransactionID").collect()] == [
        (7, 315.0, True, "mobile", "Phone, model A"), (8, None, False, None, None), (9, -2.0, False, "desktop", "tab\there")]


def test_inferred_scan_reads_whole_numbers_beyond_64_bits_as_double(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text("a,b\n99999999999999999999,9223372036854775807\n1,2\n")
    assert sorted(map(tuple, read_inferred_csv(spark, str(path)).collect())) == [(1.0, 2), (1e20, 2**63 - 1)]


def test_conformed_scan_repairs_checks_and_types(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text(DRIFTED)
    types = {"TransactionID": "BIGINT", "id_01": "SMALLINT", "id_35": "BOOLEAN", "DeviceType": "VARCHAR",
             "DeviceInfo": "VARCHAR"}
    df = read_conformed_csv(spark, str(path), types, WarehouseSpec(expected_id_columns=2))
    assert df.columns == ["TransactionID", "id_01", "id_35", "DeviceType", "DeviceInfo"]
    assert [tuple(r)[:3] for r in df.orderBy("TransactionID").collect()] == [(7, 315, True), (8, None, False), (9, -2, False)]


def test_typed_scan_of_missing_file_is_an_io_error(spark, tmp_path):
    try:
        read_typed_csv(spark, str(tmp_path / "absent.csv"), {"a": "INTEGER"})
    except Exception as e:
        assert "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)
    else:
        raise AssertionError("a missing file must fail")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gates_read_only_their_columns_and_use_no_python(spark, sf001):
    plan = _plan(warehouse_jobs.verify_warehouse(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    for line in plan.splitlines():
        if "ReadSchema" in line and "transaction" in line:
            schema = line.split("ReadSchema:")[1]
            assert "V1:" not in schema and "card1" not in schema


def test_spellings_are_classed_once_per_distinct_cell(spark, sf001):
    listed = [line for line in _plan(raw_jobs.cell_spelling_profile(spark, sf001)).splitlines() if "Generate" in line]
    assert listed and not any("RLIKE" in line for line in listed)


def test_published_layout_has_438_columns_in_fixed_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = warehouse_jobs.warehouse_layout(spark, root).orderBy("position").collect()
    names = [r["column_name"] for r in rows]
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert len(rows) == 438 and [r["position"] for r in rows] == list(range(1, 439))
    assert names[393:396] == ["isFraud", "dataset_split", "has_identity"]
    assert names[396] == "id_01" and names[435] == "DeviceInfo" and names[436:] == ["hour_slot", "day_index"]
    assert types["isFraud"] == "smallint" and types["hour_slot"] == "tinyint" and types["day_index"] == "smallint"
    assert types["TransactionID"] == "bigint" and types["TransactionDT"] == "int" and types["M1"] == "boolean"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_counts_stored_rows(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    row = warehouse_jobs.warehouse_summary(spark, root).first()
    expected = warehouse_jobs.split_counts(spark, root).groupBy().sum("row_count").first()[0]
    assert row["rows"] == expected and row["columns"] == 438 and row["bytes"] > 0


def test_a_csv_file_is_read_by_several_tasks(spark, tmp_path):
    from tallyframe.sources.csv import read_text_csv

    path = tmp_path / "rows.csv"
    path.write_text("a,b\n" + "".join(f"{i},x\n" for i in range(200_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        df = read_text_csv(spark, str(path))
        assert df.count() == 200_000 and df.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
