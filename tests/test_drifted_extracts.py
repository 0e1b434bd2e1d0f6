"""Jobs on a copy of the smallest tables with drifted headers and a few bad cells.

The drift and the bad cells are made up for the test: the unlabelled
identity file gets ``id-NN`` headers and four transaction cells are spoilt.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.operators.conform import bind_header
from tallyframe.plans import raw_jobs as R

from .oracle import duckdb_rows, same_rows

SPOILT = {0: ("card3", "256"), 1: ("C1", "2.5"), 2: ("M1", "yes"), 3: ("TransactionAmt", "abc")}


@pytest.fixture(scope="module")
def drifted(data_dir, tmp_path_factory):
    src = os.path.join(data_dir, "sf0.001")
    out = tmp_path_factory.mktemp("drifted")
    for name in ("train_transaction", "test_transaction", "train_identity", "test_identity", "column_types"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "test_identity":
            table = table.rename_columns([c.replace("id_", "id-") for c in table.column_names])
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    clean = str(out)
    spoilt = tmp_path_factory.mktemp("spoilt")
    for name in ("test_transaction", "train_identity", "test_identity", "column_types"):
        pq.write_table(pq.read_table(os.path.join(clean, f"{name}.parquet")), os.path.join(spoilt, f"{name}.parquet"))
    table = pq.read_table(os.path.join(clean, "train_transaction.parquet")).cast(
        pa.schema([pa.field(f.name, pa.string() if pa.types.is_dictionary(f.type) else f.type)
                   for f in pq.read_schema(os.path.join(clean, "train_transaction.parquet"))]))
    columns = {n: table.column(n).to_pylist() for n in table.column_names}
    for row, (col, cell) in SPOILT.items():
        columns[col][row] = cell
    pq.write_table(pa.table(columns, schema=table.schema), os.path.join(spoilt, "train_transaction.parquet"))
    return clean, str(spoilt)


def _same(spark, job, sql, root):
    df = job(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
    return df


def test_header_repair_on_drifted_file(spark, drifted):
    clean, _ = drifted
    df = _same(spark, R.identity_header_normalization, R.IDENTITY_HEADER_NORMALIZATION_SQL, clean)
    test_rows = {r["raw_name"]: r["canonical_name"] for r in df.where("table_name = 'test_identity'").collect()}
    assert test_rows["id-01"] == "id_01" and test_rows["DeviceInfo"] == "DeviceInfo"
    assert all(r["passed"] for r in R.identity_schema_contract(spark, clean).collect())
    assert R.header_drift_report(spark, clean).count() == 0


def test_conformed_scan_and_union_use_canonical_names(spark, drifted):
    clean, _ = drifted
    scan = R.conformed_test_identity_scan(spark, clean)
    assert scan.columns[1] == "id_01" and scan.schema["id_01"].dataType.simpleString() == "smallint"
    union = R.identity_union(spark, clean)
    assert not [c for c in union.columns if c.startswith("id-")] and len(union.columns) == 41


def test_violations_list_every_bad_cell(spark, drifted):
    _, spoilt = drifted
    df = _same(spark, R.typed_scan_violations, R.TYPED_SCAN_VIOLATIONS_SQL, spoilt)
    reasons = sorted((r["column_name"], r["cell"], r["reason"]) for r in df.collect())
    assert reasons == [("C1", "2.5", "fractional"), ("M1", "yes", "not_boolean"),
                       ("TransactionAmt", "abc", "not_a_number"), ("card3", "256", "out_of_range")]


def test_typed_scan_fails_on_a_bad_cell(spark, drifted):
    _, spoilt = drifted
    with pytest.raises(Exception, match="does not fit"):
        R.typed_train_scan(spark, spoilt).collect()


def test_header_delivered_apart_from_its_rows(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        loaded, named = R.delivered_identity_load(spark, root), R.conformed_test_identity_scan(spark, root)
        assert loaded.schema == named.select(loaded.columns).schema
        assert sorted(map(repr, loaded.collect())) == sorted(map(repr, named.select(loaded.columns).collect()))


def test_moved_and_wrong_headers(spark):
    raw = spark.createDataFrame([(1, "a", "b")], "field_01 long, field_02 string, field_03 string")
    layout = ["TransactionID", "id_01", "DeviceType"]
    header = [(1, "TransactionID"), (3, "id-01"), (2, "DeviceType")]
    assert bind_header(raw, header, layout).first().asDict() == {"TransactionID": 1, "DeviceType": "a", "id_01": "b"}
    for wrong in ([(1, "TransactionID"), (2, "id-01")], [(1, "TransactionID"), (2, "id-01"), (3, "id_01")],
                  [(1, "TransactionID"), (2, "id-01"), (2, "DeviceType")], [(1, "transactionid"), (2, "id-01"), (3, "DeviceType")]):
        with pytest.raises(ValueError):
            bind_header(raw, wrong, layout)
