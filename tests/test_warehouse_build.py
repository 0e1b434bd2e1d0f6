"""The eight-row warehouse build from CSV extracts, its gates and safe republishing.

All rows below are made up for the test.
"""

import pytest

from tallyframe.operators import analysis, assemble, columns, quality
from tallyframe.plans import publish
from tallyframe.plans.warehouse_jobs import build_warehouse
from tallyframe.sources.extracts import open_extracts
from tallyframe.spec import WarehouseSpec

SPEC = WarehouseSpec(expected_id_columns=2)

TRAIN_TXN = """TransactionID,isFraud,TransactionDT,TransactionAmt,ProductCD,card3,addr1,M1,M4
1,0,86400,10.5,A,200.0,315.0,T,M2
2,1,89999,20.0,B,255.0,,F,M0
3,0,111600,30.25,A,,400,,
4,0,15811131,40.0,C,0.0,500.0,true,M1
"""
TEST_TXN = """TransactionID,TransactionDT,TransactionAmt,ProductCD,card3,addr1,M1,M4
5,18403224,50.75,A,128.0,100.0,T,
6,18406824,60.0,A,127.0,,F,M0
7,20000000,70.0,B,1.0,299.0,,M2
8,34214345,80.5,C,,,T,M1
"""
TRAIN_ID = """TransactionID,id_01,id_35,DeviceType,DeviceInfo
2,-5.0,T,mobile,"Phone, model A"
99,0.0,F,desktop,Laptop
"""
TEST_ID = """TransactionID,id-01,id-35,DeviceType,DeviceInfo
7,,,,
"""
TYPES = """source,position,column_name,logical_type
transaction,1,TransactionID,BIGINT
transaction,2,isFraud,UTINYINT
transaction,3,TransactionDT,INTEGER
transaction,4,TransactionAmt,DOUBLE
transaction,5,ProductCD,VARCHAR
transaction,6,card3,UTINYINT
transaction,7,addr1,SMALLINT
transaction,8,M1,BOOLEAN
transaction,9,M4,VARCHAR
identity,1,TransactionID,BIGINT
identity,2,id_01,SMALLINT
identity,3,id_35,BOOLEAN
identity,4,DeviceType,VARCHAR
identity,5,DeviceInfo,VARCHAR
"""

EXPECTED = [
    (1, 200, True, 0, "train", False, None, 0, 1),
    (2, 255, False, 1, "train", True, -5, 0, 1),
    (3, None, None, 0, "train", False, None, 7, 1),
    (4, 0, True, 0, "train", False, None, 23, 182),
    (5, 128, True, None, "test", False, None, 0, 213),
    (6, 127, False, None, "test", False, None, 1, 213),
    (7, 1, None, None, "test", True, None, 11, 231),
    (8, None, True, None, "test", False, None, 23, 395),
]
SELECTED = ["TransactionID", "card3", "M1", "isFraud", "dataset_split", "has_identity", "id_01", "hour_slot", "day_index"]


def write_extracts(folder, **changes):
    files = {"train_transaction": TRAIN_TXN, "test_transaction": TEST_TXN, "train_identity": TRAIN_ID,
             "test_identity": TEST_ID, "column_types": TYPES}
    files.update(changes)
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)
    return str(folder)


def extracts(spark, root):
    return open_extracts(spark, root, SPEC, fmt="csv")


def test_assembled_rows_match_the_expected_table(spark, tmp_path):
    w = assemble.warehouse(extracts(spark, write_extracts(tmp_path / "x")))
    assert sorted(tuple(r) for r in w.select(*SELECTED).collect()) == EXPECTED
    assert w.columns[:9] == ["TransactionID", "TransactionDT", "TransactionAmt", "ProductCD", "card3", "addr1",
                             "M1", "M4", "isFraud"]
    assert w.columns[9:] == ["dataset_split", "has_identity", "id_01", "id_35", "DeviceType", "DeviceInfo",
                             "hour_slot", "day_index"]
    types = dict((f.name, f.dataType.simpleString()) for f in w.schema.fields)
    assert types["isFraud"] == "smallint" and types["card3"] == "smallint" and types["hour_slot"] == "tinyint"


def test_reports_on_the_fixture(spark, tmp_path):
    ex = extracts(spark, write_extracts(tmp_path / "x"))
    weighted = assemble.weighted_facts(ex, empty=True)
    assert analysis.match_coverage(weighted, SPEC).first()[0] == 0.25
    assert sorted(tuple(r) for r in analysis.split_counts(weighted, SPEC).collect()) == [("test", 4), ("train", 4)]
    assert tuple(analysis.label_completeness(weighted, SPEC).first()) == (8, 4, 4)
    empty = {r[0]: tuple(r[1:]) for r in analysis.empty_matches(weighted, SPEC).collect()}
    assert empty == {"train": (4, 1, 0), "test": (4, 1, 1)}


def gates(spark, root, expected=None, bounds=None):
    ex = extracts(spark, root)
    stats = quality.split_stats(assemble.weighted_facts(ex), SPEC)
    exp = quality.expected_frame(spark, expected or {"train": 4, "test": 4}, SPEC)
    return {(r["check"], r["split"]): r for r in quality.gate_report(stats, exp, SPEC, bounds).collect()}


def test_gates_pass_on_the_fixture(spark, tmp_path):
    report = gates(spark, write_extracts(tmp_path / "x"))
    assert all(r["passed"] for r in report.values())
    assert report[("coverage", None)]["actual"] == 0.25


def test_repeated_side_key_fails_split_counts(spark, tmp_path):
    root = write_extracts(tmp_path / "x", train_identity=TRAIN_ID + "2,-6.0,F,mobile,Other\n")
    report = gates(spark, root)
    assert not report[("split_rows", "train")]["passed"] and report[("split_rows", "train")]["actual"] == 5


def test_blank_label_fails_label_gate(spark, tmp_path):
    root = write_extracts(tmp_path / "x", train_transaction=TRAIN_TXN.replace("3,0,111600", "3,,111600"))
    report = gates(spark, root)
    assert not report[("labelled", None)]["passed"] and not report[("unlabelled", None)]["passed"]


def test_missing_side_rows_fail_coverage(spark, tmp_path):
    root = write_extracts(tmp_path / "x", train_identity="TransactionID,id_01,id_35,DeviceType,DeviceInfo\n",
                          test_identity="TransactionID,id-01,id-35,DeviceType,DeviceInfo\n")
    assert not gates(spark, root)[("coverage", None)]["passed"]


def test_coverage_bounds_are_strict(spark, tmp_path):
    root = write_extracts(tmp_path / "x")
    assert not gates(spark, root, bounds=(0.25, 0.3))[("coverage", None)]["passed"]
    assert not gates(spark, root, bounds=(0.2, 0.25))[("coverage", None)]["passed"]


def test_unexpected_and_missing_splits_fail(spark, tmp_path):
    report = gates(spark, write_extracts(tmp_path / "x"), expected={"train": 4, "holdout": 3})
    assert not report[("split_rows", "test")]["passed"] and report[("split_rows", "test")]["low"] is None
    assert not report[("split_rows", "holdout")]["passed"] and report[("split_rows", "holdout")]["actual"] == 0


@pytest.mark.parametrize("bad", ["256.0", "-1", "2.7"])
def test_out_of_type_cells_fail_the_load(spark, tmp_path, bad):
    root = write_extracts(tmp_path / "x", train_transaction=TRAIN_TXN.replace("200.0", bad))
    with pytest.raises(Exception, match="card3"):
        assemble.warehouse(extracts(spark, root)).collect()


@pytest.mark.parametrize("row", ["5,0,86400,10.5,A,200.0,315.0,T,M2,extra", "5,0,86400,10.5,A,200.0,315.0,T"])
def test_ragged_rows_fail_the_load(spark, tmp_path, row):
    root = write_extracts(tmp_path / "x", train_transaction=TRAIN_TXN + row + "\n")
    with pytest.raises(Exception):
        assemble.warehouse(extracts(spark, root)).collect()


def test_colliding_drifted_headers_fail_the_contract(spark, tmp_path):
    root = write_extracts(tmp_path / "x", test_identity="TransactionID,id_01,id-01,id-35,DeviceType,DeviceInfo\n7,,,,,\n")
    with pytest.raises(ValueError, match="contract"):
        assemble.warehouse(extracts(spark, root))


def test_rebuild_is_idempotent_and_a_failed_build_keeps_the_published_table(spark, tmp_path):
    root = write_extracts(tmp_path / "x")
    out = str(tmp_path / "warehouse")
    first = build_warehouse(spark, root, out, expected={"train": 4, "test": 4}, spec=SPEC, reader=extracts)
    second = build_warehouse(spark, root, out, expected={"train": 4, "test": 4}, spec=SPEC, reader=extracts)
    assert first != second
    table, version = publish.read_published(spark, out)
    assert version == second
    assert sorted(tuple(r) for r in table.select(*SELECTED).collect()) == EXPECTED
    assert table.columns == assemble.warehouse(extracts(spark, root)).columns
    weighted = assemble.weighted_facts(extracts(spark, root))
    for report in (analysis.label_rate_by_slot, analysis.coverage_by_split):
        assert sorted(report(publish.published_rows(spark, out), SPEC).collect()) == sorted(report(weighted, SPEC).collect())
    with pytest.raises(ValueError, match="split_rows"):
        build_warehouse(spark, root, out, expected={"train": 5, "test": 4}, spec=SPEC, reader=extracts)
    table, version = publish.read_published(spark, out)
    assert version == second and table.count() == 8
