"""Histories, value counts and what follows from them, against plain computations over the assembled warehouse."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.operators import assemble, correlation, running
from tallyframe.plans import model_jobs as M
from tallyframe.sources.extracts import open_extracts

from .oracle import duckdb_rows, same_rows

SKIPPED = {"TransactionID", "TransactionDT", "isFraud", "dataset_split", "day_index"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def warehouse(spark, folder):
    w = assemble.warehouse(open_extracts(spark, folder))
    return {f.name: f.dataType.simpleString() for f in w.schema.fields}, w.toPandas().astype(object)


def cells(column):
    return [None if v is None or v != v else v for v in column]


def test_card_history_matches_sql(spark, folder):
    df = M.card_history_features(spark, folder)
    columns, expected = duckdb_rows(folder, M.CARD_HISTORY_FEATURES_SQL)
    assert df.columns == columns
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why


def test_shift_matches_the_warehouse(spark, folder, warehouse):
    types, w = warehouse
    got = {r[0]: tuple(r)[1:] for r in M.split_distribution_shift(spark, folder).collect()}
    assert set(got) == set(types) - SKIPPED
    splits = cells(w["dataset_split"])
    for name, (null_train, null_test, shift) in got.items():
        values = {s: [v for v, own in zip(cells(w[name]), splits) if own == s] for s in ("train", "test")}
        share = {s: sum(v is None for v in vs) / len(vs) for s, vs in values.items()}
        assert math.isclose(null_train, share["train"], abs_tol=1e-9) and math.isclose(null_test, share["test"], abs_tol=1e-9)
        a, b = (Counter(v for v in values[s] if v is not None) for s in ("train", "test"))
        if not a or not b:
            assert shift is None
            continue
        difference = {v: a[v] / a.total() - b[v] / b.total() for v in a | b}
        if types[name] in ("string", "boolean"):
            expected = sum(map(abs, difference.values())) / 2
        else:
            total = expected = 0
            for v in sorted(difference):
                total += difference[v]
                expected = max(expected, abs(total))
        assert math.isclose(shift, expected, abs_tol=1e-9), name


def test_screening_matches_the_warehouse(spark, folder, warehouse):
    types, w = warehouse
    got = {r[0]: (r[1], r[2]) for r in M.model_input_screening(spark, folder).collect()}
    names = [c for c in types if c not in SKIPPED]
    assert set(got) == set(names)
    first, labels = {}, cells(w["isFraud"])
    for name in names:
        column = cells(w[name])
        assert got[name][0] == first.setdefault(tuple(v is None for v in column), name)
        good, bad = (Counter(v for v, l in zip(column, labels) if v is not None and l == k) for k in (1, 0))
        if types[name] == "string" or not good or not bad:
            assert got[name][1] is None
            continue
        wins = below = 0
        for v in sorted(good | bad):
            wins += good[v] * (below + bad[v] / 2)
            below += bad[v]
        assert math.isclose(got[name][1], wins / good.total() / bad.total(), abs_tol=1e-9), name


def test_correlations_match_the_warehouse(spark, folder, warehouse):
    types, w = warehouse
    names = [c for c in types if c not in SKIPPED and types[c] not in ("string", "boolean")]
    got = {(r[0], r[1]): (r[2], r[3]) for r in M.column_correlations(spark, folder).collect()}
    assert set(got) == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    columns = {c: np.array([math.nan if v is None else v for v in cells(w[c])], float) for c in names}
    for (a, b), (n_rows, r) in got.items():
        both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
        x, y = columns[a][both], columns[b][both]
        assert n_rows == both.sum()
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert r is None, (a, b)
        else:
            x, y = x - x.mean(), y - y.mean()
            assert abs(r - (x @ y) / math.sqrt((x @ x) * (y @ y))) < 5.1e-5, (a, b)


def test_correlation_ignores_offset_and_scale(spark):
    rows = [(i, float(i * i % 17), None if i % 3 else 0.1, 1e9 + i * i % 17, -3.0 * (i * i % 17), None if i % 2 else float(i))
            for i in range(200)]
    df = spark.createDataFrame(rows, "i int, x double, same double, moved double, turned double, `half.full` double").repartition(7)
    names = ["x", "same", "moved", "turned", "half.full"]
    got = {(r[0], r[1]): (r[2], r[3]) for r in correlation.pair_correlations(df, names).collect()}
    assert got["x", "moved"] == (200, 1.0) and got["x", "turned"] == got["moved", "turned"] == (200, -1.0)
    assert got["x", "same"] == (67, None) and got["same", "half.full"] == (34, None)
    assert got["x", "half.full"][1] == got["moved", "half.full"][1] == -got["turned", "half.full"][1]
    nothing = correlation.pair_correlations(df.where("i < 0"), names).collect()
    assert len(nothing) == 10 and all(r.n_rows == 0 and r.correlation is None for r in nothing)


def test_variants_match_the_warehouse(spark, folder, warehouse):
    types, w = warehouse
    expected = set()
    for name in (c for c, t in types.items() if t == "string" and c != "dataset_split"):
        groups = defaultdict(Counter)
        for v in cells(w[name]):
            if v is not None:
                groups[re.sub("[ \t\n\r]+", " ", v.strip(" \t\n\r")).lower()][v] += 1
        for spellings in groups.values():
            if len(spellings) > 1:
                best = min(spellings, key=lambda v: (-spellings[v], v))
                expected |= {(name, v, n, best) for v, n in spellings.items()}
    assert {tuple(r) for r in M.text_value_variants(spark, folder).collect()} == expected


def test_label_history_matches_the_warehouse(spark, folder, warehouse):
    types, w = warehouse
    days, labels = cells(w["day_index"]), cells(w["isFraud"])
    expected = {}
    for name in types:
        if name == "dataset_split" or types[name] not in ("string", "boolean") and name not in M.CODES:
            continue
        by_value = defaultdict(lambda: defaultdict(lambda: [0, 0]))
        for v, day, label in zip(cells(w[name]), days, labels):
            text = None if v is None else str(v).lower() if types[name] == "boolean" else v if types[name] == "string" else str(int(v))
            known = by_value[text][int(day)]
            known[0] += label is not None
            known[1] += label == 1
        for v, per_day in by_value.items():
            n = positive = 0
            for day in sorted(per_day):
                expected[name, v, day] = (n, positive, positive / n if n else None)
                n, positive = n + per_day[day][0], positive + per_day[day][1]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in M.category_label_history(spark, folder).collect()} == expected


def test_totals_cross_the_borders_of_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g in (None, "a", "b") for i in range(300 if g == "a" else 3)]
    df = spark.createDataFrame(rows, "g string, at int, n int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.g, r.at): (r.before_n, r.before_at) for r in running.totals_before(df, ["g"], ["at"], ["n"], ["at"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {(g, i): (sum((k * 7) % 5 for k in range(i)), i - 1 if i else None) for g, i, _ in rows}
