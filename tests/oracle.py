"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("train_transaction", "test_transaction", "train_identity", "test_identity", "column_types")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", str(x)) for x in row)


def same_rows(spark_rows: list[tuple], oracle_rows: list[tuple]) -> tuple[bool, str]:
    """Order-insensitive comparison with a tolerance for floating-point sums."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, oracle {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (int, float)) and v is not True and v is not False:
                if not math.isclose(u, float(v), rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif isinstance(v, float) and isinstance(u, (int, float)):
                if not math.isclose(float(u), v, rel_tol=1e-9, abs_tol=1e-9):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
