"""Header repair and the header contract that guards the enrichment join.

One split's identity extract spells the numbered columns ``id-01`` instead of
``id_01``.  Names are repaired before anything binds types to them, and the
repaired header must pass a contract before a single row is read, so a
drifted file can never silently yield a second set of columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec


def canonical_name(name: str, spec: WarehouseSpec = DEFAULT_SPEC) -> str:
    """``id-NN`` (exactly two ASCII digits) becomes ``id_NN``; other names stay."""
    match = re.fullmatch(spec.id_pattern, name)
    return match.expand(spec.id_replacement) if match else name


def canonical_names(names: Iterable[str], spec: WarehouseSpec = DEFAULT_SPEC) -> list[str]:
    """Repair every name, keeping order; applying it twice changes nothing."""
    return [canonical_name(n, spec) for n in names]


def normalize_columns(df: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Rename drifted columns of a DataFrame, keeping their order (a projection only)."""
    return df.toDF(*canonical_names(df.columns, spec))


def contract_report(names: Sequence[str], spec: WarehouseSpec = DEFAULT_SPEC) -> list[tuple[str, bool, str | None]]:
    """Each contract rule's verdict on a repaired header, in checking order.

    Rules: no name still has the drifted spelling; exactly the expected number
    of numbered columns; the key and the two device columns are present.
    Names compare case-sensitively.
    """
    names = list(names)
    leftover = [n for n in names if re.fullmatch(spec.id_pattern, n)]
    numbered = [n for n in names if re.fullmatch(spec.canonical_id_pattern, n)]
    report = [
        ("no_hyphen_ids", not leftover, f"drifted names remain: {leftover}" if leftover else None),
        (
            f"id_count_{spec.expected_id_columns}",
            len(numbered) == spec.expected_id_columns,
            None if len(numbered) == spec.expected_id_columns
            else f"expected {spec.expected_id_columns} numbered id columns, found {len(numbered)}",
        ),
    ]
    for required in spec.required_identity_columns:
        present = required in names
        report.append((f"has_{required}", present, None if present else f"required column missing: {required}"))
    return report


def require_contract(names: Sequence[str], spec: WarehouseSpec = DEFAULT_SPEC) -> None:
    """Raise ``ValueError`` on the first failing contract rule."""
    for rule, passed, detail in contract_report(names, spec):
        if not passed:
            raise ValueError(f"identity header contract {rule} failed: {detail}")


def drift_report(names: Sequence[str], canonical_layout: Sequence[str],
                 spec: WarehouseSpec = DEFAULT_SPEC) -> list[tuple[str, str, list[str]]]:
    """Missing, unknown and colliding names of a header against the canonical layout.

    Rows are ``(column_name, issue, raw_names)``; ``raw_names`` lists, in file
    order, the raw names behind it; a missing name has none.
    """
    repaired = canonical_names(names, spec)
    layout = list(canonical_layout)
    layout_set = set(layout)
    sources: dict[str, list[str]] = {}
    for raw, canon in zip(names, repaired):
        sources.setdefault(canon, []).append(raw)
    rows: list[tuple[str, str, list[str]]] = []
    for name in layout:
        if name not in sources:
            rows.append((name, "missing", []))
    for canon, raws in sources.items():
        if canon not in layout_set:
            rows.append((canon, "unknown", list(raws)))
        if len(raws) > 1:
            rows.append((canon, "colliding", list(raws)))
    return rows


HEADER_MAP_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("raw_name", T.StringType(), False),
    T.StructField("canonical_name", T.StringType(), False),
])

CONTRACT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("detail", T.StringType(), True),
])

DRIFT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("issue", T.StringType(), False),
    T.StructField("raw_names", T.ArrayType(T.StringType(), False), False),
])


def header_map_frame(spark: SparkSession, headers: dict[str, Sequence[str]],
                     spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per column of each named header: position, raw and canonical name."""
    rows = [
        (table, pos, raw, canonical_name(raw, spec))
        for table, names in headers.items()
        for pos, raw in enumerate(names, start=1)
    ]
    return spark.createDataFrame(rows, HEADER_MAP_SCHEMA)


def contract_frame(spark: SparkSession, headers: dict[str, Sequence[str]],
                   spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Every contract rule's verdict for each repaired header."""
    rows = [
        (table, rule, passed, detail)
        for table, names in headers.items()
        for rule, passed, detail in contract_report(canonical_names(names, spec), spec)
    ]
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def drift_frame(spark: SparkSession, headers: dict[str, Sequence[str]], canonical_layout: Sequence[str],
                spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    rows = [
        (table, name, issue, raws)
        for table, names in headers.items()
        for name, issue, raws in drift_report(names, canonical_layout, spec)
    ]
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def bind_header(raw: DataFrame, header: Sequence[tuple[int, str]], layout: Sequence[str],
                spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """``raw`` with the repaired names of a header that was delivered apart from it, as ``(position, name)``.

    Fails, before any row is read, unless the header names every column once and
    holds exactly the columns of the layout.
    """
    by_position = sorted(header)
    if [p for p, _ in by_position] != list(range(1, len(raw.columns) + 1)):
        raise ValueError(f"the header must name positions 1 to {len(raw.columns)} once each, not {[p for p, _ in by_position]}")
    names = canonical_names([name for _, name in by_position], spec)
    if sorted(names) != sorted(layout):
        raise ValueError(f"missing columns {sorted(set(layout) - set(names))}, unknown {sorted(set(names) - set(layout))}, "
                         f"repeated {sorted({n for n in names if names.count(n) > 1})}")
    return raw.toDF(*names)
