"""Jobs over the raw extracts: row counts, key audits, headers, typed scans and cell checks.

These run before (or instead of) a warehouse build, to diagnose why a build
would fail or lose rows.  The ``*_SQL`` constants state, for DuckDB over the
raw tables, what each audit returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.cells import any_violation_sql, plainly_fits_sql, quoted, spelling_class_sql, sql_string
from tallyframe.operators import assemble, conform, keys
from tallyframe.operators.profile import _name_of, counted_cells, long_form
from tallyframe.sources.extracts import Extracts, open_extracts

RAW_ROW_COUNTS_SQL = """
SELECT 'train_transaction' AS table_name, COUNT(*) AS row_count FROM train_transaction
UNION ALL SELECT 'test_transaction', COUNT(*) FROM test_transaction
UNION ALL SELECT 'train_identity', COUNT(*) FROM train_identity
UNION ALL SELECT 'test_identity', COUNT(*) FROM test_identity
"""

ORPHAN_IDENTITY_KEYS_SQL = """
SELECT 'train' AS dataset_split, TransactionID, COUNT(*) AS n_rows FROM train_identity
WHERE TransactionID NOT IN (SELECT TransactionID FROM train_transaction) GROUP BY TransactionID
UNION ALL
SELECT 'test', TransactionID, COUNT(*) FROM test_identity
WHERE TransactionID NOT IN (SELECT TransactionID FROM test_transaction) GROUP BY TransactionID
"""

DUPLICATE_IDENTITY_KEYS_SQL = """
SELECT 'train' AS dataset_split, TransactionID, COUNT(*) AS n_rows, COUNT(DISTINCT t) AS n_distinct_rows
FROM train_identity t GROUP BY TransactionID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'test', TransactionID, COUNT(*), COUNT(DISTINCT t) FROM test_identity t
GROUP BY TransactionID HAVING COUNT(*) >= 2
"""

DUPLICATE_TRANSACTION_KEYS_SQL = """
SELECT 'train' AS dataset_split, TransactionID, COUNT(*) AS n_rows, COUNT(DISTINCT t) AS n_distinct_rows
FROM train_transaction t GROUP BY TransactionID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'test', TransactionID, COUNT(*), COUNT(DISTINCT t) FROM test_transaction t
GROUP BY TransactionID HAVING COUNT(*) >= 2
"""

IDENTITY_ROW_RATIO_SQL = """
WITH i AS (SELECT (SELECT COUNT(*) FROM train_identity) + (SELECT COUNT(*) FROM test_identity) AS n),
     t AS (SELECT (SELECT COUNT(*) FROM train_transaction) + (SELECT COUNT(*) FROM test_transaction) AS n)
SELECT i.n AS identity_rows, t.n AS txn_rows, CASE WHEN t.n = 0 THEN NULL ELSE i.n / t.n END AS ratio FROM i, t
"""

LABEL_NULL_AUDIT_SQL = """
WITH u AS (
    SELECT isFraud, M1, M4 FROM train_transaction
    UNION ALL SELECT NULL, M1, M4 FROM test_transaction
)
SELECT COUNT(*) AS total_rows, COUNT(isFraud) AS labelled_rows, COUNT(*) - COUNT(isFraud) AS unlabelled_rows,
       COUNT(*) - COUNT(M1) AS m1_nulls, COUNT(DISTINCT M4) AS m4_distinct
FROM u
"""


# Every text cell of the four raw tables with its row key, raw and canonical
# column name and declared type (the key and time offset are stored typed).
RAW_TEXT_CELLS_SQL = """
WITH cells AS (
    SELECT 'train_transaction' AS table_name, 'transaction' AS source, TransactionID, column_name, v
    FROM (SELECT * EXCLUDE (TransactionDT) FROM train_transaction)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (TransactionID))))
    UNION ALL
    SELECT 'test_transaction', 'transaction', TransactionID, column_name, v
    FROM (SELECT * EXCLUDE (TransactionDT) FROM test_transaction)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (TransactionID))))
    UNION ALL
    SELECT 'train_identity', 'identity', TransactionID, column_name, v FROM train_identity
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (TransactionID))))
    UNION ALL
    SELECT 'test_identity', 'identity', TransactionID, column_name, v FROM test_identity
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (TransactionID))))
), typed AS (
    SELECT c.*, regexp_replace(c.column_name, '^id-([0-9]{2})$', 'id_\\1') AS canonical, t.logical_type
    FROM cells c JOIN (SELECT DISTINCT source, column_name, logical_type FROM column_types) t
      ON t.source = c.source AND t.column_name = regexp_replace(c.column_name, '^id-([0-9]{2})$', 'id_\\1')
)
"""

CELL_SPELLING_PROFILE_SQL = RAW_TEXT_CELLS_SQL + """
SELECT table_name, column_name,
       CASE WHEN v IS NULL THEN 'empty'
            WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN 'integer'
            WHEN regexp_full_match(v, '[+-]?[0-9]+[.]0') THEN 'integer_dot_zero'
            WHEN regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
            WHEN v IN ('T', 'F') THEN 'boolean_letter'
            WHEN lower(v) IN ('true', 'false') THEN 'boolean_word'
            ELSE 'other' END AS spelling,
       COUNT(*) AS cells
FROM typed WHERE logical_type <> 'VARCHAR'
GROUP BY ALL
"""

TYPED_SCAN_VIOLATIONS_SQL = RAW_TEXT_CELLS_SQL + """
, checked AS (
    SELECT table_name, TransactionID, canonical AS column_name, v AS cell, logical_type,
           regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
           TRY_CAST(v AS DOUBLE) AS d
    FROM typed WHERE v IS NOT NULL AND logical_type <> 'VARCHAR'
), reasons AS (
    SELECT *, CASE
        WHEN logical_type = 'BOOLEAN' THEN CASE WHEN lower(cell) NOT IN ('t', 'f', 'true', 'false') THEN 'not_boolean' END
        WHEN NOT is_number THEN 'not_a_number'
        WHEN logical_type = 'DOUBLE' THEN NULL
        WHEN isnan(d) OR isinf(d) THEN 'out_of_range'
        WHEN d <> floor(d) THEN 'fractional'
        WHEN logical_type = 'UTINYINT' AND (d < 0 OR d > 255) THEN 'out_of_range'
        WHEN logical_type = 'SMALLINT' AND (d < -32768 OR d > 32767) THEN 'out_of_range'
        WHEN logical_type = 'INTEGER' AND (d < -2147483648 OR d > 2147483647) THEN 'out_of_range'
        WHEN logical_type = 'BIGINT' AND (d < -9223372036854775808 OR d >= 9223372036854775808) THEN 'out_of_range'
        END AS reason
    FROM checked
)
SELECT table_name, TransactionID, column_name, cell, reason FROM reasons WHERE reason IS NOT NULL
UNION ALL
SELECT 'train_transaction', TransactionID, 'TransactionDT', CAST(TransactionDT AS VARCHAR), 'out_of_range'
FROM train_transaction WHERE TransactionDT NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT 'test_transaction', TransactionID, 'TransactionDT', CAST(TransactionDT AS VARCHAR), 'out_of_range'
FROM test_transaction WHERE TransactionDT NOT BETWEEN -2147483648 AND 2147483647
"""

IDENTITY_HEADER_NORMALIZATION_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS raw_name,
       regexp_replace(column_name, '^id-([0-9]{2})$', 'id_\\1') AS canonical_name
FROM information_schema.columns WHERE table_name IN ('train_identity', 'test_identity')
"""


def _tables(extracts: Extracts) -> list[tuple[str, str, str]]:
    """``(table, split, source)`` for every raw extract, facts first."""
    spec = extracts.spec
    out = [(spec.fact_name(s), s, spec.fact_source) for s in spec.splits]
    return out + [(spec.side_name(s), s, spec.side_source) for s in spec.splits]


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw extract, repeats included: the yardstick for loss-free loading."""
    extracts = open_extracts(spark, root)
    return keys.row_counts({name: extracts.table(name).select(extracts.spec.key) for name, _, _ in _tables(extracts)})


def orphan_identity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Identity keys without a transaction in the same split, which the enrichment join drops."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = [
        keys.orphan_keys(extracts.side(s).select(spec.key), extracts.fact(s).select(spec.key), spec.key)
        .select(F.lit(s).alias(spec.split_col), spec.key, F.col("n_rows").cast("bigint"))
        for s in spec.splits
    ]
    return assemble.stack(frames)


def _duplicates(extracts: Extracts, table) -> DataFrame:
    spec = extracts.spec
    frames = [keys.duplicate_keys(table(s), spec.key).select(F.lit(s).alias(spec.split_col), spec.key,
                                                            "n_rows", "n_distinct_rows")
              for s in spec.splits]
    return assemble.stack(frames)


def duplicate_identity_keys(spark: SparkSession, root: str) -> DataFrame:
    """Identity keys on two or more rows of a split, which multiply warehouse rows."""
    extracts = open_extracts(spark, root)
    return _duplicates(extracts, extracts.side)


def duplicate_transaction_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction keys on two or more rows of a split: exact repeats versus conflicting rows."""
    extracts = open_extracts(spark, root)
    return _duplicates(extracts, extracts.fact)


def identity_row_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Identity rows against transaction rows over both splits, orphans and repeats included."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    return keys.row_count_ratio([extracts.side(s).select(spec.key) for s in spec.splits],
                                [extracts.fact(s).select(spec.key) for s in spec.splits])


def label_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Labels present exactly for the labelled split, plus NULLs and distinct values of match flags."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = []
    for s in spec.splits:
        fact = extracts.fact(s)
        label = F.col(spec.label) if spec.label in fact.columns else F.lit(None).cast("string")
        frames.append(fact.select(label.alias(spec.label), "M1", "M4"))
    u = assemble.stack(frames)
    return u.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(spec.label).alias("labelled_rows"),
        F.count_if(F.col("M1").isNull()).cast("bigint").alias("m1_nulls"),
        F.count_distinct("M4").cast("bigint").alias("m4_distinct"),
    ).select("total_rows", "labelled_rows", (F.col("total_rows") - F.col("labelled_rows")).alias("unlabelled_rows"),
             "m1_nulls", "m4_distinct")


def _headers(extracts: Extracts) -> dict[str, list[str]]:
    spec = extracts.spec
    return {spec.side_name(s): extracts.side(s).columns for s in spec.splits}


def identity_header_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each identity header name next to its canonical form."""
    extracts = open_extracts(spark, root)
    return conform.header_map_frame(spark, _headers(extracts), extracts.spec)


def identity_schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Every header-contract rule's verdict for each repaired identity header."""
    extracts = open_extracts(spark, root)
    return conform.contract_frame(spark, _headers(extracts), extracts.spec)


def header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unknown and colliding names of each repaired identity header."""
    extracts = open_extracts(spark, root)
    layout = [n for _, n, _ in extracts.declared(extracts.spec.side_source)]
    return conform.drift_frame(spark, _headers(extracts), layout, extracts.spec)


def _in_layout_order(extracts: Extracts, df: DataFrame, source: str) -> DataFrame:
    order = [n for _, n, _ in extracts.declared(source) if n in df.columns]
    rest = [c for c in df.columns if c not in set(order)]
    return df.select(*[F.col(quoted(c)) for c in order + rest])


def typed_train_scan(spark: SparkSession, root: str) -> DataFrame:
    """The labelled split's transactions with declared types bound by name."""
    return assemble.typed_fact(open_extracts(spark, root), "train")


def typed_test_scan(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled split's transactions with declared types bound by name."""
    return assemble.typed_fact(open_extracts(spark, root), "test")


def typed_identity_scan(spark: SparkSession, root: str) -> DataFrame:
    """The labelled split's identity rows, typed by canonical name after the header contract passes."""
    extracts = open_extracts(spark, root)
    return _in_layout_order(extracts, assemble.typed_side(extracts, "train"), extracts.spec.side_source)


def conformed_test_identity_scan(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled split's identity rows: header discovered, repaired, checked, then typed."""
    return assemble.typed_side(open_extracts(spark, root), "test")


def delivered_identity_load(spark: SparkSession, root: str, table: str = "test_identity_raw",
                            headers: str = "delivered_headers") -> DataFrame:
    """Identity rows without names of their own, typed after their delivered header was repaired and checked."""
    extracts = open_extracts(spark, root)
    source = extracts.spec.side_source
    # One row per column of the file.
    header = extracts.table(headers).where(F.col("table_name") == table).select("position", "raw_name").collect()
    types = extracts.declared_types(source)
    named = conform.bind_header(extracts.table(table), [tuple(r) for r in header], list(types), extracts.spec)
    return _in_layout_order(extracts, assemble.typed_scan(named, types), source)


def identity_union(spark: SparkSession, root: str) -> DataFrame:
    """Both typed identity extracts under canonical names, stacked by name."""
    extracts = open_extracts(spark, root)
    return _in_layout_order(extracts, assemble.union_typed_sides(extracts), extracts.spec.side_source)


VIOLATION_SCHEMA = "table_name string, TransactionID bigint, column_name string, cell string, reason string"


def _violations(raw: DataFrame, table: str, types: dict[str, str], key: str) -> DataFrame:
    """Every cell of ``raw`` that does not fit its declared type, one row each."""
    columns = sorted((c for c in raw.columns if types.get(c, "VARCHAR") != "VARCHAR"), key=types.get)
    if not columns:
        return raw.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    # Columns are sorted by type, so the place of a cell tells its quick test.  The few cells that fail it get the full
    # check, which looks up the type of the cell's column.
    last = {types[c]: i for i, c in enumerate(columns)}
    plain = " ".join(f"WHEN i <= {i} THEN {plainly_fits_sql('v', t)}" for t, i in last.items())
    name, logical = (f"element_at(array({', '.join(map(sql_string, texts))}), i + 1)" for texts in (columns, [types[c] for c in columns]))
    cells = long_form(raw.withColumn("_row_key", F.col(quoted(key)).cast("bigint")), columns, "CAST({c} AS STRING)", keep=["_row_key"])
    reason = any_violation_sql("v", logical, "try_cast(v AS DOUBLE)", {types[c] for c in columns})
    # Kept out of the quick test's filter: a filter with both is too long for the JVM to compile.
    return cells.where(f"v IS NOT NULL AND NOT CASE {plain} END").selectExpr(
        f"{sql_string(table)} AS table_name", "_row_key AS TransactionID", f"{name} AS column_name", "v AS cell",
        f"explode(filter(array({reason}), r -> r IS NOT NULL)) AS reason")


def typed_scan_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every raw cell that does not fit its declared type, for diagnosing a failed load in one pass."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = []
    for table, split, source in _tables(extracts):
        raw = extracts.table(table)
        if source == spec.side_source:
            raw = raw.toDF(*conform.canonical_names(raw.columns, spec))
        frames.append(_violations(raw, table, extracts.declared_types(source), spec.key))
    return assemble.stack(frames)


def cell_spelling_profile(spark: SparkSession, root: str) -> DataFrame:
    """How the text cells of typed (non-text) columns are spelled, per table and column."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = []
    for table, split, source in _tables(extracts):
        raw = extracts.table(table)
        types = extracts.declared_types(source)
        names = conform.canonical_names(raw.columns, spec) if source == spec.side_source else raw.columns
        fields = {f.name: f.dataType for f in raw.schema.fields}
        cols = [raw_name for raw_name, canon in zip(raw.columns, names)
                if isinstance(fields[raw_name], T.StringType) and types.get(canon) not in (None, "VARCHAR")]
        if not cols:
            continue
        # Each distinct cell is classed once.
        classes = counted_cells(long_form(raw, cols, "{c}")).selectExpr("i", f"{spelling_class_sql('v')} AS s", "n")
        counts = classes.groupBy("i", "s").agg(F.sum("n").alias("cells"))
        frames.append(counts.select(F.lit(table).alias("table_name"), _name_of(F.col("i"), cols).alias("column_name"),
                                    F.col("s").alias("spelling"), "cells"))
    return assemble.stack(frames)
