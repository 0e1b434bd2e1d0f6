"""Jobs over the warehouse ``W``: counts, rates, gates, holdouts, build and read-back.

``W`` is the stacked, per-split enrichment of the typed transactions (see
``operators.assemble``).  Counting reports aggregate the weighted
transactions instead of the multiplied rows, which gives the same numbers
from a far smaller shuffle.  The ``*_SQL`` constants state, for DuckDB over
the raw tables, what each report returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import analysis, assemble, quality
from tallyframe.operators.keys import row_counts
from tallyframe.plans import publish
from tallyframe.session import fresh_subdir, remove_folder, shared_dir
from tallyframe.sources.extracts import Extracts, open_extracts
from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec

# The cutoff for which the two holdout statements below are written.
HOLDOUT_CUTOFF_DAY = 152

# The key-level warehouse for the reports below: transactions of both splits
# left-joined to same-split identity keys, with the derived time features.
WAREHOUSE_KEYS_SQL = """
WITH fact AS (
    SELECT TransactionID, CAST(TransactionDT AS BIGINT) AS dt,
           CAST(CAST(isFraud AS DOUBLE) AS SMALLINT) AS isFraud, 'train' AS dataset_split
    FROM train_transaction
    UNION ALL
    SELECT TransactionID, CAST(TransactionDT AS BIGINT), CAST(NULL AS SMALLINT), 'test'
    FROM test_transaction
), side AS (
    SELECT TransactionID, 'train' AS dataset_split FROM train_identity
    UNION ALL
    SELECT TransactionID, 'test' FROM test_identity
), w AS (
    SELECT f.TransactionID, f.isFraud, f.dataset_split,
           s.TransactionID IS NOT NULL AS has_identity,
           CAST((f.dt // 3600) % 24 AS TINYINT) AS hour_slot,
           CAST(f.dt // 86400 AS SMALLINT) AS day_index
    FROM fact f LEFT JOIN side s
      ON f.TransactionID = s.TransactionID AND f.dataset_split = s.dataset_split
)
"""

SPLIT_COUNTS_SQL = WAREHOUSE_KEYS_SQL + """
SELECT dataset_split, COUNT(*) AS row_count FROM w GROUP BY dataset_split
"""

LABEL_COMPLETENESS_SQL = WAREHOUSE_KEYS_SQL + """
SELECT COUNT(*) AS total_rows, COUNT(isFraud) AS labelled_rows,
       COUNT(*) - COUNT(isFraud) AS unlabelled_rows
FROM w
"""

LABEL_COUNTS_BY_SPLIT_SQL = WAREHOUSE_KEYS_SQL + """
SELECT dataset_split, isFraud, COUNT(*) AS row_count FROM w GROUP BY dataset_split, isFraud
"""

IDENTITY_COVERAGE_SQL = WAREHOUSE_KEYS_SQL + """
SELECT AVG(CAST(has_identity AS INTEGER)) AS coverage FROM w
"""

COVERAGE_BY_SPLIT_SQL = WAREHOUSE_KEYS_SQL + """
SELECT dataset_split, COUNT(*) AS rows,
       CAST(SUM(CAST(has_identity AS INTEGER)) AS BIGINT) AS matched_rows,
       SUM(CAST(has_identity AS INTEGER)) / COUNT(*) AS coverage
FROM w GROUP BY dataset_split
"""

LABEL_RATE_BY_SLOT_SQL = WAREHOUSE_KEYS_SQL + """
SELECT hour_slot, COUNT(*) AS n_labeled,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS label_rate
FROM w WHERE isFraud IS NOT NULL GROUP BY hour_slot
"""

SLOT_RATE_SPREAD_SQL = WAREHOUSE_KEYS_SQL + """
, r AS (
    SELECT hour_slot, SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS label_rate
    FROM w WHERE isFraud IS NOT NULL GROUP BY hour_slot
)
SELECT (SELECT MIN(label_rate) FROM r) AS min_rate,
       (SELECT MIN(hour_slot) FROM r WHERE label_rate = (SELECT MIN(label_rate) FROM r)) AS min_slot,
       (SELECT MAX(label_rate) FROM r) AS max_rate,
       (SELECT MIN(hour_slot) FROM r WHERE label_rate = (SELECT MAX(label_rate) FROM r)) AS max_slot,
       CASE WHEN (SELECT MIN(label_rate) FROM r) = 0 THEN NULL
            ELSE (SELECT MAX(label_rate) FROM r) / (SELECT MIN(label_rate) FROM r) END AS spread
"""

LABEL_RATE_BY_IDENTITY_SQL = WAREHOUSE_KEYS_SQL + """
SELECT has_identity, COUNT(*) AS n_labeled,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS label_rate
FROM w WHERE isFraud IS NOT NULL GROUP BY has_identity
"""

SPLIT_DAY_SPAN_SQL = WAREHOUSE_KEYS_SQL + """
, s AS (SELECT dataset_split, MIN(day_index) AS first_day, MAX(day_index) AS last_day
        FROM w GROUP BY dataset_split)
SELECT dataset_split, first_day, last_day,
       CAST(first_day AS INTEGER) - CAST(LAG(last_day) OVER (ORDER BY first_day, dataset_split) AS INTEGER)
           AS gap_days
FROM s
"""

DAILY_LABEL_TREND_SQL = WAREHOUSE_KEYS_SQL + """
SELECT dataset_split, day_index, COUNT(*) AS n_rows, COUNT(isFraud) AS n_labeled,
       CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       CASE WHEN COUNT(isFraud) = 0 THEN NULL
            ELSE SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(isFraud) END AS label_rate
FROM w GROUP BY dataset_split, day_index
"""

HOUR_SLOT_VOLUME_SQL = WAREHOUSE_KEYS_SQL + """
SELECT dataset_split, hour_slot, COUNT(*) AS n_rows,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY dataset_split) AS share
FROM w GROUP BY dataset_split, hour_slot
"""

DAY_HOLDOUT_SPLIT_SQL = WAREHOUSE_KEYS_SQL + f"""
SELECT TransactionID, day_index, isFraud,
       CASE WHEN day_index <= {HOLDOUT_CUTOFF_DAY} THEN 'fit' ELSE 'validation' END AS fold
FROM w WHERE isFraud IS NOT NULL
"""

HOLDOUT_FOLD_SUMMARY_SQL = WAREHOUSE_KEYS_SQL + f"""
SELECT CASE WHEN day_index <= {HOLDOUT_CUTOFF_DAY} THEN 'fit' ELSE 'validation' END AS fold,
       COUNT(*) AS n_rows, CAST(SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       SUM(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) / COUNT(*) AS label_rate,
       MIN(day_index) AS first_day, MAX(day_index) AS last_day
FROM w WHERE isFraud IS NOT NULL GROUP BY 1
"""

# Gate rows with the default expectations: each split's transaction rows.
VERIFY_WAREHOUSE_SQL = WAREHOUSE_KEYS_SQL + """
, a AS (SELECT dataset_split, COUNT(*) AS n FROM w GROUP BY dataset_split),
e AS (SELECT 'train' AS dataset_split, COUNT(*) AS n FROM train_transaction
      UNION ALL SELECT 'test', COUNT(*) FROM test_transaction),
t AS (SELECT COUNT(*) AS rows, COUNT(isFraud) AS labelled, AVG(CAST(has_identity AS INTEGER)) AS coverage FROM w)
SELECT 'split_rows' AS "check", COALESCE(a.dataset_split, e.dataset_split) AS split,
       CAST(e.n AS DOUBLE) AS low, CAST(e.n AS DOUBLE) AS high, CAST(COALESCE(a.n, 0) AS DOUBLE) AS actual,
       COALESCE(COALESCE(a.n, 0) = e.n, FALSE) AS passed
FROM a FULL OUTER JOIN e ON a.dataset_split = e.dataset_split
UNION ALL
SELECT 'labelled', NULL, (SELECT CAST(n AS DOUBLE) FROM e WHERE dataset_split = 'train'),
       (SELECT CAST(n AS DOUBLE) FROM e WHERE dataset_split = 'train'), CAST(labelled AS DOUBLE),
       labelled = (SELECT n FROM e WHERE dataset_split = 'train') FROM t
UNION ALL
SELECT 'unlabelled', NULL, (SELECT CAST(n AS DOUBLE) FROM e WHERE dataset_split = 'test'),
       (SELECT CAST(n AS DOUBLE) FROM e WHERE dataset_split = 'test'), CAST(rows - labelled AS DOUBLE),
       rows - labelled = (SELECT n FROM e WHERE dataset_split = 'test') FROM t
UNION ALL
SELECT 'coverage', NULL, 0.2, 0.3, coverage, COALESCE(coverage > 0.2 AND coverage < 0.3, FALSE) FROM t
"""

CHECK_SPLIT_COUNTS_SQL = f'SELECT * FROM ({VERIFY_WAREHOUSE_SQL}) WHERE "check" = \'split_rows\''
CHECK_LABELS_SQL = f'SELECT * FROM ({VERIFY_WAREHOUSE_SQL}) WHERE "check" IN (\'labelled\', \'unlabelled\')'
CHECK_COVERAGE_SQL = f'SELECT * FROM ({VERIFY_WAREHOUSE_SQL}) WHERE "check" = \'coverage\''

_IDENTITY_ATTRIBUTES = ", ".join([f"id_{i:02d}" for i in range(1, 39)] + ["DeviceType", "DeviceInfo"])

EMPTY_IDENTITY_MATCHES_SQL = f"""
WITH fact AS (
    SELECT TransactionID, 'train' AS dataset_split FROM train_transaction
    UNION ALL SELECT TransactionID, 'test' FROM test_transaction
), side AS (
    SELECT TransactionID, 'train' AS dataset_split,
           COALESCE({_IDENTITY_ATTRIBUTES}) IS NULL AS is_empty FROM train_identity
    UNION ALL
    SELECT TransactionID, 'test', COALESCE({_IDENTITY_ATTRIBUTES}) IS NULL FROM test_identity
)
SELECT f.dataset_split, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN s.TransactionID IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS matched_rows,
       CAST(SUM(CASE WHEN s.is_empty THEN 1 ELSE 0 END) AS BIGINT) AS empty_matches
FROM fact f LEFT JOIN side s ON f.TransactionID = s.TransactionID AND f.dataset_split = s.dataset_split
GROUP BY f.dataset_split
"""


def _weighted(spark: SparkSession, root: str, columns: list[str] | None = None,
              spec: WarehouseSpec = DEFAULT_SPEC) -> tuple[Extracts, DataFrame]:
    extracts = open_extracts(spark, root, spec)
    return extracts, assemble.weighted_facts(extracts, columns)


def assemble_train_split(spark: SparkSession, root: str) -> DataFrame:
    """The labelled split of the warehouse in the fixed 438-column layout."""
    return assemble.assemble_split(open_extracts(spark, root), "train")


def assemble_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled split of the warehouse; its label is a typed NULL."""
    return assemble.assemble_split(open_extracts(spark, root), "test")


def identity_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each split's transactions left-joined to its own identity rows, with the match flag."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = []
    for split in spec.splits:
        fact = assemble.typed_fact(extracts, split, [spec.key])
        side = assemble.typed_side(extracts, split)
        joined = assemble.enrich(fact, side, spec.key, spec.flag_col)
        frames.append(joined.select(
            spec.key, F.lit(split).alias(spec.split_col), spec.flag_col,
            *[F.col(f"`{n}`") for n, _ in assemble.side_layout(extracts)]))
    return assemble.stack(frames)


def union_splits(spark: SparkSession, root: str) -> DataFrame:
    """Both typed transaction splits stacked with a split tag and the label aligned."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    return assemble.union_typed_facts(extracts, [spec.key, spec.time, spec.label]).select(
        spec.key, spec.time, spec.split_col, spec.label)


UNION_SPLITS_SQL = """
SELECT TransactionID, CAST(TransactionDT AS INTEGER) AS TransactionDT, 'train' AS dataset_split,
       CAST(CAST(isFraud AS DOUBLE) AS SMALLINT) AS isFraud FROM train_transaction
UNION ALL
SELECT TransactionID, CAST(TransactionDT AS INTEGER), 'test', CAST(NULL AS SMALLINT) FROM test_transaction
"""


def time_features(spark: SparkSession, root: str) -> DataFrame:
    """Cycle position and day index of every transaction row, repeats kept."""
    from tallyframe.functions.time import day_index, hour_slot

    extracts = open_extracts(spark, root)
    spec = extracts.spec
    frames = [
        extracts.fact(split).select(
            F.col(spec.key).cast("bigint").alias(spec.key), F.lit(split).alias(spec.split_col),
            F.col(spec.time).cast("bigint").alias(spec.time), hour_slot(F.col(spec.time)), day_index(F.col(spec.time)))
        for split in spec.splits
    ]
    return assemble.stack(frames)


TIME_FEATURES_SQL = """
SELECT TransactionID, 'train' AS dataset_split, CAST(TransactionDT AS BIGINT) AS TransactionDT,
       CAST((TransactionDT // 3600) % 24 AS TINYINT) AS hour_slot,
       CAST(TransactionDT // 86400 AS SMALLINT) AS day_index
FROM train_transaction
UNION ALL
SELECT TransactionID, 'test', CAST(TransactionDT AS BIGINT),
       CAST((TransactionDT // 3600) % 24 AS TINYINT), CAST(TransactionDT // 86400 AS SMALLINT)
FROM test_transaction
"""


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.split_counts(w, extracts.spec)


def label_completeness(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.label_completeness(w, extracts.spec)


def label_counts_by_split(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.label_counts_by_split(w, extracts.spec)


def identity_coverage(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.match_coverage(w, extracts.spec)


def coverage_by_split(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.coverage_by_split(w, extracts.spec)


def label_rate_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Label rate per position in the 24-hour cycle over labelled rows: the headline finding."""
    extracts, w = _weighted(spark, root)
    return analysis.label_rate_by_slot(w, extracts.spec)


def slot_rate_spread(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.rate_spread(analysis.label_rate_by_slot(w, extracts.spec), "hour_slot")


def label_rate_by_identity(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.label_rate_by_identity(w, extracts.spec)


def split_day_span(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.split_day_span(w, extracts.spec)


def daily_label_trend(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.daily_trend(w, extracts.spec)


def hour_slot_volume(spark: SparkSession, root: str) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.hour_slot_volume(w, extracts.spec)


def empty_identity_matches(spark: SparkSession, root: str) -> DataFrame:
    extracts = open_extracts(spark, root)
    w = assemble.weighted_facts(extracts, empty=True)
    return analysis.empty_matches(w, extracts.spec)


def day_holdout_split(spark: SparkSession, root: str, cutoff: int) -> DataFrame:
    """Labelled warehouse rows, repeats kept, with their fold of the day-based holdout."""
    extracts = open_extracts(spark, root)
    return analysis.day_holdout(assemble.labelled_rows(extracts), cutoff, extracts.spec)


def holdout_fold_summary(spark: SparkSession, root: str, cutoff: int) -> DataFrame:
    extracts, w = _weighted(spark, root)
    return analysis.holdout_summary(w, cutoff, extracts.spec)


def default_expected(extracts: Extracts) -> DataFrame:
    """Expected warehouse rows per split: each split's transaction rows."""
    spec = extracts.spec
    counts = row_counts({s: extracts.fact(s) for s in spec.splits})
    return counts.select(F.col("table_name").alias(spec.split_col), F.col("row_count").alias("expected"))


def _expected(extracts: Extracts, expected: dict[str, int] | None) -> DataFrame:
    if expected is None:
        return default_expected(extracts)
    return quality.expected_frame(extracts.spark, expected, extracts.spec)


def verify_warehouse(spark: SparkSession, root: str, expected: dict[str, int] | None = None,
                     bounds: tuple[float, float] | None = None) -> DataFrame:
    """All three gates as rows, each with expected bounds, actual value and verdict."""
    extracts, w = _weighted(spark, root)
    stats = quality.split_stats(w, extracts.spec)
    return quality.gate_report(stats, _expected(extracts, expected), extracts.spec, bounds)


def check_split_counts(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    extracts, w = _weighted(spark, root)
    stats = quality.split_stats(w, extracts.spec)
    return quality.split_count_gate(stats, _expected(extracts, expected), extracts.spec)


def check_labels(spark: SparkSession, root: str, expected: dict[str, int] | None = None) -> DataFrame:
    extracts, w = _weighted(spark, root)
    stats = quality.split_stats(w, extracts.spec)
    gates = quality.total_gates(stats, _expected(extracts, expected), extracts.spec)
    return gates.where(F.col("check").isin("labelled", "unlabelled"))


def check_coverage(spark: SparkSession, root: str, bounds: tuple[float, float] | None = None) -> DataFrame:
    extracts, w = _weighted(spark, root)
    stats = quality.split_stats(w, extracts.spec)
    return quality.coverage_gate(stats, extracts.spec, bounds)


def build_warehouse(spark: SparkSession, root: str, out_root: str, expected: dict[str, int] | None = None,
                    bounds: tuple[float, float] | None = None, spec: WarehouseSpec = DEFAULT_SPEC,
                    reader=None) -> str:
    """Assemble, store, check and publish the warehouse; returns the published version.

    Header contracts are checked while the plan is built, before anything is
    written.  The table is written to a new version folder stored by split,
    the gates run over what was stored (reading three columns), and only a
    passing version is marked published.  A failing one raises and leaves
    the previous publication in place.  ``reader(spark, root)`` opens the
    extracts (Parquet by default).
    """
    extracts = reader(spark, root) if reader else open_extracts(spark, root, spec)
    w = assemble.warehouse(extracts)
    columns = w.columns
    version = publish.new_version_path(out_root)
    publish.write_version(w, version, partition_by=spec.split_col)
    stored = spark.read.parquet(version).withColumn("weight", F.lit(1))
    report = quality.gate_report(quality.split_stats(stored, spec), _expected(extracts, expected), spec, bounds)
    quality.enforce(report)
    publish.mark_published(spark, version, columns)
    return version


def warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish a warehouse, report its stored rows, columns and bytes, and remove it again.

    Its rows are expected to be as many as the extracts yield, repeated identity keys included.
    """
    folder = fresh_subdir(spark, "warehouse")
    expected = {r[0]: r["row_count"] for r in split_counts(spark, root).collect()}
    build_warehouse(spark, root, folder, expected=expected)
    table, version = publish.read_published(spark, folder)
    row = (table.count(), len(table.columns), publish.stored_bytes(spark, version))
    remove_folder(spark, folder)
    return spark.createDataFrame([row], "rows bigint, columns int, bytes bigint")


def warehouse_layout(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's columns, in the fixed order, with Spark type names; known without reading a row."""
    fields = assemble.warehouse(open_extracts(spark, root)).schema.fields
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def fraud_model_day_holdout(spark: SparkSession, root: str, cutoff: int) -> DataFrame:
    """Fit a fraud classifier on the fitting fold; score the validation fold and the unlabelled split.

    Returns one row per scored warehouse row with its fold, label (NULL when
    unknown) and fraud score; the validation AUC is logged.
    """
    import logging

    from tallyframe.operators import model

    extracts = open_extracts(spark, root)
    shared_dir(spark)
    w = assemble.warehouse(extracts).checkpoint()  # typed once, though the fit reads it many times
    scores, auc = model.fit_and_score(model.feature_frame(w, cutoff, extracts.spec), extracts.spec)
    logging.getLogger(__name__).info("day-holdout validation AUC: %s", auc)
    return scores
