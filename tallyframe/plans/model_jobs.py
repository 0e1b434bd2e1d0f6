"""Jobs that prepare and judge inputs for fraud models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.cells import NUMERIC_TYPES
from tallyframe.operators import assemble, correlation, history, values
from tallyframe.sources.extracts import open_extracts

#: Whole numbers that name something rather than measure it.
CODES = ("card1", "card2", "card3", "card5", "addr1", "addr2")

CARD_HISTORY_FEATURES_SQL = """
WITH both_splits AS (
    SELECT 'train' AS dataset_split, TransactionID, TransactionDT AS dt, CAST(TransactionAmt AS DOUBLE) AS amount,
           CAST(CAST(card1 AS DOUBLE) AS BIGINT) AS card FROM train_transaction
    UNION ALL
    SELECT 'test', TransactionID, TransactionDT, CAST(TransactionAmt AS DOUBLE), CAST(CAST(card1 AS DOUBLE) AS BIGINT)
    FROM test_transaction
), t AS (SELECT DISTINCT * FROM both_splits)
SELECT a.dataset_split, a.TransactionID, COUNT(b.dt) AS earlier_count, AVG(b.amount) AS earlier_mean_amount,
       a.dt - MAX(b.dt) AS seconds_since_last, COUNT(*) FILTER (WHERE b.dt >= a.dt - 86400) AS day_count,
       COALESCE(SUM(b.amount) FILTER (WHERE b.dt >= a.dt - 86400), 0) AS day_amount
FROM t a LEFT JOIN t b ON a.card = b.card AND b.dt < a.dt
GROUP BY a.dataset_split, a.TransactionID, a.dt
"""


def card_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What each transaction's card did before it, over both splits as one time line."""
    extracts = open_extracts(spark, root)
    spec = extracts.spec
    columns = [spec.key, spec.time, "TransactionAmt", "card1"]
    facts = reduce(DataFrame.unionByName, [
        assemble.typed_fact(extracts, s, columns).select(*columns, assemble.tag_split(s, spec.split_col)) for s in spec.splits])
    return history.earlier_activity(facts, [spec.split_col, spec.key], "card1", spec.time, "TransactionAmt")


def category_label_history(spark: SparkSession, root: str) -> DataFrame:
    """For each category value and day, the fraud rate known from earlier days."""
    counts = values.daily_category_counts(open_extracts(spark, root), CODES)
    return history.earlier_label_rate(counts, ["column_name", "value"])


def split_distribution_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model input's values have moved from the labelled to the unlabelled split."""
    extracts = open_extracts(spark, root)
    return values.distribution_shift(extracts, values.model_inputs(extracts))


def model_input_screening(spark: SparkSession, root: str) -> DataFrame:
    """Which model inputs are empty together, and how well each alone tells fraud from other transactions."""
    extracts = open_extracts(spark, root)
    inputs = values.model_inputs(extracts)
    return values.null_blocks(extracts, inputs).join(values.ranking_quality(extracts, inputs), "i").select(
        "column_name", "null_block", "auc")


def column_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely each pair of numeric model inputs moves together, to find columns that repeat others."""
    extracts = open_extracts(spark, root)
    numbers = [c for c, t in values.model_inputs(extracts).items() if t in NUMERIC_TYPES]
    return correlation.pair_correlations(assemble.warehouse(extracts), numbers)


def text_value_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings that differ in case or white space only, each with the preferred one."""
    return values.spelling_variants(open_extracts(spark, root))
