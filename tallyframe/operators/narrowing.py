"""Profile-driven column typing.

From a numeric profile (min, max, wholeness per column) the ladder picks the
narrowest safe type per column; the results summarise what narrowing
changes, estimate the logical memory saving, rewrite a table with the
chosen types and prove that the rewrite loses no value.  Recommendations
are one row per column, so where a projection must be built from them they
are brought to the driver: their size is bounded by the table's width, not
its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import ladder
from tallyframe.functions.cells import NUMERIC_TYPES
from tallyframe.functions.cells import quoted
from tallyframe.operators.profile import counted_cells, inferred_kind, long_form


def layout_profile(profile: DataFrame, layout: DataFrame, source: str) -> DataFrame:
    """A numeric profile with one row for every numeric column of the declared layout.

    ``layout`` has ``source, position, column_name, logical_type``.  Columns
    that ``profile`` lacks, as they have no value, keep NULL statistics.
    """
    numeric = layout.where((F.col("source") == source) & F.col("logical_type").isin(*NUMERIC_TYPES))
    return numeric.join(profile, "column_name", "left").select(
        F.col("source"), F.col("position"), F.col("column_name"), F.col("logical_type"),
        "min_value", "max_value", "all_whole", F.coalesce("n_values", F.lit(0)).alias("n_values"))


def recommend_types(profile: DataFrame) -> DataFrame:
    """Recommended logical type and its Spark storage type, next to the declared type."""
    rec = ladder.recommend(F.col("min_value"), F.col("max_value"), F.col("all_whole"))
    return profile.select(
        "source", "column_name", F.col("position").cast("int").alias("position"),
        F.col("logical_type").alias("declared_type"), rec.alias("recommended_type"),
    ).withColumn("stored_type", ladder.stored_type(F.col("recommended_type")))


def all_null_columns(recommendations: DataFrame) -> DataFrame:
    """Numeric columns with no value at all: candidates to drop."""
    return recommendations.where(F.col("recommended_type") == "ALL_NULL").select(
        "source", "position", "column_name")


def type_histogram(layout: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Columns per type before (declared) and after (recommended) narrowing.

    Each type lists up to six of its columns with the smallest positions, in
    position order.  The input is one row per column, so the lists are
    bounded by the table's width.
    """
    rec = recommendations.select("source", "column_name", "recommended_type")
    base = layout.select("source", "position", "column_name", "logical_type").join(
        rec, ["source", "column_name"], "left")
    stages = base.select(
        "source", "position", "column_name",
        F.inline(F.array(
            F.struct(F.lit("before").alias("stage"), F.col("logical_type").alias("type_name")),
            F.struct(F.lit("after").alias("stage"),
                     F.coalesce("recommended_type", "logical_type").alias("type_name")),
        )),
    )
    return stages.groupBy("source", "stage", "type_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("column_count"),
        F.slice(F.array_sort(F.collect_list(F.struct("position", "column_name"))), 1, 6)
        .getField("column_name").alias("first_columns"),
    )


def footprint(recommendations: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Bytes of the numeric columns at 8 each against the recommended widths.

    ``row_counts`` has ``source, rows``.  A logical estimate: Spark shuffles
    and Parquet encode small integers differently, hence the separate
    Spark-width figure where the 0..255 type takes two bytes.
    """
    per_source = recommendations.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("numeric_columns"),
        F.sum(ladder.logical_width(F.col("recommended_type"))).cast("bigint").alias("tuned_bytes_per_row"),
        F.sum(ladder.spark_width(F.col("recommended_type"))).cast("bigint").alias("spark_bytes_per_row"),
    )
    joined = row_counts.join(per_source, "source", "left")
    n = F.coalesce("numeric_columns", F.lit(0)).cast("bigint")
    tuned = F.coalesce("tuned_bytes_per_row", F.lit(0)).cast("bigint")
    spark_b = F.coalesce("spark_bytes_per_row", F.lit(0)).cast("bigint")
    return joined.select(
        "source", n.alias("numeric_columns"), F.col("rows").cast("bigint").alias("rows"),
        (n * 8).cast("bigint").alias("naive_bytes_per_row"), tuned.alias("tuned_bytes_per_row"),
        spark_b.alias("spark_bytes_per_row"),
    ).select(
        "*",
        (F.col("naive_bytes_per_row") * F.col("rows") / 1e9).alias("naive_gb"),
        (F.col("tuned_bytes_per_row") * F.col("rows") / 1e9).alias("tuned_gb"),
        F.when(F.col("numeric_columns") > 0,
               100 * (1 - F.col("tuned_bytes_per_row") / F.col("naive_bytes_per_row"))).alias("saving_pct"),
    )


def _plan(recommendations: DataFrame, source: str) -> dict[str, str]:
    rows = recommendations.where(F.col("source") == source).select("column_name", "recommended_type").collect()
    return {r[0]: r[1] for r in rows}


def narrow_table(df: DataFrame, recommendations: DataFrame, source: str) -> DataFrame:
    """``df`` with every profiled numeric column cast to its recommended storage type.

    All-NULL columns are dropped; other columns pass through in order.
    """
    plan = _plan(recommendations, source)
    cols = []
    for name in df.columns:
        rec = plan.get(name)
        if rec == "ALL_NULL":
            continue
        if rec is None:
            cols.append(quoted(name))
        else:
            cols.append(f"CAST({quoted(name)} AS {ladder.RECOMMENDED_STORED[rec]}) AS {quoted(name)}")
    return df.selectExpr(*cols)


def changed_sql(v: str, recommended: str) -> str:
    """SQL: whether double value ``v`` fails, vanishes or changes when stored as ``recommended``."""
    if recommended == "DOUBLE":
        return "false"
    if recommended == "ALL_NULL":
        return f"{v} IS NOT NULL"
    back = f"try_cast(try_cast({v} AS {ladder.RECOMMENDED_STORED[recommended]}) AS DOUBLE)"
    bad = f"{back} IS NULL OR {back} != {v}"
    if recommended == "UTINYINT":
        bad += f" OR {v} < 0 OR {v} > 255"
    return f"({v} IS NOT NULL AND ({bad}))"


def roundtrip_check(df: DataFrame, recommendations: DataFrame, source: str) -> DataFrame:
    """Per profiled column, the values of a typed table that storage in the recommended type would change."""
    plan = _plan(recommendations, source)
    names = [n for n in df.columns if n in plan]
    if not names:
        return roundtrip_of_counts(df.sparkSession.createDataFrame([], "column_name string, v double, n bigint"), recommendations, source)
    cells = counted_cells(long_form(df, names, "CAST({c} AS DOUBLE)"))
    return roundtrip_of_counts(cells.select(
        F.element_at(F.array(*map(F.lit, names)), F.col("i") + 1).alias("column_name"), "v", "n"), recommendations, source)


def roundtrip_of_counts(counts: DataFrame, recommendations: DataFrame, source: str) -> DataFrame:
    """``roundtrip_check`` from a table's distinct numbers: ``column_name``, ``v`` and its number of cells ``n``.

    Each distinct number is stored and read back once.
    """
    rec = recommendations.where(F.col("source") == source)
    branches = " ".join(f"WHEN '{t}' THEN {changed_sql('v', t)}" for t in [*ladder.RECOMMENDED_STORED, "ALL_NULL"])
    changed = counts.join(F.broadcast(rec.select("column_name", "recommended_type")), "column_name").where(
        f"CASE recommended_type {branches} END").groupBy("column_name").agg(F.sum("n").alias("n"))
    return rec.join(changed, "column_name", "left").select(
        "source", "column_name", "recommended_type",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("changed_values"),
    ).withColumn("passed", F.col("changed_values") == 0)


def split_type_drift(per_split: DataFrame, layout: DataFrame, source: str, split_col: str,
                     labelled: str, other: str) -> DataFrame:
    """Type each split alone would choose, the union's choice, and whether the
    labelled split's choice holds every value of the other split.

    ``per_split`` is a numeric profile with one row per split and column.
    """
    numeric = layout.where((F.col("source") == source) & F.col("logical_type").isin(*NUMERIC_TYPES))

    def pick(split: str, field: str):
        return F.first(F.when(F.col(split_col) == split, F.col(field)), ignorenulls=True)

    stats = per_split.groupBy("column_name").agg(
        pick(labelled, "min_value").alias("a_min"), pick(labelled, "max_value").alias("a_max"),
        pick(labelled, "all_whole").alias("a_whole"),
        pick(other, "min_value").alias("b_min"), pick(other, "max_value").alias("b_max"),
        pick(other, "all_whole").alias("b_whole"),
        F.coalesce(F.sum(F.when(F.col(split_col) == other, F.col("n_values"))), F.lit(0)).alias("b_n"),
        F.min("min_value").alias("u_min"), F.max("max_value").alias("u_max"),
        F.bool_and("all_whole").alias("u_whole"),
    )
    joined = numeric.select("position", "column_name").join(stats, "column_name", "left")
    train_type = ladder.recommend(F.col("a_min"), F.col("a_max"), F.col("a_whole"))
    return joined.select(
        "column_name",
        train_type.alias("train_type"),
        ladder.recommend(F.col("b_min"), F.col("b_max"), F.col("b_whole")).alias("test_type"),
        ladder.recommend(F.col("u_min"), F.col("u_max"), F.col("u_whole")).alias("union_type"),
        ladder.holds(train_type, F.col("b_min"), F.col("b_max"), F.col("b_whole"),
                     F.coalesce(F.col("b_n"), F.lit(0))).alias("train_type_fits_test"),
    )


def inferred_recommendations(profile: DataFrame, positions: DataFrame) -> DataFrame:
    """Chosen type per column from a ``text_profile`` (inference plus ladder).

    Boolean and text columns keep BOOLEAN or VARCHAR; numeric ones go down
    the ladder.  ``positions`` maps ``column_name`` to ``position``.
    """
    kind = inferred_kind()
    rung = ladder.recommend(F.col("min_value"), F.col("max_value"), F.col("all_whole"))
    chosen = (
        F.when(F.col("inferred_type") == "boolean", F.lit("BOOLEAN"))
        .when(F.col("inferred_type") == "string", F.lit("VARCHAR"))
        .otherwise(rung)
    )
    return (
        positions.join(profile, "column_name", "left")
        .withColumn("inferred_type", kind)
        .withColumn("chosen_type", chosen)
    )


