"""Column profiles of wide tables, computed in long form.

A wide table's statistics could be one aggregate with three expressions per
column, but a projection of a thousand aggregates gets no whole-stage code
generation.  Here each row is turned into ``(column index, value)`` pairs
with ``posexplode``, and one ``groupBy`` on the index computes every column's
statistics.  Partial aggregation runs before the shuffle, so only one small
buffer per column and partition crosses the network however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.cells import (
    NUMBER_TEXT, NUMERIC_TYPES, any_violation_sql, comparable_cell_sql, quoted, sql_string)

#: Columns that one scan of a wide table reads.  Spark generates code for whole stages of up to 100 columns.
PIECE_COLUMNS = 90
#: Spark sorts its input when sketches of more than 128 groups are built at once.
SKETCH_GROUPS = 100


def _name_of(index: Column, names: Sequence[str]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + 1)


def _pieces(df: DataFrame, columns: Sequence[str]) -> list[Sequence[str]]:
    """The columns in parts that are cheaper to read one after the other than together."""
    # Other files than Parquet would be parsed whole for every part.
    if len(columns) <= PIECE_COLUMNS or not all(f.endswith(".parquet") for f in df.inputFiles()):
        return [columns]
    return [columns[k:k + PIECE_COLUMNS] for k in range(0, len(columns), PIECE_COLUMNS)]


def long_form(df: DataFrame, columns: Sequence[str], value: str, keep: Sequence[str] = (), first: int = 0) -> DataFrame:
    """One row per (row, column) pair: ``i`` (column index, counted from ``first``) and ``v``.

    ``value`` is a SQL template with ``{c}`` for the quoted column, such as
    ``"CAST({c} AS DOUBLE)"``, and has one type for all columns.  Built as one
    SQL expression, so planning stays fast for hundreds of columns.  A wide
    Parquet table is read in pieces of some columns each, so ``df`` should need
    no costly step before.
    """
    kept = [quoted(k) for k in keep]
    frames = []
    for piece in _pieces(df, columns):
        # A projection of its own packs the row, so that what follows is narrow enough for whole-stage code generation.
        packed = df.selectExpr(*kept, f"array({', '.join(value.format(c=quoted(c)) for c in piece)}) AS _cells")
        cells = packed.selectExpr(*kept, "posexplode(_cells) AS (i, v)")
        frames.append(cells.selectExpr(*kept, f"i + {first} AS i", "v") if first else cells)
        first += len(piece)
    return reduce(DataFrame.union, frames)


def counted_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Long-form cells with each distinct one once and ``n``, how often it occurs, so that costly checks see few."""
    return cells.groupBy(*by, "i", "v").agg(F.count(F.lit(1)).alias("n"))


def numeric_profile(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Min, max and wholeness of each numeric column, NULLs ignored, in one pass.

    Values are compared as doubles.  ``all_whole`` uses ``v % 1 = 0``, which
    is false for NaN and the infinities and, unlike a floor comparison, true
    for whole values beyond 64 bits.  A column without values has no row
    here; callers left-join the layout to report it with NULLs.  ``by``
    groups the profile further (for example per split).
    """
    if not columns:
        schema = ", ".join([f"`{b}` string" for b in by] + [
            "column_name string", "min_value double", "max_value double", "all_whole boolean", "n_values bigint"])
        return df.sparkSession.createDataFrame([], schema)
    pairs = long_form(df, columns, "CAST({c} AS DOUBLE)", keep=by).where(F.col("v").isNotNull())
    return (
        pairs.groupBy(*by, "i")
        .agg(
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
            F.bool_and(F.col("v") % 1 == 0).alias("all_whole"),
            F.count(F.lit(1)).alias("n_values"),
        )
        .select(*by, _name_of(F.col("i"), columns).alias("column_name"),
                "min_value", "max_value", "all_whole", "n_values")
    )


def _checked(cells: DataFrame, columns: Sequence[str], types: dict[str, str], result: str, keep: Sequence[str] = ()) -> DataFrame:
    """Long-form text cells ``i`` and ``v``, each ``v`` replaced by ``result``; one that doesn't fit its type fails the job.

    One expression that looks up its column's limits does the work of hundreds.
    ``result`` is SQL that may use ``v``, its double parse ``d``, and
    ``{logical}`` for the column's declared type.
    """
    name, logical = (f"element_at(array({', '.join(map(sql_string, texts))}), i + 1)" for texts in (columns, [types[c] for c in columns]))
    reason = any_violation_sql("v", logical, "d", {types[c] for c in columns})
    kept = [quoted(k) for k in keep]
    return cells.selectExpr(*kept, "i", "v", "try_cast(v AS DOUBLE) AS d").selectExpr(
        *kept, "i", f"CASE WHEN {reason} IS NULL THEN {result.format(logical=logical)} "
                    f"ELSE raise_error(concat('cell of column ', {name}, ' does not fit ', {logical}, ': ', v)) END AS v")


def cell_values(cells: DataFrame, columns: Sequence[str], types: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Long-form text cells with each ``v`` in a spelling that is the same exactly if the typed values are."""
    return _checked(cells, columns, types, comparable_cell_sql("v", "{logical}", "d"), keep)


def number_counts(raw: DataFrame, types: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """The distinct numbers of an extract's numeric columns: ``column_name``, ``v`` and how many cells hold it, ``n``.

    Cells become ``(column index, text)`` pairs, and each distinct one is checked once.  A cell
    that doesn't fit its declared type fails the job, as in a typed scan.
    """
    columns = [c for c in raw.columns if types.get(c) in NUMERIC_TYPES]
    if not columns:
        return raw.sparkSession.createDataFrame([], ", ".join([f"`{b}` string" for b in by] + ["column_name string", "v double", "n bigint"]))
    cells = long_form(raw, columns, "CAST({c} AS STRING)", keep=by).where(F.col("v").isNotNull())
    return _checked(counted_cells(cells, by), columns, types, "d", [*by, "n"]).select(
        *by, _name_of(F.col("i"), columns).alias("column_name"), "v", "n")


def profile_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The profile of ``numeric_profile`` from ``number_counts``."""
    return counts.groupBy(*by, "column_name").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.bool_and(F.col("v") % 1 == 0).alias("all_whole"),
        F.sum("n").alias("n_values"))


def cell_profile(raw: DataFrame, types: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """The profile of ``numeric_profile`` straight from an extract's cells, see ``number_counts``."""
    return profile_of_counts(number_counts(raw, types, by), by)


def merged_profiles(profiles: list[DataFrame]) -> DataFrame:
    """One profile of several files from the profiles of each."""
    stacked = profiles[0]
    for p in profiles[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("column_name").agg(
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.bool_and("all_whole").alias("all_whole"), F.sum("n_values").alias("n_values"))


def null_mask(columns: Sequence[str]) -> Column:
    """Array of 64-bit integers with one bit per column, set where the column is NULL; 63 bits of each are used."""
    words = [columns[k:k + 63] for k in range(0, len(columns), 63)]
    return F.expr("array(" + ", ".join(
        " | ".join(f"IF({quoted(c)} IS NULL, {1 << bit}L, 0L)" for bit, c in enumerate(word)) for word in words) + ")")


def row_digest(columns: Sequence[str]) -> tuple[Column, Column]:
    """128 bits for a row's values in these columns.  Hashes skip NULLs, so the places of the NULLs are hashed as well."""
    values = [null_mask(columns), *[F.col(quoted(c)) for c in columns]]
    return F.xxhash64(F.lit(0), *values), F.xxhash64(F.lit(1), *values)


def count_nulls(masks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs per column and the row count, from ``nulls`` (see ``null_mask``) and the rows' ``weight``.

    Rows are first grouped by which of their cells are NULL, which leaves few.
    """
    patterns = masks.groupBy("nulls").agg(F.sum("weight").alias("n"))
    # The marker -1 stands for the row itself.
    cells = patterns.selectExpr("n", f"""explode(concat(array(-1), filter(sequence(0, {len(columns) - 1}),
        i -> (shiftright(nulls[CAST(i div 63 AS INT)], i % 63) & 1L) = 1L))) AS i""")
    counts = cells.groupBy("i").agg(F.sum("n").alias("n"))
    # The frame has one row per column, so spreading the marker's count with a window over all of it is cheap.
    layout = masks.sparkSession.createDataFrame([(-1, None)] + list(enumerate(columns)), "i int, column_name string")
    with_total = layout.join(counts, "i", "left").withColumn(
        "row_count", F.max(F.when(F.col("i") == -1, F.col("n"))).over(Window.partitionBy(F.lit(0))))
    return with_total.where(F.col("i") >= 0).select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column of a table, and its row count."""
    return count_nulls(df.select(null_mask(df.columns).alias("nulls"), F.lit(1).alias("weight")), df.columns)


def comparable_text(c: str, data_type: T.DataType) -> str:
    """SQL for a text form of quoted column ``c`` equal exactly when the values are.

    Strings compare exactly; doubles compare by value, so negative and
    positive zero share one form.
    """
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return f"CAST(CASE WHEN {c} = 0 THEN 0.0D ELSE {c} END AS STRING)"
    return f"CAST({c} AS STRING)"


def _value_pairs(df: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = ", ".join(f"named_struct('i', {i}, 'v', {comparable_text(quoted(c), types[c])})"
                      for i, c in enumerate(df.columns))
    return df.selectExpr(f"inline(array({pairs}))").where(F.col("v").isNotNull())


def _per_column(counts: DataFrame, columns: Sequence[str], result: str, kind: str) -> DataFrame:
    """``n`` per column index as a column named ``result``; 0 for columns without a value."""
    layout = counts.sparkSession.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    return layout.join(counts, "i", "left").select("column_name", F.coalesce("n", F.lit(0)).cast(kind).alias(result))


def count_distinct(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values ``v`` per column index ``i``.

    Pairs are de-duplicated (map-side first), then counted per column.  The
    shuffle key is the pair, so one huge column still spreads over every
    partition.
    """
    return _per_column(values.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n")), columns, "distinct_count", "bigint")


def estimate_distinct(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimated number of distinct values ``v`` per column index ``i``, within about one percent.

    Each partition keeps one sketch per column (16 KB at most, far less for few
    values), and only sketches are shuffled.
    """
    lanes = range(-(-len(columns) // SKETCH_GROUPS))
    sketches = values.groupBy((F.col("i") % SKETCH_GROUPS).alias("place")).agg(F.array(*[
        F.expr(f"hll_sketch_estimate(hll_sketch_agg(xxhash64(v), 14) FILTER (WHERE i div {SKETCH_GROUPS} = {lane}))")
        for lane in lanes]).alias("estimates"))
    counts = sketches.select("place", F.posexplode("estimates").alias("lane", "n")).select(
        (F.col("lane") * SKETCH_GROUPS + F.col("place")).alias("i"), "n")
    return _per_column(counts, columns, "distinct_estimate", "double")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL values of every column of a typed table."""
    return count_distinct(_value_pairs(df), df.columns)


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimated number of distinct non-NULL values of every column of a typed table."""
    return estimate_distinct(_value_pairs(df), df.columns)


def text_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full-data type inference and numeric profile of every column, in one pass.

    Every cell is read as text (columns the source stores typed are cast to
    text).  Per column and ``by`` group, over non-empty cells: whether every
    cell is a boolean word (T, F, true, false in any case), an optionally
    signed integer literal, within 64 bits, or a decimal number, plus the min, max and
    wholeness of the numeric values and the count of non-empty cells.  A
    column without a non-empty cell gets no row.
    """
    columns = df.columns
    cells = long_form(df, columns, "CAST({c} AS STRING)", keep=by).where(F.col("v").isNotNull())
    number = F.when(F.col("v").rlike(NUMBER_TEXT), F.col("v").try_cast("double"))
    return counted_cells(cells, by).groupBy(*by, "i").agg(
        F.bool_and(F.lower("v").isin("t", "f", "true", "false")).alias("all_bool"),
        F.bool_and(F.col("v").rlike(r"^[+-]?[0-9]+\z")).alias("all_int"),
        F.bool_and(F.col("v").try_cast("bigint").isNotNull()).alias("all_64_bit"),
        F.bool_and(number.isNotNull()).alias("all_num"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        F.bool_and(number % 1 == 0).alias("all_whole"),
        F.sum("n").alias("n_cells"),
    ).select(*by, _name_of(F.col("i"), columns).alias("column_name"),
             "all_bool", "all_int", "all_64_bit", "all_num", "min_value", "max_value", "all_whole", "n_cells")


def inferred_kind() -> Column:
    """Inferred type from a ``text_profile`` row.

    ``boolean`` if every non-empty cell is a boolean word; else ``bigint`` if
    every one is an integer literal; else ``double`` if every one is a
    decimal number; else ``string``.  No non-empty cell gives ``string``;
    integer columns the source stores typed are ``bigint``.
    """
    return (
        F.when(F.col("n_cells").isNull(), F.lit("string"))
        .when(F.col("all_bool"), F.lit("boolean"))
        .when(F.col("all_int"), F.lit("bigint"))
        .when(F.col("all_num"), F.lit("double"))
        .otherwise(F.lit("string"))
    )

