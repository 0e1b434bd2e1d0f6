"""How often each value occurs in the warehouse, and what follows from that.

One count per column and value answers many questions: how far two splits are
apart, how well a column tells fraud from the rest, which spellings mean the
same.  Counts come from each extract's own cells, weighted by the number of
warehouse rows that hold them, so the full width is never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import NUMERIC_TYPES
from tallyframe.operators import profile
from tallyframe.operators.assemble import stack
from tallyframe.operators.columns import KEY, fact_cells, names_of, side_cells
from tallyframe.operators.marks import key_marks, maybe_among
from tallyframe.operators.running import totals_before
from tallyframe.session import shared_dir
from tallyframe.sources.extracts import Extracts

COUNTS = ("n", "n_labeled", "n_positive")
DERIVED_TYPES = {"hour_slot": "INTEGER", "day_index": "INTEGER"}


def column_kinds(extracts: Extracts, without: Sequence[str] = ()) -> dict[str, str]:
    """Declared type of each warehouse column, in the warehouse's order."""
    spec = extracts.spec
    of_facts, of_sides = names_of(extracts)
    derived = list(spec.derived_columns)
    order = [c for c in of_facts if c not in derived] + [spec.flag_col] + of_sides + derived
    types = extracts.declared_types(spec.fact_source) | extracts.declared_types(spec.side_source) | DERIVED_TYPES | {
        spec.split_col: "VARCHAR", spec.flag_col: "BOOLEAN"}
    return {c: types[c] for c in order if c not in without}


def model_inputs(extracts: Extracts) -> dict[str, str]:
    """The warehouse columns that a model may read: all but key, time, label, split and day."""
    spec = extracts.spec
    return column_kinds(extracts, (spec.key, spec.time, spec.label, spec.split_col, "day_index"))


def _sums(weight: Column, label: Column) -> list[Column]:
    return [F.sum(weight).alias("n"), F.sum(F.when(label.isNotNull(), weight).otherwise(0)).alias("n_labeled"),
            F.sum(F.when(label == 1, weight).otherwise(0)).alias("n_positive")]


def _with_counts(rows: DataFrame, n: Column, label: Column) -> DataFrame:
    """Rows with the ``COUNTS`` of ``n`` warehouse rows each."""
    return rows.withColumns({"n": n, "n_labeled": F.when(label.isNotNull(), n).otherwise(0),
                             "n_positive": F.when(label == 1, n).otherwise(0)})


def weighted_rows(extracts: Extracts, split: str) -> tuple[DataFrame, DataFrame]:
    """A split's transactions, and its identity rows, with the ``COUNTS`` of warehouse rows that each one is part of."""
    spec = extracts.spec
    label = F.col(spec.label).cast("double")
    fact, side = fact_cells(extracts, split), side_cells(extracts, split)
    matches = side.groupBy(KEY).agg(F.count(F.lit(1)).alias("matches"))
    facts = fact.join(matches, KEY, "left").withColumn(spec.flag_col, F.col("matches").isNotNull().cast("string"))
    facts = _with_counts(facts, F.coalesce("matches", F.lit(1)), label).drop("matches")
    rows = fact.groupBy(KEY, "day_index").agg(*_sums(F.lit(1), label))
    return facts, side.join(rows, KEY).withColumn(spec.split_col, F.lit(split))


def counted_facts(extracts: Extracts, split: str) -> list[DataFrame]:
    """A split's transactions with ``COUNTS`` that add up to those of ``weighted_rows``, without the match flag.

    Each transaction counts once as it is read.  Only those with several identity
    rows are joined, for the warehouse rows beyond the first.
    """
    fact, label = fact_cells(extracts, split), F.col(extracts.spec.label).cast("double")
    repeated = side_cells(extracts, split).groupBy(KEY).agg((F.count(F.lit(1)) - 1).alias("more")).where("more > 0")
    again = maybe_among(fact, key_marks(repeated, [KEY]), [KEY]).join(repeated, KEY)
    return [_with_counts(fact, F.lit(1).cast("bigint"), label), _with_counts(again, F.col("more"), label).drop("more")]


def value_counts(extracts: Extracts, columns: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """``COUNTS`` per column index ``i``, non-NULL cell ``v`` and ``by`` (split or day).

    Cells are text in a spelling that is the same exactly if the typed values
    are.  One that doesn't fit its type fails the job.
    """
    shared_dir(extracts.spark)  # counts are written before they are used more than once
    names = list(columns)
    of_sides, flag = set(names_of(extracts)[1]), {extracts.spec.flag_col}
    of_facts = set(names) - of_sides - flag
    cells = []
    for split in extracts.spec.splits:
        facts, sides = weighted_rows(extracts, split)
        for frame, given in (*[(f, of_facts) for f in counted_facts(extracts, split)], (facts, flag), (sides, of_sides)):
            at = [i for i, c in enumerate(names) if c in given]
            if at:
                own = profile.long_form(frame, [names[i] for i in at], "CAST({c} AS STRING)", keep=[*by, *COUNTS])
                place = F.element_at(F.array(*map(F.lit, at)), F.col("i") + 1)
                cells.append(own.where("v IS NOT NULL").groupBy("i", "v", *by).agg(
                    *[F.sum(c).alias(c) for c in COUNTS]).withColumn("i", place))
    # Every distinct cell is parsed once; spellings such as 315 and 315.0 then count together.
    typed = profile.cell_values(stack(cells), names, columns, keep=[*by, *COUNTS])
    return typed.groupBy("i", "v", *by).agg(*[F.sum(c).alias(c) for c in COUNTS])


def row_totals(extracts: Extracts, by: Sequence[str] = ()) -> DataFrame:
    """``COUNTS`` of all warehouse rows, by split or day."""
    return stack([weighted_rows(extracts, s)[0].select(*by, *COUNTS) for s in extracts.spec.splits]).groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in COUNTS])


def layout_frame(extracts: Extracts, columns: dict[str, str]) -> DataFrame:
    rows = [(i, c, t in NUMERIC_TYPES, t == "VARCHAR") for i, (c, t) in enumerate(columns.items())]
    return extracts.spark.createDataFrame(rows, "i int, column_name string, numeric boolean, textual boolean")


def distribution_shift(extracts: Extracts, columns: dict[str, str]) -> DataFrame:
    """How far the values of two splits are apart, per column, from 0 to 1; and how often each split has none.

    Numbers: the greatest distance between the cumulative shares.  Other
    columns: half the sum of all differences in share.
    """
    spec = extracts.spec
    first, second = spec.splits
    layout = layout_frame(extracts, columns)
    counts = value_counts(extracts, columns, [spec.split_col]).groupBy("i", "v").agg(*[
        F.sum(F.when(F.col(spec.split_col) == s, F.col("n")).otherwise(0)).alias(k) for k, s in (("one", first), ("two", second))])
    counts = counts.checkpoint()
    totals = counts.groupBy("i").agg(F.sum("one").alias("all_one"), F.sum("two").alias("all_two"))
    shares = lambda one, two: F.abs(F.try_divide(one, F.col("all_one")) - F.try_divide(two, F.col("all_two")))
    numbers = counts.join(layout.where("numeric").select("i"), "i").select("i", F.col("v").cast("double").alias("x"), "one", "two")
    running = totals_before(numbers, ["i"], ["x"], ["one", "two"]).join(totals, "i")
    apart = running.groupBy("i").agg(F.max(shares(F.col("before_one") + F.col("one"), F.col("before_two") + F.col("two"))).alias("shift"))
    others = counts.join(layout.where("NOT numeric").select("i"), "i").join(totals, "i").groupBy("i").agg(
        (F.sum(shares(F.col("one"), F.col("two"))) / 2).alias("shift"))
    rows = row_totals(extracts, [spec.split_col]).agg(*[
        F.sum(F.when(F.col(spec.split_col) == s, F.col("n"))).alias(k) for k, s in (("rows_one", first), ("rows_two", second))])
    empty = lambda values, rows: (1 - F.coalesce(values, F.lit(0)) / F.col(rows)).cast("double")
    # One row of totals next to one row per column.
    return layout.join(totals, "i", "left").join(apart.union(others), "i", "left").join(F.broadcast(rows), F.lit(True)).select(
        "column_name", empty(F.col("all_one"), "rows_one").alias(f"{first}_null_share"),
        empty(F.col("all_two"), "rows_two").alias(f"{second}_null_share"), F.col("shift").cast("double").alias("shift"))


def ranking_quality(extracts: Extracts, columns: dict[str, str]) -> DataFrame:
    """AUC per column: how likely a positive row has a larger value than a negative one, equal values counting half.

    From the counts of each distinct value: a value's positives win over all
    negatives below it.  Text columns have none, nor have columns without values
    for either label.
    """
    layout = layout_frame(extracts, columns)
    counts = value_counts(extracts, columns).join(layout.where("NOT textual").select("i", "numeric"), "i").where("n_labeled > 0")
    value = F.when(F.col("numeric"), F.col("v").try_cast("double")).otherwise((F.col("v") == "true").cast("double"))
    counts = counts.select("i", value.alias("x"), F.col("n_positive").alias("good"), (F.col("n_labeled") - F.col("n_positive")).alias("bad"))
    running = totals_before(counts, ["i"], ["x"], ["bad"])
    # Doubled, so that halves stay whole; decimals hold products of counts of any size.
    wins = F.sum((F.col("good") * (2 * F.col("before_bad") + F.col("bad"))).cast("decimal(38,0)"))
    scores = running.groupBy("i").agg(wins.alias("wins"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    auc = F.try_divide(F.col("wins").cast("double"), 2.0 * F.col("good") * F.col("bad"))
    return layout.join(scores, "i", "left").select("i", "column_name", auc.alias("auc"))


def null_blocks(extracts: Extracts, columns: dict[str, str]) -> DataFrame:
    """For each column the first one that is NULL in exactly the same warehouse rows.

    Only masks of NULL cells are joined.  Columns are compared by 128 bits
    summed over all distinct masks in which they are NULL.
    """
    spec = extracts.spec
    names, of_sides = list(columns), names_of(extracts)[1]
    own, other = [c for c in names if c not in of_sides], [c for c in names if c in of_sides]
    masks = []
    for split in spec.splits:
        fact, side = fact_cells(extracts, split).withColumn(spec.flag_col, F.lit(True)), side_cells(extracts, split)
        missing = F.array(*[F.lit((1 << len(other[k:k + 63])) - 1) for k in range(0, len(other), 63)])
        masks.append(fact.select(KEY, profile.null_mask(own).alias("own")).join(
            side.select(KEY, profile.null_mask(other).alias("other")), KEY, "left").select("own", F.coalesce("other", missing).alias("other")))
    patterns = stack(masks).distinct().withColumn("h", F.xxhash64("own", "other")).withColumn("g", F.xxhash64(F.lit(1), "own", "other"))
    bits = lambda array, n: f"filter(sequence(0, {n - 1}), i -> (shiftright({array}[CAST(i div 63 AS INT)], i % 63) & 1L) = 1L)"
    cells = patterns.selectExpr("h", "g", f"explode(concat({bits('own', len(own))}, transform({bits('other', len(other))}, i -> i + {len(own)}))) AS k")
    prints = cells.groupBy("k").agg(F.sum(F.col("h").cast("decimal(38,0)")).alias("h"), F.sum(F.col("g").cast("decimal(38,0)")).alias("g"))
    place = extracts.spark.createDataFrame([(k, names.index(c), c) for k, c in enumerate(own + other)], "k int, i int, column_name string")
    known = place.join(prints, "k", "left").select("i", "column_name", F.struct("h", "g").alias("print"))
    first = known.groupBy("print").agg(F.min(F.struct("i", F.col("column_name").alias("null_block"))).alias("first"))
    return known.join(first, "print").select("i", F.col("first.null_block").alias("null_block"))


def spelling_variants(extracts: Extracts) -> DataFrame:
    """Text values that differ in case or white space only, each with the spelling most rows have.

    White space is space, tab, line feed and carriage return.  Of spellings with
    equally many rows, the first in code point order is preferred.
    """
    texts = {c: t for c, t in column_kinds(extracts, (extracts.spec.split_col,)).items() if t == "VARCHAR"}
    counts = value_counts(extracts, texts).select("i", F.col("v").alias("spelling"), F.col("n").cast("bigint").alias("n_rows"), F.lower(F.regexp_replace(
        F.regexp_replace("v", r"^[ \t\n\r]+|[ \t\n\r]+\z", ""), r"[ \t\n\r]+", " ")).alias("plain")).checkpoint()
    groups = counts.groupBy("i", "plain").agg(F.count(F.lit(1)).alias("spellings"), F.min(F.struct(
        (-F.col("n_rows")).alias("rank"), F.col("spelling").alias("preferred"))).alias("best")).where("spellings > 1")
    return counts.join(groups, ["i", "plain"]).join(layout_frame(extracts, texts), "i").select(
        "column_name", "spelling", "n_rows", "best.preferred")


def daily_category_counts(extracts: Extracts, codes: Sequence[str]) -> DataFrame:
    """``COUNTS`` per category column, value (NULL included) and day, over all splits together.

    Categories are all text and boolean columns but the split, and the named integer ``codes``.
    """
    categories = {c: t for c, t in column_kinds(extracts, (extracts.spec.split_col,)).items() if t in ("VARCHAR", "BOOLEAN") or c in codes}
    layout = layout_frame(extracts, categories)
    known = value_counts(extracts, categories, ["day_index"]).checkpoint()
    # What a day's values leave of its rows is NULL.
    filled = known.groupBy("i", "day_index").agg(*[F.sum(c).alias(f"with_{c}") for c in COUNTS])
    days = row_totals(extracts, ["day_index"])
    every = days.crossJoin(F.broadcast(layout.select("i")))  # one row per column, of which there are few
    empty = every.join(filled, ["i", "day_index"], "left").select("i", F.lit(None).cast("string").alias("v"), "day_index", *[
        (F.col(c) - F.coalesce(f"with_{c}", F.lit(0))).alias(c) for c in COUNTS]).where("n > 0")
    # Whole numbers were compared as doubles.
    value = F.when(F.col("numeric"), F.col("v").cast("double").cast("bigint").cast("string")).otherwise(F.col("v"))
    return known.select(*empty.columns).union(empty).join(layout, "i").select(
        "column_name", value.alias("value"), "day_index", *COUNTS)
