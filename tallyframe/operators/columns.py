"""Statistics of every warehouse column without building the warehouse.

A transaction's values are in the warehouse once or more, whatever its
identity rows hold, and an identity row's values are there if its key has a
transaction.  So the statistics need the cells of each extract, and of the
other extract its keys only; the full width is never joined.  Cells stay text
until few of them are left to check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.cells import quoted, typed_cell_sql
from tallyframe.functions.time import day_index, hour_slot
from tallyframe.operators import profile
from tallyframe.operators.assemble import conformed_side, enrich, fact_layout, side_layout, stack, tag_split
from tallyframe.sources.extracts import Extracts

KEY = "_join_key"


def _typed(raw: DataFrame, name: str, types: dict[str, str]) -> Column:
    return F.expr(typed_cell_sql(name, raw.schema[name].dataType, types[name]))


def fact_cells(extracts: Extracts, split: str) -> DataFrame:
    """A split's transactions with the typed key as ``KEY`` and all warehouse columns that need no identity rows."""
    spec = extracts.spec
    raw, types = extracts.fact(split), extracts.declared_types(spec.fact_source)
    labelled = spec.is_labelled(split) and spec.label in raw.columns
    time = _typed(raw, spec.time, types)
    return raw.select(
        _typed(raw, spec.key, types).alias(KEY), *[F.col(quoted(n)) for n, _ in fact_layout(extracts)],
        (F.col(spec.label) if labelled else F.lit(None)).cast("string").alias(spec.label),
        tag_split(split, spec.split_col), hour_slot(time), day_index(time))


def side_cells(extracts: Extracts, split: str) -> DataFrame:
    """A split's identity rows with the typed key as ``KEY`` and all identity attributes."""
    spec = extracts.spec
    raw, types = conformed_side(extracts.side(split), spec), extracts.declared_types(spec.side_source)
    return raw.select(_typed(raw, spec.key, types).alias(KEY), *[
        F.col(quoted(n)) if n in raw.columns else F.lit(None).cast("string").alias(n) for n, _ in side_layout(extracts)])


def null_counts(extracts: Extracts) -> DataFrame:
    """NULLs of every warehouse column, and the warehouse's rows.

    A typed cell is NULL exactly if the extract's cell is, so no cell is
    parsed.  Only keys and the masks of NULL cells are shuffled.
    """
    spec = extracts.spec
    facts, sides = [], []
    for split in spec.splits:
        fact = fact_cells(extracts, split).withColumn(spec.flag_col, F.lit(True))  # never NULL
        side = side_cells(extracts, split)
        for own, other, out in ((fact, side, facts), (side, fact, sides)):
            names = [c for c in own.columns if c != KEY]
            matches = other.groupBy(KEY).agg(F.count(F.lit(1)).alias("matches"))
            masks = own.select(KEY, profile.null_mask(names).alias("nulls"))
            # A transaction without identity rows stays; an identity row without transactions doesn't.
            out.append(masks.join(matches, KEY, "left" if own is fact else "inner").select(
                "nulls", F.coalesce("matches", F.lit(1)).alias("weight")))
    of_facts = profile.count_nulls(stack(facts), [*names_of(extracts)[0], spec.flag_col])
    of_sides = profile.count_nulls(stack(sides), names_of(extracts)[1])
    # Warehouse rows without a value from an identity row are NULL in its columns.  One row per column from here on.
    rows = F.max("row_count").over(Window.partitionBy(F.lit(0)))
    return of_facts.select("column_name", "null_count", "row_count", F.lit(None).cast("bigint").alias("filled")).union(
        of_sides.select("column_name", F.lit(None), F.lit(None), F.col("row_count") - F.col("null_count"))).select(
        "column_name", F.coalesce("null_count", rows - F.col("filled")).alias("null_count"), rows.alias("row_count"))


def names_of(extracts: Extracts) -> tuple[list[str], list[str]]:
    """Warehouse columns that transactions give, and those that identity rows give."""
    spec = extracts.spec
    return ([n for n, _ in fact_layout(extracts)] + [spec.label, spec.split_col, "hour_slot", "day_index"],
            [n for n, _ in side_layout(extracts)])


def warehouse_cells(extracts: Extracts) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Cells ``i`` and ``v`` that hold every value of each warehouse column, the columns' names, and their types.

    Cells are text.  How often a value occurs is not that of the warehouse.
    """
    spec = extracts.spec
    of_facts, of_sides = names_of(extracts)
    names = of_facts + of_sides + [spec.flag_col]
    cells = []
    for split in spec.splits:
        fact, side = fact_cells(extracts, split), side_cells(extracts, split)
        flags = enrich(fact.select(KEY), side.select(KEY).distinct(), KEY, spec.flag_col)
        known = side.join(fact.select(KEY), KEY, "left_semi")
        for frame, columns in ((fact, of_facts), (known, of_sides), (flags, [spec.flag_col])):
            cells.append(profile.long_form(frame, columns, "CAST({c} AS STRING)", first=names.index(columns[0])))
    types = extracts.declared_types(spec.fact_source) | extracts.declared_types(spec.side_source) | {
        spec.split_col: "VARCHAR", spec.flag_col: "BOOLEAN", "hour_slot": "INTEGER", "day_index": "INTEGER"}
    return stack(cells).where(F.col("v").isNotNull()), names, {n: types[n] for n in names}


def distinct_counts(extracts: Extracts) -> DataFrame:
    """Exact number of distinct values of every warehouse column; each distinct cell is checked and parsed once."""
    cells, names, types = warehouse_cells(extracts)
    return profile.count_distinct(profile.cell_values(cells.distinct(), names, types), names)


def approx_distinct_counts(extracts: Extracts) -> DataFrame:
    """Estimated number of distinct values of every warehouse column; each distinct cell is checked and parsed once."""
    cells, names, types = warehouse_cells(extracts)
    return profile.estimate_distinct(profile.cell_values(cells.distinct(), names, types), names)
