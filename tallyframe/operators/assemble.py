"""Typed scans, enrichment and the warehouse layout.

The warehouse (``W``) is, per split, the typed transactions left-joined to
that split's typed identity rows on the key, with the label aligned, a split
tag, a match flag and two relative-time features; the splits are then
stacked by name.  Joining within each split keeps equal keys of different
splits apart.  No join is forced to broadcast: the identity table grows with
the transactions, so the planner and adaptive execution pick the strategy
from real sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.batches import PACKED_TYPES, batch_typer, packed_sql
from tallyframe.functions.cells import STORED_TYPE, needs_parse, parse_sql, quoted, typed_cell_sql
from tallyframe.functions.time import day_index, hour_slot
from tallyframe.operators.conform import canonical_names, normalize_columns, require_contract
from tallyframe.operators.marks import key_marks, maybe_among, surely_not_among
from tallyframe.sources.extracts import Extracts
from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec

MATCH_MARKER = "_identity_matched"


def typed_scan(raw: DataFrame, types: dict[str, str], columns: list[str] | None = None) -> DataFrame:
    """Bind declared types to an extract by column name.

    Every cell is checked as it is converted; a cell that does not fit its
    type fails the job.  Columns keep the file's order.  A column the layout
    does not declare is an error, since nothing could type it.  ``columns``
    limits the scan to the columns a job reads, as SQL expressions; the
    full-width scan, which the warehouse build writes, is typed in batches.
    """
    unknown = [c for c in raw.columns if c not in types]
    if unknown:
        raise ValueError(f"columns without a declared type: {unknown}")
    if columns is None:
        return _typed_in_batches(raw, types)
    wanted = set(columns)
    raw = raw.select(*[F.col(quoted(c)) for c in raw.columns if c in wanted])
    fields = {f.name: f.dataType for f in raw.schema.fields}
    parsed = {name: f"_parsed_{i}" for i, name in enumerate(raw.columns) if needs_parse(fields[name], types[name])}
    # Two projections: the first parses each numeric text cell once, the
    # second checks and casts it.  Catalyst keeps them apart because merging
    # would repeat the parse.
    staged = raw.selectExpr("*", *[f"{parse_sql(name)} AS {alias}" for name, alias in parsed.items()])
    return staged.selectExpr(*[
        f"{typed_cell_sql(name, fields[name], types[name], parsed.get(name))} AS {quoted(name)}"
        for name in raw.columns
    ])


def _typed_in_batches(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    texts = {f.name: types[f.name] for f in raw.schema if isinstance(f.dataType, T.StringType) and types[f.name] != "VARCHAR"}
    packs = [names for group in PACKED_TYPES if (names := [n for n, t in texts.items() if t in group])]
    packed = {n for names in packs for n in names}
    # Columns that the source stores typed, and plain text, need no parse.
    given = {f.name: quoted(f.name) if f.name in texts else typed_cell_sql(f.name, f.dataType, types[f.name]) for f in raw.schema}
    singles = [f"{sql} AS {quoted(name)}" for name, sql in given.items() if name not in packed]
    if not texts:
        return raw.selectExpr(*singles)
    schema = T.StructType([T.StructField(n, T.DataType.fromDDL(STORED_TYPE[types[n]])) for n in raw.columns])
    rows = raw.selectExpr(*singles, *[f"{packed_sql(names)} AS _packed_{i}" for i, names in enumerate(packs)])
    return rows.mapInArrow(batch_typer(raw.columns, texts, packs), schema)


def typed_fact(extracts: Extracts, split: str, columns: list[str] | None = None) -> DataFrame:
    """A split's transactions with declared types bound by header name."""
    spec = extracts.spec
    return typed_scan(extracts.fact(split), extracts.declared_types(spec.fact_source), columns)


def conformed_side(raw: DataFrame, spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Repair drifted identity headers and check the contract before any row is read."""
    require_contract(canonical_names(raw.columns, spec), spec)
    return normalize_columns(raw, spec)


def typed_side(extracts: Extracts, split: str, columns: list[str] | None = None) -> DataFrame:
    """A split's identity rows under canonical names with declared types."""
    spec = extracts.spec
    return typed_scan(conformed_side(extracts.side(split), spec), extracts.declared_types(spec.side_source), columns)


def align_label(df: DataFrame, label: str, label_type: str, present: bool) -> Column:
    """The label column: the split's own values, or a typed NULL (unknown, never 0)."""
    return (F.col(label) if present else F.lit(None)).cast(label_type).alias(label)


def tag_split(split: str, column: str) -> Column:
    """The split name as a constant column, never NULL."""
    return F.lit(split).alias(column)


def enrich(fact: DataFrame, side: DataFrame, key: str, flag: str) -> DataFrame:
    """Left outer equi-join on ``key`` adding a match flag.

    The flag is true whenever a side row matched, even one whose attributes
    are all NULL.  Orphan side rows vanish; repeated side keys multiply rows.
    """
    marked = side.withColumn(MATCH_MARKER, F.lit(True))
    return fact.join(marked, on=key, how="left").withColumn(
        flag, F.col(MATCH_MARKER).isNotNull()).drop(MATCH_MARKER)


def fact_layout(extracts: Extracts) -> list[tuple[str, str]]:
    """Declared transaction columns other than the label, as ``(name, logical_type)``."""
    spec = extracts.spec
    return [(n, t) for _, n, t in extracts.declared(spec.fact_source) if n != spec.label]


def side_layout(extracts: Extracts) -> list[tuple[str, str]]:
    spec = extracts.spec
    return [(n, t) for _, n, t in extracts.declared(spec.side_source) if n != spec.key]


def assemble_split(extracts: Extracts, split: str) -> DataFrame:
    """One split of the warehouse in the fixed layout.

    Transaction columns without the label in declared order, the label, the
    split tag, the match flag, the identity attributes in declared order,
    then ``hour_slot`` and ``day_index``.
    """
    spec = extracts.spec
    raw, types = extracts.fact(split), extracts.declared_types(spec.fact_source)
    missing = [n for n, _ in fact_layout(extracts) if n not in raw.columns]
    if missing:
        raise ValueError(f"{spec.fact_name(split)} lacks declared columns {missing}")
    side = typed_side(extracts, split)
    present = spec.is_labelled(split) and spec.label in raw.columns

    def in_layout(rows: DataFrame, side_columns: list[str]) -> DataFrame:
        return rows.select(
            *[F.col(f"`{n}`") for n, _ in fact_layout(extracts)],
            align_label(rows, spec.label, spec.label_type, present),
            tag_split(split, spec.split_col),
            F.col(spec.flag_col),
            *[(F.col(f"`{n}`") if n in side_columns else F.lit(None).cast(STORED_TYPE[t])).alias(n) for n, t in side_layout(extracts)],
            hour_slot(F.col(spec.time)),
            day_index(F.col(spec.time)),
        )

    # Most transactions have no identity row, and those needn't be shuffled at full width.
    marks = key_marks(typed_side(extracts, split, [spec.key]), [spec.key])
    joined = enrich(typed_scan(maybe_among(raw, marks, [spec.key]), types), side, spec.key, spec.flag_col)
    alone = typed_scan(surely_not_among(raw, marks, [spec.key]), types).withColumn(spec.flag_col, F.lit(False))
    return in_layout(joined, side.columns).union(in_layout(alone, []))


def stack(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def warehouse(extracts: Extracts) -> DataFrame:
    """The full warehouse ``W``: every split assembled, stacked by name."""
    return stack([assemble_split(extracts, s) for s in extracts.spec.splits])


def union_typed_facts(extracts: Extracts, columns: list[str] | None = None) -> DataFrame:
    """Typed transactions of every split stacked by name, tagged with the split.

    The label is aligned to a typed NULL for unlabelled splits.
    """
    spec = extracts.spec
    frames = []
    for split in spec.splits:
        fact = typed_fact(extracts, split, columns)
        present = spec.is_labelled(split) and spec.label in fact.columns
        others = [F.col(f"`{c}`") for c in fact.columns if c != spec.label]
        frames.append(fact.select(*others, align_label(fact, spec.label, spec.label_type, present),
                                  tag_split(split, spec.split_col)))
    return stack(frames)


def union_typed_sides(extracts: Extracts) -> DataFrame:
    """Typed identity rows of every split under canonical names, stacked by name.

    A column one file lacks is NULL in its rows.  Orphans and repeats stay.
    """
    return stack([typed_side(extracts, s) for s in extracts.spec.splits], allow_missing=True)


def weighted_facts(extracts: Extracts, columns: list[str] | None = None, empty: bool = False) -> DataFrame:
    """Transactions with how many warehouse rows each one becomes.

    Identity rows are first counted per key (partial aggregation runs before
    the shuffle), so a repeated key never multiplies rows here: ``weight`` is
    the number of matching identity rows, or 1 without a match.  Any count
    over the warehouse equals a sum of ``weight`` over this frame, which
    keeps the reports cheap even when one identity key is extremely hot.
    With ``empty``, ``empty_weight`` counts matched identity rows whose
    attributes are all NULL.
    """
    spec = extracts.spec
    frames = []
    wanted = list(dict.fromkeys((columns or []) + [spec.key, spec.time]))
    for split in spec.splits:
        fact = typed_fact(extracts, split, wanted + [spec.label])
        side = typed_side(extracts, split, None if empty else [spec.key])
        attrs = [c for c in side.columns if c != spec.key]
        all_null = reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in attrs]) if attrs else F.lit(True)
        side_keys = side.groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("_side_rows"),
            F.count_if(all_null).alias("_empty_rows"),
        )
        present = spec.is_labelled(split) and spec.label in fact.columns
        base = fact.select(*[F.col(f"`{c}`") for c in wanted if c != spec.label],
                           align_label(fact, spec.label, spec.label_type, present))
        joined = base.join(side_keys, on=spec.key, how="left")
        frames.append(joined.select(
            *[F.col(f"`{c}`") for c in base.columns],
            tag_split(split, spec.split_col),
            F.col("_side_rows").isNotNull().alias(spec.flag_col),
            F.coalesce(F.col("_side_rows"), F.lit(1)).alias("weight"),
            F.coalesce(F.col("_empty_rows"), F.lit(0)).alias("empty_weight"),
            hour_slot(F.col(spec.time)),
            day_index(F.col(spec.time)),
        ))
    return stack(frames)


def labelled_rows(extracts: Extracts, columns: list[str] | None = None) -> DataFrame:
    """One row per labelled warehouse row: key, requested columns, label and time features.

    The multiplication by repeated identity keys comes from a key-only join,
    which streams the matching rows instead of building them per transaction.
    """
    spec = extracts.spec
    frames = []
    wanted = list(dict.fromkeys((columns or []) + [spec.key, spec.time]))
    for split in spec.labelled_splits:
        fact = typed_fact(extracts, split, wanted + [spec.label]).where(F.col(spec.label).isNotNull())
        side = typed_side(extracts, split, [spec.key])
        joined = fact.join(side, on=spec.key, how="left")
        frames.append(joined.select(
            *[F.col(f"`{c}`") for c in wanted if c != spec.label],
            F.col(spec.label).cast(spec.label_type).alias(spec.label),
            hour_slot(F.col(spec.time)), day_index(F.col(spec.time)),
        ))
    return stack(frames)
