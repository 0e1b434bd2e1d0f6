"""What differs between two stored versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.cells import quoted
from tallyframe.operators.marks import key_marks, maybe_among
from tallyframe.operators.profile import row_digest
from tallyframe.session import shared_dir


def _bag(columns: Sequence[str]) -> list[Column]:
    """128 bits that two groups of rows share if they hold the same rows equally often, in any order."""
    return [F.sum(half.cast("decimal(38,0)")) for half in row_digest(columns)]


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys whose rows differ, with their number in each version and the columns that changed.

    Rows compare as bags over all columns, NULLs equal.  ``changed_columns`` is
    in the order of ``new``, and empty if a version lacks the key.  Only digests
    of each key are compared at first; cells are compared for keys that differ.
    Key columns are never NULL.
    """
    shared_dir(new.sparkSession)
    columns = new.columns
    if sorted(columns) != sorted(old.columns):
        raise ValueError(f"the versions have different columns: {sorted(set(columns) ^ set(old.columns))}")
    count = lambda df, side: df.groupBy(*key).agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.array(*_bag(columns)).alias(f"{side}_bag"))
    keys = count(old, "old").join(count(new, "new"), list(key), "full").where("NOT old_bag <=> new_bag OR NOT old_rows <=> new_rows").select(
        *key, F.coalesce("old_rows", F.lit(0)).alias("old_rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows")).checkpoint()
    changed = keys.where("old_rows > 0 AND new_rows > 0").select(*key)
    others = [c for c in columns if c not in key]
    cells = ", ".join(f"struct({i} AS i, xxhash64(0, {quoted(c)}) AS h, xxhash64(1, {quoted(c)}) AS g)" for i, c in enumerate(others))
    rows = old.select(*map(quoted, columns)).withColumn("_sign", F.lit(1)).union(new.withColumn("_sign", F.lit(-1)))
    # Only rows of keys that differ are shuffled at full width.  Joined by key, their cells are summed where they are.
    own = maybe_among(rows, key_marks(changed, key), key).join(changed, list(key), "left_semi").selectExpr(
        *map(quoted, key), "_sign AS n", f"inline(array({cells}))")
    sums = own.select(*key, "i", "n", *[(F.col("n") * F.col(c).cast("decimal(20,0)")).alias(c) for c in ("h", "g")])
    # Equal bags cancel out.
    differing = sums.groupBy(*key, "i").agg(*[F.sum(c).alias(c) for c in ("n", "h", "g")]).where(
        "n != 0 OR h != 0 OR g != 0").groupBy(*key).agg(F.array_sort(F.collect_list("i")).alias("at"))  # one entry per column at most
    names = F.transform("at", lambda i: F.element_at(F.array(*map(F.lit, others)), i + 1))
    return keys.join(differing, list(key), "left").select(
        *key, "old_rows", "new_rows", F.coalesce(names, F.array().cast("array<string>")).alias("changed_columns"))
