"""Chosen and rejected conversations as training pairs.

Both conversations of a pair start with the same turns.  These are rendered
once, as the prompt; what follows is rendered for either side, together with
the character ranges that a model should learn, which are the assistant's own
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """One side's turns in order, each as role and text."""
    turn = F.when(F.col("side") == side, F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def render(turns: Column) -> Column:
    """The turns as text, each behind a line with its role."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit("\n"))), "")


def learned_ranges(turns: Column, role: str = "assistant") -> Column:
    """Where in the rendered text the words of ``role`` are: start and end (exclusive) in characters."""
    none = F.array().cast("array<struct<start:int,stop:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("ranges"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(header(t))
        stop = begin + F.length(t["text"])
        one = F.array(F.struct(begin.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"), F.concat(state["ranges"], F.when(t["role"] == role, one).otherwise(none)).alias("ranges"))

    return F.aggregate(turns, start, add, lambda state: state["ranges"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that both tables have: prompt, and completion and learned ranges of either side.

    Both tables have one row per turn, with ``conv_id``, ``turn``, ``role`` and
    ``text``.  Turns are ordered by number, then role and text.  Null roles and
    texts are empty; turns without a conversation id belong to none.  If one
    side ends where the other goes on, its completion is empty, as are both if
    the sides are equal.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*columns, F.lit("chosen").alias("side")).union(rejected.select(*columns, F.lit("rejected").alias("side")))
    pairs = both.where("conv_id is not null").groupBy("conv_id").agg(
        _turns("chosen").alias("chosen"), _turns("rejected").alias("rejected")).where("size(chosen) > 0 and size(rejected) > 0")
    # Position of the first turn that differs; past the end of the shorter side, null differs from any turn.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b)), True)
    pairs = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = {s: F.slice(s, F.col("shared") + 1, F.greatest(F.size(s) - F.col("shared"), F.lit(0))) for s in ("chosen", "rejected")}
    cut = pairs.select("conv_id", F.col("shared").alias("prompt_turns"), F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"),
                       *[r.alias(s) for s, r in rest.items()])
    return cut.select(
        "conv_id", "prompt_turns", render(F.col("prompt")).alias("prompt"),
        render(F.col("chosen")).alias("chosen"), learned_ranges(F.col("chosen")).alias("chosen_learned"),
        render(F.col("rejected")).alias("rejected"), learned_ranges(F.col("rejected")).alias("rejected_learned"))
