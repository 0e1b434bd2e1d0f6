"""The narrowest-safe-type ladder, as column expressions over a profile.

A profile row holds a column's minimum, maximum and whether every value is
whole.  The first matching rung wins; there is no signed one-byte rung, so
-100..0 gives SMALLINT, and whole values beyond 64 bits stay DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_31 = float(2**31)
TWO_POW_63 = float(2**63)

# Bytes per value of each recommended type, as the footprint estimate counts
# them; ALL_NULL columns count as 8, like any unnarrowed column.
LOGICAL_WIDTH = {"UTINYINT": 1, "SMALLINT": 2, "INTEGER": 4, "BIGINT": 8, "DOUBLE": 8, "ALL_NULL": 8}
# The same with the 0..255 type in a two-byte Spark smallint.
SPARK_WIDTH = {**LOGICAL_WIDTH, "UTINYINT": 2}
# Spark type that stores each recommended type; ALL_NULL columns are dropped.
RECOMMENDED_STORED = {"UTINYINT": "smallint", "SMALLINT": "smallint", "INTEGER": "int",
                      "BIGINT": "bigint", "DOUBLE": "double"}


def recommend(min_value: Column, max_value: Column, all_whole: Column) -> Column:
    """Recommended logical type from a column's min, max and wholeness."""
    return (
        F.when(min_value.isNull(), F.lit("ALL_NULL"))
        .when(~all_whole, F.lit("DOUBLE"))
        .when((min_value >= 0) & (max_value <= 255), F.lit("UTINYINT"))
        .when((min_value >= -32768) & (max_value <= 32767), F.lit("SMALLINT"))
        .when((min_value >= -TWO_POW_31) & (max_value < TWO_POW_31), F.lit("INTEGER"))
        .when((min_value >= -TWO_POW_63) & (max_value < TWO_POW_63), F.lit("BIGINT"))
        .otherwise(F.lit("DOUBLE"))
    )


def _lookup(mapping: dict[str, object], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def stored_type(recommended: Column) -> Column:
    return _lookup(RECOMMENDED_STORED, recommended)


def logical_width(recommended: Column) -> Column:
    return F.coalesce(_lookup(LOGICAL_WIDTH, recommended), F.lit(8))


def spark_width(recommended: Column) -> Column:
    return F.coalesce(_lookup(SPARK_WIDTH, recommended), F.lit(8))


def holds(rung: Column, min_value: Column, max_value: Column, all_whole: Column,
          n_values: Column) -> Column:
    """Whether every value summarised by (min, max, whole, count) fits ``rung``.

    No values always fit; DOUBLE holds any value; ALL_NULL holds none.
    """
    in_range = (
        F.when(rung == "UTINYINT", (min_value >= 0) & (max_value <= 255))
        .when(rung == "SMALLINT", (min_value >= -32768) & (max_value <= 32767))
        .when(rung == "INTEGER", (min_value >= -TWO_POW_31) & (max_value < TWO_POW_31))
        .when(rung == "BIGINT", (min_value >= -TWO_POW_63) & (max_value < TWO_POW_63))
    )
    return (
        F.when(n_values == 0, F.lit(True))
        .when(rung == "DOUBLE", F.lit(True))
        .when(rung == "ALL_NULL", F.lit(False))
        .otherwise(all_whole & in_range)
    )
