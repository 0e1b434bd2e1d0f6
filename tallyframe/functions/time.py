"""Relative-time features.

The time column counts seconds from an unknown origin, so it is never turned
into a clock time.  Two relative features are derived instead, with SQL
integer semantics: ``div`` truncates toward zero and ``%`` keeps the sign of
the dividend, so an offset of -3601 lands in slot -1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _name(source: str | Column) -> Column:
    return F.col(source) if isinstance(source, str) else source


def _div(source: str | Column, divisor: int) -> Column:
    """SQL ``div``: integer division truncating toward zero, exact for every bigint."""
    return F.call_function("div", _name(source).cast("bigint"), F.lit(divisor))


def hour_slot(source: str | Column = "TransactionDT") -> Column:
    """Position 0..23 in a 24-hour cycle (not the clock hour), as tinyint."""
    return (_div(source, SECONDS_PER_HOUR) % 24).cast("tinyint").alias("hour_slot")


def day_index(source: str | Column = "TransactionDT") -> Column:
    """Whole days since the origin, as smallint; a day beyond 32767 fails the job."""
    return _div(source, SECONDS_PER_DAY).cast("smallint").alias("day_index")

