"""Small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A-Z to a-z; every other ASCII byte that is neither letter nor digit to a space.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: A-Z to a-z, all else unchanged.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8 bytes; a null counts as an empty text."""
    return pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()


def long_lists(rows: list[np.ndarray]) -> pa.Array:
    """One list of 64-bit integers for each array."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *rows])))


def hex64(value: Column) -> Column:
    """A 64-bit integer as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def fold(id_column: Column, folds: int) -> Column:
    """The part, 0 to ``folds - 1``, that an id falls into by the CRC-32 of its decimal text."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that the table doesn't use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    name, n = stem, 0
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
