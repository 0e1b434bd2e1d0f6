"""Headered CSV extracts.

Spark's typed CSV reader binds an explicit schema by position, turns a
misspelt cell into NULL and reads ``T``/``F`` booleans as NULL.  So CSV
extracts are read as text under the file's own header, strictly (a ragged
row fails the read), and typed afterwards by the same checked casts as any
other extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line; only the first line is parsed."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_text_csv(spark: SparkSession, path: str, header: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """Every cell as text under the file's header; an empty cell is NULL.

    The schema is built from the header, so names bind by name, and the
    read is FAILFAST.  Parser column pruning is switched off for this read,
    because with it a ragged row is not detected once columns are pruned.
    ``multi_line`` is for files whose quoted cells hold line breaks; such a file
    is read by a single task.
    """
    names = header or csv_header(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .option("multiLine", multi_line)
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """A CSV extract with declared types bound by header name; a bad cell fails the job."""
    from tallyframe.operators.assemble import typed_scan

    return typed_scan(read_text_csv(spark, path), types)


def read_conformed_csv(spark: SparkSession, path: str, types: dict[str, str],
                       spec: WarehouseSpec = DEFAULT_SPEC) -> DataFrame:
    """Discover the header, repair drifted names, check the contract, then type by canonical name.

    A contract failure raises before any row is read.
    """
    from tallyframe.operators.assemble import conformed_side, typed_scan

    return typed_scan(conformed_side(read_text_csv(spark, path), spec), types)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV extract typed by inference over every cell, not a sample.

    One profiling pass decides each column's type (boolean, bigint, double or
    string, see ``profile.inferred_kind``); a second pass applies it.  Boolean
    words in any case become booleans.  Whole numbers beyond 64 bits make their
    column double.
    """
    from tallyframe.operators.profile import inferred_kind, text_profile

    text = read_text_csv(spark, path)
    too_large = (inferred_kind() == "bigint") & ~F.col("all_64_bit")
    kinds = {r[0]: r[1] for r in text_profile(text).select(
        "column_name", F.when(too_large, "double").otherwise(inferred_kind())).collect()}
    return apply_inferred(text, kinds)


def apply_inferred(text: DataFrame, kinds: dict[str, str]) -> DataFrame:
    cols = []
    for name in text.columns:
        c = F.col(f"`{name}`")
        kind = kinds.get(name, "string")
        if kind == "boolean":
            c = F.lower(c).isin("t", "true")
            c = F.when(F.col(f"`{name}`").isNull(), F.lit(None)).otherwise(c)
        elif kind in ("bigint", "double"):
            c = c.cast(kind)
        cols.append(c.alias(name))
    return text.select(*cols)

