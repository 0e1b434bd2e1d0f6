"""The raw extract tables of one data set.

An extract is what the warehouse build receives: per split, a transaction
(fact) table and a sparse identity (side) table whose cells are the source
text, plus the declared load schema in ``column_types``.  The tables may be
Parquet (one file or folder per table) or headered CSV files; in both cases
the cells reach the typed scan as text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.spec import DEFAULT_SPEC, WarehouseSpec


@dataclass
class Extracts:
    """Lazily read raw tables under one root folder."""

    spark: SparkSession
    root: str
    spec: WarehouseSpec = DEFAULT_SPEC
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ".csv"
        return f"{self.root.rstrip('/')}/{name}{suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.fmt == "parquet":
                df = self.spark.read.parquet(self.path(name))
            else:
                from tallyframe.sources.csv import read_text_csv

                df = read_text_csv(self.spark, self.path(name))
            self._cache[name] = spread(df) if name != self.spec.types_table else df
        return self._cache[name]

    def replaced(self, tables: dict[str, DataFrame]) -> Extracts:
        """The same data set with other rows in the named tables."""
        return Extracts(self.spark, self.root, self.spec, self.fmt, self._cache | tables)

    def fact(self, split: str) -> DataFrame:
        return self.table(self.spec.fact_name(split))

    def side(self, split: str) -> DataFrame:
        return self.table(self.spec.side_name(split))

    def column_types(self) -> DataFrame:
        return self.table(self.spec.types_table)

    def declared(self, source: str) -> list[tuple[int, str, str]]:
        """Declared layout of one source as ``(position, name, logical_type)``.

        The layout is schema metadata, a few hundred rows however large the
        data grows, so it is brought to the driver in one small job and kept
        for as long as the layout file is unchanged.
        """
        table = self.column_types()
        stamp = (self.path(self.spec.types_table), _file_stamp(self.spark, table))
        if stamp not in _LAYOUTS:
            rows = (
                table.select("source", F.col("position").cast("int").alias("position"), "column_name", "logical_type")
                .distinct()
                .collect()
            )
            layouts: dict[str, list[tuple[int, str, str]]] = {}
            for r in sorted(rows, key=lambda r: (r[0], r[1])):
                layouts.setdefault(r[0], []).append((int(r[1]), r[2], r[3]))
            _LAYOUTS[stamp] = layouts
        return list(_LAYOUTS[stamp].get(source, []))

    def declared_types(self, source: str) -> dict[str, str]:
        return {name: logical for _, name, logical in self.declared(source)}

    def declared_frame(self, source: str | None = None) -> DataFrame:
        """The declared layout as a DataFrame: source, position, column_name, logical_type."""
        df = self.column_types().select(
            "source", F.col("position").cast("int").alias("position"), "column_name", "logical_type").distinct()
        if source is not None:
            df = df.where(F.col("source") == source)
        return df


# Declared layouts already read, keyed by layout path and file stamp.
_LAYOUTS: dict[tuple, dict[str, list[tuple[int, str, str]]]] = {}


def _file_stamp(spark: SparkSession, df: DataFrame) -> tuple:
    """Length and modification time of every file behind a table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamp.append((f, int(status.getLen()), int(status.getModificationTime())))
    return tuple(stamp)


def spread(df: DataFrame) -> DataFrame:
    """Deal the raw rows over as many partitions as ``tallyframe.scan.partitions`` says, if it is set.

    A Parquet file is split at row groups only.  The setting helps where a few
    files of one row group each meet many cores; it holds for every table.
    """
    partitions = df.sparkSession.conf.get("tallyframe.scan.partitions", None)
    return df.repartition(int(partitions)) if partitions else df


def open_extracts(spark: SparkSession, root: str, spec: WarehouseSpec = DEFAULT_SPEC,
                  fmt: str = "parquet") -> Extracts:
    """The extracts under ``root``, with the session tuned for their width."""
    from tallyframe.session import wide_plan_settings

    wide_plan_settings(spark)
    return Extracts(spark, root, spec, fmt)
