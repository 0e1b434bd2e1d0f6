"""Safe replacement of the published warehouse.

Plain Parquet has no atomic swap, and a failed overwrite deletes the old
data.  So every build writes a new version folder, checks it, and only then
writes a completion marker holding the column order.  Readers take the
newest marked version.  A failed check leaves the previously published
version in place.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, version: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(version)


def mark_published(spark: SparkSession, version: str, columns: list[str]) -> None:
    fs, hpath = _fs(spark, f"{version}/{MARKER}")
    stream = fs.create(hpath, False)
    stream.write(bytearray(json.dumps({"columns": columns}).encode("utf-8")))
    stream.close()


def published_versions(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    versions = []
    for status in fs.listStatus(hroot):
        path = status.getPath()
        if status.isDirectory() and path.getName().startswith("v-"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, MARKER)
            if fs.exists(marker):
                versions.append(f"{root.rstrip('/')}/{path.getName()}")
    return sorted(versions)


def _read_marker(spark: SparkSession, version: str) -> dict:
    fs, hpath = _fs(spark, f"{version}/{MARKER}")
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    text = []
    line = reader.readLine()
    while line is not None:
        text.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(text))


def published_columns(spark: SparkSession, version: str) -> list[str]:
    """The columns of a published version in their recorded order."""
    return _read_marker(spark, version)["columns"]


def read_published(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """The newest published version, with its columns in the recorded order."""
    versions = published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published warehouse under {root}")
    version = versions[-1]
    columns = published_columns(spark, version)
    df = spark.read.parquet(version)
    return df.select(*[F.col(f"`{c}`") for c in columns]), version


def published_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version as input of the reports in ``operators.analysis``: every stored row counts once."""
    return read_published(spark, root)[0].withColumn("weight", F.lit(1))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a folder."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())
