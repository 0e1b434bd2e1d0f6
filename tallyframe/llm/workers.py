"""Python functions on the executors, and what they need there."""

from __future__ import annotations

import pickle
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SENT: dict[str, tempfile.TemporaryDirectory] = {}


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its Python workers, which import the functions they run from it."""
    application = spark.sparkContext.applicationId
    if application not in _SENT:
        _SENT[application] = folder = tempfile.TemporaryDirectory(prefix="tallyframe-")
        package = Path(__file__).parents[1]
        sources = Path(folder.name, "sources", package.name)
        shutil.copytree(package, sources, ignore=shutil.ignore_patterns("__pycache__"))
        archive = shutil.make_archive(str(Path(folder.name, "tallyframe")), "zip", sources.parent)
        spark.sparkContext.addPyFile(archive)


def arrow_udf(result: str):
    """``pyspark.sql.functions.arrow_udf`` for functions of this package."""
    send_package(SparkSession.active())
    return F.arrow_udf(result)


def send_value(spark: SparkSession, value: object) -> str:
    """Let Spark hand a value to every executor as a file, and name it; unlike a broadcast, workers can forget it again."""
    send_package(spark)
    name = f"value-{uuid.uuid4().hex}"
    file = Path(_SENT[spark.sparkContext.applicationId].name, name)
    with file.open("wb") as f:
        pickle.dump(value, f, pickle.HIGHEST_PROTOCOL)
    spark.sparkContext.addFile(str(file))
    return name


def received(name: str) -> object:
    """A value that ``send_value`` sent, inside a task."""
    with open(SparkFiles.get(name), "rb") as f:
        return pickle.load(f)
