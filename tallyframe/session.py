"""Session construction and the shared folder for materialised tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tallyframe", driver_memory: str | None = None) -> SparkSession:
    """A session tuned for the warehouse jobs.

    Adaptive execution coalesces small shuffle partitions, splits skewed ones
    and converts joins to broadcast only when runtime sizes prove them small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def wide_plan_settings(spark: SparkSession) -> None:
    """Settings for plans over 400-column extracts.

    Constraint propagation only infers extra filters; on projections with
    hundreds of checked casts it costs seconds of optimizer time per plan
    and finds nothing, because the jobs filter on few columns.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables this library writes.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder, so tests and laptops work while a
    cluster job never falls back to a machine-local path.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tallyframe-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"



def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``fresh_subdir`` named in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
