"""Session settings and the shared storage every job writes into."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Timestamps in the trip and weather feeds are naive wall-clock values. Spark
# renders and truncates some timestamp functions through the session zone, so
# every job pins the session to UTC, under which no value is ever shifted.
SESSION_TIME_ZONE = "UTC"

# Files that a task may hold open while it writes a partitioned table. Up to this
# many partitions, its rows need no sort, which would keep all of them in memory.
OPEN_FILES = 24


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (safe to call repeatedly)."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs, checkpoints and saved models go below it so that every executor
    sees them and a lost executor loses nothing.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return value.rstrip("/")


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """Per-application, per-input folder for the outputs of jobs over ``tables_dir``."""
    tag = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    app = spark.sparkContext.applicationId
    return f"{shared_dir(spark)}/tripcast/{app}/{name}-{tag}"


def lasting_workspace(spark: SparkSession, tables_dir: str) -> str:
    """Folder for tables and stream checkpoints that later applications continue."""
    tag = hashlib.sha1(os.path.normpath(tables_dir).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tripcast/lasting/{tag}"


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the paths, sizes and modification times of input files.

    Outputs keyed by it (the demand model) are reused by later applications
    over the same data and never mistaken for outputs of changed data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            latest = max((s.getModificationTime() for s in fs.listStatus(p)), default=0)
            parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{latest}")
        else:
            parts.append(f"{path}:missing")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
