"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Reading times carry no zone; the jobs read and step them as UTC wall-clock time.
SESSION_TIME_ZONE = "UTC"

# Parts that a shuffle starts with, and the size up to which Spark joins small ones. A task
# holds its part many times over in memory: sorted, grouped and in windows.
SHUFFLE_PARTS = 1000
SHUFFLE_PART_SIZE = "16m"

# Size of a table's files that one task scans. A task holds all rows it sends to a shuffle in
# memory, where readings take up to twenty times their size in a Parquet file.
SCAN_PART_SIZE = "32m"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so reading times are parsed as UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    return spark


def use_fine_shuffles(spark: SparkSession) -> SparkSession:
    """Cut scans and shuffles finely before Spark joins small parts, unless the session has settings of its own.

    A task then gets about the same at most, and so needs no more memory when the
    tables grow. With a fixed number of parts, its share would grow with them.
    """
    for setting, value in (
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SHUFFLE_PARTS)),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_PART_SIZE),
        ("spark.sql.files.maxPartitionBytes", SCAN_PART_SIZE),
    ):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder. Where neither is set, a
    session whose tasks run in this process gets a fresh local folder, which
    becomes its checkpoint folder; on a cluster it is an error, as executors
    would each write to a disk of their own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not in_one_process(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plcgrid-"))
    return sc.getCheckpointDir().rstrip("/")


def in_one_process(master: str) -> bool:
    """Whether a master URL, such as ``local[8]``, runs all tasks in the driver's process."""
    return master == "local" or master.startswith("local[")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below :func:`shared_dir` for one run's own files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
