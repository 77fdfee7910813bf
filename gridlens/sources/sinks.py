"""Fact sinks: window-partitioned Parquet tables that can be replaced window by window."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WINDOW_COLUMN = "window_start"
#: Spark's setting to delete shuffle files when the query that wrote them ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share for job tables and lineage cuts (``spark.checkpoint.dir``).

    The session's setting is used as it is, whatever store it names. Only a
    session on this machine alone may lack it and gets a temporary folder.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if context.getCheckpointDir():
        return context.getCheckpointDir().rpartition("/")[0]
    if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = tempfile.mkdtemp(prefix="gridlens-")
    context.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """Path of a fresh folder for one job run inside the shared folder."""
    return f"{shared_dir(spark)}/gridlens/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there, so that lost executors cost no recomputation.

    Nothing reads the shuffles behind ``df`` afterwards, so Spark deletes their files at once.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def write_fact(df: DataFrame, path: str, partition: str = WINDOW_COLUMN, dealt: bool = False) -> None:
    """Replace the whole table at ``path``, partitioned by window; each window goes to few files.

    With ``dealt`` the rows of a window already lie together and are written without another shuffle.
    """
    rows = df if dealt else df.hint("rebalance", partition)
    rows.write.mode("overwrite").partitionBy(partition).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table at ``path`` whole."""
    df.write.mode("overwrite").parquet(path)


def read_fact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a window-partitioned fact with its declared schema (``window_start`` included)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row (reads at most one)."""
    return bool(df.limit(1).count())
