"""Choosing the copy of each window that counts, and attaching files to payload rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.schemas import REGIONAL_PAYLOAD


def latest_files(feed_files: DataFrame) -> DataFrame:
    """One row per (source, window_start): the copy modified last, settled first on a tie.

    A single hash aggregate with ``max_by`` on an ordering struct: partial
    aggregation runs before the shuffle, so a window with many copies never
    gathers its rows in one place. A remaining tie goes to the smallest file_id.
    """
    order = F.struct(
        F.col("modified_at"),
        F.col("settled").cast("int"),
        (-F.col("file_id")).alias("neg_file_id"),
    )
    chosen = F.struct("file_id", "file_path", "window_end", "modified_at", "settled", "loaded_at",
                      "fetched_at", "compressed_bytes")
    return (
        feed_files.groupBy("source", "window_start")
        .agg(F.max_by(chosen, order).alias("c"), F.count(F.lit(1)).alias("copies"))
        .select(
            "source",
            "window_start",
            F.col("c.window_end").alias("window_end"),
            F.col("c.file_id").alias("file_id"),
            F.col("c.file_path").alias("file_path"),
            F.col("c.modified_at").alias("modified_at"),
            "copies",
            F.col("c.settled").alias("settled"),
            F.col("c.loaded_at").alias("loaded_at"),
            F.col("c.fetched_at").alias("fetched_at"),
            F.col("c.compressed_bytes").alias("compressed_bytes"),
        )
    )


def earliest_files(feed_files: DataFrame) -> DataFrame:
    """One row per (source, window_start): the copy modified first (smallest file_id on a tie)."""
    order = F.struct(F.col("modified_at"), F.col("file_id"))
    chosen = F.struct("file_id", "window_end", "modified_at")
    return (
        feed_files.groupBy("source", "window_start")
        .agg(F.min_by(chosen, order).alias("c"), F.count(F.lit(1)).alias("copies"))
        .select("source", "window_start", F.col("c.window_end").alias("window_end"),
                F.col("c.file_id").alias("file_id"), F.col("c.modified_at").alias("modified_at"),
                "copies")
    )


def file_windows(files: DataFrame, source: str | None = None) -> DataFrame:
    """(file_id, source, window_start, window_end, modified_at) of manifest or chosen rows."""
    out = files if source is None else files.filter(F.col("source") == source)
    return out.select("file_id", "source", "window_start", "window_end", "modified_at")


def attach_files(payload: DataFrame, files: DataFrame) -> DataFrame:
    """Inner-join payload rows to their file's window; rows of unknown files drop out.

    The file table has one row per landed file; the join is left to adaptive
    execution, which broadcasts it when its measured size is small and falls
    back to a shuffle join when it is not.
    """
    return payload.join(files, "file_id", "inner")


def read_payloads(feed_files: DataFrame, regional_feed: DataFrame) -> DataFrame:
    """Regional payload records with their file's source, window and modification time."""
    rows = attach_files(regional_feed, file_windows(feed_files))
    return rows.select(
        "file_id",
        "source",
        "window_start",
        "window_end",
        "modified_at",
        "period_from",
        "regionid",
        F.col("intensity.forecast").alias("forecast"),
        F.col("intensity.index").alias("intensity_index"),
    )


def read_json_payloads(spark: SparkSession, path: str, schema: str = REGIONAL_PAYLOAD) -> DataFrame:
    """Whole-file JSON documents parsed with a declared nested schema.

    Each landed file is one document; ``_metadata.file_path`` names the file so
    that rows can be tied back to the manifest. Text that doesn't fit the schema
    is returned in a field ``_corrupt_record``, if the schema has one.
    """
    raw = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file_path")
    )
    return raw.select("file_path", F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("doc"))
