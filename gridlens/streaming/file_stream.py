"""Structured Streaming loader: newly landed payload copies into the window-partitioned facts.

The stream follows the manifest: each arrival is the ``feed_files`` row of a
copy whose payload has landed, so a copy without any rows counts too. For every
window touched by a batch the copy that counts is decided again among the loaded
copy and the arrivals (modified last, settled first on a tie), the winning
windows' partitions are replaced and the load state is stamped afterwards.
Progress lives in the stream checkpoint; a batch replayed after a stop repeats
the same replacement, so no copy is lost or counted twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.refresh import Warehouse, read_state, stamp_state, write_facts
from gridlens.sources.schemas import FEED_FILES
from gridlens.sources.tables import Tables
from gridlens.sources.windows import new_load_id

SOURCE = "regional"


def _winners(feed_files: DataFrame, arrived: DataFrame, state: DataFrame) -> DataFrame:
    """Windows whose copy that counts is one of the arrivals."""
    columns = ["file_id", "source", "window_start", "window_end", "modified_at", "settled"]
    new = arrived.filter(F.col("source") == SOURCE).select(*columns).withColumn("arrived", F.lit(True))
    loaded = (
        feed_files.filter(F.col("source") == SOURCE)
        .select(*columns)
        .join(state.select("file_id"), "file_id", "left_semi")
        .join(new.select("window_start").distinct(), "window_start", "left_semi")
        .withColumn("arrived", F.lit(False))
    )
    order = F.struct(F.col("modified_at"), F.col("settled").cast("int"), (-F.col("file_id")).alias("f"))
    best = new.unionByName(loaded).groupBy("source", "window_start").agg(
        F.max_by(F.struct("file_id", "window_end", "arrived"), order).alias("w")
    )
    return best.filter(F.col("w.arrived")).select(
        "source", "window_start", F.col("w.window_end").alias("window_end"), F.col("w.file_id").alias("file_id")
    )


def load_batch(spark: SparkSession, tables: Tables, wh: Warehouse, arrived: DataFrame, now: datetime) -> int:
    """Load the regional copies among the arrived manifest rows; returns the windows replaced."""
    state = read_state(spark, wh).checkpoint(eager=True)
    winners = _winners(tables.feed_files, arrived, state).checkpoint(eager=True)
    n = winners.count()
    if n:
        load_id = new_load_id()
        write_facts(tables, wh, SOURCE, winners, load_id)
        stamp_state(wh, winners, now, load_id)
    return n


def stream_regional_files(spark: SparkSession, arrivals: str, root: str, wh: Warehouse, checkpoint: str,
                          now: datetime, max_files_per_trigger: int | None = None) -> None:
    """Run the stream over the manifest rows in ``arrivals`` until every one is processed, then stop.

    ``root`` holds the manifest and payload tables; a copy's payload lands
    before its row in ``arrivals``. Rerunning with the same ``checkpoint``
    resumes after the last committed batch.
    """
    tables = Tables(spark, root)
    reader = spark.readStream.schema(FEED_FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(arrivals)
        .writeStream.foreachBatch(lambda df, _id: load_batch(spark, tables, wh, df, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
