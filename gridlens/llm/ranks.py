"""Places of rows within large groups, found without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.sinks import cut_lineage

_PART_SHIFT = 33


def rank_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``rank``, a row's place in its group from 0 on by ``order``, and ``size``, the rows of the group.

    Rows are sorted over all partitions at once, so a large group spans many of
    them. Each partition numbers its own rows; a count per partition and group
    tells where these numbers start. ``group`` has no NULL.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = cut_lineage(ordered.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _PART_SHIFT).alias("_part")
    runs = placed.groupBy(group, part).agg(F.min("_place").alias("_first"), F.count("*").alias("_held"))
    same = Window.partitionBy(group)
    before = F.sum("_held").over(same.orderBy("_part")) - F.col("_held")
    starts = runs.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_held").over(same).alias("size"))
    ranked = placed.withColumn("_part", part).join(starts, [group, "_part"])
    return ranked.withColumn("rank", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")
