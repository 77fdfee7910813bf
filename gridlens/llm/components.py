"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.sources.sinks import cut_lineage


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node.

    With ``small`` only smaller neighbours move, otherwise only larger ones;
    alternating the two flattens every component to a star.
    """
    both = edges if small else edges.union(edges.select("b", "a"))
    centres = both.groupBy("a").agg(F.least("a", F.min("b")).alias("centre"))
    moved = both.join(centres, "a")
    if small:
        ends = moved.select(F.explode(F.array("a", "b")).alias("node"), "centre")
    else:
        ends = moved.where("b > a").select(F.col("b").alias("node"), "centre")
    return ends.where("node > centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id it is connected to, for every linked node that isn't a root itself.

    ``links`` has two integer columns; direction, repeats and
    self-links don't matter. Rounds go on until the stars stand still, which
    takes about the logarithm of a component's length, and each is written to
    the checkpoint folder.
    """
    greater, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(links.toDF("a", "b").select(greater, smaller).where("a > b").distinct())
    said = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == said or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        said = now
        edges = cut_lineage(_stars(_stars(edges, small=False), small=True))
