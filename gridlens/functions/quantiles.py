"""Exact linearly interpolated quantiles whose probability differs by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_quantile(df: DataFrame, keys: list[str], value: str, prob: str, out: str = "q") -> DataFrame:
    """Per (keys, prob): the interpolated quantile of ``value`` at probability ``prob``.

    Same definition as ``percentile``: position h = (n - 1) * p between the
    sorted values at floor(h) and floor(h) + 1. Each group is sorted once by a
    window, so a group's values sit in one task; use it on tables bounded per
    group (daily losses are at most one row per day).
    """
    part = [*keys, prob]
    w = Window.partitionBy(*part).orderBy(F.col(value))
    ranked = df.select(*part, value).withColumn("_r", F.row_number().over(w) - 1).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*part))
    )
    h = (F.col("_n") - 1) * F.col(prob)
    ranked = ranked.withColumn("_lo", F.floor(h)).withColumn("_frac", h - F.floor(h))
    near = ranked.filter((F.col("_r") == F.col("_lo")) | (F.col("_r") == F.col("_lo") + 1))
    agg = near.groupBy(*part).agg(
        F.max(F.when(F.col("_r") == F.col("_lo"), F.col(value))).alias("_a"),
        F.max(F.when(F.col("_r") == F.col("_lo") + 1, F.col(value))).alias("_b"),
        F.max("_frac").alias("_frac"),
    )
    q = F.col("_a") + F.col("_frac") * (F.coalesce(F.col("_b"), F.col("_a")) - F.col("_a"))
    return agg.select(*part, q.alias(out))
