"""Generalised Pareto tails fitted by maximum likelihood for every loss group at once.

With theta = shape / scale the likelihood has one free parameter (Grimshaw,
Technometrics 35, 1993): shape(theta) = mean log(1 + theta * x), scale =
shape / theta and loglik = -n * (log(shape / theta) + shape + 1). Each group's
excesses are joined to a grid of theta values, the likelihood is one grouped
aggregate per grid point, and the best point is refined a fixed number of times
on a narrower grid. Shape is kept at -1 or above, where the likelihood is bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.quantiles import grouped_quantile

MIN_DAYS = 20
TAIL_SHARE = 0.10
SHAPE_CAP = 0.9
# theta * max(x) = exp(v) - 1 with v on [V_LOW, V_HIGH]; then REFINE rounds of POINTS points.
V_LOW, V_HIGH = -20.0, 14.0
COARSE_POINTS = 241
POINTS = 41
REFINE = 3


def _thresholds(daily: DataFrame, keys: list[str], share_col: str | None, tail_share: float, min_days: int) -> DataFrame:
    if share_col is None:
        stats = daily.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_days"),
            F.percentile(F.col("loss"), F.lit(1.0 - tail_share)).alias("threshold"),
            F.lit(float(tail_share)).alias("tail_share"),
        )
    else:
        counts = daily.groupBy(*keys, share_col).agg(F.count(F.lit(1)).alias("n_days"))
        probs = daily.withColumn("_p", F.lit(1.0) - F.col(share_col))
        q = grouped_quantile(probs, [*keys, share_col], "loss", "_p", "threshold").drop("_p")
        stats = counts.join(q, [*keys, share_col]).withColumnRenamed(share_col, "tail_share")
    return stats.filter((F.col("n_days") >= min_days) & (F.col("tail_share") > 0))


def _loglik(excess: DataFrame, grid: DataFrame, keys: list[str]) -> DataFrame:
    """Profile log-likelihood of every grid point of every group."""
    rows = excess.join(grid, keys)
    theta = F.col("theta")
    agg = rows.groupBy(*keys, "v").agg(
        F.first("theta").alias("theta"),
        F.avg(F.log1p(theta * F.col("x"))).alias("shape"),
        F.avg("x").alias("mean_x"),
        F.count(F.lit(1)).alias("n"),
    )
    scale = F.when(theta == 0, F.col("mean_x")).otherwise(F.col("shape") / theta)
    shape = F.when(theta == 0, F.lit(0.0)).otherwise(F.col("shape"))
    ll = F.when(theta == 0, -F.col("n") * (F.log(F.col("mean_x")) + F.lit(1.0))).otherwise(
        -F.col("n") * (F.log(F.col("shape") / theta) + F.col("shape") + F.lit(1.0))
    )
    out = agg.select(*keys, "v", "theta", shape.alias("shape"), scale.alias("scale"), ll.alias("ll"))
    return out.filter((F.col("shape") >= -1.0) & F.col("ll").isNotNull() & ~F.isnan("ll") & (F.col("scale") > 0))


def _best(ll: DataFrame, keys: list[str]) -> DataFrame:
    return ll.groupBy(*keys).agg(F.max_by(F.struct("v", "theta", "shape", "scale", "ll"), F.col("ll")).alias("b")).select(
        *keys, "b.v", "b.theta", "b.shape", "b.scale", "b.ll"
    )


def fit_tails(spark: SparkSession, daily: DataFrame, keys: list[str], tail_share: float = TAIL_SHARE,
              share_col: str | None = None, min_days: int = MIN_DAYS, shape_cap: float = SHAPE_CAP) -> DataFrame:
    """Per group (``keys``): threshold, number of excesses, and the fitted shape and scale.

    Groups need ``min_days`` loss days and a positive tail share (``share_col``
    gives one per group when set). Fewer than two excesses leaves shape and
    scale NULL. Shape is capped at ``shape_cap`` without refitting scale.
    """
    thresholds = _thresholds(daily, keys, share_col, tail_share, min_days)
    joined = daily.join(thresholds.select(*keys, "threshold"), keys)
    excess = joined.filter(F.col("loss") > F.col("threshold")).select(*keys, (F.col("loss") - F.col("threshold")).alias("x"))
    counts = excess.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_excess"), F.max("x").alias("x_max"))
    fit_groups = counts.filter(F.col("n_excess") >= 2)
    # Every refinement round rescans the excesses: cut their lineage once.
    excess = excess.join(fit_groups.select(*keys), keys, "left_semi").checkpoint(eager=True)

    step = (V_HIGH - V_LOW) / (COARSE_POINTS - 1)
    points = spark.range(COARSE_POINTS).select((F.lit(V_LOW) + F.col("id") * F.lit(step)).alias("v"))
    grid = fit_groups.select(*keys, "x_max").crossJoin(F.broadcast(points))
    grid = grid.select(*keys, "v", ((F.exp("v") - F.lit(1.0)) / F.col("x_max")).alias("theta"))
    best = _best(_loglik(excess, grid, keys), keys)
    offsets = spark.range(POINTS).select((F.col("id") - F.lit(POINTS // 2)).alias("k"))
    for _ in range(REFINE):
        half = 2.0 * step
        step = 2.0 * half / (POINTS - 1)
        grid = best.select(*keys, F.col("v").alias("v0")).join(fit_groups.select(*keys, "x_max"), keys).crossJoin(
            F.broadcast(offsets)
        )
        grid = grid.select(*keys, (F.col("v0") + F.col("k") * F.lit(step)).alias("v"), "x_max").filter(F.col("v") > F.lit(math.log(1e-12)))
        grid = grid.select(*keys, "v", ((F.exp("v") - F.lit(1.0)) / F.col("x_max")).alias("theta"))
        # The new grid is centred on the previous best point (offset 0), so the
        # likelihood of the best point never decreases from round to round.
        best = _best(_loglik(excess, grid, keys), keys)

    out = thresholds.join(counts.select(*keys, "n_excess"), keys, "left").join(best, keys, "left")
    shape = F.when(F.col("n_excess") >= 2, F.least(F.col("shape"), F.lit(shape_cap)))
    scale = F.when(F.col("n_excess") >= 2, F.col("scale"))
    return out.select(
        *keys,
        "threshold",
        F.coalesce(F.col("n_excess"), F.lit(0)).cast("bigint").alias("n_excess"),
        shape.alias("shape"),
        scale.alias("scale"),
    )
