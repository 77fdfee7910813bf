"""Tail fits and resampling: known parameters, the compound mean, partition independence."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import resampling, tails

GROUP = ["peril", "region_id"]


def gpd_sample(n: int, shape: float, scale: float, seed: int) -> np.ndarray:
    u = np.random.default_rng(seed).random(n)
    return scale * ((1 - u) ** -shape - 1) / shape


def brute_force_fit(x: np.ndarray) -> tuple[float, float]:
    """Profile likelihood maximised over a fine theta grid, then golden-section refined."""
    xmax = x.max()

    def ll(theta):
        if abs(theta) < 1e-15:
            return -len(x) * (math.log(x.mean()) + 1)
        k = np.log1p(theta * x).mean()
        if k < -1 or k / theta <= 0:
            return -np.inf
        return -len(x) * (math.log(k / theta) + k + 1)

    grid = (np.exp(np.linspace(-20, 14, 20001)) - 1) / xmax
    vals = np.array([ll(t) for t in grid])
    i = int(np.nanargmax(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    for _ in range(200):
        a, b = hi - g * (hi - lo), lo + g * (hi - lo)
        if ll(a) > ll(b):
            hi = b
        else:
            lo = a
    theta = (lo + hi) / 2
    k = np.log1p(theta * x).mean()
    return k, k / theta


def daily_of(spark, losses: np.ndarray):
    rows = [("storm", 0, i, float(v)) for i, v in enumerate(losses)]
    df = spark.createDataFrame(rows, "peril string, region_id int, i int, loss double")
    return df.select("peril", "region_id", F.date_add(F.lit("2000-01-01").cast("date"), F.col("i")).alias("day"), "loss")


def test_fit_tails_matches_the_likelihood_optimum(spark):
    # Made-up daily losses: a body of small days plus a Pareto tail.
    rng = np.random.default_rng(7)
    body = rng.uniform(0, 1, 1800)
    tail_x = gpd_sample(600, 0.3, 2.0, 11)
    losses = np.concatenate([body, 1.0 + tail_x])
    fit = tails.fit_tails(spark, daily_of(spark, losses), GROUP).first()
    thr = float(np.quantile(losses, 0.9))
    assert fit.threshold == pytest.approx(thr, rel=1e-12)
    x = losses[losses > thr] - thr
    assert fit.n_excess == len(x)
    shape, scale = brute_force_fit(x)
    assert fit.shape == pytest.approx(min(shape, 0.9), rel=1e-3, abs=1e-4)
    assert fit.scale == pytest.approx(scale, rel=1e-3)


def test_fit_tails_needs_twenty_days_and_two_excesses(spark):
    few = tails.fit_tails(spark, daily_of(spark, np.arange(19, dtype=float)), GROUP)
    assert few.count() == 0
    flat = tails.fit_tails(spark, daily_of(spark, np.ones(30)), GROUP).first()
    assert flat.n_excess == 0 and flat.shape is None and flat.scale is None


def _freq(spark, days: int, years: int):
    return spark.createDataFrame([("storm", 0, days, days / years, 0.0)],
                                 "peril string, region_id int, loss_days bigint, days_per_year double, mean_loss double")


def test_year_loss_mean_matches_the_compound_formula(spark):
    losses = np.random.default_rng(3).exponential(10.0, 300)
    daily = daily_of(spark, losses)
    n_years = 20000
    ylt = resampling.year_loss_table(spark, daily, _freq(spark, 300, 50), None, GROUP, n_years=n_years, seed=5)
    sims = np.array([r.loss for r in ylt.select("loss").collect()])
    assert len(sims) == n_years
    lam, mu, ex2 = 300 / 50, losses.mean(), (losses ** 2).mean()
    se = math.sqrt(lam * ex2 / n_years)
    assert abs(sims.mean() - lam * mu) < 4 * se
    assert (sims == 0).mean() == pytest.approx(math.exp(-lam), abs=0.01)


def test_year_loss_table_does_not_depend_on_partitioning(spark):
    losses = np.random.default_rng(4).exponential(5.0, 80)
    daily = daily_of(spark, losses)
    a = resampling.year_loss_table(spark, daily, _freq(spark, 80, 40), None, GROUP, n_years=3000, seed=9)
    b = resampling.year_loss_table(spark, daily.repartition(7), _freq(spark, 80, 40).repartition(3), None, GROUP,
                                   n_years=3000, seed=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_return_levels_rise_with_the_period(spark):
    losses = np.random.default_rng(5).exponential(5.0, 100)
    ylt = resampling.year_loss_table(spark, daily_of(spark, losses), _freq(spark, 100, 40), None, GROUP, n_years=5000, seed=1)
    levels = resampling.return_levels(ylt, ["region_id"]).filter(F.col("peril") == "storm").orderBy("return_period").collect()
    values = [r.loss for r in levels]
    assert [r.return_period for r in levels] == [2, 5, 10, 20, 50, 100, 200, 500]
    assert values == sorted(values)
