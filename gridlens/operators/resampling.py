"""Compound frequency-severity resampling of annual losses, and return levels.

Draws are reproducible whatever the partitioning: every uniform is a hash of
(seed, group, year, draw, purpose), never ``rand()``. Model variants are not
part of the hash, so variants see the same draws.

Plan shape, per group (peril, region and any extra keys):

1. Years: each group is split into blocks of years, the blocks are spread
   over the cluster and exploded, so a group never sits in one task.
2. Counts: a Poisson count per year from an inverse-CDF table joined on
   (group, bucket of the uniform); the table has (K + buckets) rows per group,
   K about mean + 12 * sqrt(mean), so it is bounded by the parameters.
3. Severities: each draw picks a historical day by index (equi-join to the
   indexed daily losses, bounded by the calendar); a draw above the tail
   threshold becomes threshold + a generalised Pareto draw.
4. Sum per (group, year); zero years are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import uniform_hash

N_YEARS = 100_000
SEED = 2030
RETURN_PERIODS = (2, 5, 10, 20, 50, 100, 200, 500)
BUCKETS = 1024
YEARS_PER_BLOCK = 2000


def poisson_table(groups: DataFrame, keys: list[str], rate: str = "days_per_year", buckets: int = BUCKETS) -> DataFrame:
    """Inverse-CDF rows (keys, bucket, k, lo, hi): a uniform u in (lo, hi] means count k."""
    lam = F.col(rate)
    top = F.ceil(lam + F.lit(12.0) * F.sqrt(lam) + F.lit(25.0)).cast("int")
    ks = groups.select(*keys, rate, F.explode(F.sequence(F.lit(0), top)).alias("k"), top.alias("top"))
    by_k = Window.partitionBy(*keys).orderBy("k")
    upto = by_k.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ks = ks.withColumn("log_fact", F.sum(F.when(F.col("k") > 0, F.log(F.col("k").cast("double"))).otherwise(F.lit(0.0))).over(upto))
    log_pmf = -lam + F.col("k") * F.log(lam) - F.col("log_fact")
    ks = ks.withColumn("pmf", F.when(lam > 0, F.exp(log_pmf)).otherwise(F.when(F.col("k") == 0, F.lit(1.0)).otherwise(F.lit(0.0))))
    ks = ks.withColumn("hi", F.when(F.col("k") == F.col("top"), F.lit(1.0)).otherwise(F.least(F.sum("pmf").over(upto), F.lit(1.0))))
    ks = ks.withColumn("lo", F.coalesce(F.lag("hi").over(by_k), F.lit(0.0))).filter(F.col("hi") > F.col("lo"))
    first_b = F.floor(F.col("lo") * buckets).cast("int")
    last_b = F.least(F.floor(F.col("hi") * buckets).cast("int"), F.lit(buckets - 1))
    return ks.select(*keys, "k", "lo", "hi", F.explode(F.sequence(first_b, last_b)).alias("bucket"))


def indexed_history(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Daily losses of each group numbered 0..n-1 by day (bounded: one row per day)."""
    w = Window.partitionBy(*keys).orderBy("day", "loss")
    return daily.select(*keys, "day", "loss").withColumn("j", (F.row_number().over(w) - 1).cast("int")).drop("day")


def year_loss_table(
    spark: SparkSession,
    daily: DataFrame,
    freq: DataFrame,
    fits: DataFrame | None,
    keys: list[str],
    n_years: int = N_YEARS,
    seed: int | str = SEED,
    hash_keys: list[str] | None = None,
) -> DataFrame:
    """Simulated annual losses (keys, sample_year, loss) for every group with loss days.

    ``keys`` identify a group (peril and region_id included). ``hash_keys`` are
    the keys that enter the random stream (default: all keys); leave a variant
    out of them so that variants share draws. ``seed`` is an int or the name
    of a key column holding the seed.

    Per draw the plan only handles integers: each group gets a small id for
    the joins and aggregates and a 64-bit stream seed hashed once from
    (seed, hash keys); the group keys are joined back on the final sums.
    """
    hash_keys = keys if hash_keys is None else hash_keys
    seed_col = F.col(seed) if isinstance(seed, str) else F.lit(int(seed))
    groups = freq.filter(F.col("loss_days") > 0).select(*keys, "days_per_year", "loss_days")
    if fits is not None:
        groups = groups.join(fits.select(*keys, "threshold", "shape", "scale"), keys, "left")
    else:
        groups = groups.select("*", *[F.lit(None).cast("double").alias(c) for c in ("threshold", "shape", "scale")])
    # Group ids over a table with one row per group (a few hundred at most).
    groups = groups.withColumn("gid", F.dense_rank().over(Window.orderBy(*keys)).cast("int"))
    groups = groups.withColumn("gh", F.xxhash64(seed_col, *[F.col(k) for k in hash_keys])).checkpoint(eager=True)
    ids = groups.select(*keys, "gid")
    g = groups.select("gid", "gh", "days_per_year", "loss_days", "threshold", "shape", "scale")

    n_blocks = (n_years + YEARS_PER_BLOCK - 1) // YEARS_PER_BLOCK
    blocks = g.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    blocks = blocks.repartition(max(1, min(n_blocks * 4, 2000)), "gid", "block")
    first = F.col("block") * YEARS_PER_BLOCK + 1
    last = F.least((F.col("block") + 1) * YEARS_PER_BLOCK, F.lit(n_years))
    years = blocks.select("*", F.explode(F.sequence(first, last)).alias("sample_year")).drop("block")

    years = years.withColumn("u", uniform_hash(F.col("gh"), F.col("sample_year"), F.lit(0)))
    years = years.withColumn("bucket", F.floor(F.col("u") * BUCKETS).cast("int"))
    table = F.broadcast(poisson_table(g, ["gid"]))
    counted = years.join(table, ["gid", "bucket"]).filter((F.col("u") > F.col("lo")) & (F.col("u") <= F.col("hi")))
    counted = counted.select("gid", "gh", "sample_year", "k", "loss_days", "threshold", "shape", "scale")

    draws = F.when(F.col("k") > 0, F.sequence(F.lit(1), F.col("k"))).otherwise(F.array().cast("array<int>"))
    events = counted.select("*", F.explode_outer(draws).alias("draw"))
    pick = F.floor(uniform_hash(F.col("gh"), F.col("sample_year"), F.col("draw"), F.lit(1)) * F.col("loss_days")).cast("int")
    events = events.withColumn("j", F.when(F.col("draw").isNotNull(), pick))
    # History has at most one row per (group, day of the model years): its size
    # is bounded by the calendar and the group count, not by the data volume.
    history = F.broadcast(indexed_history(daily.join(F.broadcast(ids), keys), ["gid"]))
    events = events.join(history, ["gid", "j"], "left")

    u_tail = uniform_hash(F.col("gh"), F.col("sample_year"), F.col("draw"), F.lit(2))
    xi, sigma = F.col("shape"), F.col("scale")
    pareto = F.when(xi == 0, -sigma * F.log1p(-u_tail)).otherwise(sigma * (F.pow(F.lit(1.0) - u_tail, -xi) - F.lit(1.0)) / xi)
    in_tail = F.col("shape").isNotNull() & (F.col("loss") > F.col("threshold"))
    value = F.when(in_tail, F.col("threshold") + pareto).otherwise(F.col("loss"))
    sums = events.groupBy("gid", "sample_year").agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("loss"))
    out = sums.join(F.broadcast(ids), "gid")
    return out.select(*keys, F.col("sample_year").cast("int"), "loss")


def return_levels(year_losses: DataFrame, keys: list[str], periods: tuple[int, ...] = RETURN_PERIODS,
                  total_keys: list[str] | None = None) -> DataFrame:
    """Interpolated 1 - 1/T quantile of annual loss per group and for the perils added by year.

    ``keys`` are the group keys without ``peril``. Each group holds n_years
    values, so the exact quantile is bounded by the simulation size.
    """
    probs = F.array(*[F.lit(1.0 - 1.0 / t) for t in periods])
    per = year_losses.groupBy(*keys, "peril").agg(F.percentile("loss", probs).alias("q"))
    total = year_losses.groupBy(*keys, "sample_year").agg(F.sum("loss").alias("loss"))
    tot = total.groupBy(*keys).agg(F.percentile("loss", probs).alias("q")).withColumn("peril", F.lit("total"))
    both = per.unionByName(tot)
    rp = F.array(*[F.lit(t) for t in periods])
    exploded = both.select(*keys, "peril", F.posexplode("q").alias("i", "loss"))
    return exploded.select(*keys, "peril", F.element_at(rp, F.col("i") + 1).cast("int").alias("return_period"), "loss")


def resampled_history(daily: DataFrame, runs: DataFrame, years: dict[str, tuple[int, int]], seed: int = SEED) -> DataFrame:
    """Whole history years drawn with replacement, per run and peril (empty years included).

    ``daily`` holds (peril, day, loss) of one group; ``runs`` has a ``run``
    column. Slot i of run r picks year y0 + floor(u * n_years); the days of a
    year picked twice appear twice, each tagged with its slot.
    """
    spines = []
    for peril, (a, b) in years.items():
        n = b - a + 1
        slots = runs.select("run", F.lit(peril).alias("peril"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot"))
        u = uniform_hash(F.lit(int(seed)), F.col("run"), F.col("peril"), F.col("slot"), F.lit("year"))
        spines.append(slots.withColumn("year", (F.lit(a) + F.floor(u * n)).cast("int")))
    picks = spines[0].unionByName(spines[1])
    days = daily.withColumn("year", F.year("day"))
    out = picks.join(days, ["peril", "year"])
    return out.select("run", "peril", "slot", "day", "loss")


def quantile_of_total(year_losses: DataFrame, keys: list[str], p: float) -> DataFrame:
    """Per keys: the interpolated ``p`` quantile of the annual loss summed over perils."""
    total = year_losses.groupBy(*keys, "sample_year").agg(F.sum("loss").alias("loss"))
    return total.groupBy(*keys).agg(F.percentile("loss", F.lit(p)).alias("q"))
