"""Loss-model jobs: each takes ``(spark, root)`` and reads the hazard, warning,
portfolio and event tables under ``root``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import losses, resampling, tails
from gridlens.sources import loaders, sinks
from gridlens.sources.schemas import FLOOD_WARNINGS
from gridlens.sources.tables import Tables

GROUP = ["peril", "region_id"]


class LossModel:
    """The base loss model of one root: calibrated losses, frequencies, fits and simulations."""

    def __init__(self, spark: SparkSession, root: str, n_years: int = resampling.N_YEARS, seed: int = resampling.SEED):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.n_years = n_years
        self.seed = seed

    @cached_property
    def portfolio(self) -> DataFrame:
        return self.tables.insured_portfolio

    @cached_property
    def events(self) -> DataFrame:
        return self.tables.loss_events

    @cached_property
    def storms(self) -> DataFrame:
        return losses.storm_losses(self.tables.gust_days, self.portfolio)

    @cached_property
    def resolved(self) -> DataFrame:
        return losses.resolve_warnings(self.tables.flood_warnings, self.tables.flood_areas)

    @cached_property
    def floods(self) -> DataFrame:
        return losses.flood_losses(self.resolved)

    @cached_property
    def calibrated(self) -> DataFrame:
        return losses.calibrate(self.storms, self.floods, self.events)

    @cached_property
    def annual(self) -> DataFrame:
        return losses.annual_losses(self.calibrated, self.portfolio)

    @cached_property
    def daily(self) -> DataFrame:
        # Feeds frequencies, tail fits and the simulation's history: cut its
        # lineage once so that the gust quantiles and calibration run once.
        return losses.daily_losses(self.calibrated).checkpoint(eager=True)

    @cached_property
    def freq(self) -> DataFrame:
        return losses.frequency_severity(self.daily, losses.group_spine(self.portfolio))

    @cached_property
    def fits(self) -> DataFrame:
        return tails.fit_tails(self.spark, self.daily, GROUP)

    def materialize_simulation(self) -> "LossModel":
        """Run the simulation once (lineage cut) for jobs that read the simulated years twice."""
        self.__dict__["year_losses"] = self.year_losses.checkpoint(eager=True)
        self.__dict__.pop("levels", None)
        return self

    @cached_property
    def year_losses(self) -> DataFrame:
        return resampling.year_loss_table(self.spark, self.daily, self.freq, self.fits, GROUP, self.n_years, self.seed)

    @cached_property
    def levels(self) -> DataFrame:
        return resampling.return_levels(self.year_losses, ["region_id"])


def storm_losses(spark: SparkSession, root: str) -> DataFrame:
    """Daily storm loss index per region."""
    return LossModel(spark, root).storms


def resolve_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Flood warnings with a resolved region."""
    return LossModel(spark, root).resolved


def flood_losses(spark: SparkSession, root: str) -> DataFrame:
    """Flood loss units per region and issue day."""
    return LossModel(spark, root).floods


def calibrate(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated daily losses of both perils with the two scales."""
    return LossModel(spark, root).calibrated


def annual_losses(spark: SparkSession, root: str) -> DataFrame:
    """Dense yearly losses per peril and region, zero-filled."""
    return LossModel(spark, root).annual


def event_losses(spark: SparkSession, root: str) -> DataFrame:
    """Uncalibrated storm and flood loss per reported event."""
    m = LossModel(spark, root)
    return losses.event_losses(m.storms, m.floods, m.events)


def frequency_severity(spark: SparkSession, root: str) -> DataFrame:
    """Loss days per year and mean daily loss per peril and region, and nationally."""
    return LossModel(spark, root).freq


def fit_tails(spark: SparkSession, root: str) -> DataFrame:
    """Generalised Pareto tails above the 90th-percentile daily loss."""
    return LossModel(spark, root).fits


def year_loss_table(spark: SparkSession, root: str) -> DataFrame:
    """100,000 simulated years per peril and region."""
    return LossModel(spark, root).year_losses


def return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Return-period losses per peril, region and total."""
    return LossModel(spark, root).levels


def region_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per region: expected annual loss, return levels, frequencies and cost per property."""
    m = LossModel(spark, root)
    return losses.region_risk(m.annual, m.freq, m.levels, m.portfolio)


def portfolio_risk(spark: SparkSession, root: str) -> DataFrame:
    """One national row of historical and simulated losses and the calibration check."""
    m = LossModel(spark, root).materialize_simulation()
    return losses.portfolio_risk(m.annual, m.calibrated, m.year_losses, m.levels, m.portfolio)


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    """National loss per year and peril with the worst year flagged."""
    return losses.loss_history(LossModel(spark, root).annual)


def worst_days(spark: SparkSession, root: str) -> DataFrame:
    """The five largest national storm days."""
    return losses.worst_days(LossModel(spark, root).calibrated)


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Modelled against reported loss per event."""
    m = LossModel(spark, root)
    return losses.backtest(m.calibrated, m.events)


def load_gusts(spark: SparkSession, root: str) -> DataFrame:
    """Region-day gust table."""
    return loaders.load_gusts(Tables(spark, root).gust_days)


def read_risk_tables(spark: SparkSession, root: str) -> DataFrame:
    """Warning feed by position, written as a typed table and read back."""
    out = loaders.read_risk_tables(Tables(spark, root).flood_warnings)
    path = sinks.new_run_dir(spark, "flood_warnings")
    sinks.write_table(out, path)
    return spark.read.schema(FLOOD_WARNINGS).parquet(path)


# --------------------------------------------------------------------------- price and wind


class PriceWind:
    """The daily price and wind series of one root and the studies built on it."""

    def __init__(self, spark: SparkSession, root: str):
        from gridlens.plans.facts import Facts

        self.facts = Facts(spark, root)
        self.tables = self.facts.tables

    @cached_property
    def daily(self) -> DataFrame:
        from gridlens.operators import weather_price

        return weather_price.daily_price_wind(self.facts.price, self.facts.weather)

    @cached_property
    def anomaly(self) -> DataFrame:
        from gridlens.operators import weather_price

        return weather_price.price_anomaly(self.daily)

    @cached_property
    def storms(self) -> DataFrame:
        from gridlens.operators import weather_price

        return weather_price.storm_day_flags(self.daily, self.tables.gust_days)


def daily_price_wind(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily price joined to mean daily wind."""
    return PriceWind(spark, root).daily


def storm_day_flags(spark: SparkSession, root: str) -> DataFrame:
    """Days with damaging gusts in at least three regions."""
    return PriceWind(spark, root).storms


def price_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Daily price relative to its month's mean."""
    return PriceWind(spark, root).anomaly


def wind_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Days binned by wind quantile edges."""
    from gridlens.operators import weather_price

    pw = PriceWind(spark, root)
    return weather_price.wind_deciles(pw.daily, pw.anomaly)


def calm_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive calm days, longest first, with wind, price and the share of gas."""
    from gridlens.operators import weather_price

    pw = PriceWind(spark, root)
    return weather_price.calm_spells(pw.daily, pw.facts.generation)


def weather_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of price against wind."""
    from gridlens.operators import weather_price

    pw = PriceWind(spark, root)
    return weather_price.weather_price_summary(pw.daily, pw.anomaly, pw.storms)


# --------------------------------------------------------------------------- model studies

# Sensitivity variants: (variant, group, damage exponent, calibration year of the storm
# events (NULL = all of them), tail share of daily losses (0 = no fitted tail)).
VARIANTS = [
    ("base", "base", 3.0, None, 0.10),
    ("storm calibrated on 2020", "calibration", 3.0, 2020, 0.10),
    ("storm calibrated on 2022", "calibration", 3.0, 2022, 0.10),
    ("damage power 2", "damage curve", 2.0, None, 0.10),
    ("damage power 4", "damage curve", 4.0, None, 0.10),
    ("tail on top 5% of days", "tail", 3.0, None, 0.05),
    ("tail on top 20% of days", "tail", 3.0, None, 0.20),
    ("no fitted tail", "tail", 3.0, None, 0.0),
]
VARIANT_SCHEMA = "variant string, variant_group string, power double, calibration_year int, tail_share double"
NATIONAL_GROUP = ["peril", "region_id"]


def _national(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("region_id") == losses.NATIONAL)


def sensitivity(spark: SparkSession, root: str, n_years: int = resampling.N_YEARS,
                seed: int = resampling.SEED) -> DataFrame:
    """National EAL and 1-in-200 under eight recalibrated model variants, all with one seed.

    ``variant`` is an extra key through storm index, calibration, annual
    losses, tail fit and simulation; it stays out of the random stream, so
    every variant sees the same draws.
    """
    m = LossModel(spark, root)
    variants = spark.createDataFrame(VARIANTS, VARIANT_SCHEMA)
    keys = ["variant"]
    storms = losses.storm_losses(m.tables.gust_days, m.portfolio, variants=variants)
    events = m.events.crossJoin(F.broadcast(variants.select("variant", "calibration_year"))).filter(
        F.col("calibration_year").isNull() | (F.year("start_day") == F.col("calibration_year"))
    )
    calibrated = losses.calibrate(storms, m.floods, events, keys)
    annual = losses.annual_losses(calibrated, m.portfolio, keys)
    eal = losses.national_eal(annual, keys)
    daily = _national(losses.daily_losses(calibrated, keys)).join(
        F.broadcast(variants.select("variant", "tail_share")), "variant"
    ).checkpoint(eager=True)
    spine = variants.select("variant").crossJoin(
        spark.createDataFrame([(p, losses.NATIONAL) for p in losses.PERIL_YEARS], "peril string, region_id int")
    )
    freq = losses.frequency_severity(daily, spine, keys)
    gk = [*keys, *NATIONAL_GROUP]
    fits = tails.fit_tails(spark, daily, gk, share_col="tail_share")
    ylt = resampling.year_loss_table(spark, daily, freq, fits, gk, n_years, seed, hash_keys=NATIONAL_GROUP)
    rp200 = resampling.quantile_of_total(ylt, keys, 1.0 - 1.0 / 200)
    rows = variants.select("variant", "variant_group").join(eal, keys, "left").join(rp200, keys, "left")
    base = rows.filter(F.col("variant") == "base").select(F.col("total_eal").alias("base_eal"), F.col("q").alias("base_200"))
    rows = rows.crossJoin(F.broadcast(base))
    spread = rows.agg(F.min("q").alias("min_200"), F.max("q").alias("max_200"))
    rows = rows.crossJoin(F.broadcast(spread))
    return rows.select(
        "variant",
        "variant_group",
        losses.pounds(F.col("total_eal")).alias("eal"),
        losses.pounds(F.col("q")).alias("loss_200"),
        F.round(F.lit(100.0) * (F.col("total_eal") / F.col("base_eal") - F.lit(1.0)), 1).alias("eal_change_pct"),
        F.round(F.lit(100.0) * (F.col("q") / F.col("base_200") - F.lit(1.0)), 1).alias("loss_200_change_pct"),
        losses.pounds(F.col("min_200")).alias("range_min_200"),
        losses.pounds(F.col("max_200")).alias("range_max_200"),
    )


def seed_spread(spark: SparkSession, root: str, runs: int = 10, n_years: int = resampling.N_YEARS,
                first_seed: int = resampling.SEED, model: LossModel | None = None) -> DataFrame:
    """Smallest and largest national 1-in-200 over ``runs`` consecutive seeds."""
    m = model or LossModel(spark, root)
    seeds = spark.range(first_seed, first_seed + runs).select(F.col("id").cast("int").alias("seed"))
    daily = _national(m.daily).crossJoin(F.broadcast(seeds))
    freq = _national(m.freq).crossJoin(F.broadcast(seeds))
    fits = _national(m.fits).crossJoin(F.broadcast(seeds))
    gk = ["seed", *NATIONAL_GROUP]
    ylt = resampling.year_loss_table(spark, daily, freq, fits, gk, n_years, seed="seed", hash_keys=NATIONAL_GROUP)
    q = resampling.quantile_of_total(ylt, ["seed"], 1.0 - 1.0 / 200)
    return q.agg(losses.pounds(F.min("q")).alias("min_200"), losses.pounds(F.max("q")).alias("max_200"))


def history_bootstrap(spark: SparkSession, root: str, runs: int = 30, n_years: int = resampling.N_YEARS,
                      seed: int = resampling.SEED, model: LossModel | None = None) -> DataFrame:
    """National 1-in-200 when the history years are redrawn with replacement, refitted
    without recalibrating: the 10th, 50th and 90th percentile over ``runs`` runs."""
    m = model or LossModel(spark, root)
    run_ids = spark.range(runs).select(F.col("id").cast("int").alias("run"))
    nat = _national(m.daily).select("peril", "day", "loss")
    drawn = resampling.resampled_history(nat, run_ids, losses.PERIL_YEARS, seed)
    daily = drawn.withColumn("region_id", F.lit(losses.NATIONAL)).checkpoint(eager=True)
    gk = ["run", *NATIONAL_GROUP]
    spine = run_ids.crossJoin(
        spark.createDataFrame([(p, losses.NATIONAL) for p in losses.PERIL_YEARS], "peril string, region_id int")
    )
    freq = losses.frequency_severity(daily, spine, ["run"])
    fits = tails.fit_tails(spark, daily, gk)
    ylt = resampling.year_loss_table(spark, daily, freq, fits, gk, n_years, seed, hash_keys=gk)
    q = resampling.quantile_of_total(ylt, ["run"], 1.0 - 1.0 / 200)
    out = q.agg(F.percentile("q", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("p"), F.count(F.lit(1)).alias("runs"))
    return out.select(
        losses.pounds(F.col("p")[0]).alias("p10_200"),
        losses.pounds(F.col("p")[1]).alias("p50_200"),
        losses.pounds(F.col("p")[2]).alias("p90_200"),
        "runs",
    )


# --------------------------------------------------------------------------- spatial and the full build


def project_points(spark: SparkSession, root: str) -> DataFrame:
    """British National Grid easting and northing of every flood area."""
    from gridlens.operators import spatial

    areas = Tables(spark, root).flood_areas
    return spatial.project_points(areas).select("code", "easting", "northing")


def loss_model_build(spark: SparkSession, root: str, out: str | None = None, n_years: int = resampling.N_YEARS) -> DataFrame:
    """End-to-end loss model: calibrated losses, fits, simulations, regional and national
    results, back-test, sensitivity and the price study, written as JSON result files.
    Returns one row per file written."""
    import os

    from gridlens.operators import weather_price
    from gridlens.plans.export import write_json_records

    m = LossModel(spark, root, n_years=n_years).materialize_simulation()
    pw = PriceWind(spark, root)
    out = out or os.path.join(sinks.new_run_dir(spark, "loss-model"), "results")
    results = {
        "regions": (losses.region_risk(m.annual, m.freq, m.levels, m.portfolio), ["region_id"]),
        "gb": (losses.portfolio_risk(m.annual, m.calibrated, m.year_losses, m.levels, m.portfolio), []),
        "gb_curve": (m.levels.filter(F.col("region_id") == losses.NATIONAL), ["peril", "return_period"]),
        "gb_history": (losses.loss_history(m.annual), ["year"]),
        "gb_worst_days": (losses.worst_days(m.calibrated), ["rank"]),
        "checks": (losses.backtest(m.calibrated, m.events), ["name"]),
        "sensitivity": (sensitivity(spark, root, n_years=n_years), ["variant"]),
        "seed_spread": (seed_spread(spark, root, n_years=n_years, model=m), []),
        "history_bootstrap": (history_bootstrap(spark, root, n_years=n_years, model=m), []),
        "prices": (weather_price.weather_price_summary(pw.daily, pw.anomaly, pw.storms), []),
        "price_deciles": (weather_price.wind_deciles(pw.daily, pw.anomaly), ["bin"]),
        "meta": (spark.range(1).select(F.lit(losses.STORM_YEARS[0]).alias("storm_from"), F.lit(losses.STORM_YEARS[1]).alias("storm_to"),
                                       F.lit(losses.FLOOD_YEARS[0]).alias("flood_from"), F.lit(losses.FLOOD_YEARS[1]).alias("flood_to"),
                                       F.lit(n_years).alias("simulated_years")), []),
    }
    listing = []
    for name, (df, order) in results.items():
        path, rows = write_json_records(df, os.path.join(out, name), order)
        listing.append((name, path, rows))
    return spark.createDataFrame(listing, "name string, path string, rows bigint")
