"""Warehouse jobs: each takes ``(spark, root)``, reads the landed tables under ``root``
and returns one result DataFrame.

Loader jobs also write their fact as a window-partitioned table in a fresh
folder of the cluster's shared directory and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.columns import parse_utc_minute
from gridlens.functions.timekeys import add_local_time_keys
from gridlens.operators import flexible_load, marts
from gridlens.plans.facts import FACT_COLUMNS, FACT_SCHEMAS, Facts
from gridlens.sources import capacity as capacity_loader
from gridlens.sources import loaders, payloads, sinks
from gridlens.sources.tables import Tables


def _written_fact(spark: SparkSession, facts: Facts, name: str) -> DataFrame:
    path = sinks.new_run_dir(spark, name)
    sinks.write_fact(getattr(facts, name), path)
    return sinks.read_fact(spark, path, FACT_SCHEMAS[name]).select(*FACT_COLUMNS[name])


# --------------------------------------------------------------------------- scans


def latest_files(spark: SparkSession, root: str) -> DataFrame:
    """For each source and window, the landed copy that counts, and how many copies exist."""
    out = payloads.latest_files(Tables(spark, root).feed_files)
    return out.select("source", "window_start", "window_end", "file_id", "file_path", "modified_at", "copies")


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Regional payload records with their file's source, window and modification time."""
    t = Tables(spark, root)
    return payloads.read_payloads(t.feed_files, t.regional_feed)


def local_time_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct national periods with London wall time, date key and half-hour number."""
    periods = Tables(spark, root).national_feed.select(parse_utc_minute("period_from").alias("period_start_utc"))
    periods = periods.filter(F.col("period_start_utc").isNotNull()).distinct()
    return add_local_time_keys(periods).select("period_start_utc", "period_start_uk", "date_key", "half_hour")


# --------------------------------------------------------------------------- loaders


def load_regional_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Regional intensity fact, written partitioned by window."""
    return _written_fact(spark, Facts(spark, root), "regional_intensity")


def load_regional_mix(spark: SparkSession, root: str) -> DataFrame:
    """Regional fuel-mix fact, written partitioned by window."""
    return _written_fact(spark, Facts(spark, root), "regional_mix")


def load_national_intensity(spark: SparkSession, root: str) -> DataFrame:
    """National intensity fact, written partitioned by window; a chosen copy with no period fails."""
    t = Tables(spark, root)
    loaders.require_national_periods(t.feed_files, t.national_feed)
    return _written_fact(spark, Facts(spark, root), "national_intensity")


def load_national_mix(spark: SparkSession, root: str) -> DataFrame:
    """National mix fact, written partitioned by window."""
    return _written_fact(spark, Facts(spark, root), "national_mix")


def load_generation(spark: SparkSession, root: str) -> DataFrame:
    """Generation fact, written partitioned by window."""
    return _written_fact(spark, Facts(spark, root), "generation")


def load_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price fact, written partitioned by window; an unknown tariff letter fails the write."""
    return _written_fact(spark, Facts(spark, root), "price")


def load_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly weather fact, written partitioned by window."""
    return _written_fact(spark, Facts(spark, root), "weather")


def capacity_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Projection records flattened to edition, scenario, technology, year and MW."""
    return capacity_loader.capacity_scenarios(Tables(spark, root).capacity_records)


def capacity_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Built capacity per technology and year."""
    scen = capacity_loader.capacity_scenarios(Tables(spark, root).capacity_records)
    return capacity_loader.capacity_actuals(scen).select("technology", "year", "basis", "capacity_mw")


def capacity_outlook(spark: SparkSession, root: str) -> DataFrame:
    """Projected 2030 capacity per technology from the newest edition."""
    scen = capacity_loader.capacity_scenarios(Tables(spark, root).capacity_records)
    return capacity_loader.capacity_outlook(scen)


def capacity_targets(spark: SparkSession, root: str) -> DataFrame:
    """Target 2030 capacity per technology."""
    out = capacity_loader.capacity_targets(Tables(spark, root).capacity_records)
    return out.select("technology", "year", "basis", "capacity_mw")


def load_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Capacity table, replaced whole."""
    facts = Facts(spark, root)
    path = sinks.new_run_dir(spark, "capacity")
    sinks.write_table(facts.capacity, path)
    return spark.read.schema(FACT_SCHEMAS["capacity"]).parquet(path)


# --------------------------------------------------------------------------- national marts


def tag_periods(spark: SparkSession, root: str) -> DataFrame:
    """Generation rows labelled by local year and trailing-year period."""
    return marts.tag_periods(Facts(spark, root).generation)


def annual_mix(spark: SparkSession, root: str) -> DataFrame:
    """National generation and fuel-group shares per year and trailing period."""
    return Facts(spark, root).annual


def share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Slope of the annual clean share over the last seven full years."""
    return Facts(spark, root).trend


def on_track(spark: SparkSession, root: str) -> DataFrame:
    """One-row verdict: does the clean share reach 95 percent by mid-2030 at the trend?"""
    return Facts(spark, root).on_track


# --------------------------------------------------------------------------- regional marts


def region_periods(spark: SparkSession, root: str) -> DataFrame:
    """Date-key bounds of each calendar year and of the trailing twelve months."""
    return Facts(spark, root).periods


def region_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Per period and region: rows, mean intensity and low-carbon share of half-hours."""
    f = Facts(spark, root)
    return marts.region_intensity(f.regional_intensity, f.periods)


def region_fuel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per period and region: mean fuel shares and clean share as a ratio of means."""
    f = Facts(spark, root)
    return marts.region_fuel_mix(f.regional_mix, f.periods)


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Regional league table per period."""
    return Facts(spark, root).region_summary


def capacity_gw(spark: SparkSession, root: str) -> DataFrame:
    """Capacity table in gigawatts."""
    return Facts(spark, root).capacity_gw


def area_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean trailing-year price per half-hour for each country and the whole grid."""
    f = Facts(spark, root)
    return marts.area_prices(f.price, f.periods)


def national_wind(spark: SparkSession, root: str) -> DataFrame:
    """Mean wind per hour over all weather points."""
    return marts.national_wind(Facts(spark, root).weather)


def region_half_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-year regional half-hours with net shares, price and wind."""
    return Facts(spark, root).half_hours


def region_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average day per region by season and local hour."""
    return Facts(spark, root).profile


def region_wind_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per region and wind band: time share and mean shares and price."""
    return Facts(spark, root).wind_bands


def latest_clean_share(spark: SparkSession, root: str) -> DataFrame:
    """Clean share of each region's newest half-hour."""
    return marts.latest_clean_share(Facts(spark, root).regional_mix)


# --------------------------------------------------------------------------- flexible load


def cheapest_cleanest_slots(spark: SparkSession, root: str) -> DataFrame:
    """Per region and day: the cheapest and the cleanest three hours in a row."""
    facts = Facts(spark, root)
    return flexible_load.best_slots(facts.price, facts.regional_intensity)


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per month: error of the national carbon intensity forecast."""
    t = Tables(spark, root)
    return flexible_load.forecast_accuracy(loaders.national_records(t.feed_files, t.national_feed))
