"""The warehouse facts of one landing root, built lazily from the raw feed tables.

Each property is a DataFrame plan, not data: composing marts on top of them
gives Catalyst one plan from the Parquet scans to the result, so filters and
column pruning reach the feed files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import marts
from gridlens.sources import capacity, loaders
from gridlens.sources.tables import Tables

FACT_COLUMNS = {
    "regional_intensity": ["period_start_utc", "region_id", "date_key", "half_hour", "intensity", "intensity_index"],
    "regional_mix": ["period_start_utc", "region_id", "fuel_id", "date_key", "half_hour", "share_pct"],
    "national_intensity": ["period_start_utc", "period_start_uk", "date_key", "half_hour", "forecast", "actual",
                           "intensity_index"],
    "national_mix": ["period_start_utc", "fuel_id", "date_key", "half_hour", "share_pct"],
    "generation": ["period_start_utc", "fuel_id", "date_key", "half_hour", "mw"],
    "price": ["period_start_utc", "region_id", "date_key", "half_hour", "price_p_kwh", "product_code"],
    "weather": ["hour_start_utc", "point_id", "wind_speed_100m", "solar_radiation", "temperature_c"],
    "capacity": ["technology", "year", "basis", "source_name", "capacity_mw"],
}

FACT_SCHEMAS = {
    "regional_intensity": "period_start_utc timestamp_ntz, region_id tinyint, date_key int, half_hour tinyint, "
    "intensity smallint, intensity_index string, window_start date",
    "regional_mix": "period_start_utc timestamp_ntz, region_id tinyint, fuel_id tinyint, date_key int, "
    "half_hour tinyint, share_pct decimal(4,1), window_start date",
    "national_intensity": "period_start_utc timestamp_ntz, period_start_uk timestamp_ntz, date_key int, "
    "half_hour tinyint, forecast smallint, actual smallint, intensity_index string, window_start date",
    "national_mix": "period_start_utc timestamp_ntz, fuel_id tinyint, date_key int, half_hour tinyint, "
    "share_pct decimal(4,1), window_start date",
    "generation": "period_start_utc timestamp_ntz, fuel_id tinyint, date_key int, half_hour tinyint, "
    "mw decimal(8,1), window_start date",
    "price": "period_start_utc timestamp_ntz, region_id tinyint, date_key int, half_hour tinyint, "
    "price_p_kwh decimal(7,3), product_code string, window_start date",
    "weather": "hour_start_utc timestamp_ntz, point_id tinyint, wind_speed_100m decimal(4,1), "
    "solar_radiation smallint, temperature_c decimal(4,1), window_start date",
    "capacity": "technology string, year smallint, basis string, source_name string, capacity_mw decimal(9,0)",
}


class Facts:
    """Facts, lookups and shared intermediate marts of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)

    # raw facts, each with its window_start
    @cached_property
    def regional_entries(self) -> DataFrame:
        return loaders.regional_entries(self.tables.feed_files, self.tables.regional_feed)

    @cached_property
    def regional_intensity(self) -> DataFrame:
        return loaders.regional_intensity_from_entries(self.regional_entries)

    @cached_property
    def regional_mix(self) -> DataFrame:
        return loaders.regional_mix_from_entries(self.regional_entries)

    @cached_property
    def national_intensity(self) -> DataFrame:
        return loaders.load_national_intensity(self.tables.feed_files, self.tables.national_feed)

    @cached_property
    def national_mix(self) -> DataFrame:
        return loaders.load_national_mix(self.tables.feed_files, self.tables.national_feed)

    @cached_property
    def generation(self) -> DataFrame:
        return loaders.load_generation(self.tables.feed_files, self.tables.generation_feed)

    @cached_property
    def price(self) -> DataFrame:
        return loaders.load_prices(self.tables.feed_files, self.tables.price_feed)

    @cached_property
    def weather(self) -> DataFrame:
        return loaders.load_weather(self.tables.feed_files, self.tables.weather_feed)

    @cached_property
    def capacity(self) -> DataFrame:
        return capacity.load_capacity(self.tables.capacity_records)

    def fact(self, name: str) -> DataFrame:
        """A fact with exactly its published columns."""
        return getattr(self, name).select(*FACT_COLUMNS[name])

    # shared marts
    @cached_property
    def annual(self) -> DataFrame:
        return marts.annual_mix(marts.tag_periods(self.generation))

    @cached_property
    def last(self) -> DataFrame:
        return marts.latest_period(self.generation)

    @cached_property
    def trend(self) -> DataFrame:
        return marts.share_trend(self.annual, self.last)

    @cached_property
    def on_track(self) -> DataFrame:
        return marts.on_track(self.annual, self.trend, self.last)

    @cached_property
    def periods(self) -> DataFrame:
        # Bounds need only the latest date key, which the entries already carry.
        return marts.region_periods(self.regional_entries)

    @cached_property
    def region_summary(self) -> DataFrame:
        intensity = marts.region_intensity(self.regional_intensity, self.periods)
        mix = marts.region_fuel_mix(self.regional_mix, self.periods)
        return marts.region_summary(intensity, mix)

    @cached_property
    def half_hours(self) -> DataFrame:
        return marts.region_half_hour(self.regional_mix, self.price, self.weather, self.periods)

    @cached_property
    def wind_bands(self) -> DataFrame:
        return marts.region_wind_bands(self.half_hours)

    @cached_property
    def profile(self) -> DataFrame:
        return marts.region_profile(self.half_hours)

    @cached_property
    def capacity_gw(self) -> DataFrame:
        return marts.capacity_gw(self.capacity)
