"""Data-quality and insight jobs over the warehouse facts of one landing root."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import insights, manifest, quality
from gridlens.plans.facts import Facts


def _manifest(f: Facts) -> DataFrame:
    return manifest.manifest_from_files(f.tables.feed_files)


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Blocking range checks on downloads, intensity and prices."""
    f = Facts(spark, root)
    return quality.check_value_ranges(_manifest(f), f.national_intensity, f.regional_intensity, f.price)


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Blocking checks that the national intensity and generation facts have rows."""
    f = Facts(spark, root)
    return quality.check_not_empty_facts(f.national_intensity, f.generation)


def check_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing half-hours in the national intensity and generation facts."""
    f = Facts(spark, root)
    return quality.check_fact_gaps(f.national_intensity, f.generation)


def check_stale_actuals(spark: SparkSession, root: str, now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """National half-hours over a week old with no actual intensity."""
    return quality.check_stale_actuals(Facts(spark, root).national_intensity, now)


def check_mix_sums(spark: SparkSession, root: str) -> DataFrame:
    """National half-hours whose fuel shares do not add up to 98-102 percent."""
    return quality.check_mix_sums(Facts(spark, root).national_mix)


def check_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Periods with the wrong number of regions or weather points."""
    f = Facts(spark, root)
    return quality.check_group_sizes(f.regional_intensity, f.weather, f.price)


def check_negative_generation(spark: SparkSession, root: str) -> DataFrame:
    """Negative generation other than storage and imports."""
    return quality.check_negative_generation(Facts(spark, root).generation)


def check_capacity_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Blocking check that every technology has actual, outlook and target capacity."""
    return quality.check_capacity_coverage(Facts(spark, root).capacity)


def report_of(f: Facts, now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    return quality.quality_report(
        _manifest(f), f.national_intensity, f.national_mix, f.regional_intensity, f.weather, f.generation, f.price,
        f.capacity, now,
    )


def quality_report(spark: SparkSession, root: str, now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """All fourteen checks, one row each."""
    return report_of(Facts(spark, root), now)


def quality_gate(spark: SparkSession, root: str, now: datetime = quality.DEFAULT_NOW) -> DataFrame:
    """Blocking failures, warnings and whether the export may run."""
    return quality.quality_gate(report_of(Facts(spark, root), now))


# --------------------------------------------------------------------------- insights


def capacity_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per technology: built, outlook and target GW with a pace verdict."""
    return insights.capacity_progress(Facts(spark, root).capacity_gw)


def capacity_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per technology: past and needed build rates."""
    return insights.capacity_pace(Facts(spark, root).capacity_gw)


def capacity_laggards(spark: SparkSession, root: str) -> DataFrame:
    """The technology furthest behind by gap and by ratio."""
    return insights.capacity_laggards(insights.capacity_progress(Facts(spark, root).capacity_gw))


def glide_path(spark: SparkSession, root: str) -> DataFrame:
    """Needed and trend clean share per year to 2030."""
    return insights.glide_path(Facts(spark, root).on_track)


def fuel_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Fuel groups ordered by share within each period."""
    return insights.fuel_ranking(Facts(spark, root).annual)


def fuel_shift(spark: SparkSession, root: str) -> DataFrame:
    """Each fuel group's first, latest and peak annual share."""
    return insights.fuel_shift(Facts(spark, root).annual)


def region_league(spark: SparkSession, root: str) -> DataFrame:
    """Local regions ranked by trailing-year clean share."""
    return insights.region_league(Facts(spark, root).region_summary)


def calm_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per region: calm and windy gas share and the calm price premium."""
    return insights.calm_premium(Facts(spark, root).wind_bands)


def hour_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per region and season: cleanest, dirtiest and dearest hours."""
    return insights.hour_extremes(Facts(spark, root).profile)


def priority_flags(spark: SparkSession, root: str) -> DataFrame:
    """Up to four headline findings."""
    f = Facts(spark, root)
    laggards = insights.capacity_laggards(insights.capacity_progress(f.capacity_gw))
    league = insights.region_league(f.region_summary)
    premium = insights.calm_premium(f.wind_bands)
    return insights.priority_flags(laggards, league, f.wind_bands, premium)
