"""Data-quality checks. Each returns rows of (check_name, is_blocking, failures).

A check counts violations with one aggregate over its table; a NULL value
never fails. Blocking checks stop the export when they fail.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.sources.capacity import TECHNOLOGIES

CHECK_SCHEMA = "check_name string, is_blocking boolean, failures bigint"

DOWNLOADS_WAITING = "Downloads waiting to be loaded"
INTENSITY_RANGE = "Intensity outside 0-1,000 g/kWh"
PRICE_RANGE = "Prices outside -100p to 500p per kWh"
NATIONAL_LOADED = "National half-hours loaded"
GENERATION_LOADED = "GB generation history loaded"
NATIONAL_MISSING = "National half-hours missing"
GENERATION_MISSING = "GB generation half-hours missing"
STALE_ACTUALS = "National half-hours over a week old with no actual"
MIX_SUMS = "National mixes not adding up to 100% (+/- 2)"
REGIONAL_SIZES = "Regional half-hours without all 18 regions"
WEATHER_SIZES = "Weather hours without all 15 points"
PRICE_SIZES = "Price half-hours without all 14 regions"
NEGATIVE_GENERATION = "Negative GB generation (other than storage)"
CAPACITY_COVERAGE = "Technologies without a capacity actual, outlook and target"

BLOCKING = [DOWNLOADS_WAITING, INTENSITY_RANGE, PRICE_RANGE, NATIONAL_LOADED, GENERATION_LOADED, CAPACITY_COVERAGE]

DEFAULT_NOW = datetime(2026, 11, 5, 6, 0)


def _row(agg: DataFrame, name: str, blocking: bool) -> DataFrame:
    """Turn a one-row aggregate with a ``failures`` column into a check row."""
    return agg.select(
        F.lit(name).alias("check_name"), F.lit(blocking).alias("is_blocking"), F.col("failures").cast("bigint")
    )


def check_rows(df: DataFrame, violates: F.Column, name: str, blocking: bool) -> DataFrame:
    """Rows for which ``violates`` is true; a NULL predicate passes."""
    return _row(df.agg(F.count_if(F.coalesce(violates, F.lit(False))).alias("failures")), name, blocking)


def check_not_empty(df: DataFrame, name: str, blocking: bool = True) -> DataFrame:
    """1 if ``df`` has no row, else 0; reads at most one row."""
    probe = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
    return _row(probe.select(F.when(F.col("n") == 0, 1).otherwise(0).alias("failures")), name, blocking)


def check_gaps(df: DataFrame, ts: str, name: str, distinct: bool, minutes: int = 30) -> DataFrame:
    """Expected slots between the first and last time, less those seen; NULL on an empty table."""
    seen = F.count_distinct(ts) if distinct else F.count(F.lit(1))
    agg = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"), seen.alias("seen"))
    span = F.expr("timestampdiff(MINUTE, lo, hi)")
    expected = F.floor(span / minutes) + 1
    return _row(agg.select((expected - F.col("seen")).alias("failures")), name, False)


def check_group_size(df: DataFrame, keys: list[str], expected: int, name: str) -> DataFrame:
    """Groups whose row count is not ``expected``; wholly missing groups are not seen."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _row(sizes.agg(F.count_if(F.col("n") != expected).alias("failures")), name, False)


def check_value_ranges(manifest: DataFrame, national: DataFrame, regional: DataFrame, price: DataFrame) -> DataFrame:
    """Blocking range checks: unloaded downloads, intensity outside 0-1000, price outside -100..500."""
    waiting = check_rows(manifest, F.col("loaded_at").isNull(), DOWNLOADS_WAITING, True)
    nat = national.agg(
        F.count_if(
            F.coalesce(~F.col("forecast").between(0, 1000), F.lit(False))
            | F.coalesce(~F.col("actual").between(0, 1000), F.lit(False))
        ).alias("n")
    )
    reg = regional.agg(F.count_if(F.coalesce(~F.col("intensity").between(0, 1000), F.lit(False))).alias("m"))
    intensity = _row(nat.crossJoin(reg).select((F.col("n") + F.col("m")).alias("failures")), INTENSITY_RANGE, True)
    prices = check_rows(price, ~F.col("price_p_kwh").between(-100, 500), PRICE_RANGE, True)
    return waiting.unionByName(intensity).unionByName(prices)


def check_not_empty_facts(national: DataFrame, generation: DataFrame) -> DataFrame:
    """Blocking: the national intensity and generation facts have rows."""
    return check_not_empty(national, NATIONAL_LOADED).unionByName(check_not_empty(generation, GENERATION_LOADED))


def check_fact_gaps(national: DataFrame, generation: DataFrame) -> DataFrame:
    """Warnings: missing half-hours between the first and last period of each fact."""
    return check_gaps(national, "period_start_utc", NATIONAL_MISSING, distinct=False).unionByName(
        check_gaps(generation, "period_start_utc", GENERATION_MISSING, distinct=True)
    )


def check_stale_actuals(national: DataFrame, now: datetime = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Warning: national periods strictly older than ``days`` with no actual."""
    cutoff = F.lit(now - timedelta(days=days)).cast("timestamp_ntz")
    return check_rows(national, (F.col("period_start_utc") < cutoff) & F.col("actual").isNull(), STALE_ACTUALS, False)


def check_mix_sums(national_mix: DataFrame, low: float = 98, high: float = 102) -> DataFrame:
    """Warning: national half-hours whose shares sum outside [low, high]."""
    sums = national_mix.groupBy("period_start_utc").agg(F.sum("share_pct").alias("s"))
    return _row(sums.agg(F.count_if((F.col("s") < low) | (F.col("s") > high)).alias("failures")), MIX_SUMS, False)


def check_group_sizes(regional: DataFrame, weather: DataFrame, price: DataFrame) -> DataFrame:
    """Warnings: periods with the wrong number of regions or points."""
    return (
        check_group_size(regional, ["period_start_utc"], 18, REGIONAL_SIZES)
        .unionByName(check_group_size(weather, ["hour_start_utc"], 15, WEATHER_SIZES))
        .unionByName(check_group_size(price, ["period_start_utc"], 14, PRICE_SIZES))
    )


def check_negative_generation(generation: DataFrame) -> DataFrame:
    """Warning: negative MW for fuels other than imports (6) and storage (10)."""
    return check_rows(generation, (F.col("mw") < 0) & ~F.col("fuel_id").isin(6, 10), NEGATIVE_GENERATION, False)


def check_capacity_coverage(capacity: DataFrame) -> DataFrame:
    """Blocking: 4 minus the technologies that have all three bases."""
    per_tech = capacity.groupBy("technology").agg(F.count_distinct("basis").alias("bases"))
    full = per_tech.agg(F.count_if(F.col("bases") == 3).alias("full"))
    return _row(full.select((F.lit(len(TECHNOLOGIES)) - F.col("full")).alias("failures")), CAPACITY_COVERAGE, True)


def _findings(df: DataFrame, failures: dict[str, Column]) -> DataFrame:
    """A row per check with its failures, all counted in one pass over ``df``."""
    counted = df.agg(*[count.cast("bigint").alias(f"f{i}") for i, count in enumerate(failures.values())])
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(f"f{i}").alias("failures")) for i, name in enumerate(failures)]
    return counted.select(F.inline(F.array(*rows)))


def quality_report(
    manifest: DataFrame,
    national: DataFrame,
    national_mix: DataFrame,
    regional: DataFrame,
    weather: DataFrame,
    generation: DataFrame,
    price: DataFrame,
    capacity: DataFrame,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """All fourteen checks, one row each, passes included (six blocking).

    Each table is read once, by one aggregate that carries all of its rules. A
    rule that spans two tables adds up what both find.
    """
    def outside(name: str, low: float, high: float) -> Column:
        return F.coalesce(~F.col(name).between(low, high), F.lit(False))

    def per_period(df: DataFrame, period: str, violates: Column) -> DataFrame:
        return df.groupBy(F.col(period).alias("period")).agg(F.count("*").alias("n"), F.count_if(violates).alias("bad"))

    def wrong_size(n: int) -> Column:
        return F.count_if(F.col("n") != n)

    def missing(period: str) -> Column:
        slots = F.timestamp_diff("MINUTE", F.min(period), F.max(period)) / 30
        return F.floor(slots) + 1 - F.count("*")

    never = F.lit(False)
    bad_rows = F.coalesce(F.sum("bad"), F.lit(0))
    none_there = (F.count("*") == 0).cast("int")
    stale = (F.col("period_start_utc") < F.lit(now - timedelta(days=7)).cast("timestamp_ntz")) & F.col("actual").isNull()
    sums = national_mix.groupBy("period_start_utc").agg(F.sum("share_pct").alias("total"))
    negative = (F.col("mw") < 0) & ~F.col("fuel_id").isin(6, 10)
    bases = capacity.groupBy("technology").agg(F.count_distinct("basis").alias("bases"))
    found = [
        _findings(manifest, {DOWNLOADS_WAITING: F.count_if(F.col("loaded_at").isNull())}),
        _findings(national, {
            INTENSITY_RANGE: F.count_if(outside("forecast", 0, 1000) | outside("actual", 0, 1000)),
            NATIONAL_LOADED: none_there,
            NATIONAL_MISSING: missing("period_start_utc"),
            STALE_ACTUALS: F.count_if(stale),
        }),
        _findings(per_period(generation, "period_start_utc", negative), {
            GENERATION_LOADED: none_there, GENERATION_MISSING: missing("period"), NEGATIVE_GENERATION: bad_rows,
        }),
        _findings(per_period(regional, "period_start_utc", outside("intensity", 0, 1000)), {
            INTENSITY_RANGE: bad_rows, REGIONAL_SIZES: wrong_size(18),
        }),
        _findings(per_period(price, "period_start_utc", outside("price_p_kwh", -100, 500)), {
            PRICE_RANGE: bad_rows, PRICE_SIZES: wrong_size(14),
        }),
        _findings(per_period(weather, "hour_start_utc", never), {WEATHER_SIZES: wrong_size(15)}),
        _findings(sums, {MIX_SUMS: F.count_if(~F.col("total").between(98, 102))}),
        _findings(bases, {CAPACITY_COVERAGE: len(TECHNOLOGIES) - F.count_if(F.col("bases") == 3)}),
    ]
    totals = reduce(DataFrame.unionByName, found).groupBy("check_name").agg(F.sum("failures").alias("failures"))
    return totals.select("check_name", F.col("check_name").isin(BLOCKING).alias("is_blocking"), "failures")


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: failing blocking checks, failing warnings, and whether the export may run."""
    failing = F.coalesce(F.col("failures") > 0, F.lit(False))
    agg = report.agg(
        F.count_if(failing & F.col("is_blocking")).alias("blocking_failed"),
        F.count_if(failing & ~F.col("is_blocking")).alias("warnings"),
    )
    return agg.select("blocking_failed", "warnings", (F.col("blocking_failed") == 0).alias("export_allowed"))
