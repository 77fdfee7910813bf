"""Headline findings over the marts: capacity progress, glide path, rankings and flags.

Every operator computes all groups at once and returns columns, never text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.marts import FUEL_GROUPS
from gridlens.operators.scalars import attach_one_row

ON_PACE = 1.0
LITTLE_BEHIND = 0.8
DEADLINE_YEAR = 2030


def capacity_progress(capacity_gw: DataFrame) -> DataFrame:
    """Per technology with all three bases: built, outlook and target GW, shortfall, ratio, verdict."""
    per = capacity_gw.groupBy("technology").agg(
        F.max_by(F.when(F.col("basis") == "actual", F.col("gw")), F.when(F.col("basis") == "actual", F.col("year"))).alias(
            "built_gw"
        ),
        F.max(F.when(F.col("basis") == "outlook", F.col("gw"))).alias("outlook_gw"),
        F.max(F.when(F.col("basis") == "target", F.col("gw"))).alias("target_gw"),
        F.count_distinct("basis").alias("bases"),
    ).filter(F.col("bases") == 3)
    ratio = F.try_divide(F.col("outlook_gw"), F.col("target_gw"))
    out = per.select(
        "technology",
        "built_gw",
        "outlook_gw",
        "target_gw",
        (F.col("target_gw") - F.col("outlook_gw")).alias("shortfall_gw"),
        ratio.alias("ratio"),
    )
    verdict = (
        F.when(F.col("ratio") >= ON_PACE, F.lit("on pace"))
        .when(F.col("ratio") >= LITTLE_BEHIND, F.lit("a little behind"))
        .otherwise(F.lit("well behind"))
    )
    return out.withColumn("verdict", verdict)


def capacity_pace(capacity_gw: DataFrame, year: int = DEADLINE_YEAR) -> DataFrame:
    """Past build rate of actual capacity and the rate needed to reach the target by ``year``."""
    actual = F.col("basis") == "actual"
    per = capacity_gw.groupBy("technology").agg(
        F.min_by(F.when(actual, F.col("gw")), F.when(actual, F.col("year"))).alias("first_gw"),
        F.max_by(F.when(actual, F.col("gw")), F.when(actual, F.col("year"))).alias("latest_gw"),
        F.min(F.when(actual, F.col("year"))).alias("first_year"),
        F.max(F.when(actual, F.col("year"))).alias("latest_year"),
        F.max(F.when(F.col("basis") == "target", F.col("gw"))).alias("target_gw"),
    ).filter(F.col("latest_year").isNotNull() & F.col("target_gw").isNotNull())
    years_built = (F.col("latest_year") - F.col("first_year")).cast("double")
    years_left = (F.lit(year) - F.col("latest_year")).cast("double")
    return per.select(
        "technology",
        F.when(years_built != 0, (F.col("latest_gw") - F.col("first_gw")) / years_built).alias("past_pace"),
        F.when(years_left != 0, (F.col("target_gw") - F.col("latest_gw")) / years_left).alias("needed_pace"),
    )


def capacity_laggards(progress: DataFrame) -> DataFrame:
    """Largest shortfall, lowest ratio, and whether that gap exceeds all other positive gaps together."""
    agg = progress.agg(
        F.min_by(F.col("technology"), F.struct(-F.col("shortfall_gw"), F.col("technology"))).alias("largest_gap_technology"),
        F.max("shortfall_gw").alias("largest_gap_gw"),
        F.min_by(F.col("technology"), F.struct(F.col("ratio"), F.col("technology"))).alias("lowest_ratio_technology"),
        F.sum(F.greatest(F.col("shortfall_gw"), F.lit(0.0))).alias("positive_total"),
    )
    rest = F.col("positive_total") - F.greatest(F.col("largest_gap_gw"), F.lit(0.0))
    return agg.select(
        "largest_gap_technology",
        "largest_gap_gw",
        "lowest_ratio_technology",
        (F.col("largest_gap_gw") > rest).alias("gap_exceeds_rest"),
    )


def glide_path(on_track: DataFrame, target: float = 95.0, year: int = DEADLINE_YEAR) -> DataFrame:
    """Needed and trend clean share for each year from now to ``year``, read at mid-year."""
    last = F.col("last_period_utc")
    now = F.year(last) + (F.month(last) - 1) / F.lit(12.0) - F.lit(0.5) + F.dayofmonth(last) / F.lit(365.0)
    base = on_track.select("l12m_clean_pct", "slope", now.alias("now"))
    years = base.select("*", F.explode(F.sequence(F.ceil(F.col("now")).cast("int"), F.lit(year))).alias("year"))
    ahead = F.col("year") + F.lit(0.5) - F.col("now")
    l12m = F.col("l12m_clean_pct")
    return years.select(
        F.col("year").cast("int").alias("year"),
        (l12m + (F.lit(target) - l12m) * ahead / (F.lit(year + 0.5) - F.col("now"))).alias("needed_pct"),
        (l12m + F.col("slope") * ahead).alias("trend_pct"),
    )


def _fuel_shares(annual: DataFrame) -> DataFrame:
    stack = [F.struct(F.lit(name).alias("fuel_group"), F.lit(i).alias("order"), F.col(f"{name}_pct").alias("share"))
             for i, (name, _) in enumerate(FUEL_GROUPS)]
    rows = annual.select("period_label", F.explode(F.array(*stack)).alias("g"))
    return rows.select("period_label", "g.fuel_group", "g.order", "g.share").filter(F.col("share").isNotNull())


def fuel_ranking(annual: DataFrame, listed_from: float = 0.5) -> DataFrame:
    """Fuel groups ordered by share within each period; ties follow the listing order."""
    rows = _fuel_shares(annual)
    rank = F.row_number().over(Window.partitionBy("period_label").orderBy(F.col("share").desc(), F.col("order")))
    return rows.select(
        "period_label", "fuel_group", "share", rank.cast("int").alias("rank"), (F.col("share") >= listed_from).alias("listed")
    )


def fuel_shift(annual: DataFrame) -> DataFrame:
    """Over full years: each fuel group's first, latest and peak share (earliest year wins a tie)."""
    rows = _fuel_shares(annual).withColumn("year", F.col("period_label").try_cast("int")).filter(F.col("year").isNotNull())
    agg = rows.groupBy("fuel_group").agg(
        F.min("year").alias("first_year"),
        F.min_by("share", "year").alias("first_share"),
        F.max("year").alias("latest_year"),
        F.max_by("share", "year").alias("latest_share"),
        F.min_by(F.struct("year", "share"), F.struct(-F.col("share"), F.col("year"))).alias("peak"),
    )
    return agg.select(
        "fuel_group", "first_year", "first_share", "latest_year", "latest_share",
        F.col("peak.year").alias("peak_year"), F.col("peak.share").alias("peak_share"),
    )


def region_league(region_summary: DataFrame, k: int = 3) -> DataFrame:
    """Local regions by trailing-year clean share, with the top and bottom ``k`` flagged."""
    rows = region_summary.filter(
        (F.col("period_label") == "L12M") & F.col("region_id").between(1, 14) & F.col("clean_pct").isNotNull()
    ).select("region_id", "clean_pct")
    whole = Window.partitionBy(F.lit(0))
    position = F.row_number().over(whole.orderBy(F.col("clean_pct").desc(), F.col("region_id")))
    rows = rows.withColumn("position", position.cast("int")).withColumn("n", F.count(F.lit(1)).over(whole))
    return rows.select(
        "region_id", "clean_pct", "position", (F.col("position") <= k).alias("top"), (F.col("position") > F.col("n") - k).alias("bottom")
    )


def calm_premium(wind_bands: DataFrame) -> DataFrame:
    """Per region with calm and windy half-hours: gas shares and calm minus windy price in whole pence."""
    per = wind_bands.groupBy("region_id").agg(
        F.max(F.when(F.col("band") == "Calm", F.col("gas_pct"))).alias("calm_gas"),
        F.max(F.when(F.col("band") == "Windy", F.col("gas_pct"))).alias("windy_gas"),
        F.max(F.when(F.col("band") == "Calm", F.col("price"))).alias("calm_price"),
        F.max(F.when(F.col("band") == "Windy", F.col("price"))).alias("windy_price"),
        F.count_if(F.col("band") == "Calm").alias("calm_n"),
        F.count_if(F.col("band") == "Windy").alias("windy_n"),
    ).filter((F.col("calm_n") > 0) & (F.col("windy_n") > 0))
    premium = F.floor(F.col("calm_price") - F.col("windy_price") + F.lit(0.5)).cast("bigint")
    return per.select("region_id", "calm_gas", "windy_gas", premium.alias("premium"))


def hour_extremes(profile: DataFrame) -> DataFrame:
    """Per region and season: cleanest, dirtiest and dearest hour (earliest wins a tie) and two flags."""

    def pick(value: str, highest: bool) -> F.Column:
        v = F.col(value)
        key = F.when(v.isNotNull(), F.struct((-v if highest else v).alias("v"), F.col("hour").alias("h")))
        return F.min_by(F.col("hour"), key)

    agg = profile.groupBy("region_id", "season").agg(
        pick("clean_pct", True).alias("cleanest_hour"),
        pick("clean_pct", False).alias("dirtiest_hour"),
        pick("price", True).alias("dearest_hour"),
    )
    evening = F.col("dirtiest_hour").between(16, 19) & F.col("dearest_hour").between(16, 19)
    return agg.select(
        "region_id", "season", "cleanest_hour", "dirtiest_hour", "dearest_hour",
        F.coalesce(evening, F.lit(False)).alias("evening_peak"),
        F.coalesce(F.col("cleanest_hour").between(10, 15), F.lit(False)).alias("midday_clean"),
    )


def priority_flags(laggards: DataFrame, league: DataFrame, wind_bands: DataFrame, premium: DataFrame,
                   gas_from: float = 10.0, premium_from: float = 1.0) -> DataFrame:
    """Up to four findings that hold: capacity gap, Scotland against the least clean region,
    calm gas share on the whole grid, and its calm price premium."""
    gap = laggards.select(F.lit("capacity_gap").alias("finding"), F.col("largest_gap_gw").cast("double").alias("value"))
    ends = league.agg(
        F.max(F.when(F.col("region_id").isin(1, 2), F.col("clean_pct"))).alias("scotland"),
        F.min("clean_pct").alias("least"),
    )
    scotland = ends.filter(F.col("scotland").isNotNull() & F.col("least").isNotNull()).select(
        F.lit("scotland_gap").alias("finding"), (F.col("scotland") - F.col("least")).alias("value")
    )
    calm_gas = wind_bands.filter((F.col("region_id") == 18) & (F.col("band") == "Calm") & (F.col("gas_pct") >= gas_from)).select(
        F.lit("calm_gas").alias("finding"), F.col("gas_pct").cast("double").alias("value")
    )
    calm_prem = premium.filter((F.col("region_id") == 18) & (F.col("premium") >= premium_from)).select(
        F.lit("calm_premium").alias("finding"), F.col("premium").cast("double").alias("value")
    )
    return gap.unionByName(scotland).unionByName(calm_gas).unionByName(calm_prem)


__all__ = [
    "attach_one_row",
    "calm_premium",
    "capacity_laggards",
    "capacity_pace",
    "capacity_progress",
    "fuel_ranking",
    "fuel_shift",
    "glide_path",
    "hour_extremes",
    "priority_flags",
    "region_league",
]
