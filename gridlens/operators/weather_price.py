"""Price against wind: daily prices, storm days, monthly anomalies and wind deciles.

All inputs are daily series (one row per day), bounded by the calendar, so
the quantile edges and monthly means are exact aggregates over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import half_even, key_of_date
from gridlens.functions.lookups import GAS_ID, IMPORTS_ID
from gridlens.operators.losses import gust_thresholds
from gridlens.operators.scalars import attach_one_row

BINS = 10
MIN_STORM_REGIONS = 3


def daily_price_wind(price: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean price per London day over all regions, inner-joined to mean wind per UTC day."""
    london = F.convert_timezone(F.lit("UTC"), F.lit("Europe/London"), F.col("period_start_utc"))
    prices = price.groupBy(F.to_date(london).alias("day")).agg(F.avg(F.col("price_p_kwh").cast("double")).alias("price"))
    wind = weather.filter(F.col("wind_speed_100m").isNotNull()).groupBy(F.to_date("hour_start_utc").alias("day")).agg(
        F.avg(F.col("wind_speed_100m").cast("double")).alias("wind")
    )
    return prices.join(wind, "day", "inner")


def storm_day_flags(daily: DataFrame, gusts: DataFrame, q: float = 0.98, min_regions: int = MIN_STORM_REGIONS) -> DataFrame:
    """True on days when at least ``min_regions`` regions gust strictly above their own quantile."""
    thresholds = F.broadcast(gust_thresholds(gusts, q))
    hits = gusts.filter(F.col("gust_ms").isNotNull()).join(thresholds, "region_id").filter(F.col("gust_ms") > F.col("gust98"))
    per_day = hits.groupBy("day").agg(F.count_distinct("region_id").alias("regions"))
    out = daily.select("day").join(per_day, "day", "left")
    return out.select("day", (F.coalesce(F.col("regions"), F.lit(0)) >= min_regions).alias("storm"))


def price_anomaly(daily: DataFrame) -> DataFrame:
    """Daily price over the mean daily price of its calendar month, minus one."""
    month = Window.partitionBy(F.year("day"), F.month("day"))
    return daily.select("day", (F.col("price") / F.avg("price").over(month) - F.lit(1.0)).alias("anomaly"))


def wind_bins(daily: DataFrame, bins: int = BINS) -> DataFrame:
    """Each day's wind bin: 1 + the inner quantile edges strictly below its wind."""
    probs = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    edges = daily.agg(F.percentile("wind", probs).alias("edges"))
    rows = attach_one_row(daily, edges)
    below = F.size(F.filter(F.col("edges"), lambda e: e < F.col("wind")))
    return rows.select("day", (below + F.lit(1)).cast("int").alias("bin"))


def wind_deciles(daily: DataFrame, anomaly: DataFrame, bins: int = BINS) -> DataFrame:
    """Per wind bin: mean wind, mean anomaly in percent, mean price and days (1 place, half-even)."""
    rows = daily.join(anomaly, "day").join(wind_bins(daily, bins), "day")
    return rows.groupBy("bin").agg(
        half_even(F.avg("wind"), 1).alias("wind"),
        half_even(F.avg("anomaly") * F.lit(100.0), 1).alias("anomaly_pct"),
        half_even(F.avg("price"), 1).alias("price"),
        F.count(F.lit(1)).alias("days"),
    )


def weather_price_summary(daily: DataFrame, anomaly: DataFrame, storms: DataFrame, bins: int = BINS) -> DataFrame:
    """One row: date range, days, anomaly of calm, windy and storm days, storm days, calm minus windy price."""
    rows = daily.join(anomaly, "day").join(wind_bins(daily, bins), "day").join(storms, "day", "left")
    calm, windy = F.col("bin") == 1, F.col("bin") == bins
    agg = rows.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg(F.when(calm, F.col("anomaly"))).alias("calm"),
        F.avg(F.when(windy, F.col("anomaly"))).alias("windy"),
        F.avg(F.when(F.col("storm"), F.col("anomaly"))).alias("stormy"),
        F.count_if(F.coalesce(F.col("storm"), F.lit(False))).alias("storm_days"),
        F.avg(F.when(calm, F.col("price"))).alias("calm_price"),
        F.avg(F.when(windy, F.col("price"))).alias("windy_price"),
    )
    def pct(c: str) -> F.Column:
        return half_even(F.col(c) * F.lit(100.0), 1)

    return agg.select(
        "first_day", "last_day", "days",
        pct("calm").alias("calm_anomaly_pct"), pct("windy").alias("windy_anomaly_pct"), pct("stormy").alias("storm_anomaly_pct"),
        "storm_days",
        half_even(F.col("calm_price") - F.col("windy_price"), 1).alias("calm_minus_windy"),
    )


def calm_spells(daily: DataFrame, generation: DataFrame, bins: int = BINS) -> DataFrame:
    """Longest runs of consecutive days in the calmest wind bin, with their mean wind and price and gas share.

    ``gas_pct`` is the share of gas in all generation but imports over the
    spell, NULL without generation. Longer spells rank first, then earlier ones.
    """
    calm = daily.join(wind_bins(daily, bins).filter(F.col("bin") == 1), "day").select("day", "wind", "price")
    # Days of one run share the date that lies their place before them; the days are bounded by the calendar.
    whole = Window.partitionBy(F.lit(0))
    runs = calm.withColumn("run", F.date_sub("day", F.row_number().over(whole.orderBy("day"))))
    mw = F.col("mw").cast("decimal(18,1)")
    supply = generation.filter(F.col("fuel_id") != IMPORTS_ID).groupBy("date_key").agg(
        F.sum(mw).alias("mw"), F.coalesce(F.sum(F.when(F.col("fuel_id") == GAS_ID, mw)), F.lit(0)).alias("gas")
    )
    rows = runs.withColumn("date_key", key_of_date(F.col("day"))).join(supply, "date_key", "left")
    spells = rows.groupBy("run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.avg("wind").alias("wind"),
        F.avg("price").alias("price"),
        F.try_divide(F.lit(100.0) * F.sum("gas").cast("double"), F.sum("mw").cast("double")).alias("gas_pct"),
    )
    rank = F.row_number().over(whole.orderBy(F.desc("days"), "first_day")).alias("spell_rank")
    return spells.select(rank, "first_day", "last_day", "days", "wind", "price", "gas_pct")
