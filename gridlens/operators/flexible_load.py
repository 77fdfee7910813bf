"""When to run a load that can wait, and how far the intensity forecast can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A slot is three hours of half-hours in a row.
SLOT_PERIODS = 6


def best_slots(price: DataFrame, intensity: DataFrame, periods: int = SLOT_PERIODS) -> DataFrame:
    """Per region and London day: the cheapest and the cleanest run of ``periods`` half-hours, and the day's means.

    Half-hours count where price and intensity are known. A run has no gap in
    UTC and stays inside its London day, so it may span a clock change. The
    earlier run wins a tie; days without a whole run are left out.
    """
    known = price.select("period_start_utc", "region_id", "date_key", F.col("price_p_kwh").alias("price")).join(
        intensity.select("period_start_utc", "region_id", "intensity"), ["period_start_utc", "region_id"]
    )
    known = known.filter(F.col("price").isNotNull() & F.col("intensity").isNotNull())
    day = Window.partitionBy("region_id", "date_key")
    order = day.orderBy("period_start_utc")
    run = order.rowsBetween(0, periods - 1)
    joined_to_next = (F.lead("period_start_utc").over(order) == F.col("period_start_utc") + F.expr("INTERVAL 30 MINUTES")).cast("int")
    rows = known.withColumn("next", joined_to_next).select(
        "region_id",
        "date_key",
        "period_start_utc",
        F.col("price").alias("own_price"),
        F.col("intensity").alias("own_intensity"),
        F.sum("price").over(run).alias("price"),
        F.sum("intensity").over(run).alias("intensity"),
        F.coalesce(F.sum("next").over(order.rowsBetween(0, periods - 2)), F.lit(0)).alias("joined"),
        F.count(F.lit(1)).over(run).alias("held"),
    )
    whole = (F.col("joined") == periods - 1) & (F.col("held") == periods)
    slot = F.when(whole, F.struct("period_start_utc", "price", "intensity"))

    def best(measure: str) -> F.Column:
        return F.min_by(slot, F.when(whole, F.struct(measure, "period_start_utc"))).alias(f"by_{measure}")

    days = rows.groupBy("region_id", "date_key").agg(
        best("price"),
        best("intensity"),
        F.avg(F.col("own_price").cast("double")).alias("day_price"),
        F.avg("own_intensity").alias("day_intensity"),
    )
    mean = lambda column: (F.col(column).cast("double") / periods)
    return days.filter("by_price is not null").select(
        "region_id",
        "date_key",
        F.col("by_price.period_start_utc").alias("cheapest_start_utc"),
        mean("by_price.price").alias("cheapest_price"),
        mean("by_price.intensity").alias("cheapest_intensity"),
        F.col("by_intensity.period_start_utc").alias("cleanest_start_utc"),
        mean("by_intensity.price").alias("cleanest_price"),
        mean("by_intensity.intensity").alias("cleanest_intensity"),
        "day_price",
        "day_intensity",
    )


def forecast_accuracy(records: DataFrame) -> DataFrame:
    """Per London month: how far the forecast (``forecast``, ``actual``, ``date_key``) was from the actual value.

    Records with either value missing or outside 0 to 1000 don't count.
    """
    known = records.filter(F.col("forecast").between(0, 1000) & F.col("actual").between(0, 1000))
    error = F.col("forecast").cast("int") - F.col("actual").cast("int")
    return known.groupBy(F.floor(F.col("date_key") / 100).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.max(F.abs(error)).alias("max_abs_error"),
        F.avg((error > 0).cast("double")).alias("over_share"),
    )
