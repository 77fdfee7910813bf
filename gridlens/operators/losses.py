"""Storm and flood loss model: hazard tables to calibrated daily, annual and event losses.

Every operator takes ``keys``: extra grouping columns (a model variant, a seed,
a bootstrap run) carried through unchanged, so that many model runs are one
set of Spark jobs instead of a loop on the driver.

Size bounds: daily loss tables have at most one row per (keys, region, day),
so they are bounded by the calendar, not by the number of warnings. Exact
per-region quantiles therefore hold at most one region's days in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import half_even

STORM_YEARS = (1979, 2025)
FLOOD_YEARS = (2006, 2025)
PERIL_YEARS = {"storm": STORM_YEARS, "flood": FLOOD_YEARS}
CALIBRATION_YEAR = 2023
# Reported 2023 weather claims on homes and businesses, less home burst pipes (pounds).
CALIBRATION_TOTAL = 573e6 + 443e6 - 153e6
WARNING_TYPES = ["flood warning", "severe flood warning"]
NATIONAL = 0
# Flood record coverage by region: none for 1, partial for 2, 6 and 7, full elsewhere.
FLOOD_COVERAGE = {1: "none", 2: "partial", 6: "partial", 7: "partial"}


def peril_years() -> F.Column:
    """Map literal peril -> number of model years."""
    return F.create_map(*[x for p, (a, b) in PERIL_YEARS.items() for x in (F.lit(p), F.lit(b - a + 1))])


def in_model_years(peril: F.Column, year: F.Column) -> F.Column:
    cond = None
    for p, (a, b) in PERIL_YEARS.items():
        c = (peril == p) & year.between(a, b)
        cond = c if cond is None else (cond | c)
    return cond


# --------------------------------------------------------------------------- hazard to loss


def gust_thresholds(gusts: DataFrame, q: float = 0.98) -> DataFrame:
    """Per region: the linearly interpolated ``q`` quantile of its non-NULL gusts."""
    return gusts.filter(F.col("gust_ms").isNotNull()).groupBy("region_id").agg(
        F.percentile(F.col("gust_ms"), F.lit(q)).alias("gust98")
    )


def storm_excess(gusts: DataFrame, q: float = 0.98) -> DataFrame:
    """(region_id, day, excess) for region-days with a gust above the region's quantile."""
    thresholds = gust_thresholds(gusts, q)
    days = gusts.filter(F.col("gust_ms").isNotNull()).groupBy("region_id", "day").agg(F.max("gust_ms").alias("gust_ms"))
    rows = days.join(F.broadcast(thresholds), "region_id")
    rows = rows.withColumn("excess", F.col("gust_ms") / F.col("gust98") - F.lit(1.0))
    return rows.filter(F.col("excess") > 0).select("region_id", "day", "excess")


def storm_losses(gusts: DataFrame, portfolio: DataFrame, q: float = 0.98, power: float = 3.0,
                 variants: DataFrame | None = None) -> DataFrame:
    """Klawa-Ulbrich storm index per region-day: properties * max(0, gust / gust98 - 1) ** power.

    With ``variants`` (columns ``variant`` and ``power``) one row per variant is
    produced and the exponent comes from the variant.
    """
    props = F.broadcast(portfolio.select("region_id", "properties"))
    rows = storm_excess(gusts, q).join(props, "region_id")
    if variants is not None:
        # The variant list is a short parameter table: every storm row is scored once per variant.
        rows = rows.crossJoin(F.broadcast(variants.select("variant", "power")))
        exponent = F.col("power")
        keys = ["variant"]
    else:
        exponent = F.lit(float(power))
        keys = []
    loss = F.col("properties").cast("double") * F.pow(F.col("excess"), exponent)
    return rows.select(*keys, "region_id", "day", loss.alias("loss")).filter(F.col("loss") > 0)


def resolve_warnings(warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Flood and severe flood warnings with a region: by exact area code, else the most
    common region of areas sharing the code's first three characters (smallest on a tie).

    Areas are a fixed-size lookup (one row per flood area), so both lookups are
    broadcast: a code that carries a large share of all warnings never shuffles.
    """
    kept = warnings.filter(F.lower(F.col("type")).isin(*WARNING_TYPES)).select("issued", "code")
    exact = F.broadcast(areas.select("code", F.col("region_id").alias("exact_region")))
    by_prefix = F.broadcast(
        areas.filter(F.col("region_id").isNotNull())
        .groupBy(F.substring("code", 1, 3).alias("prefix"))
        .agg(F.mode("region_id", True).alias("prefix_region"))
    )
    rows = kept.join(exact, "code", "left").withColumn("prefix", F.substring("code", 1, 3)).join(by_prefix, "prefix", "left")
    region = F.coalesce(F.col("exact_region"), F.col("prefix_region"))
    return rows.select("issued", "code", region.cast("int").alias("region_id")).filter(
        F.col("code").isNotNull() & F.col("region_id").isNotNull()
    )


def flood_losses(resolved: DataFrame) -> DataFrame:
    """One loss unit per resolved warning, summed per region and issue day (no de-duplication)."""
    return resolved.groupBy("region_id", F.to_date("issued").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("loss")
    )


# --------------------------------------------------------------------------- calibration


def _event_window_sum(daily: DataFrame, events: DataFrame, keys: list[str], value: str = "loss") -> DataFrame:
    """Per (keys, event): sum of ``value`` over the event's days, inclusive at both ends.

    Losses are first summed per (keys, day); the event list is broadcast for the
    range join.
    """
    per_day = daily.groupBy(*keys, "day").agg(F.sum(value).alias("v"))
    ev = events.select(*[k for k in keys if k in events.columns], "name", "start_day", "end_day")
    join_keys = [k for k in keys if k in events.columns]
    cond = (per_day["day"] >= F.col("start_day")) & (per_day["day"] <= F.col("end_day"))
    for k in join_keys:
        cond = cond & (per_day[k] == ev[k])
    joined = per_day.join(F.broadcast(ev), cond)
    out_keys = [per_day[k] for k in keys]
    return joined.groupBy(*out_keys, "name").agg(F.sum("v").alias("v"))


def calibration_scales(
    storms: DataFrame,
    floods: DataFrame,
    events: DataFrame,
    keys: list[str] | None = None,
    year: int = CALIBRATION_YEAR,
    total: float = CALIBRATION_TOTAL,
) -> DataFrame:
    """Per keys: storm scale = reported wind loss / storm index over the storm events,
    then flood scale = (total - scaled storm loss in ``year``) / flood units in ``year``.

    ``events`` may carry the key columns to calibrate each variant on its own events.
    """
    keys = keys or []
    storm_events = events.filter(F.col("fits") == "storm")
    event_keys = [k for k in keys if k in events.columns]
    index = _event_window_sum(storms, storm_events, keys).groupBy(*keys).agg(F.sum("v").alias("index"))
    wind = storm_events.groupBy(*event_keys).agg(F.sum("abi_wind").alias("wind"))
    ratio = index.join(F.broadcast(wind), event_keys) if event_keys else index.crossJoin(F.broadcast(wind))
    ratio = ratio.select(*keys, (F.col("wind") / F.col("index")).alias("storm_scale"))
    storm_year = storms.filter(F.year("day") == year).groupBy(*keys).agg(F.sum("loss").alias("storm_in_year"))
    flood_year = floods.filter(F.year("day") == year).agg(F.sum("loss").alias("flood_in_year"))
    out = ratio.join(storm_year, keys, "left") if keys else ratio.crossJoin(storm_year)
    out = out.crossJoin(F.broadcast(flood_year))
    flood_scale = (F.lit(total) - F.col("storm_scale") * F.coalesce(F.col("storm_in_year"), F.lit(0.0))) / F.col("flood_in_year")
    return out.select(*keys, "storm_scale", flood_scale.alias("flood_scale"))


def calibrate(
    storms: DataFrame,
    floods: DataFrame,
    events: DataFrame,
    keys: list[str] | None = None,
    year: int = CALIBRATION_YEAR,
    total: float = CALIBRATION_TOTAL,
) -> DataFrame:
    """Calibrated daily losses of both perils: (keys, peril, region_id, day, loss, storm_scale, flood_scale)."""
    keys = keys or []
    scales = calibration_scales(storms, floods, events, keys, year, total)
    s = storms.select(*keys, F.lit("storm").alias("peril"), "region_id", "day", "loss")
    if keys:
        f = floods.crossJoin(F.broadcast(scales.select(*keys))).select(*keys, F.lit("flood").alias("peril"), "region_id", "day", "loss")
    else:
        f = floods.select(F.lit("flood").alias("peril"), "region_id", "day", "loss")
    rows = s.unionByName(f)
    rows = rows.join(F.broadcast(scales), keys) if keys else rows.crossJoin(F.broadcast(scales))
    scale = F.when(F.col("peril") == "storm", F.col("storm_scale")).otherwise(F.col("flood_scale"))
    return rows.select(*keys, "peril", "region_id", "day", (F.col("loss") * scale).alias("loss"), "storm_scale", "flood_scale")


# --------------------------------------------------------------------------- annual, event and daily tables


def annual_losses(calibrated: DataFrame, portfolio: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Dense (keys, peril, year, region) loss totals over each peril's model years, zero-filled.

    The spine is built by exploding each region's year sequence (regions x
    years, both bounded), then left-joined to the yearly sums.
    """
    keys = keys or []
    sums = calibrated.withColumn("year", F.year("day")).groupBy(*keys, "peril", "year", "region_id").agg(
        F.sum("loss").alias("loss")
    )
    regions = portfolio.select("region_id")
    if keys:
        regions = regions.crossJoin(F.broadcast(calibrated.select(*keys).distinct()))
    parts = []
    for peril, (a, b) in PERIL_YEARS.items():
        parts.append(regions.select(*keys, F.lit(peril).alias("peril"), F.explode(F.sequence(F.lit(a), F.lit(b))).alias("year"), "region_id"))
    spine = parts[0].unionByName(parts[1])
    out = spine.join(sums, [*keys, "peril", "year", "region_id"], "left")
    return out.select(*keys, "peril", F.col("year").cast("int"), F.col("region_id").cast("int"),
                      F.coalesce(F.col("loss"), F.lit(0.0)).alias("loss"))


def event_losses(storms: DataFrame, floods: DataFrame, events: DataFrame) -> DataFrame:
    """Per reported event: storm and flood loss summed over its days; 0 when none."""
    s = _event_window_sum(storms, events, []).withColumnRenamed("v", "storm")
    f = _event_window_sum(floods, events, []).withColumnRenamed("v", "flood")
    out = events.select("name").join(s, "name", "left").join(f, "name", "left")
    return out.select("name", F.coalesce("storm", F.lit(0.0)).alias("storm"), F.coalesce("flood", F.lit(0.0)).alias("flood"))


def daily_losses(calibrated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily losses within each peril's model years, per region and nationally (region_id 0).

    The national group sums each day over regions, so one storm hitting many
    regions is one large national day.
    """
    keys = keys or []
    rows = calibrated.filter(in_model_years(F.col("peril"), F.year("day")))
    regional = rows.groupBy(*keys, "peril", "region_id", "day").agg(F.sum("loss").alias("loss"))
    national = rows.groupBy(*keys, "peril", "day").agg(F.sum("loss").alias("loss")).withColumn(
        "region_id", F.lit(NATIONAL)
    )
    return regional.unionByName(national.select(*keys, "peril", "region_id", "day", "loss"))


def group_spine(portfolio: DataFrame, keys_df: DataFrame | None = None) -> DataFrame:
    """Every (keys, peril, region_id) group: portfolio regions plus the national group 0."""
    regions = portfolio.select(F.col("region_id").cast("int")).unionByName(
        portfolio.limit(1).select(F.lit(NATIONAL).cast("int").alias("region_id"))
    )
    perils = regions.select("region_id", F.explode(F.array(*[F.lit(p) for p in PERIL_YEARS])).alias("peril"))
    if keys_df is not None:
        perils = perils.crossJoin(F.broadcast(keys_df))
    return perils


def frequency_severity(daily: DataFrame, spine: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per group: loss days, loss days per model year and mean daily loss (0 without days)."""
    keys = keys or []
    stats = daily.groupBy(*keys, "peril", "region_id").agg(
        F.count(F.lit(1)).alias("loss_days"), F.avg("loss").alias("mean_loss")
    )
    out = spine.join(stats, [*keys, "peril", "region_id"], "left")
    days = F.coalesce(F.col("loss_days"), F.lit(0)).cast("bigint")
    return out.select(
        *keys,
        "peril",
        F.col("region_id").cast("int"),
        days.alias("loss_days"),
        (days / F.element_at(peril_years(), F.col("peril"))).alias("days_per_year"),
        F.coalesce(F.col("mean_loss"), F.lit(0.0)).alias("mean_loss"),
    )


# --------------------------------------------------------------------------- reports


def loss_history(annual: DataFrame) -> DataFrame:
    """National loss per storm year: storm, flood (NULL before its record), total and worst-year flag."""
    nat = annual.groupBy("peril", "year").agg(F.sum("loss").alias("loss"))
    storm = nat.filter(F.col("peril") == "storm").select("year", F.col("loss").alias("storm"))
    flood = nat.filter(F.col("peril") == "flood").select("year", F.col("loss").alias("flood"))
    rows = storm.join(flood, "year", "left").withColumn("total", F.col("storm") + F.coalesce(F.col("flood"), F.lit(0.0)))
    rows = rows.select("year", half_even("storm", 0).alias("storm"), half_even("flood", 0).alias("flood"),
                       half_even("total", 0).alias("total"), F.col("total").alias("raw"))
    worst = F.col("raw") == F.max("raw").over(Window.partitionBy(F.lit(0)))
    return rows.select("year", "storm", "flood", "total", worst.alias("worst"))


def worst_days(calibrated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest national storm days of any year, the earlier day first on a tie."""
    nat = calibrated.filter(F.col("peril") == "storm").groupBy("day").agg(F.sum("loss").alias("loss"))
    top = nat.orderBy(F.col("loss").desc(), F.col("day").asc()).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("loss").desc(), F.col("day").asc()))
    return top.select(rank.cast("int").alias("rank"), "day", "loss")


def backtest(calibrated: DataFrame, events: DataFrame) -> DataFrame:
    """Modelled storm, flood and total loss per event against the reported loss, with a verdict."""
    s = _event_window_sum(calibrated.filter(F.col("peril") == "storm"), events, []).withColumnRenamed("v", "storm")
    f = _event_window_sum(calibrated.filter(F.col("peril") == "flood"), events, []).withColumnRenamed("v", "flood")
    rows = events.select("name", "abi", "role").join(s, "name", "left").join(f, "name", "left")
    rows = rows.select("name", "abi", "role", F.coalesce("storm", F.lit(0.0)).alias("storm"),
                       F.coalesce("flood", F.lit(0.0)).alias("flood"))
    rows = rows.withColumn("total", F.col("storm") + F.col("flood")).withColumn(
        "ratio", half_even(F.col("total") / F.col("abi"), 2)
    )
    verdict = (
        F.when(F.col("ratio").between(0.75, 1.33), F.lit("good"))
        .when(F.col("ratio").between(0.5, 2.0), F.lit("off"))
        .otherwise(F.lit("bad"))
    )
    return rows.select("name", "storm", "flood", "total", "ratio", verdict.alias("verdict"), "role")


def flood_coverage(region_id: F.Column) -> F.Column:
    out = F.lit("full")
    for rid in sorted(FLOOD_COVERAGE, reverse=True):
        out = F.when(region_id == rid, F.lit(FLOOD_COVERAGE[rid])).otherwise(out)
    return out


def pounds(col: F.Column) -> F.Column:
    """Money in whole pounds (ties to even)."""
    return half_even(col, 0)


def region_risk(annual: DataFrame, freq: DataFrame, levels: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per insured region: historical EAL by peril, return levels, frequencies, cost per property, rank."""
    eal = annual.groupBy("region_id").agg(
        F.avg(F.when(F.col("peril") == "storm", F.col("loss"))).alias("storm_eal"),
        F.avg(F.when(F.col("peril") == "flood", F.col("loss"))).alias("flood_eal"),
    )
    fr = freq.filter(F.col("region_id") != NATIONAL).groupBy("region_id").agg(
        F.max(F.when(F.col("peril") == "storm", F.col("days_per_year"))).alias("storm_days_per_year"),
        F.max(F.when(F.col("peril") == "storm", F.col("mean_loss"))).alias("storm_loss_per_day"),
        F.max(F.when(F.col("peril") == "flood", F.col("days_per_year"))).alias("flood_days_per_year"),
        F.max(F.when(F.col("peril") == "flood", F.col("mean_loss"))).alias("flood_loss_per_day"),
    )
    lv = levels.filter(F.col("peril") == "total").groupBy("region_id").agg(
        F.max(F.when(F.col("return_period") == 10, F.col("loss"))).alias("loss_10"),
        F.max(F.when(F.col("return_period") == 200, F.col("loss"))).alias("loss_200"),
    )
    rows = portfolio.select("region_id", "region", "properties").join(eal, "region_id", "left").join(fr, "region_id", "left").join(
        lv, "region_id", "left"
    )
    total = F.coalesce(F.col("storm_eal"), F.lit(0.0)) + F.coalesce(F.col("flood_eal"), F.lit(0.0))
    rows = rows.withColumn("total_raw", total).withColumn(
        "eal_per_property", half_even(F.col("total_raw") / F.col("properties"), 2)
    )
    rank = F.rank().over(Window.partitionBy(F.lit(0)).orderBy(F.col("eal_per_property").desc()))
    return rows.select(
        F.col("region_id").cast("int"),
        "region",
        "properties",
        pounds(F.col("storm_eal")).alias("storm_eal"),
        pounds(F.col("flood_eal")).alias("flood_eal"),
        pounds(F.col("total_raw")).alias("total_eal"),
        pounds(F.col("loss_10")).alias("loss_10"),
        pounds(F.col("loss_200")).alias("loss_200"),
        half_even(F.col("storm_days_per_year"), 1).alias("storm_days_per_year"),
        pounds(F.col("storm_loss_per_day")).alias("storm_loss_per_day"),
        half_even(F.col("flood_days_per_year"), 1).alias("flood_days_per_year"),
        pounds(F.col("flood_loss_per_day")).alias("flood_loss_per_day"),
        "eal_per_property",
        flood_coverage(F.col("region_id")).alias("flood_coverage"),
        rank.cast("int").alias("rank"),
    )


def national_eal(annual: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per keys: mean national annual loss of each peril over its own years, and their sum."""
    keys = keys or []
    nat = annual.groupBy(*keys, "peril", "year").agg(F.sum("loss").alias("loss"))
    out = nat.groupBy(*keys).agg(
        F.avg(F.when(F.col("peril") == "storm", F.col("loss"))).alias("storm_eal"),
        F.avg(F.when(F.col("peril") == "flood", F.col("loss"))).alias("flood_eal"),
    )
    return out.withColumn("total_eal", F.coalesce("storm_eal", F.lit(0.0)) + F.coalesce("flood_eal", F.lit(0.0)))


def portfolio_risk(annual: DataFrame, calibrated: DataFrame, year_losses: DataFrame, levels: DataFrame,
                   portfolio: DataFrame, year: int = CALIBRATION_YEAR, target: float = CALIBRATION_TOTAL) -> DataFrame:
    """One national row: properties, historical and simulated losses, calibration check and scales."""
    props = portfolio.agg(F.sum("properties").alias("properties"))
    eal = national_eal(annual)
    nat_years = year_losses.filter(F.col("region_id") == NATIONAL).groupBy("sample_year").agg(F.sum("loss").alias("loss"))
    sim = nat_years.agg(F.avg("loss").alias("sim_mean"))
    lv = levels.filter(F.col("region_id") == NATIONAL).agg(
        F.max(F.when((F.col("peril") == "total") & (F.col("return_period") == 10), F.col("loss"))).alias("loss_10"),
        F.max(F.when((F.col("peril") == "total") & (F.col("return_period") == 200), F.col("loss"))).alias("loss_200"),
        F.max(F.when((F.col("peril") == "storm") & (F.col("return_period") == 200), F.col("loss"))).alias("storm_200"),
        F.max(F.when((F.col("peril") == "flood") & (F.col("return_period") == 200), F.col("loss"))).alias("flood_200"),
    )
    calib = calibrated.agg(
        F.sum(F.when(F.year("day") == year, F.col("loss"))).alias("calib_year_total"),
        F.max("storm_scale").alias("storm_scale"),
        F.max("flood_scale").alias("flood_scale"),
    )
    row = props.crossJoin(eal).crossJoin(sim).crossJoin(lv).crossJoin(calib)
    return row.select(
        "properties",
        pounds(F.col("storm_eal")).alias("storm_eal"),
        pounds(F.col("flood_eal")).alias("flood_eal"),
        pounds(F.col("total_eal")).alias("total_eal"),
        pounds(F.col("sim_mean")).alias("sim_mean"),
        pounds(F.col("loss_10")).alias("loss_10"),
        pounds(F.col("loss_200")).alias("loss_200"),
        pounds(F.col("storm_200")).alias("storm_200"),
        pounds(F.col("flood_200")).alias("flood_200"),
        pounds(F.col("calib_year_total")).alias("calib_year_total"),
        F.lit(float(target)).alias("calib_target"),
        "storm_scale",
        "flood_scale",
    )
