"""Marts over the warehouse facts: national mix and targets, regional summaries, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.columns import date_of_key, half_up, key_of_date, season_of_month, truncate_hour
from gridlens.functions.lookups import AREA_REGION_IDS, CLEAN_FUEL_IDS, GAS_ID, IMPORTS_ID, region_country
from gridlens.operators.scalars import attach_one_row

# Fuel groups of the national mix and their fuel ids, in listing order.
FUEL_GROUPS = [
    ("wind", [1]),
    ("solar", [2]),
    ("nuclear", [5]),
    ("other_clean", [3, 4]),
    ("gas", [8]),
    ("coal", [9]),
    ("other", [7, 10]),
]
# The nine regional fuels whose mean shares the regional summary reports.
REGIONAL_FUELS = [("wind", 1), ("solar", 2), ("hydro", 3), ("biomass", 4), ("nuclear", 5),
                  ("imports", 6), ("other", 7), ("gas", 8), ("coal", 9)]
CALM_BELOW = 4.0
WINDY_FROM = 10.0


# --------------------------------------------------------------------------- national mix


def latest_period(generation: DataFrame) -> DataFrame:
    """One row: ``last`` = the generation fact's greatest period (not the clock)."""
    return generation.agg(F.max("period_start_utc").alias("last"))


def tag_periods(generation: DataFrame) -> DataFrame:
    """Each row once per label: its London calendar year, and L12M or P12M by UTC time.

    L12M is (last - 1 year, last], P12M is (last - 2 years, last - 1 year].
    """
    rows = attach_one_row(generation, latest_period(generation))
    ts = F.col("period_start_utc")
    one_year = F.col("last") - F.expr("INTERVAL 1 YEAR")
    two_years = F.col("last") - F.expr("INTERVAL 2 YEARS")
    local_year = F.year(F.convert_timezone(F.lit("UTC"), F.lit("Europe/London"), ts)).cast("string")
    labels = F.array_compact(
        F.array(
            local_year,
            F.when((ts > one_year) & (ts <= F.col("last")), F.lit("L12M")),
            F.when((ts > two_years) & (ts <= one_year), F.lit("P12M")),
        )
    )
    return rows.select(F.explode(labels).alias("period_label"), "period_start_utc", "fuel_id", "mw")


def annual_mix(tagged: DataFrame) -> DataFrame:
    """Per period label: half-hours, TWh and percentage shares by fuel group, imports excluded.

    Shares are computed on exact decimal sums and rounded half-up to one place;
    a group with no rows in the period is NULL.
    """
    rows = tagged.filter(F.col("fuel_id") != IMPORTS_ID)
    total = F.sum("mw")

    def share(ids: list[int]) -> F.Column:
        part = F.sum(F.when(F.col("fuel_id").isin(*ids), F.col("mw")))
        return half_up(F.try_divide(part * F.lit(100), total), 1).cast("double")

    aggs = [
        F.count_distinct("period_start_utc").alias("half_hours"),
        half_up(total / F.lit(2) / F.lit(1_000_000), 1).cast("double").alias("generated_twh"),
    ]
    aggs += [share(ids).alias(f"{name}_pct") for name, ids in FUEL_GROUPS]
    aggs.append(share(CLEAN_FUEL_IDS).alias("clean_pct"))
    return rows.groupBy("period_label").agg(*aggs)


def share_trend(annual: DataFrame, last: DataFrame, years: int = 7) -> DataFrame:
    """Least-squares slope of the rounded clean share over the ``years`` full years before last's year."""
    rows = attach_one_row(annual, last).withColumn("year", F.col("period_label").try_cast("int"))
    end = F.year("last") - 1
    rows = rows.filter(F.col("year").between(end - (years - 1), end) & F.col("clean_pct").isNotNull())
    return rows.agg(
        F.regr_slope("clean_pct", F.col("year").cast("double")).alias("slope"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    )


def on_track(
    annual: DataFrame,
    trend: DataFrame,
    last: DataFrame,
    target: float = 95.0,
    deadline: str = "2030-07-01",
    base_year: int = 2009,
) -> DataFrame:
    """One row: is the clean share on course for ``target`` by ``deadline`` at the recent slope?"""

    def pick(label: str, col: str) -> F.Column:
        return F.max(F.when(F.col("period_label") == label, F.col(col)))

    shares = annual.agg(
        pick("L12M", "clean_pct").alias("l12m_clean_pct"),
        pick("P12M", "clean_pct").alias("p12m_clean_pct"),
        pick("L12M", "gas_pct").alias("l12m_gas_pct"),
        pick(str(base_year), "clean_pct").alias("base_clean_pct"),
    )
    row = attach_one_row(attach_one_row(shares, trend), last)
    years_left = F.datediff(F.lit(deadline).cast("date"), F.to_date(F.col("last") - F.expr("INTERVAL 183 DAYS"))) / F.lit(365.25)
    row = row.withColumn("years_left_raw", years_left)
    needed = (F.lit(target) - F.col("l12m_clean_pct")) / F.col("years_left_raw")
    row = row.withColumn("needed_raw", needed)
    ratio = F.when(F.col("slope") != 0, F.col("needed_raw") / F.col("slope"))
    projected = F.col("l12m_clean_pct") + F.col("slope") * F.col("years_left_raw")
    return row.select(
        F.col("last").alias("last_period_utc"),
        F.lit(float(target)).alias("target_pct"),
        "l12m_clean_pct",
        "p12m_clean_pct",
        "l12m_gas_pct",
        "base_clean_pct",
        F.col("first_year").alias("trend_from_year"),
        F.col("last_year").alias("trend_to_year"),
        half_up(F.col("slope"), 2).alias("slope"),
        half_up(F.col("years_left_raw"), 2).alias("years_left"),
        half_up(F.col("needed_raw"), 2).alias("needed_pace"),
        half_up(ratio, 1).alias("pace_ratio"),
        half_up(projected, 1).alias("projected_pct"),
    )


# --------------------------------------------------------------------------- regional periods


def region_periods(regional_intensity: DataFrame, first_key: int = 20180511) -> DataFrame:
    """Inclusive local date-key bounds per calendar year (clipped to data) and for L12M.

    One aggregate gives the last key; every period row is exploded from that
    single row, so the fact is read once.
    """
    last = regional_intensity.agg(F.max("date_key").alias("last_key"))
    first_day = date_of_key(F.lit(first_key))
    last_day = date_of_key(F.col("last_key"))

    def period(label: F.Column, start: F.Column, end: F.Column) -> F.Column:
        return F.struct(label.alias("period_label"), start.cast("int").alias("start_key"), end.cast("int").alias("end_key"))

    yearly = F.transform(
        F.sequence(F.year(first_day), F.year(last_day)),
        lambda y: period(
            y.cast("string"), F.greatest(y * 10000 + 101, F.lit(first_key)), F.least(y * 10000 + 1231, F.col("last_key"))
        ),
    )
    trailing = period(F.lit("L12M"), key_of_date(F.date_add(F.add_months(last_day, -12), 1)), F.col("last_key"))
    rows = last.filter(F.col("last_key").isNotNull()).select(
        F.explode(F.concat(yearly, F.array(trailing))).alias("p")
    )
    return rows.select("p.period_label", "p.start_key", "p.end_key")


def _in_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows of ``df`` once per period whose inclusive date-key range holds them.

    A row can only fall in its own calendar year's period or in L12M, so each
    row carries those two candidate labels and meets the broadcast period
    table on an equi-join (hash join in generated code) before the bounds
    check, instead of a nested-loop range join.
    """
    p = F.broadcast(periods.select("period_label", "start_key", "end_key"))
    candidates = F.array((F.floor(F.col("date_key") / 10000)).cast("int").cast("string"), F.lit("L12M"))
    rows = df.withColumn("period_label", F.explode(candidates))
    rows = rows.join(p, "period_label").filter((F.col("date_key") >= F.col("start_key")) & (F.col("date_key") <= F.col("end_key")))
    return rows.drop("start_key", "end_key")


def l12m_range(periods: DataFrame) -> DataFrame:
    return periods.filter(F.col("period_label") == "L12M")


def in_trailing_year(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows of ``df`` inside the L12M date-key range, as a filter on two scalar subqueries.

    A plain predicate (rather than a join) lets the optimizer move it towards
    the scan, so older years are dropped before any fuel explode or aggregate.
    """
    trailing = l12m_range(periods)
    start = trailing.select(F.min("start_key")).scalar()
    end = trailing.select(F.max("end_key")).scalar()
    return df.filter((F.col("date_key") >= start) & (F.col("date_key") <= end))


def region_intensity(regional_intensity: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period and region: rows, mean intensity and share of rows indexed very low or low."""
    rows = _in_periods(regional_intensity.select("region_id", "date_key", "intensity", "intensity_index"), periods)
    low = F.when(F.col("intensity_index").isin("very low", "low"), F.lit(1.0)).otherwise(F.lit(0.0))
    return rows.groupBy("period_label", "region_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("intensity").cast("double")).alias("mean_intensity"),
        F.avg(low).alias("low_share"),
    )


def region_fuel_mix(regional_mix: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period and region: mean share of each fuel over its own rows, and a clean ratio of means.

    Rows are first summed per region, local day and fuel (about fifty times
    fewer rows), then joined to the periods and combined.
    """
    daily = regional_mix.groupBy("region_id", "date_key", "fuel_id").agg(
        F.sum("share_pct").alias("s"), F.count(F.lit(1)).alias("n")
    )
    rows = _in_periods(daily, periods)

    def mean_of(fuel_id: int) -> F.Column:
        hit = F.col("fuel_id") == fuel_id
        return (F.sum(F.when(hit, F.col("s"))).cast("double") / F.sum(F.when(hit, F.col("n")))).alias(
            f"m{fuel_id}"
        )

    out = rows.groupBy("period_label", "region_id").agg(*[mean_of(i) for _, i in REGIONAL_FUELS])
    out = out.select("period_label", "region_id", *[F.col(f"m{i}").alias(name) for name, i in REGIONAL_FUELS])
    clean = sum((F.col(name) for name, i in REGIONAL_FUELS if i in CLEAN_FUEL_IDS), F.lit(0.0))
    clean_pct = F.when(
        (F.col("imports") != 100) & F.col("imports").isNotNull(), F.lit(100.0) * clean / (F.lit(100.0) - F.col("imports"))
    )
    return out.withColumn("clean_pct", clean_pct)


def region_summary(intensity: DataFrame, mix: DataFrame) -> DataFrame:
    """Regional league table per period, with the greenest rank within local or aggregate regions."""
    rows = intensity.join(mix, ["period_label", "region_id"], "left").withColumn(
        "is_aggregate", F.col("region_id") >= 15
    )
    rank = F.rank().over(Window.partitionBy("period_label", "is_aggregate").orderBy(F.col("mean_intensity").asc()))
    rows = rows.withColumn("greenest_rank", rank.cast("int"))
    fuels = [name for name, _ in REGIONAL_FUELS]
    return rows.select(
        "period_label",
        F.col("region_id").cast("tinyint").alias("region_id"),
        "is_aggregate",
        "n_rows",
        half_up(F.col("mean_intensity"), 1).alias("mean_intensity"),
        half_up(F.col("low_share"), 4).alias("low_share"),
        *[half_up(F.col(name), 1).alias(name) for name in fuels],
        half_up(F.col("clean_pct"), 1).alias("clean_pct"),
        "greenest_rank",
    )


# --------------------------------------------------------------------------- capacity


def capacity_gw(capacity: DataFrame) -> DataFrame:
    """Capacity in GW at one decimal."""
    return capacity.select(
        "technology", "year", "basis", half_up(F.col("capacity_mw") / F.lit(1000), 1).cast("double").alias("gw")
    )


# --------------------------------------------------------------------------- half-hourly regional


def area_prices(price: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean L12M price per half-hour for England, Scotland, Wales (15-17) and the whole grid (18)."""
    rows = in_trailing_year(price.select("period_start_utc", "region_id", "date_key", "price_p_kwh"), periods)
    rows = rows.withColumn("country", region_country(F.col("region_id")))
    out = rows.groupingSets([["period_start_utc", "country"], ["period_start_utc"]], "period_start_utc", "country").agg(
        F.avg(F.col("price_p_kwh").cast("double")).alias("price"), F.grouping("country").alias("g")
    )
    area = F.when(F.col("g") == 1, F.lit(AREA_REGION_IDS["GB"]))
    for name in ("England", "Scotland", "Wales"):
        area = area.when(F.col("country") == name, F.lit(AREA_REGION_IDS[name]))
    return out.select(area.cast("tinyint").alias("region_id"), "period_start_utc", "price")


def national_wind(weather: DataFrame) -> DataFrame:
    """Mean wind per hour over all points, offshore included; NULL readings ignored."""
    return weather.groupBy("hour_start_utc").agg(F.avg(F.col("wind_speed_100m").cast("double")).alias("wind_ms"))


def region_half_hour(
    regional_mix: DataFrame, price: DataFrame, weather: DataFrame, periods: DataFrame
) -> DataFrame:
    """L12M half-hours per region: clean and gas share net of imports, price and national wind.

    Local regions take their own price, aggregates the area mean; there is no
    fallback between them. A half-hour with imports at 100 or more drops out.
    """
    mix = in_trailing_year(
        regional_mix.select("period_start_utc", "region_id", "fuel_id", "date_key", "half_hour", "share_pct"), periods
    )

    def part(ids: list[int]) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("fuel_id").isin(*ids), F.col("share_pct"))), F.lit(0)).cast("double")

    halves = mix.groupBy("period_start_utc", "region_id").agg(
        F.max("half_hour").alias("half_hour"),
        F.max("date_key").alias("date_key"),
        part([IMPORTS_ID]).alias("imports"),
        part(CLEAN_FUEL_IDS).alias("clean"),
        part([GAS_ID]).alias("gas"),
    ).filter(F.col("imports") < 100)
    own = in_trailing_year(price.select("period_start_utc", "region_id", "date_key", "price_p_kwh"), periods).select(
        "period_start_utc", "region_id", F.col("price_p_kwh").cast("double").alias("price")
    )
    prices = own.unionByName(area_prices(price, periods))
    wind = national_wind(weather)
    out = halves.join(prices, ["period_start_utc", "region_id"], "left")
    out = out.withColumn("hour_start_utc", truncate_hour("period_start_utc")).join(wind, "hour_start_utc", "left")
    net = F.lit(100.0) - F.col("imports")
    return out.select(
        "period_start_utc",
        F.col("region_id").cast("tinyint").alias("region_id"),
        F.col("half_hour").cast("tinyint").alias("half_hour"),
        season_of_month(F.floor(F.col("date_key") / 100) % 100).alias("season"),
        (F.lit(100.0) * F.col("clean") / net).alias("clean_pct"),
        (F.lit(100.0) * F.col("gas") / net).alias("gas_pct"),
        "price",
        "wind_ms",
    )


def region_profile(half_hours: DataFrame) -> DataFrame:
    """Average day per region, season and local hour, plus 'All year': a mean of ratios."""
    rows = half_hours.select(
        "region_id",
        F.explode(F.array(F.col("season"), F.lit("All year"))).alias("season"),
        F.floor(F.col("half_hour") / 2).cast("int").alias("hour"),
        "clean_pct",
        "gas_pct",
        "price",
    )
    return rows.groupBy("region_id", "season", "hour").agg(
        half_up(F.avg("clean_pct"), 1).alias("clean_pct"),
        half_up(F.avg("gas_pct"), 1).alias("gas_pct"),
        half_up(F.avg("price"), 2).alias("price"),
    )


def wind_band(wind: F.Column, calm_below: float = CALM_BELOW, windy_from: float = WINDY_FROM):
    order = F.when(wind < calm_below, F.lit(1)).when(wind < windy_from, F.lit(2)).otherwise(F.lit(3))
    name = F.when(wind < calm_below, F.lit("Calm")).when(wind < windy_from, F.lit("Breezy")).otherwise(F.lit("Windy"))
    return order, name


def region_wind_bands(half_hours: DataFrame, calm_below: float = CALM_BELOW, windy_from: float = WINDY_FROM) -> DataFrame:
    """Per region and wind band: half-hours, share of time and mean clean, gas and price."""
    order, name = wind_band(F.col("wind_ms"), calm_below, windy_from)
    rows = half_hours.filter(F.col("wind_ms").isNotNull()).withColumn("band_order", order.cast("tinyint")).withColumn(
        "band", name
    )
    out = rows.groupBy("region_id", "band_order", "band").agg(
        F.count(F.lit(1)).alias("half_hours"),
        F.avg("clean_pct").alias("clean_pct"),
        F.avg("gas_pct").alias("gas_pct"),
        F.avg("price").alias("price"),
    )
    total = F.sum("half_hours").over(Window.partitionBy("region_id"))
    return out.select(
        "region_id",
        "band_order",
        "band",
        "half_hours",
        half_up(F.col("half_hours") / total, 4).alias("time_share"),
        half_up(F.col("clean_pct"), 1).alias("clean_pct"),
        half_up(F.col("gas_pct"), 1).alias("gas_pct"),
        half_up(F.col("price"), 2).alias("price"),
    )


def latest_clean_share(regional_mix: DataFrame) -> DataFrame:
    """Clean share of each region's newest half-hour, net of imports with a floor of one percent."""

    def part(ids: list[int]) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("fuel_id").isin(*ids), F.col("share_pct"))), F.lit(0)).cast("double")

    halves = regional_mix.groupBy("region_id", "period_start_utc").agg(
        part(CLEAN_FUEL_IDS).alias("clean"), part([IMPORTS_ID]).alias("imports")
    )
    newest = halves.groupBy("region_id").agg(
        F.max_by(F.struct("period_start_utc", "clean", "imports"), F.col("period_start_utc")).alias("r")
    )
    return newest.select(
        F.col("region_id").cast("tinyint").alias("region_id"),
        F.col("r.period_start_utc").alias("period_start_utc"),
        (F.lit(100.0) * F.col("r.clean") / F.greatest(F.lit(100.0) - F.col("r.imports"), F.lit(1.0))).alias("clean_pct"),
    )
