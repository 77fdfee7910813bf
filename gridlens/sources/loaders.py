"""Fact loaders: chosen payload copies to typed, de-duplicated fact rows.

Every loader returns its fact with ``window_start`` (the window of the file the
row came from) so that sinks can partition by window. Windows of one source do
not overlap, so each period belongs to exactly one window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.columns import half_up, parse_utc_minute, parse_utc_text
from gridlens.functions.lookups import FUEL_KEYS, fuel_id_of, region_of_letter
from gridlens.functions.timekeys import add_local_time_keys
from gridlens.sources.payloads import latest_files

# Generation columns to fuel ids: wind 1 ... storage 10.
GENERATION_COLUMNS = FUEL_KEYS


def chosen_files(feed_files: DataFrame, source: str) -> DataFrame:
    """(file_id, window_start, window_end) of the copy that counts for each window of ``source``."""
    return (
        latest_files(feed_files)
        .filter(F.col("source") == source)
        .select("file_id", "window_start", "window_end")
    )


def _in_window(ts: str) -> F.Column:
    return (F.col(ts) >= F.col("window_start").cast("timestamp_ntz")) & (
        F.col(ts) < F.col("window_end").cast("timestamp_ntz")
    )


def rows_of_files(payload: DataFrame, files: DataFrame) -> DataFrame:
    """Payload rows of the given files, with each file's window attached."""
    return payload.join(files, "file_id", "inner")


# --------------------------------------------------------------------------- regional


def regional_entries(feed_files: DataFrame, regional_feed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Regional entries of the chosen copies inside their window with a valid forecast.

    A forecast that is NULL or outside 0-1000 drops the whole entry, so the
    entry's fuel mix drops with it.
    """
    files = chosen_files(feed_files, "regional") if files is None else files
    rows = rows_of_files(regional_feed, files).withColumn(
        "period_start_utc", parse_utc_minute("period_from")
    )
    entries = rows.filter(_in_window("period_start_utc")).filter(
        F.col("intensity.forecast").between(0, 1000)
    ).select(
        "file_id",
        "window_start",
        "period_start_utc",
        F.col("regionid").alias("region_id"),
        F.col("intensity.forecast").alias("forecast"),
        F.col("intensity.index").alias("intensity_index"),
        "generationmix",
    )
    # Local keys depend only on the period: compute them once per entry.
    return add_local_time_keys(entries, keep_local=False)


def by_region_day(entries: DataFrame) -> DataFrame:
    """Hash the compact entries by (region, local day).

    Every later aggregate (per period and region, per fuel, per day) groups on
    a superset of these keys, so none of them shuffles the ten-times-larger
    exploded rows again; both regional facts share this one exchange.
    """
    return entries.repartition("region_id", "date_key")


def by_window(entries: DataFrame) -> DataFrame:
    """Hash the compact entries by window, so that facts made from them can be written window by window as they are."""
    return entries.repartition("window_start")


def regional_intensity_from_entries(
    entries: DataFrame, keys: tuple[str, ...] = ("window_start",), deal: Callable[[DataFrame], DataFrame] = by_region_day
) -> DataFrame:
    """MAX forecast and, separately, MAX index string per (period, region)."""
    return deal(entries).groupBy(*keys, "period_start_utc", "region_id", "date_key", "half_hour").agg(
        F.max("forecast").cast("smallint").alias("intensity"),
        F.max("intensity_index").alias("intensity_index"),
    )


def load_regional_intensity(feed_files: DataFrame, regional_feed: DataFrame) -> DataFrame:
    """Regional intensity fact: one row per half-hour and region, with its window."""
    return regional_intensity_from_entries(regional_entries(feed_files, regional_feed))


def regional_mix_from_entries(
    entries: DataFrame, keys: tuple[str, ...] = ("window_start",), deal: Callable[[DataFrame], DataFrame] = by_region_day
) -> DataFrame:
    """MAX share per (period, region, fuel) over entries with a known fuel and a share.

    Local time keys come with the entries (computed before the fuel explode
    multiplies the rows by ten) and ride along as grouping keys.
    """
    mix = deal(entries).select(
        *keys, "period_start_utc", "region_id", "date_key", "half_hour", F.explode("generationmix").alias("m")
    )
    mix = mix.select(
        *keys,
        "period_start_utc",
        "region_id",
        "date_key",
        "half_hour",
        fuel_id_of(F.col("m.fuel")).alias("fuel_id"),
        F.col("m.perc").alias("perc"),
    ).filter(F.col("fuel_id").isNotNull() & F.col("perc").isNotNull())
    return mix.groupBy(*keys, "period_start_utc", "region_id", "fuel_id", "date_key", "half_hour").agg(
        half_up(F.max("perc"), 1).cast("decimal(4,1)").alias("share_pct")
    )


def load_regional_mix(feed_files: DataFrame, regional_feed: DataFrame) -> DataFrame:
    """Regional fuel-mix fact: one row per half-hour, region and fuel, with its window."""
    return regional_mix_from_entries(regional_entries(feed_files, regional_feed))


# --------------------------------------------------------------------------- national


def _national_rows(feed_files: DataFrame, national_feed: DataFrame, source: str) -> DataFrame:
    rows = rows_of_files(national_feed, chosen_files(feed_files, source)).withColumn(
        "period_start_utc", parse_utc_minute("period_from")
    )
    return rows.filter(_in_window("period_start_utc"))


def _bounded(col: F.Column) -> F.Column:
    return F.when(col.between(0, 1000), col).cast("smallint")


def load_national_intensity(feed_files: DataFrame, national_feed: DataFrame) -> DataFrame:
    """National intensity fact: one row per half-hour.

    Forecast or actual outside 0-1000 becomes NULL and the row stays. When a
    period repeats in a file one whole record is kept (the smallest, so the
    choice is reproducible).
    """
    rows = _national_rows(feed_files, national_feed, "national").select(
        "window_start",
        "period_start_utc",
        F.struct(
            _bounded(F.col("intensity.forecast")).alias("forecast"),
            _bounded(F.col("intensity.actual")).alias("actual"),
            F.col("intensity.index").alias("intensity_index"),
        ).alias("r"),
    )
    out = rows.groupBy("window_start", "period_start_utc").agg(F.min("r").alias("r"))
    out = out.select("window_start", "period_start_utc", "r.forecast", "r.actual", "r.intensity_index")
    return add_local_time_keys(out)


def empty_national_windows(feed_files: DataFrame, national_feed: DataFrame) -> DataFrame:
    """Chosen national copies that parse to no period inside their window."""
    parsed = _national_rows(feed_files, national_feed, "national").select("file_id").distinct()
    return chosen_files(feed_files, "national").join(parsed, "file_id", "left_anti")


def national_records(feed_files: DataFrame, national_feed: DataFrame) -> DataFrame:
    """Every record of the chosen national copies inside its window, repeats included: forecast, actual and local keys."""
    rows = _national_rows(feed_files, national_feed, "national")
    return add_local_time_keys(rows.select("period_start_utc", "intensity.forecast", "intensity.actual"), keep_local=False)


def require_national_periods(feed_files: DataFrame, national_feed: DataFrame) -> None:
    """Fail when a chosen national copy holds no period of its window, for then the source sent an empty answer."""
    empty = empty_national_windows(feed_files, national_feed).limit(20).collect()
    if empty:
        raise ValueError(f"national windows with no parsed period: {', '.join(str(row.window_start) for row in empty)}")


def load_national_mix(feed_files: DataFrame, national_feed: DataFrame) -> DataFrame:
    """National mix fact: MAX share per half-hour and fuel, one decimal."""
    rows = _national_rows(feed_files, national_feed, "generation_mix")
    timed = add_local_time_keys(rows.select("window_start", "period_start_utc", "generationmix"), keep_local=False)
    mix = timed.select("window_start", "period_start_utc", "date_key", "half_hour", F.explode("generationmix").alias("m")).select(
        "window_start",
        "period_start_utc",
        "date_key",
        "half_hour",
        fuel_id_of(F.col("m.fuel")).alias("fuel_id"),
        F.col("m.perc").alias("perc"),
    ).filter(F.col("fuel_id").isNotNull() & F.col("perc").isNotNull())
    return mix.groupBy("window_start", "period_start_utc", "fuel_id", "date_key", "half_hour").agg(
        half_up(F.max("perc"), 1).cast("decimal(4,1)").alias("share_pct")
    )


# --------------------------------------------------------------------------- generation


def load_generation(feed_files: DataFrame, generation_feed: DataFrame) -> DataFrame:
    """Generation fact: one row per half-hour record and fuel, MW as decimal(8,1).

    Text that is not a plain number becomes NULL. Wind adds embedded wind (0 when
    missing), so a NULL wind gives no wind row. No de-duplication: a repeated
    record gives repeated rows.
    """
    rows = rows_of_files(generation_feed, chosen_files(feed_files, "generation")).withColumn(
        "period_start_utc", parse_utc_text("datetime")
    ).filter(_in_window("period_start_utc"))

    def mw(name: str) -> F.Column:
        return F.col(name).try_cast("decimal(8,1)")

    values = {key: mw(key) for key in GENERATION_COLUMNS}
    values["wind"] = (mw("wind") + F.coalesce(mw("wind_emb"), F.lit(0).cast("decimal(8,1)"))).cast("decimal(8,1)")
    wide = rows.select(
        "window_start", "period_start_utc", *[values[key].alias(str(i + 1)) for i, key in enumerate(GENERATION_COLUMNS)]
    )
    long = wide.unpivot(
        ["window_start", "period_start_utc"],
        [str(i + 1) for i in range(len(GENERATION_COLUMNS))],
        "fuel",
        "mw",
    ).filter(F.col("mw").isNotNull())
    long = long.select("window_start", "period_start_utc", F.col("fuel").cast("tinyint").alias("fuel_id"), "mw")
    return add_local_time_keys(long, keep_local=False)


# --------------------------------------------------------------------------- prices


def load_prices(feed_files: DataFrame, price_feed: DataFrame) -> DataFrame:
    """Price fact: one row per half-hour and local region.

    Rates outside their part's [from, to) or the file's window drop out. An
    unknown tariff letter fails the job. Per (period, region) the first rate in
    payload order wins: parts by start, then position in the letter's array.
    """
    parts = rows_of_files(price_feed, chosen_files(feed_files, "price"))
    # Tested before any rate is dropped, so that a letter without usable rates fails too.
    unknown = F.filter(F.map_keys("regions"), lambda letter: region_of_letter(letter).isNull())
    failure = F.raise_error(F.concat(F.lit("unknown tariff letter: "), F.array_join(unknown, ", ")))
    parts = parts.withColumn("regions", F.when(F.size(unknown) > 0, failure).otherwise(F.col("regions")))
    letters = parts.select(
        "window_start",
        "window_end",
        "product",
        F.col("part_from").try_cast("date").alias("part_from"),
        F.col("part_to").try_cast("date").alias("part_to"),
        F.explode("regions").alias("letter", "rates"),
    )
    rates = letters.select(
        "*", F.posexplode("rates").alias("pos", "rate")
    ).drop("rates")
    region = region_of_letter(F.col("letter"))
    rates = rates.select(
        "window_start",
        "window_end",
        "product",
        "part_from",
        "pos",
        region.cast("tinyint").alias("region_id"),
        parse_utc_minute(F.col("rate.valid_from")).alias("period_start_utc"),
        F.col("rate.p").alias("p"),
        F.col("part_to"),
    )
    rates = rates.filter(
        (F.col("period_start_utc") >= F.col("part_from").cast("timestamp_ntz"))
        & (F.col("period_start_utc") < F.col("part_to").cast("timestamp_ntz"))
        & _in_window("period_start_utc")
    )
    first = rates.groupBy("window_start", "period_start_utc", "region_id").agg(
        F.min_by(F.struct("p", "product"), F.struct("part_from", "pos", "product")).alias("r")
    )
    out = first.select(
        "window_start",
        "period_start_utc",
        "region_id",
        half_up(F.col("r.p"), 3).cast("decimal(7,3)").alias("price_p_kwh"),
        F.col("r.product").alias("product_code"),
    )
    return add_local_time_keys(out, keep_local=False)


# --------------------------------------------------------------------------- weather


def load_weather(feed_files: DataFrame, weather_feed: DataFrame) -> DataFrame:
    """Hourly weather fact: parallel arrays zipped by index, clipped to the file's window.

    Hours where all three measures are NULL drop out; nothing else is merged.
    """
    rows = rows_of_files(weather_feed, chosen_files(feed_files, "weather"))
    zipped = rows.select(
        "window_start",
        "window_end",
        F.col("position").cast("tinyint").alias("point_id"),
        F.inline(
            F.arrays_zip(
                F.col("hourly.time").alias("t"),
                F.col("hourly.wind_speed_100m").alias("w"),
                F.col("hourly.shortwave_radiation").alias("s"),
                F.col("hourly.temperature_2m").alias("c"),
            )
        ),
    )
    out = zipped.select(
        "window_start",
        "window_end",
        parse_utc_text("t").alias("hour_start_utc"),
        "point_id",
        F.col("w").cast("decimal(4,1)").alias("wind_speed_100m"),
        half_up(F.col("s"), 0).cast("smallint").alias("solar_radiation"),
        F.col("c").cast("decimal(4,1)").alias("temperature_c"),
    )
    out = out.filter(_in_window("hour_start_utc")).dropna(
        how="all", subset=["wind_speed_100m", "solar_radiation", "temperature_c"]
    )
    return out.drop("window_end")


# --------------------------------------------------------------------------- gusts and warnings


def load_gusts(gust_days: DataFrame) -> DataFrame:
    """Region-day gust table: one row per (region_id, day) with a gust.

    Copies of a (region, day) row are identical, so they collapse to one; NULL
    gusts drop out.
    """
    return (
        gust_days.filter(F.col("gust_ms").isNotNull())
        .groupBy("region_id", "day")
        .agg(F.max("gust_ms").alias("gust_ms"))
    )


def gust_payload_rows(payload: DataFrame, first_region: int = 1) -> DataFrame:
    """Flatten a gust payload (one row per location, parallel daily arrays) into region-days.

    ``payload`` has ``position`` (1-based location order) and ``daily`` with
    ``time`` and ``wind_gusts_10m_max`` arrays; locations map to regions in order.
    """
    out = payload.select(
        (F.col("position") + F.lit(first_region - 1)).cast("int").alias("region_id"),
        F.inline(F.arrays_zip(F.col("daily.time").alias("t"), F.col("daily.wind_gusts_10m_max").alias("g"))),
    )
    return out.select("region_id", F.col("t").try_cast("date").alias("day"), F.col("g").alias("gust_ms")).dropna(
        subset=["gust_ms"]
    )


def read_risk_tables(flood_warnings: DataFrame) -> DataFrame:
    """Warning feed with columns by position: issued, ea_area, code, name, type; nothing dropped."""
    names = ["issued", "ea_area", "code", "name", "type"]
    out = flood_warnings.select(*flood_warnings.columns[:5]).toDF(*names)
    return out.select(
        F.col("issued").cast("timestamp_ntz"),
        F.col("ea_area").cast("string"),
        F.col("code").cast("string"),
        F.col("name").cast("string"),
        F.col("type").cast("string"),
    )
