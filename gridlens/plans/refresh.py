"""Incremental loading into a window-partitioned warehouse, the daily refresh and the export.

Warehouse layout under one root folder::

    <warehouse>/facts/<fact>/slot=<window start>.<load>/part-*.parquet
    <warehouse>/state            stamps: loaded copy and its load per (source, window_start)
    <warehouse>/capacity         replaced whole
    <export>/<export id>/<mart>/part-*.json
    <export>/exports             list of complete exports

Order of work for each run: choose the copy that counts for every window,
compare it with the loaded state, write the rows of pending windows beside the
old ones, and then stamp the state, which makes them current. A crash between
the two leaves the old rows current and the windows pending.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import manifest as manifest_ops
from gridlens.operators import marts, quality
from gridlens.plans.export import write_export
from gridlens.plans.facts import FACT_COLUMNS, FACT_SCHEMAS
from gridlens.sources import capacity as capacity_loader
from gridlens.sources import loaders, payloads, sinks, windows
from gridlens.sources.tables import Tables

DEFAULT_NOW = datetime(2026, 11, 5, 6, 0)
STATE_SCHEMA = "source string, window_start date, file_id bigint, loaded_at timestamp_ntz, load_id string"
#: The source that feeds each fact.
FACT_SOURCE = {
    "regional_intensity": "regional", "regional_mix": "regional", "national_intensity": "national",
    "national_mix": "generation_mix", "generation": "generation", "price": "price", "weather": "weather",
}


@dataclass(frozen=True)
class Warehouse:
    """Paths of one warehouse folder."""

    root: str

    def fact(self, name: str) -> str:
        return os.path.join(self.root, "facts", name)

    @property
    def state(self) -> str:
        return os.path.join(self.root, "state")

    @property
    def capacity(self) -> str:
        return os.path.join(self.root, "capacity")


def facts_of_source(tables: Tables, source: str, files: DataFrame) -> dict[str, DataFrame]:
    """The facts a source feeds, built from the given copies (file_id, window_start, window_end)."""
    chosen = files.select("file_id", "window_start", "window_end").checkpoint()
    # One copy per calendar window; the numbers let the scan skip the payload of all other copies.
    wanted = F.col("file_id").isin([row.file_id for row in chosen.collect()])
    t = SimpleNamespace(feed_files=tables.feed_files)
    feed = {"national": "national_feed", "generation_mix": "national_feed"}.get(source, f"{source}_feed")
    setattr(t, feed, getattr(tables, feed).where(wanted))
    if source == "regional":
        entries = loaders.regional_entries(t.feed_files, t.regional_feed, files=chosen)
        return {"regional_intensity": loaders.regional_intensity_from_entries(entries),
                "regional_mix": loaders.regional_mix_from_entries(entries)}
    if source == "national":
        _with_files(loaders.require_national_periods, t.feed_files, t.national_feed, chosen)
        return {"national_intensity": _with_files(loaders.load_national_intensity, t.feed_files, t.national_feed, chosen)}
    if source == "generation_mix":
        return {"national_mix": _with_files(loaders.load_national_mix, t.feed_files, t.national_feed, chosen)}
    if source == "generation":
        return {"generation": _with_files(loaders.load_generation, t.feed_files, t.generation_feed, chosen)}
    if source == "price":
        return {"price": _with_files(loaders.load_prices, t.feed_files, t.price_feed, chosen)}
    if source == "weather":
        return {"weather": _with_files(loaders.load_weather, t.feed_files, t.weather_feed, chosen)}
    return {}


def _with_files(loader, feed_files: DataFrame, feed: DataFrame, files: DataFrame) -> DataFrame:
    """Run a loader on ``files`` only: the manifest it sees holds just those copies."""
    subset = feed_files.join(files.select("file_id"), "file_id", "left_semi")
    return loader(subset, feed)


WINDOW_SOURCES = ["regional", "national", "generation_mix", "generation", "price", "weather"]


def read_state(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The newest load stamp of each window."""
    if not sinks.path_exists(spark, wh.state):
        return spark.createDataFrame([], STATE_SCHEMA)
    stamps = spark.read.schema(STATE_SCHEMA).parquet(wh.state)
    newest = stamps.groupBy("source", "window_start").agg(F.max(F.struct("load_id", "file_id", "loaded_at")).alias("stamp"))
    return newest.select("source", "window_start", "stamp.file_id", "stamp.loaded_at", "stamp.load_id")


def append_stamps(stamps: DataFrame, wh: Warehouse, load_id: str) -> None:
    """Make the windows of a load current: one file, so readers see all of them or none. Earlier stamps stay."""
    stamps.withColumn("load_id", F.lit(load_id)).coalesce(1).write.mode("append").parquet(wh.state)


def pending_windows(feed_files: DataFrame, state: DataFrame, sources: list[str]) -> DataFrame:
    """Windows whose copy that counts is not the loaded one (or was never stamped)."""
    chosen = payloads.latest_files(feed_files).filter(F.col("source").isin(*sources))
    loaded = state.select("source", "window_start", F.col("file_id").alias("loaded_file"), F.col("loaded_at").alias("stamped"))
    rows = chosen.join(loaded, ["source", "window_start"], "left")
    due = F.col("loaded_file").isNull() | (F.col("loaded_file") != F.col("file_id")) | F.col("stamped").isNull()
    return rows.filter(due).select("source", "window_start", "window_end", "file_id")


def write_facts(tables: Tables, wh: Warehouse, source: str, files: DataFrame, load_id: str) -> None:
    """Write the facts of the given copies (``file_id``, ``window_start``, ``window_end``) as one load.

    Only the payload of these copies is read: their numbers, one per window,
    reach the scan. A national copy without any period is an error.
    """
    for name, df in facts_of_source(tables, source, files).items():
        columns = [column.split(" ")[0] for column in FACT_SCHEMAS[name].split(", ")]
        windows.append_windows(df.select(*columns), wh.fact(name), load_id)


def stamp_state(wh: Warehouse, loaded: DataFrame, at: datetime, load_id: str) -> None:
    """Record the loaded copies; written only after their facts are stored."""
    stamps = loaded.select("source", "window_start", "file_id", F.lit(at).cast("timestamp_ntz").alias("loaded_at"))
    append_stamps(stamps, wh, load_id)


def replace_capacity(spark: SparkSession, tables: Tables, wh: Warehouse, now: datetime) -> None:
    """Replace the capacity table whole and stamp its windows."""
    pending = pending_windows(tables.feed_files, read_state(spark, wh), ["capacity"]).checkpoint(eager=True)
    sinks.write_table(capacity_loader.load_capacity(tables.capacity_records), wh.capacity)
    stamp_state(wh, pending, now, windows.new_load_id())


def load_pending(spark: SparkSession, tables: Tables, wh: Warehouse, sources: list[str], now: datetime = DEFAULT_NOW,
                 stamp: bool = True) -> DataFrame:
    """Load every pending window of ``sources`` into the warehouse; returns the pending windows."""
    state = read_state(spark, wh).checkpoint(eager=True)
    pending = pending_windows(tables.feed_files, state, sources).checkpoint(eager=True)
    load_id = windows.new_load_id()
    for source in sources:
        files = pending.filter(F.col("source") == source)
        if sinks.has_rows(files):
            write_facts(tables, wh, source, files, load_id)
    if stamp:
        stamp_state(wh, pending, now, load_id)
    return pending


def read_warehouse_fact(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    path = wh.fact(name)
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], FACT_SCHEMAS[name]).select(*FACT_COLUMNS[name])
    current = read_state(spark, wh).where(F.col("source") == FACT_SOURCE[name])
    return windows.read_windows(spark, path, FACT_SCHEMAS[name], current).select(*FACT_COLUMNS[name])


# --------------------------------------------------------------------------- jobs


def seed_from_earliest_copies(spark: SparkSession, tables: Tables, wh: Warehouse, source: str) -> None:
    """Start state for a replay: every window loaded from its earliest copy, stamped as in the feed."""
    earliest = payloads.earliest_files(tables.feed_files).filter(F.col("source") == source)
    load_id = windows.new_load_id()
    write_facts(tables, wh, source, earliest, load_id)
    stamps = earliest.join(tables.feed_files.select("file_id", "loaded_at"), "file_id").select(
        "source", "window_start", "file_id", "loaded_at"
    )
    append_stamps(stamps, wh, load_id)


def incremental_batch_load(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Scheduled batch over the regional feed: load windows whose chosen copy is not loaded yet.

    The warehouse starts from each window's earliest copy; pending windows are
    replaced and stamped. The returned fact equals a full load of the chosen copies.
    """
    tables = Tables(spark, root)
    wh = Warehouse(sinks.new_run_dir(spark, "warehouse"))
    seed_from_earliest_copies(spark, tables, wh, "regional")
    load_pending(spark, tables, wh, ["regional"], now)
    out = read_warehouse_fact(spark, wh, "regional_intensity")
    return out.select("period_start_utc", "region_id", "intensity", "intensity_index")


def stamped_manifest(spark: SparkSession, tables: Tables, wh: Warehouse) -> DataFrame:
    """The manifest with loaded_at taken from this warehouse's own load stamps."""
    stored = manifest_ops.manifest_from_files(tables.feed_files).drop("loaded_at")
    stamps = read_state(spark, wh).select("source", "window_start", "file_id", "loaded_at")
    return stored.join(stamps, ["source", "window_start", "file_id"], "left")


def quality_report_of(spark: SparkSession, tables: Tables, wh: Warehouse, now: datetime) -> DataFrame:
    def fact(n: str) -> DataFrame:
        return read_warehouse_fact(spark, wh, n)

    cap = spark.read.schema(FACT_SCHEMAS["capacity"]).parquet(wh.capacity)
    stored = stamped_manifest(spark, tables, wh)
    return quality.quality_report(
        stored, fact("national_intensity"), fact("national_mix"), fact("regional_intensity"), fact("weather"),
        fact("generation"), fact("price"), cap, now,
    )


def export_marts_to(spark: SparkSession, tables: Tables, wh: Warehouse, path: str, report: DataFrame, now: datetime) -> DataFrame:
    """Write the marts, the check report and an export timestamp as JSON records.

    What several marts build on is stored first, so it is computed once.
    """
    def fact(n: str) -> DataFrame:
        return read_warehouse_fact(spark, wh, n)

    generation = fact("generation")
    annual = sinks.cut_lineage(marts.annual_mix(marts.tag_periods(generation)))
    last = marts.latest_period(generation)
    trend = marts.share_trend(annual, last)
    periods = marts.region_periods(fact("regional_intensity"))
    summary = marts.region_summary(marts.region_intensity(fact("regional_intensity"), periods),
                                   marts.region_fuel_mix(fact("regional_mix"), periods))
    half_hours = sinks.cut_lineage(marts.region_half_hour(fact("regional_mix"), fact("price"), fact("weather"), periods))
    cap = spark.read.schema(FACT_SCHEMAS["capacity"]).parquet(wh.capacity)
    stored = manifest_ops.manifest_from_files(tables.feed_files)
    facts = {n: fact(n) for n in ("national_intensity", "national_mix", "regional_intensity", "regional_mix", "weather",
                                   "generation", "price")}
    facts["capacity"] = cap
    outputs = {
        "summary": (manifest_ops.warehouse_summary(facts, generation, stored), []),
        "gb_annual": (annual, ["period_label"]),
        "on_track": (marts.on_track(annual, trend, last), []),
        "region_summary": (summary, ["period_label", "region_id"]),
        "capacity": (marts.capacity_gw(cap), ["technology", "basis", "year"]),
        "region_profile": (marts.region_profile(half_hours), ["region_id", "season", "hour"]),
        "region_wind": (marts.region_wind_bands(half_hours), ["region_id", "band_order"]),
        "checks": (report, ["is_blocking", "check_name"]),
        "meta": (spark.range(1).select(F.lit(now).cast("timestamp_ntz").alias("exported_at")), []),
    }
    return write_export(spark, path, outputs)


def daily_refresh(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, warehouse: str | None = None,
                  export_path: str | None = None) -> DataFrame:
    """Daily end-to-end run: load pending windows of every feed, replace capacity, stamp,
    check and, when no blocking check fails, export. Returns one row per step result.
    """
    tables = Tables(spark, root)
    run = sinks.new_run_dir(spark, "refresh")
    wh = Warehouse(warehouse or os.path.join(run, "warehouse"))
    pending = load_pending(spark, tables, wh, WINDOW_SOURCES, now)
    replace_capacity(spark, tables, wh, now)
    report = quality_report_of(spark, tables, wh, now).checkpoint(eager=True)
    gate = quality.quality_gate(report).first()
    rows = [("windows_loaded", "all", pending.count())]
    rows += [("check", r.check_name, r.failures) for r in report.collect()]
    if gate.export_allowed:
        listing = export_marts_to(spark, tables, wh, export_path or os.path.join(run, "export"), report, now)
        rows += [("exported", r.name, r.rows) for r in listing.collect()]
    rows.append(("export_allowed", "gate", int(bool(gate.export_allowed))))
    rows.append(("blocking_failed", "gate", gate.blocking_failed))
    return spark.createDataFrame(rows, "step string, name string, value bigint")


def export_marts(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Load a fresh warehouse from the landed copies and export every mart (gate not applied)."""
    tables = Tables(spark, root)
    run = sinks.new_run_dir(spark, "export")
    wh = Warehouse(os.path.join(run, "warehouse"))
    load_pending(spark, tables, wh, WINDOW_SOURCES, now)
    replace_capacity(spark, tables, wh, now)
    report = quality_report_of(spark, tables, wh, now)
    return export_marts_to(spark, tables, wh, os.path.join(run, "export"), report, now)
