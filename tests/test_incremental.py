"""Window replacement and incremental loads are idempotent and equal a full load."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from gridlens.plans import refresh, warehouse
from gridlens.plans.facts import FACT_SCHEMAS
from gridlens.sources import sinks
from gridlens.sources.schemas import FEED_FILES, NATIONAL_FEED, REGIONAL_FEED
from gridlens.sources.tables import Tables, table_path
from gridlens.streaming.file_stream import stream_regional_files


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _fact(spark, days, value, per_day=1):
    rows = [(datetime(2026, 1, d, n % 24, n // 24 % 60), 1, 20260100 + d, 1, value, "low", date(2026, 1, d)) for d in days for n in range(per_day)]
    return spark.createDataFrame(rows, FACT_SCHEMAS["regional_intensity"])


def _current(spark, **loads):
    return spark.createDataFrame([(date(2026, 1, int(day[1:])), load) for day, load in loads.items()], "window_start date, load_id string")


def test_only_pending_payload_is_read(spark, tmp_path):
    root = str(tmp_path)
    at = datetime(2026, 1, 20)
    copies = [(i, "regional", date(2026, 1, i), date(2026, 1, i + 1), f"{i}.json", True, 1, at, at, None) for i in range(1, 13)]
    spark.createDataFrame(copies, FEED_FILES).write.parquet(table_path(root, "feed_files"))
    rows = [(i, f"2026-01-{i:02d}T{h:02d}:00Z", 1, (100 + i, "low"), [("wind", 100.0)]) for i in range(1, 13) for h in range(24)]
    feed = spark.createDataFrame(rows, REGIONAL_FEED)
    feed.repartitionByRange(12, "file_id").write.parquet(table_path(root, "regional_feed"))
    pending = spark.createDataFrame([(5, date(2026, 1, 5), date(2026, 1, 6))], "file_id long, window_start date, window_end date")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        fact = refresh.facts_of_source(Tables(spark, root), "regional", pending)["regional_intensity"]
        execution = fact._jdf.queryExecution()
        assert execution.executedPlan().executeCollect() is not None
        scans = [node for node in _nodes(execution.executedPlan()) if node.nodeName().startswith("Scan parquet")]
        assert [int(node.metrics().apply("numOutputRows").value()) for node in scans] == [24]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _nodes(plan):
    children = plan.children()
    return [plan, *(node for i in range(children.size()) for node in _nodes(children.apply(i)))]


def test_a_national_copy_without_periods_stops_the_load(spark, tmp_path):
    root, at = str(tmp_path / "tables"), datetime(2026, 1, 20)
    copies = [(i, "national", date(2026, 1, i), date(2026, 1, i + 1), f"{i}.json", True, 1, at, at, None) for i in (1, 2)]
    spark.createDataFrame(copies, FEED_FILES).write.parquet(table_path(root, "feed_files"))
    rows = [(1, "2026-01-01T00:30Z", (100, 90, "low"), None), (2, "2026-01-01T00:30Z", (100, 90, "low"), None)]
    spark.createDataFrame(rows, NATIONAL_FEED).write.parquet(table_path(root, "national_feed"))
    wh = refresh.Warehouse(str(tmp_path / "warehouse"))
    with pytest.raises(ValueError, match="2026-01-02"):
        refresh.load_pending(spark, Tables(spark, root), wh, ["national"])
    assert refresh.read_state(spark, wh).count() == 0


def test_incremental_batch_equals_full_load_and_reruns_cleanly(spark, sf001):
    tables = Tables(spark, sf001)
    wh = refresh.Warehouse(sinks.new_run_dir(spark, "test-warehouse"))
    refresh.seed_from_earliest_copies(spark, tables, wh, "regional")
    first = refresh.load_pending(spark, tables, wh, ["regional"]).count()
    loaded = refresh.read_warehouse_fact(spark, wh, "regional_intensity").checkpoint()
    full = warehouse.load_regional_intensity(spark, sf001)
    assert first > 0
    assert _same(loaded, full)
    assert refresh.load_pending(spark, tables, wh, ["regional"]).count() == 0
    assert _same(refresh.read_warehouse_fact(spark, wh, "regional_intensity"), full)


def test_crash_before_stamp_repeats_harmlessly(spark, sf001):
    tables = Tables(spark, sf001)
    wh = refresh.Warehouse(sinks.new_run_dir(spark, "test-warehouse"))
    refresh.seed_from_earliest_copies(spark, tables, wh, "regional")
    before = refresh.read_warehouse_fact(spark, wh, "regional_intensity").checkpoint()
    refresh.load_pending(spark, tables, wh, ["regional"], stamp=False)
    assert _same(refresh.read_warehouse_fact(spark, wh, "regional_intensity"), before)
    again = refresh.load_pending(spark, tables, wh, ["regional"])
    assert again.count() > 0
    assert _same(refresh.read_warehouse_fact(spark, wh, "regional_intensity"), warehouse.load_regional_intensity(spark, sf001))


def test_warehouse_at_a_uri_keeps_its_rows_and_stamps(spark, sf0001, tmp_path):
    tables = Tables(spark, sf0001)
    wh = refresh.Warehouse(f"file://{tmp_path}/warehouse")
    refresh.seed_from_earliest_copies(spark, tables, wh, "regional")
    refresh.load_pending(spark, tables, wh, ["regional"])
    full = warehouse.load_regional_intensity(spark, sf0001)
    assert _same(refresh.read_warehouse_fact(spark, wh, "regional_intensity"), full)
    assert refresh.load_pending(spark, tables, wh, ["regional"]).count() == 0
    refresh.replace_capacity(spark, tables, wh, datetime(2026, 1, 20))
    assert refresh.pending_windows(tables.feed_files, refresh.read_state(spark, wh), ["capacity"]).count() == 0


def test_stream_takes_later_copies_without_rows_and_leaves_older_ones(spark, tmp_path):
    def copy(file_id, day, modified):
        at = datetime(2026, 1, modified)
        return (file_id, "regional", date(2026, 1, day), date(2026, 1, day + 1), f"{file_id}.json", True, 1, at, at, None)

    def payload(file_id, day, forecast):
        return (file_id, f"2026-01-{day:02d}T12:00Z", 1, (forecast, "low"), [("wind", 100.0)])

    root, arrivals = str(tmp_path / "tables"), str(tmp_path / "arrivals")
    # Copy 2 replaces copy 1 by nothing; copy 4 arrives after copy 3 but is older.
    copies = [copy(1, 5, 10), copy(3, 6, 12), copy(2, 5, 11), copy(4, 6, 9)]
    spark.createDataFrame(copies, FEED_FILES).write.parquet(table_path(root, "feed_files"))
    rows = [payload(1, 5, 100), payload(3, 6, 300), payload(4, 6, 400)]
    spark.createDataFrame(rows, REGIONAL_FEED).write.parquet(table_path(root, "regional_feed"))
    wh = refresh.Warehouse(str(tmp_path / "warehouse"))
    found = []
    for arrived in (copies[:2], copies[2:]):
        spark.createDataFrame(arrived, FEED_FILES).coalesce(1).write.mode("append").parquet(arrivals)
        stream_regional_files(spark, arrivals, root, wh, str(tmp_path / "checkpoint"), datetime(2026, 1, 20))
        found.append(sorted(r.intensity for r in refresh.read_warehouse_fact(spark, wh, "regional_intensity").collect()))
    assert found == [[100, 300], [300]]
