"""The gate holds the export on a blocking failure; JSON records follow the export format."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridlens.plans import refresh
from gridlens.plans.export import last_export, write_export, write_json_records


def test_blocking_failure_keeps_the_last_good_export(spark, sf001):
    out = tempfile.mkdtemp(prefix="gridlens-export-")
    target = os.path.join(out, "export")
    rows = {(r.step, r.name): r.value for r in refresh.daily_refresh(spark, sf001, export_path=target).collect()}
    assert rows[("blocking_failed", "gate")] > 0
    assert rows[("export_allowed", "gate")] == 0
    assert not os.path.exists(target)
    assert rows[("windows_loaded", "all")] > 0


def test_json_records_format(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 2), datetime(2026, 1, 1, 0, 30), 1.234567, None), (datetime(2026, 1, 1), datetime(2026, 1, 1, 1, 0), 2.0, "x")],
        "day timestamp_ntz, at timestamp_ntz, v double, s string",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="gridlens-json-"), "mart")
    _, n = write_json_records(df, path, ["day"])
    assert n == 2
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name)) as fh:
                lines += [json.loads(line) for line in fh if line.strip()]
    assert [r["day"] for r in lines] == ["2026-01-01", "2026-01-02"]
    assert lines[1]["at"] == "2026-01-01T00:30:00" and lines[1]["v"] == 1.2346
    assert "s" in lines[1] and lines[1]["s"] is None


def test_an_export_that_stops_half_way_leaves_the_last_one(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="gridlens-export-"), "export")
    good = {"a": (spark.range(3), ["id"]), "b": (spark.range(0), [])}
    first = {row.name: row for row in write_export(spark, target, good).collect()}
    assert {name: row.rows for name, row in first.items()} == {"a": 3, "b": 0}
    broken = spark.range(1).select(F.raise_error(F.lit("no data")).cast("string").alias("x"))
    with pytest.raises(Exception, match="no data"):
        write_export(spark, target, {"a": (spark.range(9), ["id"]), "b": (broken, [])})
    assert {row.name: row for row in last_export(spark, target).collect()} == first
    assert spark.read.json(first["a"].path).count() == 3
    write_export(spark, target, {"a": (spark.range(5), ["id"])})
    assert [(row.name, row.rows) for row in last_export(spark, target).collect()] == [("a", 5)]


def test_every_mart_is_exported_with_its_rows(spark, sf0001):
    listing = refresh.export_marts(spark, sf0001).collect()
    assert {row.name for row in listing} == {
        "summary", "gb_annual", "on_track", "region_summary", "capacity", "region_profile", "region_wind", "checks", "meta",
    }
    for row in listing:
        assert row.rows == spark.read.text(row.path).count(), row.name
    assert {row.name: row.rows for row in listing}["checks"] == 14
