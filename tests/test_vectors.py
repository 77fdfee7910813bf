"""Published test vectors: time keys, download windows, the late-data rule, product
segments, the on-track verdict and the capacity findings."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridlens.functions.timekeys import add_local_time_keys
from gridlens.operators import insights, marts, losses


def test_local_keys_follow_summer_time(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 31, 23, 30),)], "period_start_utc timestamp_ntz")
    row = add_local_time_keys(df).first()
    assert (row.date_key, row.half_hour) == (20240401, 1)


def test_autumn_clock_change_shares_a_local_slot(spark):
    df = spark.createDataFrame([(datetime(2024, 10, 27, 0, 30),), (datetime(2024, 10, 27, 1, 30),)],
                               "period_start_utc timestamp_ntz")
    keys = {(r.date_key, r.half_hour) for r in add_local_time_keys(df).collect()}
    assert keys == {(20241027, 3)}


def test_on_track_vector(spark):
    shares = [53.8, 59.4, 54.6, 56.1, 61.1, 66.5, 66.0]
    rows = [(str(2019 + i), s, 30.0) for i, s in enumerate(shares)] + [("L12M", 68.7, 25.0)]
    annual = spark.createDataFrame(rows, "period_label string, clean_pct double, gas_pct double")
    last = spark.createDataFrame([(datetime(2026, 11, 4, 23, 30),)], "last timestamp_ntz")
    trend = marts.share_trend(annual, last)
    r = marts.on_track(annual, trend, last).first()
    assert (r.slope, r.years_left, r.needed_pace, r.pace_ratio, r.projected_pct) == (2.05, 4.16, 6.33, 3.1, 77.2)
    assert (r.trend_from_year, r.trend_to_year) == (2019, 2025)


def test_share_trend_needs_two_years(spark):
    annual = spark.createDataFrame([("2025", 60.0)], "period_label string, clean_pct double")
    last = spark.createDataFrame([(datetime(2026, 1, 1),)], "last timestamp_ntz")
    assert marts.share_trend(annual, last).first().slope is None


def _capacity_gw(spark):
    rows = [
        ("Offshore wind", 2019, "actual", 9.5), ("Offshore wind", 2025, "actual", 15.8),
        ("Offshore wind", 2030, "outlook", 33.6), ("Offshore wind", 2030, "target", 43.1),
        ("Onshore wind", 2025, "actual", 15.4), ("Onshore wind", 2030, "outlook", 22.6), ("Onshore wind", 2030, "target", 27.3),
        ("Solar", 2025, "actual", 22.1), ("Solar", 2030, "outlook", 43.8), ("Solar", 2030, "target", 47.4),
        ("Batteries", 2025, "actual", 8.4), ("Batteries", 2030, "outlook", 24.6), ("Batteries", 2030, "target", 20.9),
    ]
    return spark.createDataFrame(rows, "technology string, year int, basis string, gw double")


def test_capacity_progress_and_laggards(spark):
    progress = insights.capacity_progress(_capacity_gw(spark))
    verdicts = {r.technology: r.verdict for r in progress.collect()}
    assert verdicts == {"Offshore wind": "well behind", "Onshore wind": "a little behind", "Solar": "a little behind",
                        "Batteries": "on pace"}
    lag = insights.capacity_laggards(progress).first()
    assert lag.largest_gap_technology == "Offshore wind"
    assert lag.largest_gap_gw == pytest.approx(9.5)
    assert lag.gap_exceeds_rest is True


def test_capacity_pace(spark):
    pace = {r.technology: r for r in insights.capacity_pace(_capacity_gw(spark)).collect()}
    assert pace["Offshore wind"].past_pace == pytest.approx(1.05)
    assert pace["Offshore wind"].needed_pace == pytest.approx(5.46)
    assert pace["Solar"].past_pace is None


def test_wind_band_shares_and_calm_premium(spark):
    counts = {1: 1736, 2: 13881, 3: 1758}
    winds = {1: 2.0, 2: 6.0, 3: 12.0}
    prices = {1: 28.51, 2: 20.0, 3: 15.12}
    rows = spark.range(sum(counts.values())).select(
        F.when(F.col("id") < counts[1], 1).when(F.col("id") < counts[1] + counts[2], 2).otherwise(3).alias("b")
    )
    hh = rows.select(
        F.lit(18).cast("tinyint").alias("region_id"),
        F.element_at(F.create_map(*[x for k, v in winds.items() for x in (F.lit(k), F.lit(v))]), F.col("b")).alias("wind_ms"),
        F.lit(50.0).alias("clean_pct"),
        F.lit(30.0).alias("gas_pct"),
        F.element_at(F.create_map(*[x for k, v in prices.items() for x in (F.lit(k), F.lit(v))]), F.col("b")).alias("price"),
    )
    bands = marts.region_wind_bands(hh)
    shares = {r.band: r.time_share for r in bands.collect()}
    assert shares == {"Calm": 0.0999, "Breezy": 0.7989, "Windy": 0.1012}
    assert insights.calm_premium(bands).first().premium == 13


def test_wind_band_edges(spark):
    hh = spark.createDataFrame([(1, 3.99), (1, 4.0), (1, 9.99), (1, 10.0), (1, None)], "region_id int, wind_ms double")
    hh = hh.withColumn("clean_pct", F.lit(1.0)).withColumn("gas_pct", F.lit(1.0)).withColumn("price", F.lit(None).cast("double"))
    got = {r.band: r.half_hours for r in marts.region_wind_bands(hh).collect()}
    assert got == {"Calm": 1, "Breezy": 2, "Windy": 1}


def test_backtest_verdicts(spark):
    events = spark.createDataFrame(
        [(f"e{i}", date(2020, 1, 1 + i), date(2020, 1, 1 + i), 100.0, "test") for i in range(5)],
        "name string, start_day date, end_day date, abi double, role string",
    )
    ratios = [1.96, 0.67, 0.79, 0.28, 0.07]
    calibrated = spark.createDataFrame(
        [("storm", 1, date(2020, 1, 1 + i), r * 100.0) for i, r in enumerate(ratios)], "peril string, region_id int, day date, loss double"
    )
    got = {r.name: r.verdict for r in losses.backtest(calibrated, events).collect()}
    assert [got[f"e{i}"] for i in range(5)] == ["off", "off", "good", "bad", "bad"]
