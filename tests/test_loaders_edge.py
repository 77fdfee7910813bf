"""Loader rules on small hand-made payloads, including the dirty cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridlens.sources import capacity, loaders, payloads
from gridlens.sources.schemas import (
    CAPACITY_RECORDS, FEED_FILES, GENERATION_FEED, PRICE_FEED, REGIONAL_FEED, WEATHER_FEED,
)


def files(spark, rows):
    """Made-up manifest rows: (file_id, source, window_start, window_end, settled, modified_at)."""
    full = [(fid, src, ws, we, f"landing/{fid}", settled, 10, mod, mod, None) for fid, src, ws, we, settled, mod in rows]
    return spark.createDataFrame(full, FEED_FILES)


def test_latest_copy_prefers_later_then_settled(spark):
    t = datetime(2026, 1, 1)
    ff = files(spark, [(1, "regional", date(2026, 1, 1), date(2026, 1, 8), False, t),
                       (2, "regional", date(2026, 1, 1), date(2026, 1, 8), True, t),
                       (3, "regional", date(2026, 1, 8), date(2026, 1, 15), False, t),
                       (4, "regional", date(2026, 1, 8), date(2026, 1, 15), True, datetime(2025, 12, 1))])
    got = {(r.window_start, r.file_id, r.copies) for r in payloads.latest_files(ff).collect()}
    assert got == {(date(2026, 1, 1), 2, 2), (date(2026, 1, 8), 3, 2)}


def test_regional_rules(spark):
    ff = files(spark, [(1, "regional", date(2026, 1, 1), date(2026, 1, 2), True, datetime(2026, 1, 9))])
    mix = [("wind", 30.04), ("Wind", 99.0), ("tidal", 1.0), ("solar", None), ("gas", 10.05)]
    rows = [
        (1, "2025-12-31T23:30Z", 1, (100, "low"), mix),        # the half-hour before the window
        (1, "2026-01-01T00:00Z", 1, (100, "low"), mix),
        (1, "2026-01-01T00:00Z", 1, (120, "moderate"), [("wind", 31.0)]),  # repeated period
        (1, "2026-01-01T00:00Z", 2, (13579, "high"), mix),     # forecast out of range drops the entry
        (1, "2026-01-01T00:00Z", 3, (-5, "low"), mix),
        (1, "2026-01-01T00:00Z", 4, None, mix),
        (1, "2026-01-01T00:30Z", 5, (50, None), mix),
        (1, "2026-01-02T00:00Z", 1, (100, "low"), mix),        # the end bound is excluded
    ]
    feed = spark.createDataFrame(rows, REGIONAL_FEED)
    ri = {(r.region_id, r.period_start_utc): (r.intensity, r.intensity_index)
          for r in loaders.load_regional_intensity(ff, feed).collect()}
    assert ri == {(1, datetime(2026, 1, 1)): (120, "moderate"), (5, datetime(2026, 1, 1, 0, 30)): (50, None)}
    rm = {(r.region_id, r.fuel_id): float(r.share_pct) for r in loaders.load_regional_mix(ff, feed).collect()}
    assert rm == {(1, 1): 31.0, (1, 8): 10.1, (5, 1): 30.0, (5, 8): 10.1}


def test_generation_rules(spark):
    ff = files(spark, [(1, "generation", date(2012, 1, 1), date(2012, 2, 1), True, datetime(2012, 3, 1))])
    rows = [
        (1, "2012-01-01T00:00:00", "1,234.5", "N/A", "", None, "5.0", "1", "-3", "2", "3", "0", "-7"),
        (1, "2012-01-01T00:30:00", "10", "1", "1", "100.0", None, "1", "1", "1", "1", "1", "1"),
        (1, "2011-12-31T23:30:00", "10", "1", "1", "100.0", None, "1", "1", "1", "1", "1", "1"),
    ]
    feed = spark.createDataFrame(rows, GENERATION_FEED)
    out = loaders.load_generation(ff, feed)
    first = {r.fuel_id: float(r.mw) for r in out.filter(F.col("period_start_utc") == datetime(2012, 1, 1)).collect()}
    assert 8 not in first and 9 not in first and 5 not in first  # gas "1,234.5", coal N/A, nuclear empty
    assert 1 not in first                                          # NULL wind with embedded wind set
    assert first[6] == -3.0 and first[10] == -7.0
    second = {r.fuel_id: float(r.mw) for r in out.filter(F.col("period_start_utc") == datetime(2012, 1, 1, 0, 30)).collect()}
    assert second[1] == 100.0
    assert out.filter(F.col("period_start_utc") < datetime(2012, 1, 1)).count() == 0


def test_price_rules(spark):
    ff = files(spark, [(1, "price", date(2026, 1, 1), date(2026, 2, 1), True, datetime(2026, 2, 9))])
    rates = {"P": [("2026-01-01T01:00Z", 1.0005), ("2026-01-01T00:30Z", 2.0), ("2025-12-31T23:00Z", 9.0)],
             "A": [("2026-01-01T00:30Z", 3.0)]}
    second = {"P": [("2026-01-01T00:30Z", 7.0)]}
    feed = spark.createDataFrame([(1, "X-1", "2026-01-01", "2026-02-01", rates), (1, "X-2", "2026-01-15", "2026-02-01", second)],
                                 PRICE_FEED)
    got = {(r.region_id, r.period_start_utc): (float(r.price_p_kwh), r.product_code) for r in loaders.load_prices(ff, feed).collect()}
    assert got == {(1, datetime(2026, 1, 1, 1, 0)): (1.001, "X-1"), (1, datetime(2026, 1, 1, 0, 30)): (2.0, "X-1"),
                   (10, datetime(2026, 1, 1, 0, 30)): (3.0, "X-1")}


def test_unknown_tariff_letter_fails(spark):
    ff = files(spark, [(1, "price", date(2026, 1, 1), date(2026, 2, 1), True, datetime(2026, 2, 9))])
    feed = spark.createDataFrame([(1, "X", "2026-01-01", "2026-02-01", {"Z": [("2026-01-01T00:30Z", 1.0)]})], PRICE_FEED)
    with pytest.raises(Exception, match="unknown tariff letter"):
        loaders.load_prices(ff, feed).collect()


def test_weather_rules(spark):
    ff = files(spark, [(1, "weather", date(2026, 1, 1), date(2026, 1, 2), True, datetime(2026, 1, 9))])
    hourly = (["2026-01-01T00:00", "2026-01-01T01:00", "2026-01-02T00:00"], [5.04, None, 3.0], [100.5, None, 1.0], [1.0, None, 2.0])
    feed = spark.createDataFrame([(1, 3, hourly)], WEATHER_FEED)
    rows = loaders.load_weather(ff, feed).collect()
    assert len(rows) == 1
    assert (float(rows[0].wind_speed_100m), rows[0].solar_radiation, rows[0].point_id) == (5.0, 101, 3)


def test_capacity_rules(spark):
    # Made-up capacity records covering both spellings of the MW column.
    recs = [
        (1, "fes", "2026", {"Variable": "Capacity (MW)", "Type": " Solar PV ", "Scenario": "", "Pathway": "Ten Year A",
                            "2025": "1,200", "2030": "n/a", "2031": "5"}),
        (1, "fes", "2026", {"Variable": "Demand (TWh)", "Type": "Solar", "Scenario": "Ten Year A", "2025": "9"}),
        (1, "adequacy", None, {"Technology": "Solar", "Future Year": "2030/31", "Installed_Capacity_in_MW": "100"}),
        (1, "adequacy", None, {"Technology": "Solar", "Future Year": "2030/31", "Installed Capacity (MW)": "50"}),
        (1, "adequacy", None, {"Technology": "solar", "Future Year": "2030/31", "Installed Capacity (MW)": "999"}),
    ]
    cr = spark.createDataFrame(recs, CAPACITY_RECORDS)
    scen = {(r.scenario, r.technology, r.year): r.mw for r in capacity.capacity_scenarios(cr).collect()}
    assert scen == {("Ten Year A", "Solar", 2025): 1200.0, ("Ten Year A", "Solar", 2031): 5.0}
    actual = capacity.capacity_actuals(capacity.capacity_scenarios(cr)).first()
    assert (actual.year, actual.capacity_mw) == (2025, 1200.0)
    assert capacity.capacity_targets(cr).first().capacity_mw == 150.0
