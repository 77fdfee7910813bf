"""Marts, insights and capacity against rows computed by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gridlens.operators import flexible_load, insights, marts, weather_price
from gridlens.sources import capacity
from gridlens.sources.schemas import CAPACITY_RECORDS

GENERATION = "period_start_utc timestamp_ntz, fuel_id tinyint, date_key int, mw decimal(8,1)"
WIND, SOLAR, IMPORTS, GAS = 1, 2, 6, 8


def test_periods_and_shares_of_generation(spark):
    last = datetime(2026, 3, 1, 12)
    rows = [
        (last, WIND, 0, Decimal(300)), (last, GAS, 0, Decimal(100)), (last, IMPORTS, 0, Decimal(500)),
        # A year before the last period belongs to the year before; a second more, and it would not.
        (last - timedelta(days=365), WIND, 0, Decimal(50)), (last - timedelta(days=365), GAS, 0, Decimal(150)),
        (datetime(2025, 12, 31, 23, 30), SOLAR, 0, Decimal(2_000_000)),
    ]
    tagged = marts.tag_periods(spark.createDataFrame(rows, GENERATION))
    labels = sorted((r.period_label, r.fuel_id) for r in tagged.collect())
    assert labels == sorted([
        *[(label, fuel) for label in ("2026", "L12M") for fuel in (WIND, GAS, IMPORTS)], ("2025", SOLAR), ("L12M", SOLAR),
        *[(label, fuel) for label in ("2025", "P12M") for fuel in (WIND, GAS)],
    ])
    annual = marts.annual_mix(tagged)
    mix = {r.period_label: r for r in annual.collect()}
    this_year, before = mix["2026"], mix["P12M"]
    assert (this_year.half_hours, this_year.wind_pct, this_year.gas_pct, this_year.clean_pct) == (1, 75.0, 25.0, 75.0)
    assert (this_year.solar_pct, this_year.nuclear_pct) == (None, None)
    assert (before.wind_pct, before.gas_pct, before.generated_twh) == (25.0, 75.0, 0.0)
    assert (mix["2025"].half_hours, mix["2025"].generated_twh) == (2, 1.0)

    ranked = {(r.period_label, r.fuel_group): (r["rank"], r.listed) for r in insights.fuel_ranking(annual).collect()}
    assert ranked["2026", "wind"] == (1, True) and ranked["2026", "gas"] == (2, True)
    assert ranked["2025", "wind"][1] is False
    shift = {r.fuel_group: r for r in insights.fuel_shift(annual).collect()}
    wind = shift["wind"]
    assert (wind.first_year, wind.latest_year, wind.latest_share, wind.peak_year, wind.peak_share) == (2025, 2026, 75.0, 2026, 75.0)


def test_glide_path_from_mid_year(spark):
    track = spark.createDataFrame([(datetime(2028, 7, 1), 75.0, 3.0)], "last_period_utc timestamp_ntz, l12m_clean_pct double, slope double")
    rows = {r.year: r for r in insights.glide_path(track).collect()}
    # The trailing year ends in July and stands for its middle, the start of the year.
    now = 2028 + 6 / 12 - 0.5 + 1 / 365
    assert set(rows) == {2029, 2030}
    assert rows[2030].needed_pct == pytest.approx(95.0)
    assert rows[2029].needed_pct == pytest.approx(75 + 20 * (2029.5 - now) / (2030.5 - now))
    assert rows[2029].trend_pct == pytest.approx(75 + 3 * (2029.5 - now))


def test_regional_half_hours_and_average_day(spark):
    at, later = datetime(2026, 1, 5, 17), datetime(2026, 1, 5, 17, 30)
    mix = [
        (at, 1, IMPORTS, 20260105, 34, 20.0), (at, 1, WIND, 20260105, 34, 60.0), (at, 1, GAS, 20260105, 34, 20.0),
        (later, 1, GAS, 20260105, 35, 100.0), (at, 3, IMPORTS, 20260105, 34, 100.0), (at, 18, WIND, 20260105, 34, 50.0),
        (datetime(2024, 1, 1), 1, WIND, 20240101, 0, 100.0),
    ]
    mix = spark.createDataFrame(mix, "period_start_utc timestamp_ntz, region_id tinyint, fuel_id tinyint, date_key int, half_hour tinyint, share_pct double")
    price = [(at, 1, 20260105, 34, 10.0), (at, 3, 20260105, 34, 30.0), (later, 1, 20260105, 35, 40.0)]
    price = spark.createDataFrame(price, "period_start_utc timestamp_ntz, region_id tinyint, date_key int, half_hour tinyint, price_p_kwh double")
    weather = spark.createDataFrame([(at, 1, 4.0), (at, 2, 8.0), (at, 3, None)], "hour_start_utc timestamp_ntz, point_id int, wind_speed_100m double")
    periods = spark.createDataFrame([("L12M", 20250106, 20260105)], "period_label string, start_key int, end_key int")
    assert [tuple(r) for r in marts.national_wind(weather).collect()] == [(at, 6.0)]
    areas = {(r.region_id, r.period_start_utc): r.price for r in marts.area_prices(price, periods).collect()}
    assert areas[18, at] == 20.0 and areas[18, later] == 40.0
    halves = marts.region_half_hour(mix, price, weather, periods)
    found = {(r.region_id, r.half_hour): (r.season, r.clean_pct, r.gas_pct, r.price, r.wind_ms) for r in halves.collect()}
    assert found == {
        (1, 34): ("Winter", 75.0, 25.0, 10.0, 6.0), (1, 35): ("Winter", 0.0, 100.0, 40.0, 6.0), (18, 34): ("Winter", 50.0, 0.0, 20.0, 6.0)
    }
    profile = marts.region_profile(halves)
    days = {(r.region_id, r.season, r.hour): (r.clean_pct, r.gas_pct, r.price) for r in profile.collect()}
    assert days[1, "Winter", 17] == days[1, "All year", 17] == (37.5, 62.5, 25.0)
    assert {r.evening_peak for r in insights.hour_extremes(profile).filter("region_id = 1").collect()} == {True}


def test_capacity_needs_a_scenario_and_names_its_edition(spark):
    def record(**named):
        return (1, "fes", "2025", {"Variable": "Capacity (MW)", "Type": " Solar PV", "2024": "1,000", "note": "x"} | named)

    rows = [record(Scenario="Now"), record(Scenario="", Pathway="Other"), record(), record(Scenario="", Pathway="")]
    found = capacity.capacity_scenarios(spark.createDataFrame(rows, CAPACITY_RECORDS))
    assert sorted((r.scenario, r.technology, r.year, r.mw) for r in found.collect()) == [("Now", "Solar", 2024, 1000.0), ("Other", "Solar", 2024, 1000.0)]
    assert [(r.source_name, r.capacity_mw) for r in capacity.capacity_actuals(found).collect()] == [("NESO FES 2025", 1000.0)]


def test_calm_spells_end_at_missing_days(spark):
    calm = [1, 2, 4, 5, 7]
    days = [(date(2026, 1, d), 1.0 if d in calm else 9.0, float(d)) for d in range(1, 32) if d != 3]
    days += [(date(2026, 2, d), 9.0, 0.0) for d in range(1, 11)]
    daily = spark.createDataFrame(days, "day date, wind double, price double")
    rows = [(None, GAS, 20260101, Decimal(30)), (None, GAS, 20260101, Decimal(30)), (None, WIND, 20260102, Decimal(60)), (None, IMPORTS, 20260102, Decimal(900))]
    generation = spark.createDataFrame(rows, GENERATION)
    spells = weather_price.calm_spells(daily, generation).orderBy("spell_rank").collect()
    assert [tuple(r) for r in spells] == [
        (1, date(2026, 1, 1), date(2026, 1, 2), 2, 1.0, 1.5, 50.0),
        (2, date(2026, 1, 4), date(2026, 1, 5), 2, 1.0, 4.5, None),
        (3, date(2026, 1, 7), date(2026, 1, 7), 1, 1.0, 7.0, None),
    ]


def test_slots_cross_clock_changes_but_no_gaps(spark):
    def day(start, key, values, skip=()):
        return [(start + timedelta(minutes=30 * i), 1, key, Decimal(v), v) for i, v in enumerate(values) if i not in skip]

    # The clocks go forward at 01:00 UTC on 29 March and back at 01:00 UTC on 25 October.
    spring = day(datetime(2026, 3, 29), 20260329, [9, 9, 1, 1, 1, 1, 1, 1, 9, 9])
    autumn = day(datetime(2026, 10, 24, 23), 20261025, [5] * 8)
    gap = day(datetime(2026, 6, 1, 12), 20260601, [1] * 11, skip=[5])
    rows = spark.createDataFrame(spring + autumn + gap, "period_start_utc timestamp_ntz, region_id tinyint, date_key int, price_p_kwh decimal(7,3), intensity smallint")
    intensity = rows.selectExpr("period_start_utc", "region_id", "cast(10 - intensity as smallint) as intensity")
    found = {r.date_key: r for r in flexible_load.best_slots(rows, intensity).collect()}
    assert set(found) == {20260329, 20261025}
    first = found[20260329]
    assert (first.cheapest_start_utc, first.cheapest_price, first.cheapest_intensity) == (datetime(2026, 3, 29, 1), 1.0, 9.0)
    assert (first.cleanest_start_utc, first.cleanest_intensity) == (datetime(2026, 3, 29), pytest.approx((1 + 1 + 36) / 6))
    assert (first.day_price, first.day_intensity) == (4.2, 5.8)
    assert found[20261025].cheapest_start_utc == found[20261025].cleanest_start_utc == datetime(2026, 10, 24, 23)


def test_forecast_errors_by_month(spark):
    rows = [(100, 90, 20260105), (100, 120, 20260131), (100, 120, 20260131), (1001, 5, 20260101), (None, 5, 20260101), (7, 7, 20260201)]
    found = flexible_load.forecast_accuracy(spark.createDataFrame(rows, "forecast int, actual int, date_key int"))
    assert sorted(map(tuple, found.collect())) == [(202601, 3, -10.0, pytest.approx(50 / 3), 20, pytest.approx(1 / 3)), (202602, 1, 0.0, 0.0, 0, 0.0)]
