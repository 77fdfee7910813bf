"""Regional and national risk tables and gust payloads on small rows worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from gridlens.operators import losses
from gridlens.sources.loaders import gust_payload_rows

NATIONAL = losses.NATIONAL


@pytest.fixture(scope="module")
def inputs(spark):
    """Made-up losses of two regions; region 2 has no flood record and region 3 has no loss at all."""
    return {
        "annual": spark.createDataFrame(
            [("storm", 1, 2001, 100.0), ("storm", 1, 2002, 300.0), ("flood", 1, 2002, 50.0), ("storm", 2, 2001, 0.0),
             ("storm", 2, 2002, 1000.0)], "peril string, region_id int, year int, loss double"),
        "levels": spark.createDataFrame(
            [("total", 1, 10, 400.0), ("total", 1, 200, 900.0), ("storm", 1, 200, 5.0), ("total", NATIONAL, 10, 1500.0),
             ("total", NATIONAL, 200, 4000.0), ("storm", NATIONAL, 200, 3900.0), ("flood", NATIONAL, 200, 70.0)],
            "peril string, region_id int, return_period int, loss double"),
        "portfolio": spark.createDataFrame([(1, "A", 10), (2, "B", 20), (3, "C", 5)], "region_id int, region string, properties bigint"),
    }


def test_region_risk(spark, inputs):
    frequency = spark.createDataFrame(
        [("storm", 1, 1.25, 160.4), ("flood", 1, 0.5, 100.0), ("storm", NATIONAL, 9.0, 9.0)],
        "peril string, region_id int, days_per_year double, mean_loss double")
    rows = {r.region_id: r for r in losses.region_risk(inputs["annual"], frequency, inputs["levels"], inputs["portfolio"]).collect()}
    assert set(rows) == {1, 2, 3}
    one, two, three = rows[1], rows[2], rows[3]
    assert (one.storm_eal, one.flood_eal, one.total_eal, one.eal_per_property) == (200.0, 50.0, 250.0, 25.0)
    assert (one.loss_10, one.loss_200) == (400.0, 900.0)
    assert (one.storm_days_per_year, one.storm_loss_per_day, one.flood_days_per_year) == (1.2, 160.0, 0.5)
    assert (two.storm_eal, two.flood_eal, two.total_eal, two.eal_per_property) == (500.0, None, 500.0, 25.0)
    assert (three.storm_eal, three.total_eal) == (None, 0.0)
    assert [rows[i]["rank"] for i in (1, 2, 3)] == [1, 1, 3]


def test_portfolio_risk(spark, inputs):
    calibrated = spark.createDataFrame(
        [(date(2022, 2, 18), 70.0, 2.0, 3.0), (date(2022, 3, 1), 5.0, 2.0, 3.0), (date(2021, 3, 1), 900.0, 2.0, 3.0)],
        "day date, loss double, storm_scale double, flood_scale double")
    simulated = spark.createDataFrame(
        [(1, NATIONAL, "storm", 10.0), (1, NATIONAL, "flood", 20.0), (2, NATIONAL, "storm", 0.0), (1, 1, "storm", 999.0)],
        "sample_year int, region_id int, peril string, loss double")
    row = losses.portfolio_risk(inputs["annual"], calibrated, simulated, inputs["levels"], inputs["portfolio"], year=2022, target=80.0).first()
    assert row.properties == 35
    assert (row.storm_eal, row.flood_eal, row.total_eal) == (700.0, 50.0, 750.0)
    assert (row.sim_mean, row.loss_10, row.loss_200, row.storm_200, row.flood_200) == (15.0, 1500.0, 4000.0, 3900.0, 70.0)
    assert (row.calib_year_total, row.calib_target, row.storm_scale, row.flood_scale) == (75.0, 80.0, 2.0, 3.0)


def test_gust_payload_becomes_region_days(spark):
    payload = spark.createDataFrame(
        [(1, (["2026-01-01", "2026-01-02"], [20.5, None])), (2, (["2026-01-01"], [31.0]))],
        "position int, daily struct<time:array<string>, wind_gusts_10m_max:array<double>>")
    rows = {tuple(row) for row in gust_payload_rows(payload).collect()}
    assert rows == {(1, date(2026, 1, 1), 20.5), (2, date(2026, 1, 1), 31.0)}
