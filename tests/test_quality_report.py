"""The report equals the single checks and reads each table once."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from gridlens.operators import quality

NOW = datetime(2026, 1, 20)
FACTS = ["national_intensity", "national_mix", "regional_intensity", "weather", "generation", "price", "capacity"]


def tables(spark, filled):
    """Made-up facts with at least one fault for most checks, or none at all."""
    first, third = datetime(2026, 1, 1), datetime(2026, 1, 1, 1)
    rows = {
        "manifest": [(None,), (first,)],
        "national_intensity": [(first, 1500, 90), (third, 100, None), (third, None, 2000)],
        "national_mix": [(first, 60.0), (first, 40.0), (third, 97.9)],
        "regional_intensity": [(first, 50)] * 18 + [(third, -1), (third, None)],
        "weather": [(first,)] * 15 + [(third,)],
        "generation": [(first, 1, -5.0), (first, 6, -5.0), (third, 10, -1.0), (third, 2, 3.0)],
        "price": [(first, 20.0)] * 14 + [(third, 501.0)],
        "capacity": [("Solar", "actual"), ("Solar", "outlook"), ("Solar", "target"), ("Batteries", "actual")],
    }
    schemas = {
        "manifest": "loaded_at timestamp_ntz",
        "national_intensity": "period_start_utc timestamp_ntz, forecast int, actual int",
        "national_mix": "period_start_utc timestamp_ntz, share_pct double",
        "regional_intensity": "period_start_utc timestamp_ntz, intensity int",
        "weather": "hour_start_utc timestamp_ntz",
        "generation": "period_start_utc timestamp_ntz, fuel_id int, mw double",
        "price": "period_start_utc timestamp_ntz, price_p_kwh double",
        "capacity": "technology string, basis string",
    }
    return [spark.createDataFrame(rows[name] if filled else [], schemas[name]) for name in ["manifest", *FACTS]]


@pytest.mark.parametrize("filled", [True, False])
def test_report_equals_the_single_checks(spark, filled):
    manifest, national, mix, regional, weather, generation, price, capacity = given = tables(spark, filled)
    single = reduce(DataFrame.unionByName, [
        quality.check_value_ranges(manifest, national, regional, price),
        quality.check_not_empty_facts(national, generation),
        quality.check_fact_gaps(national, generation),
        quality.check_stale_actuals(national, NOW),
        quality.check_mix_sums(mix),
        quality.check_group_sizes(regional, weather, price),
        quality.check_negative_generation(generation),
        quality.check_capacity_coverage(capacity),
    ])
    report = quality.quality_report(*given, now=NOW)
    assert report.schema.simpleString() == single.schema.simpleString()
    got = {tuple(row) for row in report.collect()}
    assert len(got) == 14 and got == {tuple(row) for row in single.collect()}
    failures = {name: count for name, _, count in got}
    if filled:
        assert failures[quality.INTENSITY_RANGE] == 3
        assert failures[quality.GENERATION_MISSING] == 1
        assert failures[quality.NEGATIVE_GENERATION] == 1
        assert failures[quality.CAPACITY_COVERAGE] == 3


def test_each_table_is_read_once(spark):
    given = tables(spark, True)
    plan = quality.quality_report(*given, now=NOW)._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == len(given)
