"""Spatial cases (inside, hole, outside, tie) and data-quality checks firing on planted faults."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import functions as F

from gridlens.operators import quality, spatial


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def test_national_grid_projection_matches_the_published_example(spark):
    # Ordnance Survey worked example: an OSGB36 point projected to the National Grid.
    lat = math.radians(52 + 39 / 60 + 27.2531 / 3600)
    lon = math.radians(1 + 43 / 60 + 4.5177 / 3600)
    r = spatial.osgb36_to_grid(spark.createDataFrame([(lat, lon)], "la double, lo double"), "la", "lo").first()
    assert abs(r.easting - 651409.903) < 0.01 and abs(r.northing - 313177.270) < 0.01


def test_wgs84_point_lands_near_its_grid_reference(spark):
    pts = spark.createDataFrame([(51.500729, -0.124625)], "lat double, lon double")
    r = spatial.project_points(pts).first()
    assert abs(r.easting - 530268) < 10 and abs(r.northing - 179640) < 10


def test_assign_regions_inside_hole_outside_and_tie(spark):
    # Made-up boundaries: feature 1 has a hole; feature 2 sits to its right.
    b = spark.createDataFrame(
        [
            (1, "_A", 0, square(0, 0, 100, 100)),
            (1, "_A", 1, square(40, 40, 60, 60)),
            (2, "_B", 0, square(120, 0, 220, 100)),
        ],
        "feature int, name string, ring int, vertices array<struct<x:double,y:double>>",
    )
    pts = spark.createDataFrame(
        [("in", 10.0, 10.0), ("hole", 50.0, 50.0), ("right", 150.0, 50.0), ("tie", 110.0, 50.0), ("far", 300.0, 50.0)],
        "point_id string, x double, y double",
    )
    got = {r.point_id: (r.region, r.distance) for r in spatial.assign_regions(pts, b, band=30.0).collect()}
    assert got["in"] == ("A", 0.0)
    assert got["hole"] == ("A", 10.0)
    assert got["right"] == ("B", 0.0)
    assert got["tie"] == ("A", 10.0)
    assert got["far"] == ("B", 80.0)


def test_boundary_rings_keep_holes_and_islands(spark):
    # Made-up region: a square with a hole, and an island to its right.
    closed = lambda *box: [list(p) for p in [*square(*box), square(*box)[0]]]
    polygons = [[closed(0, 0, 100, 100), closed(40, 40, 60, 60)], [closed(200, 0, 300, 100)]]
    table = spark.createDataFrame([(1, "_A", polygons)], "feature_id bigint, name string, coordinates array<array<array<array<double>>>>")
    points = spark.createDataFrame([("in", 10.0, 10.0), ("hole", 50.0, 45.0), ("island", 250.0, 50.0)], "point_id string, x double, y double")
    found = spatial.assign_regions(points, spatial.boundary_rings(table), band=30.0).collect()
    assert {r.point_id: r.distance for r in found} == {"in": 0.0, "hole": 5.0, "island": 0.0}


def test_checks_fire_on_planted_faults(spark):
    national = spark.createDataFrame(
        [(datetime(2026, 1, 1, 0, 0), 1200, None), (datetime(2026, 1, 1, 1, 0), 100, 90)],
        "period_start_utc timestamp_ntz, forecast int, actual int",
    )
    regional = spark.createDataFrame([(datetime(2026, 1, 1), 1, -1)], "period_start_utc timestamp_ntz, region_id int, intensity int")
    price = spark.createDataFrame([(600.0,), (None,), (-100.0,)], "price_p_kwh double")
    manifest = spark.createDataFrame([(None,), (datetime(2026, 1, 2),)], "loaded_at timestamp_ntz")
    ranges = {r.check_name: r.failures for r in quality.check_value_ranges(manifest, national, regional, price).collect()}
    assert ranges == {quality.DOWNLOADS_WAITING: 1, quality.INTENSITY_RANGE: 2, quality.PRICE_RANGE: 1}
    gaps = {r.check_name: r.failures for r in quality.check_fact_gaps(national, national).collect()}
    assert gaps[quality.NATIONAL_MISSING] == 1
    stale = quality.check_stale_actuals(national, datetime(2026, 1, 20)).first()
    assert stale.failures == 1
    empty = quality.check_not_empty_facts(national.limit(0), national).collect()
    assert [r.failures for r in empty] == [1, 0]
    gen = spark.createDataFrame([(1, -5.0), (6, -5.0), (10, -5.0)], "fuel_id int, mw double")
    assert quality.check_negative_generation(gen).first().failures == 1
    cap = spark.createDataFrame([("Solar", "actual"), ("Solar", "outlook"), ("Solar", "target"), ("Batteries", "actual")],
                                "technology string, basis string")
    assert quality.check_capacity_coverage(cap).first().failures == 3
    gate = quality.quality_gate(quality.check_value_ranges(manifest, national, regional, price)).first()
    assert (gate.blocking_failed, gate.export_allowed) == (3, False)
