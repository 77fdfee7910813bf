"""Spatial helpers: British National Grid projection and point-to-region assignment.

Projection follows the Ordnance Survey's published method (a Helmert shift from
WGS84 to OSGB36, then the National Grid transverse Mercator) as Column
trigonometry, so it runs inside generated code with no per-row library.
The Helmert shift is good to a few metres.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# GRS80 (WGS84) and Airy 1830 ellipsoid axes, metres.
WGS84_A, WGS84_B = 6378137.000, 6356752.3141
AIRY_A, AIRY_B = 6377563.396, 6356256.909
# Helmert WGS84 -> OSGB36: translations (m), scale (ppm), rotations (arc seconds).
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_S_PPM = 20.4894
HELMERT_R_SEC = (-0.1502, -0.2470, -0.8421)
# National Grid projection: scale on the central meridian, true origin and false origin.
F0 = 0.9996012717
LAT0, LON0 = math.radians(49.0), math.radians(-2.0)
E0, N0 = 400000.0, -100000.0
LATITUDE_ITERATIONS = 6


def project_points(points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add British National Grid ``easting`` and ``northing`` (metres) to WGS84 degrees.

    Each step is its own column: later steps use earlier ones several times,
    and separate columns keep the expression tree linear instead of doubling.
    """
    c = F.col
    wa, wb, aa, ab = WGS84_A, WGS84_B, AIRY_A, AIRY_B
    we2 = (wa * wa - wb * wb) / (wa * wa)
    ae2 = (aa * aa - ab * ab) / (aa * aa)
    tx, ty, tz = HELMERT_T
    sc = 1 + HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_SEC)
    n = (aa - ab) / (aa + ab)
    tmp = ["_phi", "_lam", "_nu0", "_x", "_y", "_z", "_x2", "_y2", "_z2", "_p", "_lat"]
    out = points.withColumn("_phi", F.radians(c(lat))).withColumn("_lam", F.radians(c(lon)))
    out = out.withColumn("_nu0", F.lit(wa) / F.sqrt(F.lit(1.0) - F.lit(we2) * F.pow(F.sin(c("_phi")), 2)))
    out = out.withColumn("_x", c("_nu0") * F.cos(c("_phi")) * F.cos(c("_lam")))
    out = out.withColumn("_y", c("_nu0") * F.cos(c("_phi")) * F.sin(c("_lam")))
    out = out.withColumn("_z", c("_nu0") * F.lit(1.0 - we2) * F.sin(c("_phi")))
    out = out.withColumn("_x2", F.lit(tx) + c("_x") * F.lit(sc) - c("_y") * F.lit(rz) + c("_z") * F.lit(ry))
    out = out.withColumn("_y2", F.lit(ty) + c("_x") * F.lit(rz) + c("_y") * F.lit(sc) - c("_z") * F.lit(rx))
    out = out.withColumn("_z2", F.lit(tz) - c("_x") * F.lit(ry) + c("_y") * F.lit(rx) + c("_z") * F.lit(sc))
    out = out.withColumn("_p", F.sqrt(c("_x2") * c("_x2") + c("_y2") * c("_y2")))
    out = out.withColumn("_lat", F.atan2(c("_z2"), c("_p") * F.lit(1.0 - ae2)))
    for _ in range(LATITUDE_ITERATIONS):
        nu = F.lit(aa) / F.sqrt(F.lit(1.0) - F.lit(ae2) * F.pow(F.sin(c("_lat")), 2))
        out = out.withColumn("_lat", F.atan2(c("_z2") + F.lit(ae2) * nu * F.sin(c("_lat")), c("_p")))
    out = out.withColumn("_lon2", F.atan2(c("_y2"), c("_x2")))
    out = osgb36_to_grid(out, "_lat", "_lon2")
    return out.drop(*tmp, "_lon2")


def osgb36_to_grid(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add ``easting`` and ``northing`` from OSGB36 latitude and longitude columns in radians."""
    c = F.col
    aa, ab = AIRY_A, AIRY_B
    ae2 = (aa * aa - ab * ab) / (aa * aa)
    n = (aa - ab) / (aa + ab)
    tmp = ["_k", "_nu", "_rho", "_eta2", "_t2", "_d", "_s", "_m", "_dl", "_gl"]
    out = df.withColumn("_gl", c(lat)).withColumn("_dl", c(lon) - F.lit(LON0))
    out = out.withColumn("_k", F.lit(1.0) - F.lit(ae2) * F.pow(F.sin(c("_gl")), 2))
    out = out.withColumn("_nu", F.lit(aa * F0) / F.sqrt(c("_k")))
    out = out.withColumn("_rho", F.lit(aa * F0 * (1 - ae2)) * F.pow(c("_k"), -1.5))
    out = out.withColumn("_eta2", c("_nu") / c("_rho") - F.lit(1.0))
    out = out.withColumn("_t2", F.pow(F.tan(c("_gl")), 2))
    out = out.withColumn("_d", c("_gl") - F.lit(LAT0)).withColumn("_s", c("_gl") + F.lit(LAT0))
    out = out.withColumn("_m", F.lit(ab * F0) * (
        F.lit(1 + n + 1.25 * n**2 + 1.25 * n**3) * c("_d")
        - F.lit(3 * n + 3 * n**2 + 21.0 / 8 * n**3) * F.sin(c("_d")) * F.cos(c("_s"))
        + F.lit(15.0 / 8 * n**2 + 15.0 / 8 * n**3) * F.sin(F.lit(2.0) * c("_d")) * F.cos(F.lit(2.0) * c("_s"))
        - F.lit(35.0 / 24 * n**3) * F.sin(F.lit(3.0) * c("_d")) * F.cos(F.lit(3.0) * c("_s"))
    ))
    sin_l, cos_l, nu, t2, eta2 = F.sin(c("_gl")), F.cos(c("_gl")), c("_nu"), c("_t2"), c("_eta2")
    ii = nu / F.lit(2.0) * sin_l * cos_l
    iii = nu / F.lit(24.0) * sin_l * F.pow(cos_l, 3) * (F.lit(5.0) - t2 + F.lit(9.0) * eta2)
    iiia = nu / F.lit(720.0) * sin_l * F.pow(cos_l, 5) * (F.lit(61.0) - F.lit(58.0) * t2 + F.pow(t2, 2))
    iv = nu * cos_l
    v = nu / F.lit(6.0) * F.pow(cos_l, 3) * (nu / c("_rho") - t2)
    vi = nu / F.lit(120.0) * F.pow(cos_l, 5) * (
        F.lit(5.0) - F.lit(18.0) * t2 + F.pow(t2, 2) + F.lit(14.0) * eta2 - F.lit(58.0) * t2 * eta2
    )
    dl = c("_dl")
    out = out.withColumn("northing", c("_m") + F.lit(N0) + ii * F.pow(dl, 2) + iii * F.pow(dl, 4) + iiia * F.pow(dl, 6))
    out = out.withColumn("easting", F.lit(E0) + iv * dl + v * F.pow(dl, 3) + vi * F.pow(dl, 5))
    return out.drop(*tmp)


# --------------------------------------------------------------------------- regions


def boundary_rings(table: DataFrame) -> DataFrame:
    """Rings (feature, name, ring, vertices) of all polygons of (feature_id, name, coordinates), holes and islands too."""
    rings = table.select(F.col("feature_id").alias("feature"), "name", F.posexplode(F.flatten("coordinates")).alias("ring", "points"))
    vertices = F.transform("points", lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))
    return rings.select("feature", "name", "ring", vertices.alias("vertices"))


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """Rings of (feature, name, ring, vertices) as edges (x1, y1, x2, y2); rings close themselves."""
    rings = boundaries.select("feature", "name", "ring", F.posexplode("vertices").alias("i", "v"))
    n = F.count(F.lit(1)).over(Window.partitionBy("feature", "ring"))
    rings = rings.withColumn("n", n)
    nxt = rings.select("feature", "ring", ((F.col("i") - 1 + F.col("n")) % F.col("n")).alias("i"), F.col("v").alias("w"))
    edges = rings.join(nxt, ["feature", "ring", "i"])
    return edges.select(
        "feature", "name", "ring",
        F.col("v.x").alias("x1"), F.col("v.y").alias("y1"), F.col("w.x").alias("x2"), F.col("w.y").alias("y2"),
    )


def _bands(lo: F.Column, hi: F.Column, band: float) -> F.Column:
    return F.sequence(F.floor(lo / band).cast("long"), F.floor(hi / band).cast("long"))


def assign_regions(points: DataFrame, boundaries: DataFrame, band: float = 10000.0) -> DataFrame:
    """Each point's containing feature (even-odd rule, holes allowed), else the nearest one.

    Points and edges meet on horizontal bands of ``band`` metres (an equi-join),
    so a point is only compared with edges whose vertical extent reaches its
    band, never with every edge. The first feature wins a tie. The region is the
    feature name without leading underscores.

    ``points``: (point_id, x, y); ``boundaries``: (feature, name, ring, vertices
    array<struct<x,y>>), feature giving the order.
    """
    edges = boundary_edges(boundaries).withColumn("ylo", F.least("y1", "y2")).withColumn("yhi", F.greatest("y1", "y2"))
    e_band = edges.select("*", F.explode(_bands(F.col("ylo"), F.col("yhi"), band)).alias("band"))
    p_band = points.select("point_id", "x", "y", F.floor(F.col("y") / band).cast("long").alias("band"))
    pairs = p_band.join(e_band, "band")
    crosses = ((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y"))) & (
        F.col("x") < (F.col("x2") - F.col("x1")) * (F.col("y") - F.col("y1")) / (F.col("y2") - F.col("y1")) + F.col("x1")
    )
    parity = pairs.groupBy("point_id", "feature").agg(F.count_if(crosses).alias("c"))
    inside = parity.filter(F.col("c") % 2 == 1).groupBy("point_id").agg(F.min("feature").alias("feature"))

    outside = points.join(inside, "point_id", "left_anti")
    # An upper bound on the distance to the nearest boundary: the nearest first vertex.
    firsts = F.broadcast(
        boundaries.filter(F.col("ring") == 0).select("feature", F.col("vertices")[0]["x"].alias("fx"), F.col("vertices")[0]["y"].alias("fy"))
    )
    bound = outside.crossJoin(firsts).groupBy("point_id", "x", "y").agg(
        F.min(F.sqrt(F.pow(F.col("x") - F.col("fx"), 2) + F.pow(F.col("y") - F.col("fy"), 2))).alias("u")
    )
    reach = bound.select("point_id", "x", "y", F.explode(_bands(F.col("y") - F.col("u"), F.col("y") + F.col("u"), band)).alias("band"))
    near = reach.join(e_band, "band")
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    t = F.when((dx * dx + dy * dy) > 0, ((F.col("x") - F.col("x1")) * dx + (F.col("y") - F.col("y1")) * dy) / (dx * dx + dy * dy)).otherwise(0.0)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    dist = F.sqrt(F.pow(F.col("x") - (F.col("x1") + t * dx), 2) + F.pow(F.col("y") - (F.col("y1") + t * dy), 2))
    nearest = near.withColumn("d", dist).groupBy("point_id").agg(
        F.min_by("feature", F.struct("d", "feature")).alias("feature"), F.min("d").alias("distance")
    )
    chosen = inside.withColumn("distance", F.lit(0.0)).unionByName(nearest)
    names = boundaries.select("feature", "name").distinct()
    out = points.join(chosen, "point_id", "left").join(F.broadcast(names), "feature", "left")
    return out.select(
        "point_id", "x", "y", "feature", F.regexp_replace("name", "^_+", "").alias("region"), "distance"
    )
