"""Region lookup against a brute-force search, grid lookups, and plan shape."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quadrat.operators import spatial

EDGES = ("region string, polygon_id long, edge_index int, x1 double, y1 double, x2 double, "
         "y2 double")
R = 6_371_008.8


def ring(region, pid, corners):
    pts = corners + [corners[0]]
    return [(region, pid, i, pts[i][0], pts[i][1], pts[i + 1][0], pts[i + 1][1])
            for i in range(len(corners))]


# Made-up regions: a square, a triangle and a thin strip far to the south.
POLYGONS = (ring("North", 1, [(115.0, -33.0), (115.5, -33.0), (115.5, -33.5), (115.0, -33.5)])
            + ring("Basin", 2, [(116.0, -33.0), (116.4, -33.2), (116.0, -33.6)])
            + ring("Deep", 3, [(110.0, -60.0), (111.0, -60.0), (111.0, -60.2), (110.0, -60.2)])
            + ring("East", 4, [(179.0, -20.0), (179.8, -20.0), (179.8, -20.5), (179.0, -20.5)])
            + ring("Pole", 5, [(-60.0, 84.0), (-50.0, 84.0), (-50.0, 86.0), (-60.0, 86.0)]))


def _vec(lat, lon):
    la, lo = math.radians(lat), math.radians(lon)
    return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))


def _angle(u, v):
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return math.atan2(math.sqrt(sum(c * c for c in cross)), sum(a * b for a, b in zip(u, v)))


def arc_distance(lat, lon, y1, x1, y2, x2, steps=4000):
    """Distance to an arc by dense sampling along it (slow but independent)."""
    p, a, b = _vec(lat, lon), _vec(y1, x1), _vec(y2, x2)
    omega = _angle(a, b)
    best = min(_angle(p, a), _angle(p, b))
    if omega > 0:
        for i in range(1, steps):
            t = i / steps
            wa = math.sin((1 - t) * omega) / math.sin(omega)
            wb = math.sin(t * omega) / math.sin(omega)
            q = tuple(wa * x + wb * y for x, y in zip(a, b))
            best = min(best, _angle(p, q))
    return best * R


def inside(lat, lon, region_rows):
    """Planar even-odd rule; a point on an edge counts as inside."""
    n = 0
    for _, _, _, x1, y1, x2, y2 in region_rows:
        on_line = abs((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)) <= 1e-12
        if on_line and min(x1, x2) <= lon <= max(x1, x2) and min(y1, y2) <= lat <= max(y1, y2):
            return True
        if (y1 > lat) != (y2 > lat) and lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            n += 1
    return n % 2 == 1


def brute_force(lat, lon):
    for region in sorted({e[0] for e in POLYGONS}):
        for pid in sorted({e[1] for e in POLYGONS if e[0] == region}):
            if inside(lat, lon, [e for e in POLYGONS if e[1] == pid]):
                return region, True, 0.0
    d, region = min((arc_distance(lat, lon, e[4], e[3], e[6], e[5]), e[0]) for e in POLYGONS)
    return region, False, d


@pytest.mark.parametrize("first_band", [0.05, 1.0])
def test_nearest_region_matches_brute_force(spark, first_band):
    rnd = random.Random(7)
    pts = [(115.2, -33.2), (116.1, -33.2), (115.7, -33.25), (110.5, -59.0), (30.0, 10.0),
           (-170.0, 80.0), (115.5, -33.2), (-179.9, -20.2), (180.0, -20.1), (-178.0, -21.0), (120.0, 89.5), (-65.0, 85.0), (0.0, 90.0)]
    pts += [(rnd.uniform(105, 125), rnd.uniform(-65, -25)) for _ in range(25)]
    samples = spark.createDataFrame(
        [("C", str(i), lat, lon) for i, (lon, lat) in enumerate(pts)] + [("C", None, None, 1.0)],
        "campaignid string, sample string, latitude_dd double, longitude_dd double")
    edges = spark.createDataFrame(POLYGONS + POLYGONS[:2], EDGES)
    got = {r["sample"]: (r["marine_region"], r["inside"], r["distance_m"])
           for r in spatial.nearest_region(samples, edges, first_band=first_band).collect()}
    assert len(got) == len(pts)
    for i, (lon, lat) in enumerate(pts):
        region, is_in, d = brute_force(lat, lon)
        g = got[str(i)]
        assert (g[0], g[1]) == (region, is_in), (lat, lon, g, region)
        assert math.isclose(g[2], d, rel_tol=1e-6, abs_tol=0.5), (lat, lon, g[2], d)


def test_points_meet_only_the_edges_near_them(spark):
    # One latitude band holds an edge at every tenth of a degree round the globe.
    edges = spark.createDataFrame([("R", i, 0, -180 + i / 10, 10.2, -180 + (i + 0.5) / 10, 10.3, 10.1, 10.4) for i in range(3600)],
                                  EDGES + ", lat_lo double, lat_hi double")
    points = spark.createDataFrame([(10.5, -179.95), (10.5, 42.0)], "latitude_dd double, longitude_dd double")
    met = spatial.near_edges(points, edges, 1.0).where("region IS NOT NULL")
    assert {r["n"] for r in met.groupBy("longitude_dd").agg(F.count("*").alias("n")).collect()} <= set(range(29, 34))


def test_nearest_region_plan_has_no_cross_join(spark):
    samples = spark.createDataFrame([("C", "1", -33.2, 115.2)],
                                    "campaignid string, sample string, latitude_dd double, longitude_dd double")
    edges = spark.createDataFrame(POLYGONS, EDGES)
    plan = spatial.nearest_region(samples, edges)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_grid_lookup_and_depth_fill(spark):
    samples = spark.createDataFrame(
        [("C", "1", -33.01, 115.01, None), ("C", "2", -33.03, 115.05, 12.0), ("C", "3", -40.0, 100.0, None),
         ("C", "4", -33.035, 115.01, None)],
        "campaignid string, sample string, latitude_dd double, longitude_dd double, depth_m double")
    cells = spark.createDataFrame([(0, 0, -20.0), (2, 0, -25.0)],
                                  "col long, row long, bathy_depth_m double")
    out = {r["sample"]: (r["bathy_depth_m"], r["depth_m"], r["depth_m_original"])
           for r in spatial.fill_depth(samples, cells, 115.0, -33.04, 0.02).collect()}
    assert out == {"1": (None, None, None), "2": (-25.0, 12.0, 12.0), "3": (None, None, None),
                   "4": (-20.0, -20.0, None)}
