"""Deployment positions against marine-region polygons and a bathymetry grid.

Regions arrive as an edge table ``(region, polygon_id, edge_index, x1, y1, x2, y2)``
with x longitude and y latitude in degrees.

* Containment uses the planar even-odd rule.  A horizontal ray from a point
  can only cross edges whose latitude span contains the point, so points and
  edges are equi-joined on a latitude band: each edge is listed under every
  band it spans.  Points on an edge count as inside.
* Points outside every polygon take the region of the nearest edge, measured
  as great-circle distance on a sphere to the arc between the edge's ends.
  The search is an exact equi-join on widening tiles (see
  :func:`nearest_edge_region`), so no point is paired with every edge.
* Grid values are looked up with integer cell indices computed from the
  grid's origin and cell size, an equi-join on ``(col, row)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrat.functions.columns import SAMPLE_KEY, null_safe_join
from quadrat.session import checkpoint_root

EARTH_RADIUS_M = 6_371_008.8
DEFAULT_BAND_DEGREES = 0.05
NEAREST_FIRST_BAND_DEGREES = 1.0
NEAREST_BAND_GROWTH = 8.0
ON_EDGE_TOLERANCE = 1e-12

POSITION = ("latitude_dd", "longitude_dd")


def unique_edges(edges: DataFrame) -> DataFrame:
    """One row per (polygon_id, edge_index); copies of an edge collapse."""
    return edges.dropDuplicates(["polygon_id", "edge_index"])


def _band(c: Column, width: float) -> Column:
    return F.floor(c / F.lit(width))


def containing_region(points: DataFrame, edges: DataFrame,
                      band: float = DEFAULT_BAND_DEGREES) -> DataFrame:
    """(point columns..., marine_region) for points inside some polygon.

    ``points`` needs ``longitude_dd`` and ``latitude_dd``; all its columns
    form the point key.  Several containing polygons resolve to the smallest
    region name.
    """
    key = points.columns
    e = unique_edges(edges).select(
        "region", "polygon_id", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_band(F.least("y1", "y2"), band),
                             _band(F.greatest("y1", "y2"), band))).alias("_band"))
    p = points.withColumn("_band", _band(F.col("latitude_dd"), band))
    j = p.join(e, "_band")
    x, y = F.col("longitude_dd"), F.col("latitude_dd")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    straddles = (y1 > y) != (y2 > y)
    x_cross = (x2 - x1) * (y - y1) / (y2 - y1) + x1
    crossing = straddles & (x < x_cross)
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = ((F.abs(cross) <= ON_EDGE_TOLERANCE)
               & x.between(F.least(x1, x2), F.greatest(x1, x2))
               & y.between(F.least(y1, y2), F.greatest(y1, y2)))
    per_polygon = (j.groupBy(*key, "polygon_id", "region")
                   .agg(F.count_if(crossing).alias("_n"), F.max(on_edge.cast("int")).alias("_on")))
    inside = per_polygon.where((F.col("_n") % 2 == 1) | (F.col("_on") == 1))
    return inside.groupBy(*key).agg(F.min("region").alias("marine_region"))


def _unit(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _cross(a, b):
    return (a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0])


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def _norm(a):
    return F.sqrt(_dot(a, a))


def _angle(a, b):
    return F.atan2(_norm(_cross(a, b)), _dot(a, b))


def with_arc_distance(df: DataFrame, lat: str, lon: str, y1: str, x1: str, y2: str, x2: str,
                      out: str = "distance_m") -> DataFrame:
    """Add ``out``: great-circle distance in metres from (lat, lon) to the minor arc
    between (y1, x1) and (y2, x2).

    The vector algebra is spread over a few projections, each adding named
    columns, so every intermediate value is computed once per row instead of
    being repeated inside one large expression.
    """
    p, a, b = ("_px", "_py", "_pz"), ("_ax", "_ay", "_az"), ("_bx", "_by", "_bz")
    n, c = ("_nx", "_ny", "_nz"), ("_cx", "_cy", "_cz")

    def cols(names):
        return tuple(F.col(x) for x in names)

    def unit(la, lo, names):
        return dict(zip(names, _unit(F.col(la), F.col(lo))))

    df = df.withColumns({**unit(lat, lon, p), **unit(y1, x1, a), **unit(y2, x2, b)})
    df = df.withColumns(dict(zip(n, _cross(cols(a), cols(b)))))
    df = df.withColumns({
        "_nl": _norm(cols(n)), "_pn": _dot(cols(p), cols(n)),
        "_da": _angle(cols(p), cols(a)), "_db": _angle(cols(p), cols(b)),
    })
    # Foot of the perpendicular from p onto the great circle through a and b;
    # it lies on the arc when it is on the same side of both ends.
    nl, pn = F.col("_nl"), F.col("_pn")
    df = df.withColumns({c[i]: F.col(p[i]) * nl * nl - F.col(n[i]) * pn for i in range(3)})
    on_arc = ((nl > 0) & (_norm(cols(c)) > 0)
              & (_dot(_cross(cols(a), cols(c)), cols(n)) >= 0)
              & (_dot(_cross(cols(c), cols(b)), cols(n)) >= 0))
    endpoint = F.least("_da", "_db")
    to_circle = F.asin(F.least(F.lit(1.0), F.abs(pn) / nl))
    ang = F.when(on_arc, F.least(to_circle, endpoint)).otherwise(endpoint)
    return (df.withColumn(out, ang * F.lit(EARTH_RADIUS_M))
            .drop(*p, *a, *b, *n, *c, "_nl", "_pn", "_da", "_db"))


def _edge_latitude_span(edges: DataFrame) -> DataFrame:
    """Edges with a latitude interval that holds every point of their great-circle arc.

    An arc can bulge poleward of its ends, but no point of it is farther than
    half the arc's length from one of the ends, so the ends' latitudes padded
    by that half-length bound the arc.
    """
    a, b = _unit(F.col("y1"), F.col("x1")), _unit(F.col("y2"), F.col("x2"))
    pad = F.degrees(_angle(a, b)) / 2
    return edges.withColumns({
        "lat_lo": F.greatest(F.least("y1", "y2") - pad, F.lit(-90.0)),
        "lat_hi": F.least(F.greatest("y1", "y2") + pad, F.lit(90.0)),
    })


def near_edges(points: DataFrame, edges: DataFrame, width: float) -> DataFrame:
    """Every point with each edge that touches its tile or one of the eight around it.

    Tiles are ``width`` degrees of latitude high and at least as wide in
    longitude, where they go round the globe.  ``edges`` carries ``lat_lo`` and
    ``lat_hi``.  A point without such an edge has one row with NULLs; a pair
    that shares several tiles is repeated.
    """
    around = max(1, int(360 // width))
    size = 360.0 / around
    turn = F.pmod(F.col("x2") - F.col("x1") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    west = F.pmod(F.least(F.col("x1"), F.col("x1") + turn), F.lit(360.0))
    touched = F.transform(F.sequence(_band(west, size), _band(west + F.abs(turn), size)), lambda k: k % around)
    tiled = (edges.withColumn("_band", F.explode(F.sequence(_band(F.col("lat_lo"), width), _band(F.col("lat_hi"), width))))
             .withColumn("_tile", F.explode(F.array_distinct(touched)))
             .select("region", "x1", "y1", "x2", "y2", "_band", "_tile"))
    band, tile = _band(F.col("latitude_dd"), width), _band(F.pmod("longitude_dd", F.lit(360.0)), size)
    tiles = F.array_distinct(F.array(*[F.pmod(tile + step, F.lit(around)) for step in (-1, 0, 1)]))
    probes = (points.withColumn("_band", F.explode(F.array(band - 1, band, band + 1)))
              .withColumn("_tile", F.explode(tiles)))
    return probes.join(tiled, ["_band", "_tile"], "left")


def nearest_edge_region(points: DataFrame, edges: DataFrame,
                        first_band: float = NEAREST_FIRST_BAND_DEGREES,
                        growth: float = NEAREST_BAND_GROWTH) -> DataFrame:
    """(point columns..., marine_region, distance_m) by the nearest edge; ties to the smallest name.

    An exact search without a cross join.  In round k the tiles are
    ``w = first_band * growth**k`` degrees of latitude and longitude wide, and
    every point meets the edges near it (:func:`near_edges`).  Any other edge
    lies at least ``w`` degrees of latitude or of longitude away.  A point at
    latitude ``p`` is then at least ``w`` from it, or ``asin(cos(p) sin(w))``,
    its distance to the meridian ``w`` degrees on, so a point whose best
    candidate is closer than both has found its nearest edge (strictly, so
    ties are settled too).  The other points go on to the next, wider round;
    the last round's tiles span the globe, so every point is settled.  A
    point therefore meets only the edges near it, and the edge table is
    never crossed with the points.  Each round's result (one row per pending
    point) is checkpointed to the session's checkpoint folder.
    """
    key = points.columns
    checkpoint_root(points.sparkSession)
    e = _edge_latitude_span(unique_edges(edges).select("region", "x1", "y1", "x2", "y2"))
    settled = []
    pending = points
    width = first_band
    while True:
        # Points with no edge nearby stay pending.
        candidate = F.when(F.col("region").isNotNull(),
                           F.struct(F.col("_d").alias("d"), F.col("region").alias("r")))
        pairs = with_arc_distance(near_edges(pending, e, width), "latitude_dd",
                                  "longitude_dd", "y1", "x1", "y2", "x2", out="_d")
        # One row per pending point; checkpointing it cuts the lineage of the
        # rounds before and lets the search stop as soon as nothing is pending.
        best = (pairs.groupBy(*key).agg(F.min(candidate).alias("m"))
                .select(*key, F.col("m.r").alias("marine_region"), F.col("m.d").alias("distance_m"))
                .checkpoint())
        if width >= 180.0:
            settled.append(best)
            break
        to_meridian = F.asin(F.cos(F.radians("latitude_dd")) * F.lit(math.sin(math.radians(min(width, 90.0)))))
        reach = F.least(F.lit(math.radians(width)), to_meridian) * F.lit(EARTH_RADIUS_M)
        near_enough = F.coalesce(F.col("distance_m") < reach, F.lit(False))
        settled.append(best.where(near_enough))
        pending = best.where(~near_enough).select(*key)
        if pending.isEmpty():
            break
        width *= growth
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def nearest_region(samples: DataFrame, edges: DataFrame, band: float = DEFAULT_BAND_DEGREES,
                   first_band: float = NEAREST_FIRST_BAND_DEGREES) -> DataFrame:
    """Marine region of each distinct deployment position.

    The containing polygon's region (``inside`` true, distance 0), else the
    region of the nearest edge with its distance in metres.
    """
    pts = (samples.where(F.col("latitude_dd").isNotNull() & F.col("longitude_dd").isNotNull())
           .select(*SAMPLE_KEY, *POSITION).distinct())
    key = pts.columns
    inside = containing_region(pts, edges, band)
    # NULL-safe: a deployment with a NULL id inside a polygon is not also an outside point.
    outside = null_safe_join(pts, inside.select(*key), key, "left_anti")
    near = nearest_edge_region(outside, edges, first_band)
    return (inside.select(*key, "marine_region", F.lit(True).alias("inside"),
                          F.lit(0.0).alias("distance_m"))
            .unionByName(near.select(*key, "marine_region", F.lit(False).alias("inside"),
                                     "distance_m")))


def sample_regions(located: DataFrame) -> DataFrame:
    """(campaignid, sample, marine_region) pairs from :func:`nearest_region` output."""
    return located.select(*SAMPLE_KEY, "marine_region").distinct()


def one_region_per_sample(located: DataFrame) -> DataFrame:
    """A single region per deployment: the smallest name when its positions disagree."""
    return located.groupBy(*SAMPLE_KEY).agg(F.min("marine_region").alias("marine_region"))


def grid_cell(x: Column, y: Column, origin_x: float, origin_y: float, cell_size: float):
    """Integer (col, row) of the grid cell holding (x, y); rows count upward from the origin."""
    return (F.floor((x - F.lit(origin_x)) / F.lit(cell_size)).alias("col"),
            F.floor((y - F.lit(origin_y)) / F.lit(cell_size)).alias("row"))


def sample_grid(samples: DataFrame, cells: DataFrame, origin_x: float, origin_y: float,
                cell_size: float, value: str = "bathy_depth_m") -> DataFrame:
    """Each sheet row with the grid value under its position (NULL off the grid).

    ``cells`` holds ``(col, row, <value>)`` with one row per cell.
    """
    c, r = grid_cell(F.col("longitude_dd"), F.col("latitude_dd"), origin_x, origin_y, cell_size)
    with_cell = samples.withColumns({"col": c, "row": r})
    return (with_cell.join(cells.select("col", "row", value), ["col", "row"], "left")
            .drop("col", "row"))


def fill_depth(samples: DataFrame, cells: DataFrame, origin_x: float, origin_y: float,
               cell_size: float, value: str = "bathy_depth_m") -> DataFrame:
    """Keep ``depth_m_original`` and fill a missing depth from the grid, sign unchanged."""
    looked = sample_grid(samples, cells, origin_x, origin_y, cell_size, value)
    return (looked.withColumn("depth_m_original", F.col("depth_m"))
            .withColumn("depth_m", F.coalesce(F.col("depth_m"), F.col(value))))
