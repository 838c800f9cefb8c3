"""Geometry as column expressions over nested coordinate arrays.

A point is ``struct<lon double, lat double>`` in degrees (EPSG:4326); a line is
an array of points; a multi-line an array of lines; a multipolygon an array of
polygons, each an array of rings (first ring outer, the rest holes).

Planar predicates (containment, crossings) work in plain degree coordinates;
lengths are geodesic on the WGS84 ellipsoid. Everything here is a built-in
higher-order-function expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

POINT_DDL = "struct<lon:double,lat:double>"


def point(lon: Column, lat: Column) -> Column:
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def _empty_int_array() -> Column:
    return F.array().cast("array<int>")


def ring_edges(ring: Column) -> Column:
    """Edges ``struct(a, b)`` of a ring, including the closing edge from last to first.

    For a closed ring the closing edge has zero length and changes no test.
    """
    n = F.size(ring)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 1)).otherwise(_empty_int_array())
    return F.transform(
        idx,
        lambda i: F.struct(F.get(ring, i).alias("a"), F.get(ring, F.pmod(i + 1, n)).alias("b")),
    )


def line_segments(line: Column) -> Column:
    """Consecutive vertex pairs ``struct(a, b)`` of an open line."""
    n = F.size(line)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(_empty_int_array())
    return F.transform(idx, lambda i: F.struct(F.get(line, i).alias("a"), F.get(line, i + 1).alias("b")))


def _on_segment(e: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return (
        (cross == 0)
        & (px >= F.least(ax, bx))
        & (px <= F.greatest(ax, bx))
        & (py >= F.least(ay, by))
        & (py <= F.greatest(ay, by))
    )


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the horizontal ray from (px, py) towards +x (half-open rule)."""
    ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
    straddles = (ay > py) != (by > py)
    x_at = (bx - ax) * (py - ay) / F.when(by != ay, by - ay) + ax
    return straddles & (px < x_at)


def _crosses_upright(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the vertical ray from (px, py) towards +y (half-open rule)."""
    ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
    straddles = (ax > px) != (bx > px)
    y_at = (by - ay) * (px - ax) / F.when(bx != ax, bx - ax) + ay
    return straddles & (py < y_at)


def covered_near(edges: Column, inside: Column, rx: Column, ry: Column, px: Column, py: Column) -> Column:
    """Whether a polygon covers (px, py), boundary included, from its edges near by alone.

    ``inside`` tells the side of a place (rx, ry) off the boundary. The way from
    there runs along the point's latitude, then along the place's meridian;
    every edge that it crosses changes sides. ``edges`` must hold all that it can meet.
    """
    def changes(e: Column) -> Column:
        level = _crosses_ray(e, px, py) != _crosses_ray(e, rx, py)
        upright = _crosses_upright(e, rx, py) != _crosses_upright(e, rx, ry)
        return F.coalesce(level, F.lit(False)) != F.coalesce(upright, F.lit(False))

    odd = F.pmod(F.size(F.filter(edges, changes)), F.lit(2)) == 1
    return F.exists(edges, lambda e: _on_segment(e, px, py)) | (inside != odd)


def _radii(lat_deg: Column) -> tuple[Column, Column]:
    """Meridional (M) and prime-vertical (N) radii of curvature at a latitude."""
    s = F.sin(F.radians(lat_deg))
    w2 = F.lit(1.0) - F.lit(WGS84_E2) * s * s
    m = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w2, 1.5)
    n = F.lit(WGS84_A) / F.sqrt(w2)
    return m, n


def geodesic_m(a: Column, b: Column) -> Column:
    """Geodesic distance in metres between two nearby points on WGS84.

    Uses the ellipsoid's radii of curvature at the mid-latitude; for segments
    of a few kilometres the relative error is below 1e-6 (tested against
    Vincenty's inverse formula).
    """
    lat_m = (a["lat"] + b["lat"]) / 2
    m, n = _radii(lat_m)
    dphi = F.radians(b["lat"] - a["lat"])
    dlam = F.radians(b["lon"] - a["lon"])
    return F.sqrt(F.pow(m * dphi, 2) + F.pow(n * F.cos(F.radians(lat_m)) * dlam, 2))


def line_km(line: Column) -> Column:
    """Geodesic length of a line in km, summed over consecutive vertex pairs."""
    return F.aggregate(line_segments(line), F.lit(0.0), lambda acc, s: acc + geodesic_m(s["a"], s["b"])) / 1000.0


def metres_per_degree(lat_deg: float) -> tuple[float, float]:
    """(metres per degree of longitude, of latitude) at a latitude, as Python floats."""
    s = math.sin(math.radians(lat_deg))
    w2 = 1 - WGS84_E2 * s * s
    m = WGS84_A * (1 - WGS84_E2) / w2**1.5
    n = WGS84_A / math.sqrt(w2)
    return n * math.cos(math.radians(lat_deg)) * math.pi / 180, m * math.pi / 180


def grid_cells(min_lon: Column, max_lon: Column, min_lat: Column, max_lat: Column, cell_deg: float) -> Column:
    """All grid cells ``struct(cx, cy)`` of size ``cell_deg`` touched by a bounding box."""
    c = F.lit(float(cell_deg))
    x0, x1 = F.floor(min_lon / c), F.floor(max_lon / c)
    y0, y1 = F.floor(min_lat / c), F.floor(max_lat / c)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))),
        )
    )


def cell_of(lon: Column, lat: Column, cell_deg: float) -> Column:
    c = F.lit(float(cell_deg))
    return F.struct(F.floor(lon / c).alias("cx"), F.floor(lat / c).alias("cy"))
