"""Spatial joins of points to regions, and region extents.

Spark has no spatial index, and a bare geometric predicate in a join
condition becomes a nested loop. Regions are therefore cut into grid cells,
each with the boundary edges that pass through it, and points meet them by an
equi-join on the cell. A point is tested against its own cell's edges alone,
however detailed the rest of the boundary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.functions import geo

DEFAULT_CELL_DEG = 0.02
# Where in a cell, as a share of its width, its side is taken: off the places where round coordinates fall.
REFERENCE = 0.41421356


def region_cells(regions: DataFrame, cell_deg: float) -> DataFrame:
    """``(region_id, poly_no, cx, cy, inside, edges)`` for every grid cell that a region's polygons reach.

    ``edges`` are the ring edges that pass through the cell, NULL where none
    does and the whole cell lies inside. ``inside`` is the side of the cell's
    ``reference`` place: the parity of ring crossings to its right, from one list of
    crossings per polygon and cell row.
    """
    c = float(cell_deg)
    rings = regions.select("region_id", F.posexplode("geom").alias("poly_no", "rings"))
    edges = rings.select("region_id", "poly_no", F.explode(F.flatten(F.transform("rings", geo.ring_edges))).alias("e"))
    ax, ay, bx, by = F.col("e.a.lon"), F.col("e.a.lat"), F.col("e.b.lon"), F.col("e.b.lat")
    south, north = F.least(ay, by), F.greatest(ay, by)
    in_rows = edges.select("region_id", "poly_no", "e", F.explode(F.sequence(F.floor(south / c), F.floor(north / c))).alias("cy"))

    def lon_at(lat: Column) -> Column:
        return (bx - ax) * (lat - ay) / F.when(by != ay, by - ay) + ax

    # The part of the edge within the row, a little wider for rounding.
    enters, leaves = lon_at(F.greatest(south, F.col("cy") * c)), lon_at(F.least(north, (F.col("cy") + 1) * c))
    west = F.when(ay == by, F.least(ax, bx)).otherwise(F.least(enters, leaves)) - c * 1e-9
    east = F.when(ay == by, F.greatest(ax, bx)).otherwise(F.greatest(enters, leaves)) + c * 1e-9
    keys = ["region_id", "poly_no", "cx", "cy"]
    touched = in_rows.select(
        "region_id", "poly_no", F.explode(F.sequence(F.floor(west / c), F.floor(east / c))).alias("cx"), "cy", "e"
    ).groupBy(*keys).agg(F.collect_list("e").alias("edges"))

    row_lat = (F.col("cy") + REFERENCE) * c
    crossings = in_rows.filter((ay > row_lat) != (by > row_lat)).groupBy("region_id", "poly_no", "cy").agg(
        F.collect_list(lon_at(row_lat)).alias("xs")
    )
    between = F.sequence(F.floor(F.array_min("xs") / c), F.floor(F.array_max("xs") / c))
    sides = crossings.select("region_id", "poly_no", "cy", "xs", F.explode(between).alias("cx")).select(
        *keys, (F.pmod(F.size(F.filter("xs", lambda x: x > (F.col("cx") + REFERENCE) * c)), F.lit(2)) == 1).alias("inside")
    )
    reached = sides.join(touched, keys, "full").withColumn("inside", F.coalesce("inside", F.lit(False)))
    return reached.filter(F.col("inside") | F.col("edges").isNotNull())


def covered(px: Column, py: Column, cell_deg: float) -> Column:
    """Whether the polygon of a joined row of ``region_cells`` covers a point of its cell."""
    rx, ry = ((F.col(i) + REFERENCE) * float(cell_deg) for i in ("cx", "cy"))
    return F.when(F.col("edges").isNull(), F.col("inside")).otherwise(
        geo.covered_near(F.col("edges"), F.col("inside"), rx, ry, px, py)
    )


def points_in_regions(
    points: DataFrame,
    regions: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Pairs (point row, region_id) where the region's multipolygon covers the point.

    Points on an edge or vertex count as inside; points strictly inside a hole
    do not. Each point lies in one grid cell, so a (point, polygon) pair is
    met at most once; a point inside two polygons of one region yields two
    rows, so callers deduplicate on their own keys.
    """
    px, py = F.col(lon), F.col(lat)
    here = geo.cell_of(px, py, cell_deg)
    placed = points.withColumns({"point_cx": here["cx"], "point_cy": here["cy"]}).filter(px.isNotNull() & py.isNotNull())
    met = placed.join(region_cells(regions, cell_deg), (F.col("point_cx") == F.col("cx")) & (F.col("point_cy") == F.col("cy")))
    return met.filter(covered(px, py, cell_deg)).select(*points.columns, "region_id")


def stop_region_assignment(stops: DataFrame, regions: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Distinct ``(region_id, mode, stop_id)`` for stops whose point lies in a region."""
    pts = stops.select("mode", "stop_id", F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat"))
    return points_in_regions(pts, regions, cell_deg=cell_deg).select("region_id", "mode", "stop_id").distinct()


def region_extent(regions: DataFrame, pad: float = 0.1) -> DataFrame:
    """Padded bounding box ``(region_id, north, west, south, east)`` over all ring vertices."""
    verts = regions.select(
        "region_id", F.explode(F.flatten(F.flatten(F.col("geom")))).alias("p")
    )
    p = F.lit(float(pad))
    return verts.groupBy("region_id").agg(
        (F.max("p.lat") + p).alias("north"),
        (F.min("p.lon") - p).alias("west"),
        (F.min("p.lat") - p).alias("south"),
        (F.max("p.lon") + p).alias("east"),
    )
