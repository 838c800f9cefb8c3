"""Road features to simple lines and to an undirected road graph per region.

Most features have one part; those become lines with built-in array
expressions. Multi-part features are merged where exactly two part ends
meet, which needs a small per-row walk: that one step runs in ``mapInArrow``
over the multi-part rows only.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.functions import geo
from fragility.operators.spatial import points_in_regions

# Major road classes (exact lower-case text): the five main classes and their links.
MAJOR_CLASSES = [
    "motorway", "trunk", "primary", "secondary", "tertiary",
    "motorway_link", "trunk_link", "primary_link", "secondary_link", "tertiary_link",
]

# Graph nodes are end points rounded to this many decimals.
NODE_DECIMALS = 5

MERGED_DDL = "road_id bigint, highway string, lines array<array<struct<lon:double,lat:double>>>"
_POINT = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_MERGED = pa.schema([("road_id", pa.int64()), ("highway", pa.string()), ("lines", pa.list_(pa.list_(_POINT)))])


def merge_parts(parts: list) -> list:
    """Chain parts that meet end to end where exactly two part ends share a vertex.

    ``parts`` are lists of ``{"lon", "lat"}`` points (each with >= 2 vertices).
    Parts may be reversed to chain. Returns the resulting lines.
    """
    pts = [[(p["lon"], p["lat"]) for p in part] for part in parts]
    ends: dict = {}
    for i, p in enumerate(pts):
        ends.setdefault(p[0], []).append(i)
        ends.setdefault(p[-1], []).append(i)
    used = [False] * len(pts)

    def walk(i: int, forward: bool) -> list:
        line = list(pts[i] if forward else pts[i][::-1])
        used[i] = True
        while len(ends[line[-1]]) == 2:
            nxt = [j for j in ends[line[-1]] if not used[j]]
            if not nxt:
                break
            j = nxt[0]
            seg = pts[j] if pts[j][0] == line[-1] else pts[j][::-1]
            line.extend(seg[1:])
            used[j] = True
        return line

    lines = []
    for i, p in enumerate(pts):
        if used[i]:
            continue
        if len(ends[p[0]]) != 2:
            lines.append(walk(i, True))
        elif len(ends[p[-1]]) != 2:
            lines.append(walk(i, False))
    for i in range(len(pts)):  # what is left forms closed chains
        if not used[i]:
            lines.append(walk(i, True))
    return [[{"lon": x, "lat": y} for x, y in line] for line in lines]


def _merge_batches(batches):
    for b in batches:
        merged = [merge_parts(parts) for parts in b.column("parts").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [b.column("road_id"), b.column("highway"), pa.array(merged, type=_MERGED.field("lines").type)],
            schema=_MERGED,
        )


def major_road_lines(roads: DataFrame, classes=MAJOR_CLASSES) -> DataFrame:
    """``(road_id, highway, line_no, line, end_a, end_b, n_points, km)`` per merged line.

    Copies of a road (same ``road_id``) count once; parts with fewer than two
    vertices are ignored; lines never merge across features.
    """
    major = (
        roads.filter(F.col("highway").isin(list(classes)))
        .dropDuplicates(["road_id"])
        .select("road_id", "highway", F.filter("geom", lambda p: F.size(p) >= 2).alias("parts"))
    )
    single = major.filter(F.size("parts") == 1).select("road_id", "highway", F.col("parts").alias("lines"))
    multi = major.filter(F.size("parts") > 1).mapInArrow(_merge_batches, MERGED_DDL)
    lines = single.unionByName(multi).select("road_id", "highway", F.posexplode("lines").alias("line_no", "line"))
    first = F.get(F.col("line"), 0)
    last = F.get(F.col("line"), F.size("line") - 1)
    return lines.select(
        "road_id", "highway", "line_no", "line",
        F.least(first, last).alias("end_a"),
        F.greatest(first, last).alias("end_b"),
        F.size("line").alias("n_points"),
        geo.line_km(F.col("line")).alias("km"),
    )


def node_key(p) -> F.Column:
    """End point rounded to ``NODE_DECIMALS`` as ``floor(c * 10^d + 0.5) / 10^d``."""
    s = float(10**NODE_DECIMALS)
    return F.struct(
        (F.floor(p["lon"] * s + 0.5) / s).alias("lon"),
        (F.floor(p["lat"] * s + 0.5) / s).alias("lat"),
    )


def lines_in_regions(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines whose two end points both lie in a region, with ``region_id``."""
    keys = ["road_id", "line_no"]
    a = points_in_regions(
        lines.select(*keys, F.col("end_a.lon").alias("lon"), F.col("end_a.lat").alias("lat")), regions
    ).select(*keys, "region_id").distinct()
    b = points_in_regions(
        lines.select(*keys, F.col("end_b.lon").alias("lon"), F.col("end_b.lat").alias("lat")), regions
    ).select(*keys, "region_id").distinct()
    return lines.join(a.join(b, keys + ["region_id"]), keys)


def road_graph_edges(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Simple undirected graph per region: ``(region_id, u, v, km, road_id)``.

    Nodes are rounded end points; self-loops are dropped; parallel lines
    collapse to the one with the highest ``road_id`` (then largest km).
    """
    inr = lines_in_regions(lines, regions).select(
        "region_id", "road_id", "km", node_key(F.col("end_a")).alias("na"), node_key(F.col("end_b")).alias("nb")
    ).filter(F.col("na") != F.col("nb"))
    edges = inr.select(
        "region_id", F.least("na", "nb").alias("u"), F.greatest("na", "nb").alias("v"), "road_id", "km"
    )
    best = edges.groupBy("region_id", "u", "v").agg(F.max(F.struct("road_id", "km")).alias("best"))
    return best.select("region_id", "u", "v", F.col("best.km").alias("km"), F.col("best.road_id").alias("road_id"))
