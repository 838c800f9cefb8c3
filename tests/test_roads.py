"""Major road lines: merging rules on made-up features, and geodesic length against Vincenty."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fragility.operators import roads as rd
from fragility.plans import roads as road_jobs

ROAD_DDL = "road_id long, highway string, name string, geom array<array<struct<lon:double,lat:double>>>"


def pts(*xy):
    return [{"lon": float(x), "lat": float(y)} for x, y in xy]


def vincenty_m(lon1, lat1, lon2, lat2):
    """Vincenty's inverse formula on WGS84 (metres)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if ss == 0:
            return 0.0
        cs = sinU1 * sinU2 + cosU1 * cosU2 * cl
        sig = math.atan2(ss, cs)
        sa = cosU1 * cosU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sinU1 * sinU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - C) * f * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2sm + B / 4 * (cs * (-1 + 2 * c2sm * c2sm) - B / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * A * (sig - ds)


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up road features, one per merging rule.
    roads = [
        (1, "primary", "two parts end to end", [pts((0, 0), (1, 0)), pts((1, 0), (2, 0))]),
        (2, "secondary", "second part reversed", [pts((0, 1), (1, 1)), pts((2, 1), (1, 1))]),
        (3, "tertiary", "three parts at a junction", [pts((0, 2), (1, 2)), pts((1, 2), (2, 2)), pts((1, 2), (1, 3))]),
        (4, "motorway", "parts that do not touch", [pts((0, 4), (1, 4)), pts((2, 4), (3, 4))]),
        (5, "trunk_link", "closed ring", [pts((0, 5), (1, 5), (1, 6), (0, 5))]),
        (6, "primary", "one-point part ignored", [pts((0, 7)), pts((0, 7), (1, 7))]),
        (7, "Primary", "wrong case is not major", [pts((0, 8), (1, 8))]),
        (8, None, "no class", [pts((0, 9), (1, 9))]),
        (9, "residential", "minor", [pts((0, 10), (1, 10))]),
        (1, "primary", "copy of road 1", [pts((0, 0), (1, 0)), pts((1, 0), (2, 0))]),
        (10, "primary", "empty geometry", []),
    ]
    df = spark.createDataFrame(roads, ROAD_DDL)
    return {r.road_id: r for r in rd.major_road_lines(df).collect()} | {
        "all": rd.major_road_lines(df).collect()
    }


def test_merge_rules(lines):
    per_road = {}
    for r in lines["all"]:
        per_road.setdefault(r.road_id, []).append(r)
    assert sorted(per_road) == [1, 2, 3, 4, 5, 6]
    assert len(per_road[1]) == 1 and per_road[1][0].n_points == 3
    assert (per_road[1][0].end_a.lon, per_road[1][0].end_b.lon) == (0.0, 2.0)
    assert len(per_road[2]) == 1 and per_road[2][0].n_points == 3
    assert len(per_road[3]) == 3 and all(r.n_points == 2 for r in per_road[3])
    assert len(per_road[4]) == 2
    assert len(per_road[5]) == 1 and per_road[5][0].n_points == 4
    assert len(per_road[6]) == 1 and per_road[6][0].n_points == 2


def test_length_matches_vincenty(spark):
    part = [(23.70, 37.90), (23.75, 37.93), (23.80, 37.99), (23.9, 38.0)]
    df = spark.createDataFrame([(1, "primary", "made-up", [pts(*part)])], ROAD_DDL)
    km = rd.major_road_lines(df).first().km
    want = sum(vincenty_m(*a, *b) for a, b in zip(part[:-1], part[1:])) / 1000
    assert km == pytest.approx(want, rel=1e-6)


def test_lengths_are_kept_by_merging(spark, mid_dir):
    roads = spark.read.parquet(f"{mid_dir}/road_ways.parquet")
    merged = rd.major_road_lines(roads).agg(F.sum("km")).first()[0]
    parts = (
        roads.filter(F.col("highway").isin(rd.MAJOR_CLASSES)).dropDuplicates(["road_id"])
        .select(F.explode("geom").alias("p")).filter(F.size("p") >= 2)
    )
    from fragility.functions import geo

    per_part = parts.agg(F.sum(geo.line_km(F.col("p")))).first()[0]
    assert merged == pytest.approx(per_part, rel=1e-9)


def test_graph_edges_round_ends_and_merge_parallel_lines(spark):
    ring = [pts((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    regions = spark.createDataFrame([(1, [ring])], "region_id int, geom array<array<array<struct<lon:double,lat:double>>>>")
    roads = [  # made up, one per rule
        (1, [pts((0.1, 0.1), (0.2, 0.1))]), (2, [pts((0.200001, 0.100001), (0.15, 0.15), (0.1, 0.1))]),  # parallel, ends equal when rounded
        (3, [pts((0.2, 0.1), (1.5, 0.1))]),  # leaves the region
        (4, [pts((0.3, 0.3), (0.4, 0.3), (0.300001, 0.3))]),  # both ends on one node
        (5, [pts((0.5, 0.5), (1.5, 0.5), (0.6, 0.5))]),  # leaves and comes back
        (6, [pts((0.000005, 0.7), (0.7, 0.7))]), (7, [pts((0.2, 0.1), (0.2, 0.3)), pts((0.8, 0.8), (0.9, 0.8))]),
    ]
    lines = rd.major_road_lines(spark.createDataFrame([(i, "primary", None, geom) for i, geom in roads], ROAD_DDL))
    km = {(r.road_id, r.n_points): r.km for r in lines.collect()}
    got = sorted(((r.u.lon, r.u.lat), (r.v.lon, r.v.lat), r.road_id, r.km) for r in rd.road_graph_edges(lines, regions).collect())
    assert [g[:3] for g in got] == [
        ((0.00001, 0.7), (0.7, 0.7), 6), ((0.1, 0.1), (0.2, 0.1), 2), ((0.2, 0.1), (0.2, 0.3), 7), ((0.5, 0.5), (0.6, 0.5), 5), ((0.8, 0.8), (0.9, 0.8), 7),
    ]
    assert got[1][3] == km[2, 3] > km[1, 2]


def test_measures_add_up_lines_by_class(spark, scratch_dir):
    roads = [(1, "primary", None, [pts((0, 0), (1, 0)), pts((2, 0), (3, 0))]), (2, "primary", None, [pts((0, 0), (0, 1))]), (3, "trunk", None, [pts((0, 0), (0, 1))]), (4, "path", None, [pts((0, 0), (1, 1))])]
    spark.createDataFrame(roads + roads[:1], ROAD_DDL).write.parquet(f"{scratch_dir}/road_ways.parquet")
    got = {r.highway: (r.lines, r.roads, r.km) for r in road_jobs.road_line_measures(spark, scratch_dir).collect()}
    across, up = vincenty_m(0, 0, 1, 0) / 1000, vincenty_m(0, 0, 0, 1) / 1000
    assert got == {"primary": (3, 2, pytest.approx(2 * across + up, rel=1e-4)), "trunk": (1, 1, pytest.approx(up, rel=1e-4))}
