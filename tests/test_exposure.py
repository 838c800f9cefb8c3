"""Road clipping and flood exposure against dense point sampling in numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragility.functions import geo
from fragility.plans import roads as road_jobs
from fragility.operators.roads import MAJOR_CLASSES


def inside_ring(x, y, ring):
    """Even-odd test of many points against one closed ring (numpy)."""
    xs = np.array([p[0] for p in ring])
    ys = np.array([p[1] for p in ring])
    res = np.zeros(len(x), dtype=bool)
    for i in range(len(xs)):
        ax, ay, bx, by = xs[i], ys[i], xs[(i + 1) % len(xs)], ys[(i + 1) % len(xs)]
        if ay == by:
            continue
        straddle = (ay > y) != (by > y)
        xat = (bx - ax) * (y - ay) / (by - ay) + ax
        res ^= straddle & (x < xat)
    return res


def covered(x, y, polygons):
    out = np.zeros(len(x), dtype=bool)
    for rings in polygons:
        inside = inside_ring(x, y, rings[0])
        for hole in rings[1:]:
            inside &= ~inside_ring(x, y, hole)
        out |= inside
    return out


def local_metres(lat):
    mx, my = geo.metres_per_degree(lat)
    return mx, my


def sample_segments(segs, step_m=0.5):
    """Midpoints of equal sub-pieces of each segment, with each sub-piece's length in km."""
    xs, ys, ws = [], [], []
    for (ax, ay), (bx, by) in segs:
        mx, my = local_metres((ay + by) / 2)
        length = math.hypot((bx - ax) * mx, (by - ay) * my)
        n = max(1, int(math.ceil(length / step_m)))
        t = (np.arange(n) + 0.5) / n
        xs.append(ax + (bx - ax) * t)
        ys.append(ay + (by - ay) * t)
        ws.append(np.full(n, length / n / 1000.0))
    return np.concatenate(xs), np.concatenate(ys), np.concatenate(ws)


def min_dist_m(x, y, water_segs):
    # metres per degree at each point's own latitude
    s2 = np.sin(np.radians(y)) ** 2
    w2 = 1 - geo.WGS84_E2 * s2
    my = geo.WGS84_A * (1 - geo.WGS84_E2) / w2**1.5 * np.pi / 180
    mx = geo.WGS84_A / np.sqrt(w2) * np.cos(np.radians(y)) * np.pi / 180
    best = np.full(len(x), np.inf)
    px, py = x * mx, y * my
    for (ax, ay), (bx, by) in water_segs:
        qx, qy, ex, ey = ax * mx, ay * my, (bx - ax) * mx, (by - ay) * my
        ee = ex * ex + ey * ey
        s = np.clip(((px - qx) * ex + (py - qy) * ey) / np.where(ee > 0, ee, 1.0), 0, 1)
        d = np.hypot(px - (qx + s * ex), py - (qy + s * ey))
        best = np.minimum(best, d)
    return best


@pytest.fixture(scope="module")
def sampled(spark, data_root):
    d = f"{data_root}/sf0.01"
    roads = (
        spark.read.parquet(f"{d}/road_ways.parquet").filter(F.col("highway").isin(MAJOR_CLASSES))
        .dropDuplicates(["road_id"]).collect()
    )
    segs = []
    for r in roads:
        for part in r.geom:
            pts = [(p.lon, p.lat) for p in part]
            segs += list(zip(pts[:-1], pts[1:])) if len(pts) >= 2 else []
    water = []
    for w in spark.read.parquet(f"{d}/water_ways.parquet").collect():
        for part in w.geom:
            pts = [(p.lon, p.lat) for p in part]
            water += list(zip(pts[:-1], pts[1:])) if len(pts) >= 2 else []
    regions = {
        r.region_id: [[[(p.lon, p.lat) for p in ring] for ring in poly] for poly in r.geom]
        for r in spark.read.parquet(f"{d}/admin_areas.parquet").collect()
    }
    x, y, w = sample_segments(segs)
    dist = min_dist_m(x, y, water)
    return d, regions, x, y, w, dist


@pytest.mark.parametrize("metres", [200.0])
def test_exposure_matches_sampling(spark, sampled, metres):
    d, regions, x, y, w, dist = sampled
    got = {r.region_id: r for r in road_jobs.flood_exposure_share(spark, d, metres).collect()}
    assert set(got) == set(regions)
    for rid, polys in regions.items():
        inside = covered(x, y, polys)
        total = float(w[inside].sum())
        exposed = float(w[inside & (dist <= metres)].sum())
        r = got[rid]
        assert r.total_km == pytest.approx(total, rel=5e-3, abs=1e-3)
        assert r.exposed_km == pytest.approx(exposed, rel=5e-3, abs=2e-3)
        if total == 0:
            assert r.value_raw is None


def test_clip_matches_sampling(spark, sampled):
    d, regions, x, y, w, _ = sampled
    got = road_jobs.road_clip_to_regions(spark, d)
    per_region = {r.region_id: r.km for r in got.groupBy("region_id").agg(F.sum("km_inside").alias("km")).collect()}
    for rid, polys in regions.items():
        want = float(w[covered(x, y, polys)].sum())
        assert per_region.get(rid, 0.0) == pytest.approx(want, rel=5e-3, abs=1e-3)


def test_exposure_never_falls_as_distance_grows(spark, mid_dir):
    values = []
    for metres in (50.0, 200.0, 800.0):
        values.append({r.region_id: r.exposed_km for r in road_jobs.flood_exposure_share(spark, mid_dir, metres).collect()})
    for rid in values[0]:
        assert values[0][rid] <= values[1][rid] + 1e-9 <= values[2][rid] + 2e-9
