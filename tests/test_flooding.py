"""Connected components and flooded road networks, against plain searches on small graphs."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from fragility.plans import roads
from fragility.sources import store

POINT = "struct<lon:double,lat:double>"


def components(links, nodes=()):
    """Each node's smallest reachable one."""
    near = {n: set() for n in nodes}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    lowest = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            n = waiting.pop()
            if n not in lowest:
                lowest[n] = start
                waiting += near[n]
    return lowest


def meet(a, b, c, d):
    """Exact, by where a segment passes the other's line."""
    a, b, c, d = ([Fraction(x) for x in p] for p in (a, b, c, d))
    side = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    on = lambda p, q, r: side(p, q, r) == 0 and all(min(p[i], q[i]) <= r[i] <= max(p[i], q[i]) for i in (0, 1))
    crossing = side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0
    return crossing or on(a, b, c) or on(a, b, d) or on(c, d, a) or on(c, d, b)


def test_cut_lines_are_written_as_counted(spark, small_dir, scratch_dir):
    rows = roads.road_flood_disconnection(spark, small_dir).collect()
    cuts = spark.read.parquet(roads.write_flood_cuts(spark, small_dir, scratch_dir))
    assert len(store.finished_snapshots(spark, scratch_dir)) == 1
    assert {r.region_id: r["count"] for r in cuts.groupBy("region_id").count().collect()} == {r.region_id: r.cut_lines for r in rows if r.cut_lines}
    assert cuts.where(F.col("road_id").isNull()).isEmpty()
