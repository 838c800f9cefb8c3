"""Points against regions made up for the tests, whose borders often run along grid lines and through points."""

from __future__ import annotations

import json
import random

import numpy as np
from fragility.operators.spatial import points_in_regions
from fragility.sources.regions import read_regions
from tests.test_exposure import covered

REGION = "region_id int, geom array<array<array<struct<lon:double,lat:double>>>>"
STEP = 1 / 16  # All places are multiples of this, so that sums and products are exact.


def _star(rng, x, y, low, high):
    """A closed ring around (x, y) without crossings, its vertices on the lattice."""
    around = [(1, 0), (2, 1), (1, 1), (1, 2), (0, 1), (-1, 2), (-1, 1), (-2, 1), (-1, 0), (-2, -1), (-1, -1), (-1, -2), (0, -1), (1, -2), (1, -1), (2, -1)]
    ring = [(x + dx * r * STEP, y + dy * r * STEP) for dx, dy in around for r in [rng.randint(low, high)]]
    return [*ring, ring[0]]


def _on_border(x, y, polygons):
    edges = [e for rings in polygons for ring in rings for e in zip(ring, ring[1:])]
    return any(
        (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by)
        for (ax, ay), (bx, by) in edges
    )


def _regions(seed):
    rng = random.Random(seed)
    return {
        1: [[_star(rng, 23.0, 38.0, 9, 20), _star(rng, 23.0, 38.0, 2, 4)], [_star(rng, 29.0, 38.0, 3, 20)]],
        2: [[_star(rng, 23.5, -0.25, 3, 20)]],
        3: [[[(20.0, 37.0), (24.0, 37.0), (24.0, 39.0), (20.0, 39.0), (20.0, 37.0)]]],
    }


def test_points_match_a_test_against_every_edge(spark):
    for seed in (1, 2):
        regions, rng = _regions(seed), random.Random(seed)
        points = [(i, rng.randint(18 * 16, 32 * 16) * STEP, rng.choice([0, 38]) + rng.randint(-48, 48) * STEP) for i in range(3000)]
        found = points_in_regions(
            spark.createDataFrame(points, "id int, lon double, lat double"), spark.createDataFrame(list(regions.items()), REGION), cell_deg=0.25
        )
        got = {(r.id, r.region_id) for r in found.collect()}
        x, y = np.array([p[1:] for p in points]).T
        want = {
            (i, region) for region, polygons in regions.items()
            for (i, px, py), inner in zip(points, covered(x, y, polygons)) if inner or _on_border(px, py, polygons)
        }
        assert got == want


def test_regions_are_read_from_geojson(spark, scratch_dir):
    def feature(code, kind, coordinates):
        return {"type": "Feature", "properties": {"iso_code": code, "level": 2}, "geometry": {"type": kind, "coordinates": coordinates}}

    square = [[[23, 38], [24, 38.5], [24, 39], [23, 38]]]
    places = [feature("A", "Polygon", square), feature("B", "MultiPolygon", [square, square]), feature("C", "Point", [1, 2])]
    with open(f"{scratch_dir}/regions.geojson", "w") as f:
        json.dump({"type": "FeatureCollection", "features": [*places, {"type": "Feature", "properties": None, "geometry": None}]}, f, indent=1)
    got = {r.iso_code: [[[(p.lon, p.lat) for p in ring] for ring in rings] for rings in r.geom] for r in read_regions(spark, scratch_dir).collect()}
    want = [[tuple(map(float, p)) for p in square[0]]]
    assert got == {"A": [want], "B": [want, want]}
