"""Approximate route quantiles within their rank bound, and GeoJSON layers against their inputs."""

from __future__ import annotations

import bisect
import json
from collections import defaultdict

from fragility.functions.clock import WINDOWS
from fragility.operators import headway as hw
from fragility.plans import reports as report_jobs
from fragility.plans import timetable as timetable_jobs
from fragility.plans.timetable import Timetable
from fragility.sources.tables import Tables


def test_approx_quantiles_stay_within_one_percent_of_rank(spark, mid_dir):
    tt = Timetable(spark, mid_dir)
    keys = ["region_id", "window", "mode", "route_id"]
    kept = hw.gaps(hw.in_windows(tt.calls(WINDOWS)), keys + ["stop_id"])
    gaps = defaultdict(list)
    for r in kept.collect():
        gaps[(r.region_id, r.window, r.mode, r.route_id)].append(r.gap)
    got = report_jobs.route_headway_quantiles_approx(spark, mid_dir).collect()
    assert len(got) == len(gaps)
    for r in got:
        values = sorted(gaps[(r.region_id, r.window, r.mode, r.route_id)])
        n = len(values)
        assert r.n_gaps == n
        for q, v in ((0.1, r.q10_sec), (0.5, r.q50_sec), (0.9, r.q90_sec)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert hi > lo, "reported value is not a kept gap"
            target = q * n
            assert lo - 1 - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_geojson_features_equal_stop_medians_with_coordinates(spark, mid_dir):
    medians = timetable_jobs.stop_headway_medians(spark, mid_dir).collect()
    stops = defaultdict(list)
    for s in Tables(spark, mid_dir).transit_stops.collect():
        stops[(s.mode, s.stop_id)].append((s.stop_lon, s.stop_lat))
    want = defaultdict(list)
    for m in medians:
        for lon, lat in stops[(m.mode, m.stop_id)]:
            want[m.region_id].append((m.stop_id, m.mode, round(m.med_min, 9), lon, lat))
    got = report_jobs.stop_headway_geojson(spark, mid_dir).collect()
    assert {r.region_id for r in got} == {k for k, v in want.items() if v}
    for r in got:
        doc = json.loads(r.geojson)
        assert doc["type"] == "FeatureCollection" and r.features == len(doc["features"])
        feats = sorted(
            (f["properties"]["stop_id"], f["properties"]["mode"], round(f["properties"]["med_min"], 9),
             *f["geometry"]["coordinates"])
            for f in doc["features"]
        )
        assert feats == sorted(want[r.region_id])
