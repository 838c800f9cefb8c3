"""Heat periods, the impact store and published files, read back after writing."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json

import pytest

from fragility.plans import climate, events, reports
from fragility.sources import store
from fragility.sources.tables import Tables
from tests.helpers import rows


def _csv_rows(path: str) -> list[list[str]]:
    (name,) = glob.glob(f"{path}/*.csv")
    with open(name, newline="") as f:
        return list(csv.reader(f))


def test_hot_periods_end_at_cool_and_missing_days(spark):
    day = dt.date(2024, 7, 1)
    means = {0: 36.0, 1: 35.0, 2: 34.9, 3: 40.0, 5: 35.5, 6: 36.5}  # no value on the fifth day
    area = spark.createDataFrame(
        [(1, day + dt.timedelta(days=i), 1, m, m + 1) for i, m in means.items()],
        "region_id int, day date, cells long, area_mean_c double, area_max_c double",
    )
    got = sorted((r.first_day.day, r.last_day.day, r.days, r.mean_c, r.peak_c) for r in climate.hot_periods(area, 35.0).collect())
    assert got == [(1, 2, 2, 35.5, 37.0), (4, 4, 1, 40.0, 41.0), (6, 7, 2, 36.0, 37.5)]


def test_heat_impacts_replace_only_their_own_metrics(spark, mid_dir, scratch_dir):
    computed = climate.heat_event_impacts(spark, mid_dir)
    event = computed.first()
    old = [  # figures made up for the test
        (event.event_code, event.region_id, "days_tmax_ge_37c", 1.0), (event.event_code, event.region_id, "deaths", 2.0),
        ("OTHER", 1, "tmax_mean_c", 3.0),
    ]
    store.write_snapshot(spark.createDataFrame(old, store.IMPACT_SCHEMA), scratch_dir)
    want = sorted([*rows(computed), *old[1:]], key=repr)
    for _ in range(2):
        assert rows(spark.read.parquet(climate.store_heat_impacts(spark, mid_dir, scratch_dir))) == want


def test_heat_scan_is_limited_to_the_events(spark, mid_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = climate.heat_event_impacts(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "t2m" in line and "PushedFilters" in line)
    assert all(f"{test}({column}" in scan for column in ("latitude", "longitude") for test in ("GreaterThanOrEqual", "LessThanOrEqual"))
    assert "GreaterThanOrEqual(ts" in scan and "LessThan(ts" in scan


def test_route_reports_are_written_by_region_and_window(spark, small_dir, scratch_dir):
    paths = reports.write_route_reports(spark, small_dir, scratch_dir)
    want = reports.route_median_report(spark, small_dir)
    by_file = {}
    for r in want.collect():
        by_file.setdefault((r.region_id, r.window), []).append(r.route_id)
    for (region, window), routes in by_file.items():
        head, *lines = _csv_rows(f"{paths['route_medians']}/region_id={region}/window={window}")
        assert head == want.columns[2:] and [line[1] for line in lines] == routes
    assert len(glob.glob(f"{paths['route_medians']}/*/*/*.csv")) == len(by_file)
    listings = {"route_medians": want, "typical_route_medians": reports.typical_route_median_report(spark, small_dir), "route_deltas": reports.route_delta_comparison(spark, small_dir)}
    again = reports.write_route_reports(spark, small_dir, scratch_dir)
    for name, listing in listings.items():
        assert rows(store.read_grouped_csv(spark, again[name], listing.schema)) == rows(listing)


def test_written_groups_read_back_unchanged(spark, scratch_dir):
    texts = ['a,b', 'say "so"', "two\nlines", "cr\rlf\r\n", "", None, " spaces ", "\\", '"', "É"]  # made up for the test
    df = spark.createDataFrame([(i % 3, "AM", t, i / 7, i) for i, t in enumerate(texts)], "g int, w string, t string, x double, n long")
    path = store.write_grouped_csv(df, scratch_dir, ["g", "w"], ["n"])
    back = store.read_grouped_csv(spark, path, df.schema)
    assert back.dtypes == df.dtypes and rows(back) == rows(df)


def test_stop_map_is_written_as_table_and_documents(spark, small_dir, scratch_dir):
    points, documents = reports.write_stop_map(spark, small_dir, scratch_dir)
    features = [json.loads(open(name).read())["features"] for name in glob.glob(f"{documents}/*/*.txt")]
    assert sum(map(len, features)) == spark.read.parquet(points).count() > 0


def test_event_report_keeps_unmeasured_events_and_joins_each_measure(spark, small_dir, scratch_dir):
    head, *lines = _csv_rows(events.write_hazard_event_report(spark, small_dir, scratch_dir))
    got = {(r["event_code"], int(r["region_id"])): r for r in (dict(zip(head, line)) for line in lines)}
    hazards = events.hazard_events(Tables(spark, small_dir)).collect()
    assert len(lines) == len(got) == len(hazards)
    assert [line[head.index("time_start")] for line in lines] == sorted(str(r.time_start) for r in hazards)

    want = {key: {} for key in got}
    for r in climate.heat_event_impacts(spark, small_dir).collect():
        if r.metric in ("tmax_mean_c", "tmax_area_max_c"):
            want[r.event_code, r.region_id][r.metric] = r.value
    for r in events.event_transport_summary(spark, small_dir).collect():
        if r.variant == "T3W_MULTI" and r.date_source == "event":
            want[r.event_code, r.region_id][f"{r.window.lower()}_headway_min"] = r.minutes
    for r in events.recovery_headway_gap(spark, small_dir).collect():
        want[r.event_code, r.region_id] |= {"recovery_gap_min": r.value_raw, "recovery_pairs": r.pairs}
    measures = ["tmax_mean_c", "tmax_area_max_c", "am_headway_min", "pm_headway_min", "recovery_gap_min", "recovery_pairs"]
    for key, row in got.items():
        assert [float(row[m]) if row[m] else None for m in measures] == [want[key].get(m) for m in measures]


def test_event_summary_is_written_in_order(spark, small_dir, scratch_dir):
    _, *lines = _csv_rows(events.write_event_transport_summary(spark, small_dir, scratch_dir))
    assert [line[:4] for line in lines] == sorted([line[:4] for line in lines]) and lines


def test_event_metrics_repeat_the_summary_with_names(spark, small_dir):
    names = {r.region_id: r.region_name for r in Tables(spark, small_dir).admin_areas.collect()}
    want = {(r.event_code, names[r.region_id], r.window, r.variant): r.minutes for r in events.event_transport_summary(spark, small_dir).collect()}
    got = events.event_metric_table(spark, small_dir).collect()
    assert {(r.event_code, r.region_name, r.window, r.variant): r.minutes for r in got} == want and len(got) == len(want)
    assert {(r.system, r.metric, r.unit) for r in got} == {("transport", "network_median_headway_min", "min")} and all(r.method for r in got)
