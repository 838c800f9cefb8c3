"""Recovery headway gap: hand-computed cases and the no-delay law."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fragility.functions.clock import with_service_seconds
from fragility.operators import calendar as cal
from fragility.operators import recovery as rc
from fragility.plans import events as event_jobs
from fragility.plans.timetable import Timetable
from fragility.sources.tables import Tables

KEYS_DDL = "region_id int, window string, d date, mode string, route_id string, stop_id string, med_sec double"
D1, D2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)


def test_recovery_gap_hand_computed(spark):
    obs = spark.createDataFrame([
        (1, "AM", D1, "bus", "r1", "s1", 900.0),   # 5 min longer
        (1, "AM", D1, "bus", "r1", "s2", 500.0),   # shorter: counts as 0
        (1, "AM", D2, "bus", "r1", "s1", 1200.0),  # 10 min longer
        (1, "AM", D2, "bus", "r2", "s9", 100.0),   # no scheduled side
    ], KEYS_DDL)
    sched = spark.createDataFrame([
        (1, "AM", D1, "bus", "r1", "s1", 600.0),
        (1, "AM", D1, "bus", "r1", "s2", 600.0),
        (1, "AM", D2, "bus", "r1", "s1", 600.0),
    ], KEYS_DDL)
    days = spark.createDataFrame([("E1", 1, D1), ("E1", 1, D2), ("E2", 1, D2)], "event_code string, region_id int, d date")
    got = {r.event_code: r for r in rc.recovery_gap(obs, sched, days).collect()}
    assert got["E1"].pairs == 3 and got["E1"].value_raw == pytest.approx(5.0)
    assert got["E2"].pairs == 1 and got["E2"].value_raw == pytest.approx(10.0)


def _scheduled_as_observed(spark, data_dir, drop=None):
    t = Tables(spark, data_dir)
    events = event_jobs.hazard_events(t)
    span = F.when(F.col("time_start") <= F.col("time_end"), F.sequence("time_start", "time_end"))
    days = events.select(F.explode(span).alias("d")).distinct().withColumn("dow", F.dayofweek("d") - 1)
    running = cal.service_days(t.service_calendar, t.calendar_dates, days).select("mode", "service_id", "d")
    st = with_service_seconds(t.stop_times.select("mode", "trip_id", "stop_id", "arrival_time"), "arrival_time")
    calls = st.filter(F.col("sec").isNotNull()).join(t.transit_trips.select("mode", "trip_id", "service_id"),
                                                     ["mode", "trip_id"]).join(running, ["mode", "service_id"])
    out = calls.select("mode", "trip_id", "stop_id", "d", F.col("sec").alias("obs_sec"))
    return out if drop is None else out.filter(~drop)


def test_no_delay_means_no_gap(spark, mid_dir):
    got = event_jobs.recovery_headway_gap(spark, mid_dir, _scheduled_as_observed(spark, mid_dir))
    rows_ = got.collect()
    assert rows_ and all(r.value_raw in (None, 0.0) for r in rows_)
    assert any(r.pairs > 0 for r in rows_)


def test_scheduled_gaps_are_found_for_routes_with_records_alone(spark, mid_dir):
    tt = Timetable(spark, mid_dir)
    _, scheduled, _ = event_jobs._recovery_medians(tt, event_jobs.hazard_events(tt.t))
    routes = {(r["mode"], r.route_id) for r in scheduled.select("mode", "route_id").distinct().collect()}
    trips = tt.t.transit_trips.select("mode", "route_id", "trip_id")
    recorded = {tuple(r) for r in trips.join(tt.t.observed_stop_times, ["mode", "trip_id"], "left_semi").select("mode", "route_id").distinct().collect()}
    assert routes and routes <= recorded
    assert trips.select("mode", "route_id").distinct().count() > len(recorded)


def test_made_up_stop_with_a_missed_call(spark, tmp_path):
    """One made-up route and stop: calls every 10 minutes, one observed call missing on the event day."""
    d = tmp_path / "tables"
    d.mkdir()

    def table(name, rows_, ddl):
        spark.createDataFrame(rows_, ddl).write.parquet(str(d / f"{name}.parquet"))

    times = [f"07:{m:02d}:00" for m in range(0, 60, 10)]
    table("stop_times", [("bus", f"t{i}", x, x, "s1", 1, 0, 0) for i, x in enumerate(times)],
          "mode string, trip_id string, arrival_time string, departure_time string, stop_id string, "
          "stop_sequence long, pickup_type long, drop_off_type long")
    table("transit_trips", [("bus", "r1", "S", f"t{i}", None, 0, "x") for i in range(6)],
          "mode string, route_id string, service_id string, trip_id string, shape_id string, "
          "direction_id long, trip_headsign string")
    table("transit_stops", [("bus", "s1", None, "Made-up stop", 0.5, 0.5, 0, None)],
          "mode string, stop_id string, stop_code string, stop_name string, stop_lat double, stop_lon double, "
          "location_type long, parent_station string")
    table("service_calendar", [("bus", "S", 1, 1, 1, 1, 1, 1, 1, "20240101", "20241231")],
          "mode string, service_id string, monday long, tuesday long, wednesday long, thursday long, "
          "friday long, saturday long, sunday long, start_date string, end_date string")
    table("calendar_dates", [], "mode string, service_id string, date string, exception_type long")
    square = [[[{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0},
                {"lon": 0.0, "lat": 1.0}, {"lon": 0.0, "lat": 0.0}]]]
    spark.createDataFrame([(7, "Made-up region", "XX", square)],
                          "region_id int, region_name string, iso_code string, "
                          "geom array<array<array<struct<lon:double,lat:double>>>>").write.parquet(str(d / "admin_areas.parquet"))
    spark.createDataFrame([("H1", 7, "flood", D1, D1, "made up", "test")],
                          "event_code string, region_id int, hazard string, time_start date, time_end date, "
                          "description string, source string").write.parquet(str(d / "hazard_windows.parquet"))
    observed = spark.createDataFrame(
        [("bus", f"t{i}", "s1", D1, 7 * 3600 + 600 * i) for i in range(6) if i != 3],
        "mode string, trip_id string, stop_id string, d date, obs_sec long",
    )
    got = event_jobs.recovery_headway_gap(spark, str(d), observed).collect()
    # scheduled gaps: five of 10 min (median 10); observed: 10, 10, 20, 10 (median 10) -> excess 0
    assert got[0].pairs == 1 and got[0].value_raw == pytest.approx(0.0)
    observed2 = observed.filter(F.col("trip_id") != "t4")
    got2 = event_jobs.recovery_headway_gap(spark, str(d), observed2).collect()
    # observed: 10, 10, 30 -> median 10 min -> excess 0
    assert got2[0].value_raw == pytest.approx(0.0)
    # observed: 10, 40 -> median 25 min -> excess 15
    observed3 = observed.filter(~F.col("trip_id").isin("t2", "t3", "t4"))
    got3 = event_jobs.recovery_headway_gap(spark, str(d), observed3).collect()
    assert got3[0].value_raw == pytest.approx(15.0)
