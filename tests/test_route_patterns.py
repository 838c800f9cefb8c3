"""Dates of a route are told apart by its own services alone."""

from __future__ import annotations

import datetime as dt

from fragility.operators import headway as hw

DAYS = [dt.date(2024, 3, d) for d in range(1, 9)]


def test_services_of_other_routes_add_no_patterns(spark):
    """Route A runs one service on all days; route B has another service each day."""
    trips = spark.createDataFrame(
        [("bus", "A", "daily", "a")] + [("bus", "B", f"only-{d}", f"b{d}") for d in DAYS] + [("bus", "B", "never", "x")],
        "mode string, route_id string, service_id string, trip_id string",
    )
    active = spark.createDataFrame(
        [("bus", "daily", d) for d in DAYS] + [("bus", f"only-{d}", d) for d in DAYS], "mode string, service_id string, d date"
    )
    patterns = hw.route_patterns(trips, active)
    found = {r.trip_id: r.patterns for r in hw.trips_on_patterns(trips, patterns).collect()}
    assert found == {"a": [DAYS[0]]} | {f"b{d}": [d] for d in DAYS}
    everything = {r.trip_id: r.patterns for r in hw.trips_on_patterns(trips, patterns, and_all=True).collect()}
    assert everything["x"] == [None] and everything["a"] == [None, DAYS[0]]

    calls = hw.per_pattern(hw.trips_on_patterns(trips, patterns, and_all=True)).select("mode", "route_id", "trip_id", "pattern")
    dated = hw.to_dates(calls, patterns)
    assert sorted(r.d for r in dated.where("trip_id = 'a' and d is not null").collect()) == DAYS
    assert dated.where("d is null").count() == 10
