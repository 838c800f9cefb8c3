"""Made-up edge cases: very long hours, empty calendars, bin edges, odd line ends, regions in two parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fragility.functions.clock import service_seconds, with_service_seconds
from fragility.operators import headway as hw
from fragility.plans.events import recovery_headway_gap, route_recovery_gaps
from fragility.plans.reports import equal_width_histogram
from fragility.sources.feeds import split_row


def test_hours_of_any_length_keep_their_time_of_day(spark):
    hours = ["7", "25", "24000000007", "0" * 40 + "7", "99999999999999999", "9" * 30, "1" + "0" * 37, "8" * 55]
    df = spark.createDataFrame([(f"{h}:10:05",) for h in hours], "t string")
    for out in (df.select(service_seconds(F.col("t")).alias("sec")), with_service_seconds(df, "t")):
        assert [r.sec % 86400 for r in out.collect()] == [int(h) % 24 * 3600 + 605 for h in hours]


def test_times_of_far_days_are_not_neighbours(spark):
    times = ["07:10:00", "24000000007:00:00", "1" + "0" * 20 + "07:20:00", "1" + "0" * 20 + "07:30:00", "1" + "0" * 50 + "07:40:00"]
    df = with_service_seconds(spark.createDataFrame([(t,) for t in times], "t string"), "t")
    sec = {r.t: r.sec for r in df.collect()}
    near = [(a, b) for a in times for b in times if a < b and abs(sec[a] - sec[b]) <= 3600]
    assert near == [(times[2], times[3])] and abs(sec[times[2]] - sec[times[3]]) == 600


def test_counted_gaps_keep_repeated_calls_and_null_keys(spark):
    calls = [("r", 0), ("r", 0), ("r", 600), ("r", 4201), ("r", None), ("r", None), (None, 5), (None, 65)]
    df = spark.createDataFrame(calls, "route_id string, sec long")
    counted = hw.gaps(df, ["route_id"], and_calls=True)
    found = counted.groupBy("route_id").agg(F.sum("calls").alias("calls"), F.sort_array(F.collect_list("gap")).alias("gaps")).collect()
    assert {r.route_id: (r.calls, r.gaps) for r in found} == {"r": (6, [600]), None: (2, [60])}
    kept = counted.where("gap is not null").select("route_id", "gap").collect()
    assert sorted(map(str, kept)) == sorted(map(str, hw.gaps(df.where("sec is not null"), ["route_id"]).collect()))


def test_values_on_a_bin_edge_open_the_next_bin(spark):
    values = [5.19 + i * 0.05 for i in range(30)] + [5.24, 6.69]
    rows = equal_width_histogram(spark.createDataFrame([(1, v) for v in values], "g int, v double"), ["g"], "v").collect()
    for r in rows:
        last = r.bin == 30
        assert r.routes == sum(r.lower <= v and (v < r.upper or last) for v in values)


def test_records_with_odd_line_ends_and_long_fields():
    assert split_row("a\rb,c\r") == ["a\rb", "c\r"]
    assert split_row('"a\rb",,"x""y"') == ["a\rb", None, 'x"y']
    assert split_row('"' + "z" * 200_000 + '",1') == ["z" * 200_000, "1"]


def test_route_gaps_cover_the_pairs_of_the_indicator(spark, mid_dir):
    by_event = {}
    for r in route_recovery_gaps(spark, mid_dir).collect():
        assert r.pairs > 0 and r.gap_min >= 0
        by_event[r.event_code, r.region_id] = by_event.get((r.event_code, r.region_id), 0) + r.pairs
    totals = {(r.event_code, r.region_id): r.pairs for r in recovery_headway_gap(spark, mid_dir).collect()}
    assert by_event and by_event == {k: n for k, n in totals.items() if n}
