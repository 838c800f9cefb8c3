"""Scheduled headways: gaps between consecutive arrivals, and their medians.

Pipeline (all lazy, one plan):

1. ``timed_calls``: parse clock text to seconds; tag clock windows in one scan
   (``sec mod 86400`` in ``[start, end)``), dropping untimed calls early.
2. ``calls``: join stops-in-regions (small, usually broadcast at run time)
   and trips ``(mode, trip_id)`` for route and service.
3. ``gaps``: within each group (e.g. region, window, mode, route, stop),
   order by raw seconds and take the difference to the previous call. Exact
   repeats only add zero gaps, which are never kept, so calls are first
   collapsed to distinct ``(group, sec)`` with a partial aggregate. That keeps
   every window partition bounded by the number of distinct seconds, however
   hot a stop or route is.
4. ``route_medians``: exact interpolated median of kept gaps (integers in
   1..3600, so the percentile buffer holds at most 3,600 counts per group).

Date-specific variants repeat each call once per date its service runs on.
Dates on which the same services of a route run give that route identical results, so
its calls are repeated per *route pattern* instead and results are fanned out to the
pattern's dates at the end: a year of dates costs as many passes as a route has
patterns (weekday, Saturday, Sunday ...), also when no two dates are alike over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragility.functions.clock import WINDOWS, windows_of, with_service_seconds
from fragility.functions.stats import exact_median

MAX_GAP_SEC = 3600

ROUTE_KEYS = ["region_id", "window", "mode", "route_id"]


def timed_calls(stop_times: DataFrame, windows=WINDOWS, windowed_only: bool = True) -> DataFrame:
    """Calls with a valid arrival time: ``(mode, trip_id, stop_id, sec, window)``, one row per window hit.

    With ``windowed_only=False`` every timed call is kept once, with the array
    ``windows`` of the windows it falls in (possibly empty).

    The windows, or the seconds alone, are exploded straight from the parsed seconds; no filter on
    ``sec`` is written, because a filter above the parsing projection would be
    pushed below it with the whole parse expression inlined, parsing each
    clock text several times. A call without a valid time gives no row.
    """
    df = with_service_seconds(stop_times.select("mode", "trip_id", "stop_id", "arrival_time"), "arrival_time").drop(
        "arrival_time"
    )
    if windowed_only:
        return df.select("mode", "trip_id", "stop_id", "sec", F.explode(windows_of(F.col("sec"), windows)).alias("window"))
    valid = F.when(F.col("sec").isNotNull(), F.array("sec"))
    return df.select("mode", "trip_id", "stop_id", F.explode(valid).alias("sec")).withColumn("windows", windows_of(F.col("sec"), windows))


def calls(stop_times: DataFrame, trips: DataFrame, assignment: DataFrame | None, windows=WINDOWS,
          windowed_only: bool = True) -> DataFrame:
    """Timed calls at in-region stops with their trip's route and service.

    Columns: ``region_id, mode, route_id, service_id, trip_id, stop_id, sec`` and
    ``window`` (or the ``windows`` array when ``windowed_only`` is False).
    A stop in two regions yields the call once per region. ``patterns`` of ``trips`` are kept.
    Without an ``assignment``, calls at all stops are given, once and without ``region_id``.
    """
    timed = timed_calls(stop_times, windows, windowed_only)
    at_region_stops = timed if assignment is None else timed.join(assignment.select("region_id", "mode", "stop_id"), ["mode", "stop_id"])
    trip_cols = trips.select("mode", "trip_id", "route_id", "service_id", *[c for c in trips.columns if c == "patterns"])
    return at_region_stops.join(trip_cols, ["mode", "trip_id"])


def in_windows(df: DataFrame) -> DataFrame:
    """One row per (call, window it falls in); calls already tagged per window pass through."""
    if "window" in df.columns:
        return df
    return df.select("*", F.explode("windows").alias("window")).drop("windows")


def gaps(windowed_calls: DataFrame, by: list[str], and_calls: bool = False) -> DataFrame:
    """Kept gaps ``by + [gap]``: differences to the previous distinct second, 0 < gap <= 3600.

    With ``and_calls`` every distinct second stays, with the number of its ``calls``; where no gap is kept, it is NULL.
    """
    prev = F.lag("sec").over(Window.partitionBy(*by).orderBy("sec"))
    if and_calls:
        counted = windowed_calls.groupBy(*by, "sec").agg(F.count("*").alias("calls"))
        gap = F.col("sec") - prev
        return counted.select(*by, F.when(gap <= MAX_GAP_SEC, gap).alias("gap"), "calls")
    distinct_secs = windowed_calls.select(*by, "sec").distinct()
    return (
        distinct_secs.select(*by, (F.col("sec") - prev).alias("gap"))
        .filter(F.col("gap") <= MAX_GAP_SEC)
        .select(*by, "gap")
    )


def route_medians(kept_gaps: DataFrame, by: list[str]) -> DataFrame:
    """``by + [med_sec, n_gaps]``: exact interpolated median of the kept gaps per group."""
    return kept_gaps.groupBy(*by).agg(
        exact_median(F.col("gap")).alias("med_sec"), F.count("*").alias("n_gaps")
    )


# ---------------------------------------------------------------------------
# Service patterns: dates grouped by the exact set of services running on them.


def service_patterns(active: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group dates by their set of running services.

    ``active`` is ``(mode, service_id, d)`` with distinct rows. Returns
    ``pattern_dates (pattern, d)`` and ``pattern_services (pattern, mode, service_id)``.
    The pattern key combines the set's size with two independent
    order-free 64-bit set hashes (XOR of per-service hashes).
    """
    h1 = F.xxhash64("mode", "service_id")
    h2 = F.xxhash64(F.lit("pattern"), "service_id", "mode")
    per_date = active.groupBy("d").agg(
        F.count("*").alias("n"), F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2")
    )
    pattern_dates = per_date.select(F.xxhash64("n", "h1", "h2").alias("pattern"), "d")
    pattern_services = (
        active.join(F.broadcast(pattern_dates), "d").select("pattern", "mode", "service_id").distinct()
    )
    return pattern_dates, pattern_services


def calls_on_patterns(base_calls: DataFrame, pattern_services: DataFrame) -> DataFrame:
    """Calls of trips whose service belongs to a pattern, once per pattern."""
    return base_calls.join(pattern_services, ["mode", "service_id"])


# ---------------------------------------------------------------------------
# Route patterns: a route's dates grouped by which of its own services run.


def route_patterns(trips: DataFrame, active: DataFrame) -> DataFrame:
    """``(mode, route_id, services, dates, pattern)``: each route's dates, grouped by the services that run on them.

    ``active`` is ``(mode, service_id, d)``. A route uses few services, so it has few
    patterns however many services the whole feed has. ``pattern`` is the first of the dates.
    """
    running = trips.select("mode", "route_id", "service_id").distinct().join(active.select("mode", "service_id", "d"), ["mode", "service_id"])
    per_date = running.groupBy("mode", "route_id", "d").agg(F.sort_array(F.collect_set("service_id")).alias("services"))
    return per_date.groupBy("mode", "route_id", "services").agg(
        F.sort_array(F.collect_list("d")).alias("dates"), F.min("d").alias("pattern")
    )


def _same_route(left: DataFrame, right: DataFrame, how: str, *keys: str) -> DataFrame:
    """``left`` with the other columns of ``right`` for the same mode, route and ``keys``."""
    keys = ("mode", "route_id", *keys)
    other = right.withColumnsRenamed({key: f"of_{key}" for key in keys})
    same = F.lit(True)
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"of_{key}"))
    return left.join(other, same, how).drop(*[f"of_{key}" for key in keys])


def trips_on_patterns(trips: DataFrame, patterns: DataFrame, and_all: bool = False) -> DataFrame:
    """``trips`` with ``patterns``, those of its route on which a trip runs; trips that never run are left out.

    With ``and_all`` every trip stays and has a NULL pattern too, which stands for all services.
    """
    listed = patterns.select("mode", "route_id", F.explode("services").alias("service_id"), "pattern").groupBy(
        "mode", "route_id", "service_id"
    ).agg(F.collect_list("pattern").alias("patterns"))
    found = _same_route(trips, listed, "left" if and_all else "inner", "service_id")
    if not and_all:
        return found
    none = F.array().cast("array<date>")
    return found.withColumn("patterns", F.concat(F.array(F.lit(None).cast("date")), F.coalesce("patterns", none)))


def per_pattern(pattern_calls: DataFrame) -> DataFrame:
    """Calls of ``trips_on_patterns`` once for each ``pattern``."""
    return pattern_calls.withColumn("pattern", F.explode("patterns")).drop("patterns")


def to_dates(by_pattern: DataFrame, patterns: DataFrame) -> DataFrame:
    """Results of routes and their patterns for each of the pattern's dates ``d``; those of the NULL pattern have no date."""
    dated = _same_route(by_pattern, patterns.select("mode", "route_id", "pattern", "dates"), "left", "pattern")
    undated = F.array(F.lit(None).cast("date"))
    return dated.withColumn("d", F.explode(F.coalesce("dates", undated))).drop("dates", "pattern")
