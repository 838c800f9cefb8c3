"""Hazard-event transport summaries.

For each hazard event and clock window: the all-services network headway and
the typical-weekday headway over the event's Tuesday-Thursday dates, falling
back per window to fixed dates when the event dates give nothing. One pass over
the calls gives the network medians of all services and of every one of the
dates; each event picks its own from them by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.functions.clock import WINDOWS, windows_of, with_service_seconds
from fragility.functions.stats import dow_sunday0, exact_median, round2
from fragility.operators import calendar as cal
from fragility.operators import headway as hw
from fragility.operators import recovery as rc
from fragility.plans import climate
from fragility.plans.timetable import Timetable
from fragility.sources import store
from fragility.sources.tables import Tables

EVENT_WEEKDAYS = (2, 3, 4)  # Tuesday, Wednesday, Thursday (Sunday = 0)
WINDOW_NAMES = [w[0] for w in WINDOWS]


def hazard_events(t: Tables) -> DataFrame:
    """Distinct ``(event_code, region_id, time_start, time_end)`` hazard rows."""
    return t.hazard_windows.select("event_code", "region_id", "time_start", "time_end", "hazard").dropDuplicates(
        ["event_code", "region_id"]
    )


def event_dates(events: DataFrame, weekdays=EVENT_WEEKDAYS) -> DataFrame:
    """``(event_code, region_id, d)`` for each event date on the given weekdays."""
    span = F.when(
        F.col("time_start") <= F.col("time_end"), F.sequence(F.col("time_start"), F.col("time_end"))
    ).otherwise(F.array().cast("array<date>"))
    return events.select("event_code", "region_id", F.explode(span).alias("d")).filter(
        dow_sunday0(F.col("d")).isin(list(weekdays))
    )


def _network_medians(tt: Timetable, days: DataFrame) -> DataFrame:
    """``(region_id, window, d, med_sec)`` in one pass over the calls; without a date, the medians over all services."""
    patterns = tt.route_patterns(days)
    keys = ["region_id", "window", "pattern", "mode", "route_id"]
    routes = hw.route_medians(hw.gaps(tt.pattern_calls(patterns, and_all=True), keys + ["stop_id"]), keys)
    return hw.to_dates(routes, patterns).groupBy("region_id", "window", "d").agg(exact_median("med_sec").alias("med_sec"))


def _summary(spark: SparkSession, data_dir: str, fallback, use_event_dates: bool) -> DataFrame:
    tt = Timetable(spark, data_dir)
    events = hazard_events(tt.t)
    fixed = cal.date_list(spark, fallback)
    listed = F.array(*[F.lit(str(d)).cast("date") for d in sorted(set(fallback))])
    asked = events.select("event_code", "region_id", F.explode(listed).alias("d"), F.lit("fallback").alias("dates"))
    days = fixed
    if use_event_dates:
        own = event_dates(events)
        asked = asked.unionByName(own.withColumn("dates", F.lit("event")))
        days = fixed.select("d").unionByName(own.select("d")).distinct().withColumn("dow", dow_sunday0(F.col("d")))
    asked = asked.unionByName(events.select("event_code", "region_id", F.lit(None).cast("date").alias("d"), F.lit("all").alias("dates")))
    found = _network_medians(tt, days).withColumnsRenamed({"region_id": "in_region", "d": "on_date"})
    per_event = asked.join(
        found, (F.col("region_id") == F.col("in_region")) & F.col("d").eqNullSafe(F.col("on_date"))
    ).groupBy("event_code", "region_id", "window").agg(*[
        round2(exact_median(F.when(F.col("dates") == dates, F.col("med_sec"))) / 60.0).alias(f"{dates}_min")
        for dates in ("all", "fallback", "event")
    ])
    rows = events.select("event_code", "region_id", F.explode(F.array(*[F.lit(w) for w in WINDOW_NAMES])).alias("window")).join(
        per_event, ["event_code", "region_id", "window"], "left"
    )

    dates_used = F.when(F.col("event_min").isNotNull(), "event").when(F.col("fallback_min").isNotNull(), "fallback")

    def variant(name: str, date_source: Column, minutes: Column) -> Column:
        return F.struct(F.lit(name).alias("variant"), date_source.alias("date_source"), minutes.cast("double").alias("minutes"))

    both = F.array(
        variant("T3_all", F.lit("all_services"), F.col("all_min")),
        variant("T3W_MULTI", dates_used, F.coalesce("event_min", "fallback_min")),
    )
    return rows.select("event_code", F.col("region_id").cast("int").alias("region_id"), "window", F.inline(both))


def event_transport_summary(spark: SparkSession, data_dir: str, fallback=None) -> DataFrame:
    """Per event and window: all-services and typical-weekday headway, per-window fallback."""
    out = _summary(spark, data_dir, fallback or cal.TYPICAL_WEEKDAYS, use_event_dates=True)
    return out.orderBy("event_code", "region_id", "window", "variant")


def write_event_transport_summary(spark: SparkSession, data_dir: str, root: str, fallback=None) -> str:
    """The event summary as one ordered CSV file with a header, the next snapshot of ``root``."""
    order = ["event_code", "region_id", "window", "variant"]
    return store.write_ordered_csv(event_transport_summary(spark, data_dir, fallback), root, order)


def event_transport_summary_fallback_only(spark: SparkSession, data_dir: str, fallback=None) -> DataFrame:
    """As the event summary, with typical-weekday values always from the fallback dates."""
    out = _summary(spark, data_dir, fallback or cal.TYPICAL_WEEKDAYS, use_event_dates=False)
    return out.orderBy("event_code", "region_id", "window", "variant")


def event_effects(spark: SparkSession, data_dir: str, fallback=None) -> DataFrame:
    """Per event and window: weekday minus all-services minutes, their ratio and percent change."""
    s = _summary(spark, data_dir, fallback or cal.TYPICAL_WEEKDAYS, use_event_dates=True)
    wide = s.groupBy("event_code", "region_id", "window").agg(
        F.max(F.when(F.col("variant") == "T3_all", F.col("minutes"))).alias("all_min"),
        F.max(F.when(F.col("variant") == "T3W_MULTI", F.col("minutes"))).alias("weekday_min"),
    )
    ratio = F.when(F.col("all_min") != 0, F.col("weekday_min") / F.col("all_min"))
    return wide.select(
        "event_code", "region_id", "window", "all_min", "weekday_min",
        (F.col("weekday_min") - F.col("all_min")).alias("diff_min"),
        ratio.alias("ratio"),
        ((ratio - 1) * 100).alias("pct_change"),
    )


METHODS = {
    "T3_all": "Median over routes of each route's median gap between consecutive scheduled arrivals "
              "at its stops, all service calendars pooled, gaps of 0-60 minutes kept",
    "T3W_MULTI": "Median over dates of the network median headway of services running on each date; "
                 "event Tuesday-Thursday dates, else the fixed fallback dates",
}


def event_metric_table(spark: SparkSession, data_dir: str, fallback=None) -> DataFrame:
    """Publishable long table of event headway metrics with region names, unit and method."""
    s = _summary(spark, data_dir, fallback or cal.TYPICAL_WEEKDAYS, use_event_dates=True)
    names = Tables(spark, data_dir).admin_areas.select("region_id", "region_name")
    method = F.create_map(*[x for k, v in METHODS.items() for x in (F.lit(k), F.lit(v))])
    return s.join(F.broadcast(names), "region_id", "left").select(
        "event_code", "region_name", F.lit("transport").alias("system"), "window", "variant",
        F.lit("network_median_headway_min").alias("metric"), "minutes", F.lit("min").alias("unit"),
        F.concat(
            F.try_element_at(method, F.col("variant")),
            F.when(F.col("date_source").isNotNull(), F.concat(F.lit(" (dates: "), F.col("date_source"), F.lit(")")))
            .otherwise(F.lit("")),
        ).alias("method"),
    )


def event_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts behind each event's typical-weekday headways, in long format."""
    tt = Timetable(spark, data_dir)
    events = hazard_events(tt.t)
    ev_dates = event_dates(events)
    spine = ev_dates.select("d").distinct().withColumn("dow", dow_sunday0(F.col("d")))
    sd = tt.service_days(spine)
    patterns = hw.route_patterns(tt.t.transit_trips, sd)

    # Counted by stop first, so that regions are joined to counts, not to calls. Windows follow from the seconds, so they are
    # told after the shuffles. The NULL window stands for the whole day, whose calls need no order.
    day_calls = tt.pattern_calls(patterns, windowed_only=False, in_regions=False)
    whole_day = F.array(F.lit(None).cast("string"))
    windowed = hw.in_windows(day_calls.withColumn("windows", F.concat(whole_day, windows_of(F.col("sec"))))).withColumn(
        "sec", F.when(F.col("window").isNotNull(), F.col("sec"))
    )
    at_stop = ["mode", "route_id", "pattern", "window", "stop_id"]
    at_stops = hw.gaps(windowed, at_stop, and_calls=True).groupBy(*at_stop).agg(F.sum("calls").alias("calls"), F.count("gap").alias("gaps"))
    per_pattern = at_stops.join(tt.assignment, ["mode", "stop_id"]).groupBy("region_id", "mode", "route_id", "pattern", "window").agg(
        F.sum("calls").alias("window_rows"), F.sum("gaps").alias("valid_gaps")
    )
    per_day = hw.to_dates(per_pattern, patterns).groupBy("region_id", "window", "d").agg(
        F.sum("window_rows").alias("window_rows"), F.sum("valid_gaps").alias("valid_gaps"),
        F.count_if(F.col("valid_gaps") > 0).alias("routes"),  # a route with a kept gap has a median
    ).unpivot(["region_id", "window", "d"], ["window_rows", "valid_gaps", "routes"], "stage", "n").withColumn(
        "stage", F.when(F.col("window").isNull(), "arrivals").otherwise(F.col("stage"))
    ).filter("n > 0")
    dated = ev_dates.join(per_day, ["region_id", "d"]).select("event_code", "region_id", "stage", "window", "d", "n")

    stops = tt.assignment.groupBy("region_id").agg(F.count("*").alias("n"))
    stop_rows = events.join(stops, "region_id").select(
        "event_code", "region_id", F.lit("stops").alias("stage"), F.lit(None).cast("string").alias("window"),
        F.lit(None).cast("date").alias("d"), "n",
    )
    service_rows = ev_dates.join(sd.groupBy("d").agg(F.count("*").alias("k")), "d").groupBy(
        "event_code", "region_id"
    ).agg(F.sum("k").alias("n")).select(
        "event_code", "region_id", F.lit("service_days").alias("stage"), F.lit(None).cast("string").alias("window"),
        F.lit(None).cast("date").alias("d"), "n",
    )
    out = stop_rows.unionByName(service_rows).unionByName(dated)
    return out.filter(F.col("n") > 0).select(
        "event_code", F.col("region_id").cast("int"), "stage", "window", "d", F.col("n").cast("bigint")
    )


def observed_calls(t: Tables) -> DataFrame:
    """Recorded arrivals as ``(mode, trip_id, stop_id, d, obs_sec)``; readings without clock text are left out."""
    seconds = with_service_seconds(t.observed_stop_times, "observed_time", "obs_sec")
    return seconds.filter(F.col("obs_sec").isNotNull()).select("mode", "trip_id", "stop_id", F.col("service_date").alias("d"), "obs_sec")


def _recovery_medians(tt: Timetable, events: DataFrame, observed: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Observed and scheduled median gaps per stop on the events' dates, and those dates.

    Scheduled gaps use the services running on each date; they are computed and kept
    once per route pattern, which observed gaps name beside their date. Observed gaps use the observed times, both per route
    and stop in each clock window, kept when 0 < gap <= 60 min. Only routes with records can be
    compared, so scheduled gaps are left out for the others.
    """
    span = F.when(
        F.col("time_start") <= F.col("time_end"), F.sequence(F.col("time_start"), F.col("time_end"))
    ).otherwise(F.array().cast("array<date>"))
    days = events.select("event_code", "region_id", F.explode(span).alias("d"))
    spine = days.select("d").distinct().withColumn("dow", dow_sunday0(F.col("d")))

    trips = tt.t.transit_trips.select("mode", "trip_id", "route_id")
    # Which trips have records is read from the table itself, without its clock texts.
    records = tt.t.observed_stop_times if observed is None else observed
    recorded = trips.join(records.select("mode", "trip_id").distinct(), ["mode", "trip_id"], "left_semi").select("mode", "route_id").distinct()
    patterns = tt.route_patterns(spine).join(recorded, ["mode", "route_id"], "left_semi")
    sched_keys = ["region_id", "window", "pattern", "mode", "route_id", "stop_id"]
    scheduled = hw.route_medians(hw.gaps(tt.pattern_calls(patterns), sched_keys), sched_keys)

    obs = (observed_calls(tt.t) if observed is None else observed).join(F.broadcast(spine.select("d")), "d").select(
        "mode", "trip_id", "stop_id", "d", F.col("obs_sec").alias("sec"),
        F.explode(windows_of(F.col("obs_sec"))).alias("window"),
    )
    obs_calls = obs.join(tt.assignment.select("region_id", "mode", "stop_id"), ["mode", "stop_id"]).join(
        trips, ["mode", "trip_id"]
    )
    found = hw.route_medians(hw.gaps(obs_calls, rc.STOP_KEYS), rc.STOP_KEYS)
    named = patterns.select("mode", "route_id", "pattern", F.explode("dates").alias("d"))
    return found.join(named, ["mode", "route_id", "d"]), scheduled, days


def recovery_headway_gap(spark: SparkSession, data_dir: str, observed: DataFrame | None = None) -> DataFrame:
    """Recovery indicator per hazard event and region: how much longer observed gaps are than scheduled ones.

    ``observed`` is shaped like ``observed_calls``, which is the default.
    """
    tt = Timetable(spark, data_dir)
    events = hazard_events(tt.t)
    found, scheduled, days = _recovery_medians(tt, events, observed)
    out = rc.recovery_gap(found, scheduled, days)
    return events.select("event_code", "region_id").join(out, ["event_code", "region_id"], "left").select(
        "event_code", F.col("region_id").cast("int"), F.lit(rc.RECOVERY_CODE).alias("indicator_code"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), F.col("value_raw").cast("double"),
    )


def route_recovery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recovery gap of each route during each hazard event, with the number of compared stops and windows."""
    tt = Timetable(spark, data_dir)
    found, scheduled, days = _recovery_medians(tt, hazard_events(tt.t))
    out = rc.recovery_gap(found, scheduled, days, by=["mode", "route_id"])
    return out.select(
        "event_code", F.col("region_id").cast("int"), "mode", "route_id", F.col("pairs").cast("bigint"), F.col("value_raw").alias("gap_min")
    )


REPORT_ORDER = ["time_start", "event_code", "region_name"]


def hazard_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hazard event with its region's name and what was measured during it, for publication.

    Heat, headway on the event's own weekdays and the recovery gap are NULL
    where nothing was measured; such events keep their row.
    """
    t = Tables(spark, data_dir)
    keys = ["event_code", "region_id"]
    events = t.hazard_windows.dropDuplicates(keys).withColumn("region_id", F.col("region_id").cast("int"))
    names = t.admin_areas.select(F.col("region_id").cast("int").alias("region_id"), "region_name")
    heat = climate.heat_event_impacts(spark, data_dir).groupBy(*keys).agg(*[
        F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric) for metric in ("tmax_mean_c", "tmax_area_max_c")
    ])
    on_own_dates = event_transport_summary(spark, data_dir).filter((F.col("variant") == "T3W_MULTI") & (F.col("date_source") == "event"))
    headway = on_own_dates.groupBy(*keys).agg(*[
        F.max(F.when(F.col("window") == window, F.col("minutes"))).alias(f"{window.lower()}_headway_min") for window in WINDOW_NAMES
    ])
    recovery = recovery_headway_gap(spark, data_dir).select(*keys, F.col("value_raw").alias("recovery_gap_min"), F.col("pairs").alias("recovery_pairs"))
    rows = events.join(names, "region_id", "left")
    for measured in (heat, headway, recovery):
        rows = rows.join(measured, keys, "left")
    return rows.select(
        *keys, "region_name", "hazard", "time_start", "time_end", "description", "tmax_mean_c", "tmax_area_max_c",
        "am_headway_min", "pm_headway_min", "recovery_gap_min", F.coalesce("recovery_pairs", F.lit(0)).cast("bigint").alias("recovery_pairs"),
    ).orderBy(*REPORT_ORDER)


def write_hazard_event_report(spark: SparkSession, data_dir: str, root: str) -> str:
    """The event listing as one ordered CSV file with a header, the next snapshot of ``root``."""
    return store.write_ordered_csv(hazard_event_report(spark, data_dir), root, REPORT_ORDER)
