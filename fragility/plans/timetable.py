"""Timetable jobs: headway medians by route, stop, date and region; indicators.

Every job is ``job(spark, data_dir, **params) -> DataFrame`` over the tables
in ``data_dir``. Jobs only build plans; writing to stores is a separate call
(``fragility.sources.store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.functions.clock import AM, WINDOWS, clock_class
from fragility.functions.stats import capped_norm, exact_median, exact_quantiles, round2
from fragility.operators import calendar as cal
from fragility.operators import headway as hw
from fragility.operators.spatial import stop_region_assignment as _assign
from fragility.session import dealt
from fragility.sources.tables import Tables

NORM_CAP_MIN = 30.0

T3_CODE = "T3_SCHED_MEDIAN_HEADWAY_MIN"
T3W_CODE = "T3W_SCHED_MEDIAN_HEADWAY_MIN"
T3W_MULTI_CODE = "T3W_MULTI_SCHED_MEDIAN_HEADWAY_MIN"


class Timetable:
    """The timetable tables of one data folder plus derived frames shared by jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self._assignment = None

    @property
    def assignment(self) -> DataFrame:
        if self._assignment is None:
            self._assignment = _assign(self.t.transit_stops, self.t.admin_areas)
        return self._assignment

    def regions(self) -> DataFrame:
        return self.t.admin_areas.select("region_id")

    def calls(self, windows=WINDOWS, windowed_only: bool = True, trips: DataFrame | None = None, in_regions: bool = True) -> DataFrame:
        trips = self.t.transit_trips if trips is None else trips
        return hw.calls(self.t.stop_times, trips, self.assignment if in_regions else None, windows, windowed_only)

    def service_days(self, days: DataFrame) -> DataFrame:
        return cal.service_days(self.t.service_calendar, self.t.calendar_dates, days)

    def patterns(self, days: DataFrame):
        return hw.service_patterns(self.service_days(days).select("mode", "service_id", "d"))

    def route_patterns(self, days: DataFrame) -> DataFrame:
        return hw.route_patterns(self.t.transit_trips, self.service_days(days))

    def pattern_calls(self, patterns: DataFrame, windows=WINDOWS, windowed_only: bool = True, and_all: bool = False,
                      in_regions: bool = True) -> DataFrame:
        """Calls once for each of their route's patterns on which they run; with ``in_regions``, those at stops of a region, with it."""
        trips = hw.trips_on_patterns(self.t.transit_trips, patterns, and_all)
        # Dealt by route before they are repeated: gaps and medians per pattern then need no further shuffle.
        return hw.per_pattern(dealt(self.calls(windows, windowed_only, trips, in_regions), self.t.stop_times.count(), "mode", "route_id"))

    # -- all services -------------------------------------------------------

    def route_medians(self, windows=WINDOWS) -> DataFrame:
        windowed = hw.in_windows(self.calls(windows))
        kept = hw.gaps(windowed, hw.ROUTE_KEYS + ["stop_id"])
        return hw.route_medians(kept, hw.ROUTE_KEYS)

    # -- per date -----------------------------------------------------------

    def daily_route_medians(self, days: DataFrame, windows=WINDOWS) -> DataFrame:
        """Route medians per date ``d``, computed once per route pattern."""
        patterns = self.route_patterns(days)
        keys = ["region_id", "window", "pattern", "mode", "route_id"]
        kept = hw.gaps(self.pattern_calls(patterns, windows), keys + ["stop_id"])
        return hw.to_dates(hw.route_medians(kept, keys), patterns)


def _route_cols(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("region_id").cast("int").alias("region_id"),
        "window",
        "mode",
        "route_id",
        F.col("med_sec").cast("double").alias("med_sec"),
        F.col("n_gaps").cast("bigint").alias("n_gaps"),
    )


def _dates(spark: SparkSession, dates) -> DataFrame:
    return cal.date_list(spark, dates if dates is not None else cal.TYPICAL_WEEKDAYS)


# ---------------------------------------------------------------------------
# Jobs


def clock_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop calls per feed by arrival-time parse outcome: null, invalid, same_day, next_day."""
    st = Tables(spark, data_dir).stop_times
    return st.groupBy("mode", clock_class(F.col("arrival_time")).alias("class")).agg(
        F.count("*").alias("calls")
    )


def stop_region_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop with coordinates, once per region whose boundary covers it."""
    t = Tables(spark, data_dir)
    return _assign(t.transit_stops, t.admin_areas).select(
        F.col("region_id").cast("int"), "mode", "stop_id"
    )


def route_headway_medians(spark: SparkSession, data_dir: str, windows=WINDOWS) -> DataFrame:
    """Median gap per (region, window, mode, route), pooling all stops and service calendars."""
    return _route_cols(Timetable(spark, data_dir).route_medians(windows))


def daily_route_headway_medians(spark: SparkSession, data_dir: str, dates=None, windows=WINDOWS) -> DataFrame:
    """Median gap per (region, window, date, mode, route) over trips running on each date."""
    tt = Timetable(spark, data_dir)
    out = tt.daily_route_medians(_dates(spark, dates), windows)
    return out.select(
        F.col("region_id").cast("int"), "window", "d", "mode", "route_id",
        F.col("med_sec").cast("double"), F.col("n_gaps").cast("bigint"),
    )


def _indicator(tt: Timetable, per_region: DataFrame, code: str, period, extra: list) -> DataFrame:
    lo, hi = period
    out = tt.regions().join(per_region, "region_id", "left")
    return out.select(
        F.col("region_id").cast("int").alias("region_id"),
        F.lit(code).alias("indicator_code"),
        F.lit(lo).cast("date").alias("time_start"),
        F.lit(hi).cast("date").alias("time_end"),
        F.col("value_raw").cast("double"),
        capped_norm(F.col("value_raw"), NORM_CAP_MIN).alias("value_norm"),
        *extra,
    )


def network_headway_indicator(spark: SparkSession, data_dir: str, period=cal.PERIOD) -> DataFrame:
    """Official morning headway per region: median of all-services route medians, minutes."""
    tt = Timetable(spark, data_dir)
    per_region = tt.route_medians((AM,)).groupBy("region_id").agg(
        (exact_median("med_sec") / 60.0).alias("value_raw"), F.count("*").alias("routes")
    )
    return _indicator(tt, per_region, T3_CODE, period,
                      [F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes")])


def weekday_headway_indicator(spark: SparkSession, data_dir: str, date: str = cal.SINGLE_WEEKDAY,
                              period=cal.PERIOD) -> DataFrame:
    """Morning headway per region for the services running on one date."""
    tt = Timetable(spark, data_dir)
    daily = tt.daily_route_medians(cal.date_list(spark, [date]), (AM,))
    per_region = daily.groupBy("region_id").agg(
        (exact_median("med_sec") / 60.0).alias("value_raw"), F.count("*").alias("routes")
    )
    return _indicator(tt, per_region, T3W_CODE, period,
                      [F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes")])


def day_medians(daily_route_medians: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` (which includes ``d``): route count and exact median of route medians (seconds)."""
    return daily_route_medians.groupBy(*by).agg(
        F.count("*").alias("routes"), exact_median("med_sec").alias("day_med_sec")
    )


def typical_weekday_headway_indicator(spark: SparkSession, data_dir: str, dates=None,
                                      period=cal.PERIOD) -> DataFrame:
    """Median over several dates of each date's network median headway, per region."""
    tt = Timetable(spark, data_dir)
    daily = tt.daily_route_medians(_dates(spark, dates), (AM,))
    per_day = day_medians(daily, ["region_id", "d"])
    per_region = per_day.groupBy("region_id").agg(
        (exact_median("day_med_sec") / 60.0).alias("value_raw"), F.count("*").alias("days_used")
    )
    return _indicator(tt, per_region, T3W_MULTI_CODE, period,
                      [F.coalesce("days_used", F.lit(0)).cast("int").alias("days_used")])


def mode_headway_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of route medians per region, window and feed, all services, minutes."""
    rm = Timetable(spark, data_dir).route_medians()
    return rm.groupBy("region_id", "window", "mode").agg(
        F.count("*").alias("routes"), round2(exact_median("med_sec") / 60.0).alias("median_minutes")
    ).select(F.col("region_id").cast("int"), "window", "mode", "routes", "median_minutes")


def stop_headway_medians(spark: SparkSession, data_dir: str, date: str = cal.SINGLE_WEEKDAY) -> DataFrame:
    """Median morning gap per stop on one date, with all routes at the stop interleaved."""
    tt = Timetable(spark, data_dir)
    pattern_dates, pattern_services = tt.patterns(cal.date_list(spark, [date]))
    windowed = hw.in_windows(hw.calls_on_patterns(tt.calls((AM,)), pattern_services))
    keys = ["region_id", "pattern", "mode", "stop_id"]
    med = hw.route_medians(hw.gaps(windowed, keys), keys)
    return med.join(F.broadcast(pattern_dates), "pattern").select(
        F.col("region_id").cast("int"), "mode", "stop_id",
        (F.col("med_sec") / 60.0).alias("med_min"), F.col("n_gaps").cast("bigint"),
    )


def daily_headway_breakdown(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Per region and date: routes with a morning median and their network median (minutes)."""
    tt = Timetable(spark, data_dir)
    daily = tt.daily_route_medians(_dates(spark, dates), (AM,))
    return day_medians(daily, ["region_id", "d"]).select(
        F.col("region_id").cast("int"), F.col("d").alias("day"),
        F.col("routes").alias("routes_with_median"), round2(F.col("day_med_sec") / 60.0).alias("day_median_min"),
    )


def daily_headway_percentiles(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Per region and date: 25th, 50th and 75th percentiles of morning route medians (minutes)."""
    tt = Timetable(spark, data_dir)
    daily = tt.daily_route_medians(_dates(spark, dates), (AM,))
    q = daily.groupBy("region_id", "d").agg(
        F.count("*").alias("routes"), exact_quantiles("med_sec", [0.25, 0.5, 0.75]).alias("q")
    )
    return q.select(
        F.col("region_id").cast("int"), F.col("d").alias("day"), "routes",
        *[round2(F.get("q", i) / 60.0).alias(n) for i, n in enumerate(["p25_min", "p50_min", "p75_min"])],
    )


def yearly_daily_network_headway(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Network median headway for every date of a year, both windows, every region."""
    tt = Timetable(spark, data_dir)
    days = cal.date_range(spark, f"{year}-01-01", f"{year}-12-31")
    daily = tt.daily_route_medians(days)
    return day_medians(daily, ["region_id", "window", "d"]).select(
        F.col("region_id").cast("int"), "window", "d", "routes", (F.col("day_med_sec") / 60.0).alias("median_min")
    )


def headway_funnel_counts(spark: SparkSession, data_dir: str, date: str = cal.SINGLE_WEEKDAY) -> DataFrame:
    """Stage-by-stage row counts of the one-date morning headway job, per region."""
    tt = Timetable(spark, data_dir)
    days = cal.date_list(spark, [date])
    sd = tt.service_days(days)
    services = sd.agg(
        F.count_if(F.col("mode") == "bus").alias("bus_services"),
        F.count_if(F.col("mode") == "fixed").alias("fixed_services"),
    )
    stops = tt.assignment.groupBy("region_id").agg(F.count("*").alias("stops_in_region"))
    active = sd.select("mode", "service_id").distinct()
    day_calls = tt.calls((AM,), windowed_only=False).join(active, ["mode", "service_id"])
    call_counts = day_calls.groupBy("region_id").agg(
        F.count("*").alias("arrivals"), F.count_if(F.size("windows") > 0).alias("arrivals_in_window")
    )
    windowed = hw.in_windows(day_calls.filter(F.size("windows") > 0))
    kept = hw.gaps(windowed, hw.ROUTE_KEYS + ["stop_id"])
    gap_counts = kept.groupBy("region_id").agg(F.count("*").alias("valid_gaps"))
    rm = hw.route_medians(kept, hw.ROUTE_KEYS).groupBy("region_id").agg(
        F.count("*").alias("routes_with_median"), round2(exact_median("med_sec") / 60.0).alias("network_median_min")
    )
    out = (
        tt.regions()
        .join(stops, "region_id", "left")
        .join(call_counts, "region_id", "left")
        .join(gap_counts, "region_id", "left")
        .join(rm, "region_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    # The one-row service totals are attached as scalar subqueries, not a join.
    return out.select(
        F.col("region_id").cast("int"),
        F.coalesce(services.select("bus_services").scalar(), zero).alias("bus_services"),
        F.coalesce(services.select("fixed_services").scalar(), zero).alias("fixed_services"),
        F.coalesce("stops_in_region", zero).alias("stops_in_region"),
        F.coalesce("arrivals", zero).alias("arrivals"),
        F.coalesce("arrivals_in_window", zero).alias("arrivals_in_window"),
        F.coalesce("arrivals_in_window", zero).alias("gap_rows"),
        F.coalesce("valid_gaps", zero).alias("valid_gaps"),
        F.coalesce("routes_with_median", zero).alias("routes_with_median"),
        F.col("network_median_min"),
    )
