"""Service calendars: which services run on which dates.

A service ``(mode, service_id)`` runs on date ``d`` when a weekly calendar
schedules it or a dated exception adds it, and no dated exception removes it
(removal wins). Date spines are small, parameter-sized frames (a list or a
range of dates), so they are broadcast; the calendar side is never collected.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.functions.stats import dow_sunday0

# Weekly flag columns in dayofweek() order (Sunday first).
WEEKDAY_FLAGS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]

# Default date parameters of the timetable jobs.
TYPICAL_WEEKDAYS = ["2024-11-19", "2024-11-20", "2024-11-21", "2024-11-26", "2024-11-27", "2024-11-28"]
SINGLE_WEEKDAY = "2024-11-20"
PERIOD = ("2024-01-01", "2024-12-31")


def _as_date(value) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(str(value))


def date_list(spark: SparkSession, dates: Iterable) -> DataFrame:
    """Spine ``(d, dow)`` of the given dates (duplicates removed)."""
    ds = sorted({_as_date(x) for x in dates})
    # Built from literals, the spine has a size that the planner knows, so joins with it are broadcast.
    listed = F.array(*[F.lit(x) for x in ds]).cast("array<date>")
    return spark.range(1).select(F.explode(listed).alias("d")).withColumn("dow", dow_sunday0(F.col("d")))


def date_range(spark: SparkSession, start, end, weekdays: Iterable[int] | None = None) -> DataFrame:
    """Spine ``(d, dow)`` of every date in ``[start, end]``, optionally only some weekdays (Sunday = 0)."""
    s, e = _as_date(start), _as_date(end)
    seq = F.sequence(F.lit(s), F.lit(e)) if s <= e else F.array().cast("array<date>")
    df = spark.range(1).select(F.explode(seq).alias("d")).withColumn("dow", dow_sunday0(F.col("d")))
    if weekdays is not None:
        df = df.filter(F.col("dow").isin(list(weekdays)))
    return df


def parsed_calendar(calendar: DataFrame) -> DataFrame:
    """Weekly calendar rows with parsed dates; unparsable or reversed ranges are dropped."""
    start = F.try_to_date(F.col("start_date"), "yyyyMMdd")
    end = F.try_to_date(F.col("end_date"), "yyyyMMdd")
    return (
        calendar.select(
            "mode",
            "service_id",
            start.alias("start_d"),
            end.alias("end_d"),
            F.array(*[F.col(c) for c in WEEKDAY_FLAGS]).alias("flags"),
        )
        .filter(F.col("start_d").isNotNull() & F.col("end_d").isNotNull() & (F.col("start_d") <= F.col("end_d")))
    )


def scheduled_services(calendar: DataFrame, days: DataFrame) -> DataFrame:
    """``(mode, service_id, d)`` scheduled by weekly calendars on the spine's dates.

    Each calendar row is exploded to the (at most seven) weekdays it runs on
    and equi-joined with the broadcast spine on the weekday; the validity
    range is then a plain filter. No interval join and no range explosion.
    """
    cal = parsed_calendar(calendar).select(
        "mode",
        "service_id",
        "start_d",
        "end_d",
        F.explode(
            F.filter(
                F.transform(F.col("flags"), lambda flag, i: F.when(flag == 1, i)),
                lambda x: x.isNotNull(),
            )
        ).alias("dow"),
    )
    return (
        cal.join(F.broadcast(days.select("d", "dow")), "dow")
        .filter(F.col("d").between(F.col("start_d"), F.col("end_d")))
        .select("mode", "service_id", "d")
    )


def dated_exceptions(calendar_dates: DataFrame, days: DataFrame, exception_type: int) -> DataFrame:
    """``(mode, service_id, d)`` added (type 1) or removed (type 2) on the spine's dates.

    Dates match as ``yyyyMMdd`` text only; other spellings match nothing.
    """
    spine = days.select("d", F.date_format(F.col("d"), "yyyyMMdd").alias("date"))
    ex = calendar_dates.filter(F.col("exception_type") == exception_type).select("mode", "service_id", "date")
    return ex.join(F.broadcast(spine), "date").select("mode", "service_id", "d")


def service_days(calendar: DataFrame, calendar_dates: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct ``(mode, service_id, d, dow)``: scheduled or added, and not removed."""
    runs = scheduled_services(calendar, days).unionByName(dated_exceptions(calendar_dates, days, 1))
    removed = dated_exceptions(calendar_dates, days, 2)
    active = runs.join(removed, ["mode", "service_id", "d"], "left_anti").distinct()
    return active.withColumn("dow", dow_sunday0(F.col("d")))


def additive_service_counts(calendar: DataFrame, calendar_dates: DataFrame, days: DataFrame,
                            modes: tuple[str, ...] = ("bus", "fixed")) -> DataFrame:
    """Per date: distinct scheduled + distinct added - distinct removed service ids, per feed.

    This is the day-ranking count: a service both scheduled and added counts
    twice and a count may be negative. ``active_services`` beside it is the
    true number of running services over all feeds.
    """
    def per_mode(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("d", "mode").agg(F.countDistinct("service_id").alias(name))

    keys = days.select("d", "dow")
    sched = per_mode(scheduled_services(calendar, days), "n_sched")
    added = per_mode(dated_exceptions(calendar_dates, days, 1), "n_added")
    removed = per_mode(dated_exceptions(calendar_dates, days, 2), "n_removed")
    counts = (
        sched.join(added, ["d", "mode"], "full")
        .join(removed, ["d", "mode"], "full")
        .select(
            "d",
            "mode",
            (F.coalesce("n_sched", F.lit(0)) + F.coalesce("n_added", F.lit(0)) - F.coalesce("n_removed", F.lit(0)))
            .alias("n"),
        )
    )
    wide = counts.groupBy("d").agg(
        *[F.sum(F.when(F.col("mode") == m, F.col("n")).otherwise(0)).alias(f"{m}_services") for m in modes]
    )
    active = service_days(calendar, calendar_dates, days).groupBy("d").agg(F.count("*").alias("active_services"))
    out = keys.join(wide, "d", "left").join(active, "d", "left")
    cols = [F.coalesce(F.col(f"{m}_services"), F.lit(0)).cast("bigint").alias(f"{m}_services") for m in modes]
    total = sum((F.coalesce(F.col(f"{m}_services"), F.lit(0)) for m in modes), F.lit(0)).cast("bigint")
    return out.select(
        "d", "dow", *cols, total.alias("total_services"),
        F.coalesce("active_services", F.lit(0)).cast("bigint").alias("active_services"),
    )


def pick_service_day(calendar: DataFrame, calendar_dates: DataFrame, weekday: int = 2, year: int | None = 2024,
                     span_mode: str = "bus", added_mode: str = "fixed") -> DataFrame:
    """Latest date of ``weekday`` (Sunday = 0) in the ``span_mode`` calendar's span with an addition of ``added_mode``.

    The span runs from the earliest start to the latest end over parsable
    calendar rows of that feed, clamped to ``year`` when given. Removals and
    weekday flags are ignored. No candidate gives no row.
    """
    start = F.try_to_date(F.col("start_date"), "yyyyMMdd")
    end = F.try_to_date(F.col("end_date"), "yyyyMMdd")
    span = calendar.filter(F.col("mode") == span_mode).select(start.alias("s"), end.alias("e")).filter(
        F.col("s").isNotNull() & F.col("e").isNotNull()
    ).agg(F.min("s").alias("lo"), F.max("e").alias("hi"))
    if year is not None:
        span = span.filter(F.col("lo").isNotNull()).select(
            F.greatest("lo", F.lit(_dt.date(year, 1, 1))).alias("lo"),
            F.least("hi", F.lit(_dt.date(year, 12, 31))).alias("hi"),
        )
    spine = span.filter(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    spine = spine.filter(dow_sunday0(F.col("d")) == weekday).withColumn("date", F.date_format("d", "yyyyMMdd"))
    added = calendar_dates.filter((F.col("mode") == added_mode) & (F.col("exception_type") == 1)).select("date")
    hits = spine.join(added, "date", "left_semi")
    return hits.agg(F.max("d").alias("d")).filter(F.col("d").isNotNull())
