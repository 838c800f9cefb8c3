"""Service-calendar jobs: running services per date, day ranking and day picking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragility.operators import calendar as cal
from fragility.sources.tables import Tables

CANDIDATE_RANGE = ("2024-10-01", "2024-11-30")
CANDIDATE_WEEKDAYS = (2, 3, 4)  # Tuesday, Wednesday, Thursday (Sunday = 0)


def service_days(spark: SparkSession, data_dir: str, start: str = cal.PERIOD[0], end: str = cal.PERIOD[1]) -> DataFrame:
    """``(mode, service_id, d, dow)`` for every service running on each date of ``[start, end]``."""
    t = Tables(spark, data_dir)
    days = cal.date_range(spark, start, end)
    return cal.service_days(t.service_calendar, t.calendar_dates, days).select("mode", "service_id", "d", "dow")


def candidate_service_days(spark: SparkSession, data_dir: str, start: str = CANDIDATE_RANGE[0],
                           end: str = CANDIDATE_RANGE[1], weekdays=CANDIDATE_WEEKDAYS) -> DataFrame:
    """Per candidate weekday: additive per-feed service counts and the true running count."""
    t = Tables(spark, data_dir)
    days = cal.date_range(spark, start, end, weekdays)
    return cal.additive_service_counts(t.service_calendar, t.calendar_dates, days)


def best_service_days(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """The ``k`` candidate weekdays with the most services, ranked (a top-k report)."""
    counts = candidate_service_days(spark, data_dir)
    order = [F.desc("total_services"), F.desc("bus_services"), F.desc("fixed_services"), F.asc("d")]
    # The candidate set is a few dozen dates (one per weekday in the range), so a
    # single ordered window over it is bounded.
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "rank", "d", "dow", "bus_services", "fixed_services", "total_services"
    )


def pick_service_day(spark: SparkSession, data_dir: str, weekday: int = 2, year: int | None = 2024) -> DataFrame:
    """Latest Tuesday in the bus calendar's span with an added fixed-feed service."""
    t = Tables(spark, data_dir)
    return cal.pick_service_day(t.service_calendar, t.calendar_dates, weekday, year)
