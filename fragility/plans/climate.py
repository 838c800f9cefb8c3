"""Heat jobs: region extents, daily cell maxima, area statistics, hot periods, event impacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragility.operators import climate as cl
from fragility.operators.spatial import region_extent as _extent
from fragility.sources import store
from fragility.sources.tables import Tables


def region_extent(spark: SparkSession, data_dir: str, pad: float = 0.1) -> DataFrame:
    """Bounding box of each region, padded by ``pad`` degrees (north, west, south, east)."""
    return _extent(Tables(spark, data_dir).admin_areas, pad).select(
        F.col("region_id").cast("int"), "north", "west", "south", "east"
    )


def daily_cell_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum temperature (Celsius) and readings used per grid cell."""
    return cl.daily_cell_max(Tables(spark, data_dir).t2m_hourly)


def daily_area_heat_stats(spark: SparkSession, data_dir: str, pad: float = 0.1) -> DataFrame:
    """Per region and day: mean and maximum of cell daily maxima over the padded box."""
    t = Tables(spark, data_dir)
    out = cl.daily_area_stats(cl.daily_cell_max(t.t2m_hourly), _extent(t.admin_areas, pad))
    return out.select(F.col("region_id").cast("int"), "day", "cells", "area_mean_c", "area_max_c")


def _grid_of_events(grid: DataFrame, events: DataFrame, boxes: DataFrame) -> DataFrame:
    """Readings within the one box and period that hold all ``events``, as literals that reach the scan."""
    b = events.join(boxes, "region_id").agg(
        F.min("south").alias("south"), F.max("north").alias("north"), F.min("west").alias("west"),
        F.max("east").alias("east"), F.min("time_start").alias("start"), F.max("time_end").alias("end"),
    ).first()
    if b.south is None:
        return grid.filter(F.lit(False))
    return cl.grid_within(grid, (b.south, b.north), (b.west, b.east), (b.start, b.end))


def hot_periods(area_days: DataFrame, least_c: float) -> DataFrame:
    """Maximal runs of consecutive days with ``area_mean_c >= least_c``, per region."""
    hot = area_days.filter(F.col("area_mean_c") >= least_c)
    # Days of one run differ from their rank by the same date.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy("region_id").orderBy("day")))
    return hot.withColumn("run", run).groupBy("region_id", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.avg("area_mean_c").alias("mean_c"), F.max("area_max_c").alias("peak_c"),
    ).drop("run")


def heatwave_period_detection(spark: SparkSession, data_dir: str, least_c: float = 35.0) -> DataFrame:
    """Each region's hot periods in the temperature grid, and the registered heatwaves that share a day with them."""
    periods = hot_periods(daily_area_heat_stats(spark, data_dir), least_c)
    events = Tables(spark, data_dir).hazard_windows.filter(F.col("hazard") == "heatwave").select(
        F.col("region_id").cast("int").alias("region_id"), "event_code", "time_start", "time_end"
    )
    meet = (F.col("time_start") <= F.col("last_day")) & (F.col("time_end") >= F.col("first_day"))
    measures = ["region_id", "first_day", "last_day", "days", "mean_c", "peak_c"]
    return periods.join(events.withColumnRenamed("region_id", "of"), (F.col("region_id") == F.col("of")) & meet, "left").groupBy(
        *measures
    ).agg(F.array_join(F.array_sort(F.collect_set("event_code")), ",").alias("event_codes"))


def store_heat_impacts(spark: SparkSession, data_dir: str, root: str) -> str:
    """Computed heat metrics in place of the events' earlier ones in the impact store; metrics of other jobs stay."""
    current = store.read_current(spark, root, store.IMPACT_SCHEMA)
    return store.write_snapshot(
        store.replace_metrics(current, heat_event_impacts(spark, data_dir), store.IMPACT_KEYS, cl.OWNED_METRICS), root
    )


def heat_event_impacts(spark: SparkSession, data_dir: str, pad: float = 0.1) -> DataFrame:
    """Seven heat metrics per heatwave event over its region's padded box and its dates."""
    t = Tables(spark, data_dir)
    events = (
        t.hazard_windows.filter(F.col("hazard") == "heatwave")
        .select("event_code", "region_id", "time_start", "time_end")
        .dropDuplicates(["event_code", "region_id"])
    )
    span = F.when(
        F.col("time_start") <= F.col("time_end"), F.sequence(F.col("time_start"), F.col("time_end"))
    ).otherwise(F.array().cast("array<date>"))
    event_days = events.select("event_code", "region_id", F.explode(span).alias("day"))
    boxes = _extent(t.admin_areas.join(events.select("region_id").distinct(), "region_id", "left_semi"), pad)
    area = cl.daily_area_stats(cl.daily_cell_max(_grid_of_events(t.t2m_hourly, events, boxes)), boxes)
    per_event = event_days.join(area, ["region_id", "day"])
    return cl.heat_metrics(per_event, ["event_code", "region_id"]).select(
        "event_code", F.col("region_id").cast("int"), "metric", "value"
    )
