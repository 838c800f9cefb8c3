"""Route-level reports: labelled medians, all-services vs typical-weekday deltas,
top changes, delta statistics, histograms, stop map layers and quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragility.functions.clock import WINDOWS
from fragility.functions.stats import exact_median, exact_quantiles, round2
from fragility.operators import headway as hw
from fragility.operators import calendar as cal
from fragility.plans.timetable import Timetable, _dates, stop_headway_medians
from fragility.sources import store
from fragility.sources.tables import Tables

KEYS = ["region_id", "window", "mode", "route_id"]


def label_routes(medians: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach short and long names from routes on ``(mode, route_id)``; '' when missing.

    A route with several matching rows yields one row per match.
    """
    names = routes.select("mode", "route_id", "route_short_name", "route_long_name")
    return medians.join(names, ["mode", "route_id"], "left").withColumns(
        {
            "route_short_name": F.coalesce("route_short_name", F.lit("")),
            "route_long_name": F.coalesce("route_long_name", F.lit("")),
        }
    )


def _labelled_route_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    tt = Timetable(spark, data_dir)
    med = tt.route_medians().select(*KEYS, round2(F.col("med_sec") / 60.0).alias("med_minutes"))
    out = label_routes(med, tt.t.transit_routes)
    return out.select(
        F.col("region_id").cast("int"), "window", "mode", "route_id", "route_short_name", "route_long_name",
        "med_minutes",
    )


def route_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's all-services median headway in minutes, labelled, in report order."""
    return _labelled_route_medians(spark, data_dir).orderBy(
        "region_id", "window", "mode", F.desc("med_minutes"), "route_id"
    )


def _typical_route_medians(tt: Timetable, dates) -> DataFrame:
    daily = tt.daily_route_medians(_dates(tt.spark, dates))
    return daily.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("days"), round2(exact_median("med_sec") / 60.0).alias("med_minutes")
    )


def typical_route_median_report(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Per route, the median over several weekdays of its daily median headway, labelled."""
    tt = Timetable(spark, data_dir)
    out = label_routes(_typical_route_medians(tt, dates), tt.t.transit_routes)
    return out.select(
        F.col("region_id").cast("int"), "window", "mode", "route_id", "route_short_name", "route_long_name",
        "days", "med_minutes",
    ).orderBy("region_id", "window", "mode", F.desc("med_minutes"), "route_id")


def _deltas(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    tt = Timetable(spark, data_dir)
    base = label_routes(
        tt.route_medians().select(*KEYS, round2(F.col("med_sec") / 60.0).alias("med_T3")), tt.t.transit_routes
    )
    # The typical side joins as report rows: a route listed twice in the routes table
    # has two typical rows as well as two base rows, and the join pairs them all.
    other = label_routes(_typical_route_medians(tt, dates), tt.t.transit_routes).select(
        *KEYS, F.col("med_minutes").alias("med_T3W_MULTI")
    )
    joined = base.join(other, KEYS, "inner")
    return joined.select(
        F.col("region_id").cast("int"), "window", "mode", "route_id", "route_short_name", "route_long_name",
        "med_T3", "med_T3W_MULTI", (F.col("med_T3W_MULTI") - F.col("med_T3")).alias("delta_min"),
    )


def route_delta_comparison(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Per route: change from the all-services median to the typical-weekday median (rounded minutes)."""
    return _deltas(spark, data_dir, dates).orderBy("region_id", "window", "mode", F.desc("delta_min"), "route_id")


def route_delta_top_changes(spark: SparkSession, data_dir: str, k: int = 30, dates=None) -> DataFrame:
    """The ``k`` largest increases and decreases per region and window (a top-k report)."""
    d = _deltas(spark, data_dir, dates)
    part = Window.partitionBy("region_id", "window")
    inc = d.withColumn("rank", F.row_number().over(part.orderBy(F.desc("delta_min"), "mode", "route_id")))
    dec = d.withColumn("rank", F.row_number().over(part.orderBy(F.asc("delta_min"), "mode", "route_id")))
    both = inc.filter(F.col("rank") <= k).withColumn("direction", F.lit("increase")).unionByName(
        dec.filter(F.col("rank") <= k).withColumn("direction", F.lit("decrease"))
    )
    return both.select(
        "region_id", "window", "direction", F.col("rank").cast("int"), "mode", "route_id", "route_short_name",
        "route_long_name", "med_T3", "med_T3W_MULTI", "delta_min",
    )


def route_delta_summary(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Count, mean, median, quartiles, min and max of route deltas per region and window."""
    d = _deltas(spark, data_dir, dates)
    s = d.groupBy("region_id", "window").agg(
        F.count("*").alias("n_routes"),
        F.avg("delta_min").alias("delta_min_mean"),
        exact_quantiles("delta_min", [0.5, 0.25, 0.75]).alias("q"),
        F.min("delta_min").alias("min"),
        F.max("delta_min").alias("max"),
    )
    return s.select(
        "region_id", "window", "n_routes", "delta_min_mean",
        F.get("q", 0).alias("delta_min_median"), F.get("q", 1).alias("p25"), F.get("q", 2).alias("p75"),
        "min", "max",
    )


def equal_width_histogram(values: DataFrame, by: list[str], col: str, bins: int = 30) -> DataFrame:
    """All ``bins`` equal-width bins from min to max per group, empty bins included.

    The last bin also holds the maximum; a zero range is widened by 0.5 each way.
    """
    stats = values.groupBy(*by).agg(F.min(col).alias("lo0"), F.max(col).alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    stats = stats.select(
        *by,
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    spine = stats.select(*by, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    near = F.floor((F.col(col) - F.col("lo")) / F.col("w")).cast("int") + 1
    # Division can land one bin off at an edge; the reported edges decide.
    b = F.least(
        F.when(F.col(col) >= F.col("lo") + near * F.col("w"), near + 1)
        .when(F.col(col) < F.col("lo") + (near - 1) * F.col("w"), near - 1)
        .otherwise(near),
        F.lit(bins),
    )
    counts = (
        values.join(stats, by)
        .select(*by, b.alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count("*").alias("routes"))
    )
    out = spine.join(counts, by + ["bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"),
    )


def route_median_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of labelled route medians (minutes) per region and window."""
    values = _labelled_route_medians(spark, data_dir).select("region_id", "window", "med_minutes")
    return equal_width_histogram(values, ["region_id", "window"], "med_minutes", bins)


def route_headway_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of kept gaps per route (rank error <= 1/accuracy)."""
    tt = Timetable(spark, data_dir)
    kept = hw.gaps(hw.in_windows(tt.calls(WINDOWS)), KEYS + ["stop_id"])
    q = kept.groupBy(*KEYS).agg(
        F.count("*").alias("n_gaps"),
        F.percentile_approx("gap", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        F.col("region_id").cast("int"), "window", "mode", "route_id", "n_gaps",
        *[F.get("q", i).cast("bigint").alias(n) for i, n in enumerate(["q10_sec", "q50_sec", "q90_sec"])],
    )


def write_route_reports(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """The three route listings, each the next snapshot of a folder below ``root``: an ordered CSV file per region and window."""
    reports = {
        "route_medians": (route_median_report, "med_minutes"),
        "typical_route_medians": (typical_route_median_report, "med_minutes"),
        "route_deltas": (route_delta_comparison, "delta_min"),
    }
    return {
        name: store.write_grouped_csv(report(spark, data_dir), f"{root}/{name}", ["region_id", "window"], ["mode", F.desc(value), "route_id"])
        for name, (report, value) in reports.items()
    }


def write_stop_map(spark: SparkSession, data_dir: str, root: str, date: str = cal.SINGLE_WEEKDAY) -> tuple[str, str]:
    """The stop layer as a table and each region's GeoJSON document as a text file, as snapshots below ``root``."""
    documents = f"{root}/geojson/{store.next_snapshot(spark, f'{root}/geojson')}"
    stop_headway_geojson(spark, data_dir, date).select("region_id", "geojson").write.mode("errorifexists").partitionBy(
        "region_id"
    ).text(documents)
    return store.write_snapshot(stop_point_layer(spark, data_dir, date), f"{root}/stop_points"), documents


def stop_point_layer(spark: SparkSession, data_dir: str, date: str = cal.SINGLE_WEEKDAY) -> DataFrame:
    """``(region_id, stop_id, mode, med_min, point)``: one-date stop medians with stop coordinates."""
    med = stop_headway_medians(spark, data_dir, date)
    stops = Tables(spark, data_dir).transit_stops.select("mode", "stop_id", "stop_lon", "stop_lat")
    return med.join(stops, ["mode", "stop_id"]).select(
        "region_id", "stop_id", "mode", "med_min",
        F.struct(F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat")).alias("point"),
    )


def stop_headway_geojson(spark: SparkSession, data_dir: str, date: str = cal.SINGLE_WEEKDAY) -> DataFrame:
    """One GeoJSON FeatureCollection of stop medians per region.

    The document itself is the requested output, so its features are gathered
    per region; its size is bounded by the region's stop count.
    """
    layer = stop_point_layer(spark, data_dir, date)
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("point.lon"), F.col("point.lat")).alias("coordinates"),
        ).alias("geometry"),
        F.struct("stop_id", "mode", "med_min").alias("properties"),
    )
    docs = layer.groupBy("region_id").agg(F.count("*").alias("features"), F.collect_list(feature).alias("fs"))
    doc = F.to_json(
        F.struct(F.lit("FeatureCollection").alias("type"), F.col("fs").alias("features")),
        {"ignoreNullFields": "false"},
    )
    return docs.select(F.col("region_id").cast("int"), F.col("features").cast("bigint"), doc.alias("geojson"))


def timetable_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and reference violations across the timetable tables, one row per rule and key value."""
    t = Tables(spark, data_dir)

    def key_text(cols: list[str]) -> F.Column:
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    def key_rule(name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        counts = df.groupBy(*cols).agg(F.count("*").alias("rows"))
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        bad = counts.filter(has_null | (F.col("rows") > 1))
        return bad.select(F.lit(name).alias("rule"), key_text(cols).alias("key_value"), "rows")

    def ref_rule(name: str, df: DataFrame, cols: list[str], parent: DataFrame) -> DataFrame:
        missing = df.select(*cols).join(parent.select(*cols).distinct(), cols, "left_anti")
        return missing.groupBy(*cols).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("rule"), key_text(cols).alias("key_value"), "rows"
        )

    # Null-safe reference checks: a NULL referencing key never matches.
    services = t.service_calendar.select("mode", "service_id").unionByName(
        t.calendar_dates.select("mode", "service_id")
    )
    parts = [
        key_rule("routes_pk", t.transit_routes, ["mode", "route_id"]),
        key_rule("trips_pk", t.transit_trips, ["mode", "trip_id"]),
        key_rule("stops_pk", t.transit_stops, ["mode", "stop_id"]),
        key_rule("calendar_pk", t.service_calendar, ["mode", "service_id"]),
        key_rule("stop_times_pk", t.stop_times, ["mode", "trip_id", "stop_sequence"]),
        ref_rule("trips_route_fk", t.transit_trips, ["mode", "route_id"], t.transit_routes),
        ref_rule("trips_service_fk", t.transit_trips, ["mode", "service_id"], services),
        ref_rule("stop_times_trip_fk", t.stop_times, ["mode", "trip_id"], t.transit_trips),
        ref_rule("stop_times_stop_fk", t.stop_times, ["mode", "stop_id"], t.transit_stops),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("rule", "key_value").agg(F.sum("rows").cast("bigint").alias("rows"))

