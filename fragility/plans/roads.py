"""Road network jobs: major lines, network size, graph edges, betweenness, criticality, clipping and flood exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.functions.stats import capped_norm
from fragility.operators import exposure as ex
from fragility.operators import flooding as fl
from fragility.operators import graph as gr
from fragility.operators import roads as rd
from fragility.operators.quantiles import exact_quantile
from fragility.operators.spatial import points_in_regions
from fragility.session import checkpointed
from fragility.sources import store
from fragility.sources.tables import Tables

T2_CODE = "T2_VULN_CENTRAL_EDGES_SHARE"
SAMPLE_SEED = 42


def major_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Major road features as simple lines (parts chained end to end) with ends and length."""
    lines = rd.major_road_lines(Tables(spark, data_dir).road_ways)
    return lines.select("road_id", "highway", "end_a", "end_b", F.col("n_points").cast("int"), "km")


def road_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per major class: line count, distinct roads and total km."""
    lines = rd.major_road_lines(Tables(spark, data_dir).road_ways)
    return lines.groupBy("highway").agg(
        F.count("*").alias("lines"), F.countDistinct("road_id").alias("roads"), F.sum("km").alias("km")
    )


def _edges(spark: SparkSession, data_dir: str, regions=None) -> DataFrame:
    t = Tables(spark, data_dir)
    areas = t.admin_areas if regions is None else t.admin_areas.filter(F.col("region_id").isin(list(regions)))
    return rd.road_graph_edges(rd.major_road_lines(t.road_ways), areas)


def road_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected simple road graph per region, nodes at rounded line ends."""
    return _edges(spark, data_dir).select(F.col("region_id").cast("int"), "u", "v", "km", "road_id")


def edge_betweenness_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betweenness of every edge by hop-count shortest paths over all node pairs."""
    return gr.edge_betweenness(_edges(spark, data_dir)).select("region_id", "u", "v", "score")


def edge_betweenness_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betweenness of every edge by length-weighted shortest paths over all node pairs."""
    return gr.edge_betweenness(_edges(spark, data_dir), weight="km").select("region_id", "u", "v", "score")


def _with_p90(scores: DataFrame) -> DataFrame:
    r = checkpointed(scores.withColumn("score", F.round("score", 6)))
    return r.join(exact_quantile(r, "region_id", "score", 0.9).withColumnRenamed("quantile", "p90"), "region_id")


def critical_edge_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of edges whose hop betweenness reaches the region's 90th percentile."""
    s = _with_p90(gr.edge_betweenness(_edges(spark, data_dir)))
    return s.groupBy("region_id", "p90").agg(
        F.count("*").alias("edges"),
        (100.0 * F.count_if(F.col("score") >= F.col("p90")) / F.count("*")).alias("share_pct"),
    ).select("region_id", "edges", "p90", "share_pct")


def critical_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(region_id, road_id, whole, part)``: km of every road edge, and those on critical ones."""
    edges = _edges(spark, data_dir)
    s = _with_p90(gr.edge_betweenness(edges, weight="km")).join(edges.select("region_id", "u", "v", "road_id"), ["region_id", "u", "v"])
    return s.select("region_id", "road_id", F.col("km").alias("whole"), F.when(F.col("score") >= F.col("p90"), F.col("km")).otherwise(0.0).alias("part"))


def _length_share(scores: DataFrame) -> DataFrame:
    s = _with_p90(scores)
    agg = s.groupBy("region_id", "p90").agg(
        F.count("*").alias("edges"),
        F.sum(F.when(F.col("score") >= F.col("p90"), F.col("km")).otherwise(0.0)).alias("crit_km"),
        F.sum("km").alias("total_km"),
    )
    raw = F.when(F.col("total_km") != 0, 100.0 * F.col("crit_km") / F.col("total_km"))
    return agg.select(
        "region_id", F.lit(T2_CODE).alias("indicator_code"), "edges", "p90",
        raw.alias("value_raw"),
    ).withColumn("value_norm", capped_norm(F.col("value_raw"), 100.0))


def critical_length_share(spark: SparkSession, data_dir: str, regions=None) -> DataFrame:
    """Road criticality of the given regions (default: all): % of road km on edges at or above the p90 of length-weighted betweenness."""
    return _length_share(gr.edge_betweenness(_edges(spark, data_dir, regions), weight="km"))


def critical_length_share_sampled(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """The criticality indicator with betweenness estimated from a seeded sample of sources."""
    return _length_share(gr.edge_betweenness(_edges(spark, data_dir), weight="km", sample_seed=seed))


T1_CODE = "T1_EXPOSURE_FLOODPRONE_KM"
EXPOSURE_METRES = 200.0


def _clipped_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.clip_segments(ex.road_segments(t.road_ways), t.admin_areas)


def road_clip_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each major road inside each region, its geometry cut at the region boundary."""
    pieces = _clipped_pieces(spark, data_dir)
    return (
        pieces.groupBy("region_id", "road_id", "highway").agg(F.sum("km").alias("km_inside"))
        .filter(F.col("km_inside") > 0)
        .select(F.col("region_id").cast("int"), "road_id", "highway", "km_inside")
    )


def exposed_lengths(spark: SparkSession, data_dir: str, metres: float = EXPOSURE_METRES) -> DataFrame:
    """``(region_id, road_id, whole, part)``: km of every major road inside each region, and those near water."""
    exposed = ex.exposed_pieces(_clipped_pieces(spark, data_dir), ex.water_segments(Tables(spark, data_dir).water_ways), metres)
    return exposed.groupBy("region_id", "road_id").agg(F.sum("km").alias("whole"), F.sum("exposed_km").alias("part"))


def flood_exposure_share(spark: SparkSession, data_dir: str, metres: float = EXPOSURE_METRES) -> DataFrame:
    """Flood exposure: % of clipped major-road km per region within ``metres`` of a waterway."""
    t = Tables(spark, data_dir)
    pieces = _clipped_pieces(spark, data_dir)
    exposed = ex.exposed_pieces(pieces, ex.water_segments(t.water_ways), metres)
    per_region = exposed.groupBy("region_id").agg(
        F.sum("km").alias("total_km"), F.sum("exposed_km").alias("exposed_km")
    )
    out = t.admin_areas.select("region_id").join(per_region, "region_id", "left")
    total = F.coalesce(F.col("total_km"), F.lit(0.0))
    raw = F.when(total > 0, 100.0 * F.col("exposed_km") / total)
    return out.select(
        F.col("region_id").cast("int"), F.lit(T1_CODE).alias("indicator_code"),
        total.alias("total_km"), F.coalesce(F.col("exposed_km"), F.lit(0.0)).alias("exposed_km"),
        raw.alias("value_raw"), (raw / 100.0).alias("value_norm"),
    )


def _network(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fl.network_lines(rd.major_road_lines(t.road_ways), t.admin_areas, t.water_ways)


def road_flood_disconnection(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each region's major-road network falls apart when all lines that meet a waterway are cut."""
    return fl.disconnection(checkpointed(_network(spark, data_dir))).select(
        F.col("region_id").cast("int"), "nodes", "lines", "cut_lines", "components_before", "components_after",
        "largest_before", "largest_after", "pairs_lost",
    )


def flood_cut_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus routes that can't be run in full once all roads that meet a waterway are closed."""
    t = Tables(spark, data_dir)
    stops = t.transit_stops.where("mode = 'bus'").select("stop_id", F.col("stop_lon").alias("lon"), F.col("stop_lat").alias("lat"))
    points = points_in_regions(stops, t.admin_areas).groupBy("region_id", "stop_id").agg(F.min(F.struct("lon", "lat")).alias("p"))
    calls = t.stop_times.where("mode = 'bus'").select("trip_id", "stop_id").join(t.transit_trips.where("mode = 'bus'").select("trip_id", "route_id"), "trip_id")
    found = fl.parted_trips(checkpointed(_network(spark, data_dir)), points.select("region_id", "stop_id", "p.lon", "p.lat"), calls, t.stop_times.count())
    return found.select(F.col("region_id").cast("int"), "route_id", "stops", "trips", "trips_cut", "cut_pct")


def write_flood_cuts(spark: SparkSession, data_dir: str, root: str) -> str:
    """The lines that a flood cuts, as the next snapshot of ``root``: region_id, road_id and line_no."""
    cut = _network(spark, data_dir).where("cut").select(F.col("region_id").cast("int"), "road_id", "line_no")
    return store.write_snapshot(cut, root)
