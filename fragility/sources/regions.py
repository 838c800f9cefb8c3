"""Region boundaries from GeoJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.functions import geo

COLLECTION = "features array<struct<properties:map<string,string>,geometry:struct<type:string,coordinates:string>>>"
POLYGON = "array<array<array<double>>>"


def _rings(polygon: Column) -> Column:
    return F.transform(polygon, lambda ring: F.transform(ring, lambda p: geo.point(F.get(p, 0), F.get(p, 1))))


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """``(iso_code, properties, geom)`` per polygon or multipolygon of the feature collections at ``path``.

    A polygon becomes a multipolygon of one. Other geometries, and features without one, are left out.
    """
    features = spark.read.text(path, wholetext=True).select(F.inline(F.from_json("value", COLLECTION)["features"]))
    kind, text = F.col("geometry.type"), F.col("geometry.coordinates")
    polygons = F.when(kind == "Polygon", F.array(F.from_json(text, POLYGON))).when(
        kind == "MultiPolygon", F.from_json(text, f"array<{POLYGON}>")
    )
    return features.select(
        F.try_element_at("properties", F.lit("iso_code")).alias("iso_code"), "properties", F.transform(polygons, _rings).alias("geom")
    ).filter(F.col("geom").isNotNull())
