"""Reading the input tables.

Every input is one Parquet dataset below a data folder, named after the table.
Readers select only the columns a job needs so the scan's ReadSchema stays
narrow; filters written on these frames are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TIMETABLE = (
    "transit_routes",
    "transit_trips",
    "stop_times",
    "transit_stops",
    "service_calendar",
    "calendar_dates",
)


def read(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projecting ``columns``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).stop_times``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read(self.spark, self.data_dir, name)
