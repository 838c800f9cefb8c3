"""Daily maximum temperature per grid cell, maintained from a stream of hourly readings.

The stream is aggregated with Structured Streaming's stateful aggregation in
update mode: every micro-batch emits the (cell, day) rows its readings
changed, with the maximum and reading count over everything seen so far.
There is no watermark, because a late reading must still update its day;
the state therefore holds one small row per (cell, day), kept in the RocksDB
state store so it can exceed executor memory.

Emitted rows are appended to a change log partitioned by micro-batch id.
Each batch overwrites only its own partition, so a batch replayed after a
restart replaces its earlier output instead of repeating it; the current
table is the latest change per (cell, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fragility.operators.climate import KELVIN
from fragility.streaming.sources import parquet_stream, run_folder

GRID_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("t2m", T.DoubleType()),
])

KEYS = ["latitude", "longitude", "day"]


def daily_max_updates(readings: DataFrame) -> DataFrame:
    """Streaming ``(latitude, longitude, day, tmax_k, hours)`` over non-NaN readings."""
    valid = readings.filter(F.col("t2m").isNotNull() & ~F.isnan("t2m"))
    return valid.groupBy("latitude", "longitude", F.to_date("ts").alias("day")).agg(
        F.max("t2m").alias("tmax_k"), F.count("*").cast("int").alias("hours")
    )


def _append_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{out_dir}/changes")
        )

    return write


def start_daily_max(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Start maintaining daily cell maxima from the readings arriving at ``source``.

    Progress and state live in ``{out_dir}/checkpoint``; restarting with the
    same ``out_dir`` resumes where the last run stopped.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    updates = daily_max_updates(parquet_stream(spark, source, GRID_SCHEMA, max_files))
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_append_changes(out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every emitted update ``(latitude, longitude, day, tmax_c, hours, batch_id)``."""
    schema = "latitude double, longitude double, day date, tmax_k double, hours int, batch_id long"
    return spark.read.schema(schema).parquet(f"{out_dir}/changes").select(
        "latitude", "longitude", "day", (F.col("tmax_k") - KELVIN).alias("tmax_c"), "hours", "batch_id"
    )


def current_daily_max(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained table: the latest update of each (cell, day)."""
    latest = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc()))
    return changes(spark, out_dir).withColumn("rn", latest).filter(F.col("rn") == 1).select(
        *KEYS, "tmax_c", "hours"
    )


def t2m_daily_max_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the hourly grid table through the daily-maximum job until drained; return the maintained table."""
    out_dir = run_folder(spark, "t2m_daily_max_stream")
    start_daily_max(spark, f"{data_dir.rstrip('/')}/t2m_hourly.parquet", out_dir).awaitTermination()
    return current_daily_max(spark, out_dir)
