"""Typed stop_times kept current from raw feed lines arriving as a stream.

Lines of one feed may arrive in any order and over several micro-batches.
Each micro-batch:

1. stages its lines in a table partitioned by feed and batch id, replacing
   only that batch's partitions, so a batch replayed after a restart
   overwrites its own earlier copy;
2. notes the ranges of line numbers that it brought, in a small table of its own;
3. checks from the ranges alone whether the stop_times lines of the feeds it touched
   now form one range from 1 on;
4. reads and parses the lines of the complete feeds with the batch loader and replaces
   their partitions of the output table.

So a feed's lines are read again only when its stop_times member is complete, its
rows appear only then, and a restart from the checkpoint neither repeats nor loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fragility.plans.feeds import stop_times_rows
from fragility.sources import feeds as fd
from fragility.sources import store
from fragility.streaming.sources import parquet_stream, run_folder

FEED_TEXT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

MEMBER = "stop_times.txt"


# Lines whose ranges one task finds.
RANGE_LINES = 1_000_000


def _write_batch(rows: DataFrame, path: str, *by: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def line_ranges(lines: DataFrame) -> DataFrame:
    """``(feed, first, last)``: the runs of consecutive line numbers in ``lines``."""
    numbers = lines.select("feed", "line_no", F.floor(F.col("line_no") / RANGE_LINES).alias("part")).distinct()
    run = F.col("line_no") - F.row_number().over(Window.partitionBy("feed", "part").orderBy("line_no"))
    return numbers.withColumn("run", run).groupBy("feed", "part", "run").agg(F.min("line_no").alias("first"), F.max("line_no").alias("last")).select("feed", "first", "last")


def complete_feeds(ranges: DataFrame) -> DataFrame:
    """The feeds whose ranges, taken together, leave no gap from line 1 on."""
    before = F.max("last").over(Window.partitionBy("feed").orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    gap = F.col("first") > F.coalesce(before, F.lit(0)) + 1
    return ranges.select("feed", gap.alias("gap")).groupBy("feed").agg(F.bool_or("gap").alias("gap")).where("not gap").select("feed")


def staged_lines(spark: SparkSession, out_dir: str, feeds: list[str], batch_id: int) -> DataFrame:
    """All lines of ``feeds`` that arrived up to a batch; copies of a line (same number) count once."""
    schema = T.StructType(FEED_TEXT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    staged = spark.read.schema(schema).parquet(f"{out_dir}/staged_lines")
    own = staged.filter(F.col("feed").isin(feeds) & (F.col("batch_id") <= batch_id))
    return own.dropDuplicates(["feed", "member", "line_no"]).select(*FEED_TEXT_SCHEMA.names)


def batch_writer(out_dir: str):
    """The per-micro-batch step: stage lines, then load the feeds whose stop_times became complete."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.filter(F.col("member") == MEMBER).withColumn("batch_id", F.lit(batch_id).cast("long"))
        _write_batch(lines, f"{out_dir}/staged_lines", "feed", "batch_id")
        _write_batch(line_ranges(lines).withColumn("batch_id", F.lit(batch_id).cast("long")), f"{out_dir}/line_ranges", "batch_id")
        ranges = spark.read.schema("feed string, first long, last long, batch_id long").parquet(f"{out_dir}/line_ranges")
        touched = ranges.filter(F.col("batch_id") == batch_id).select("feed").distinct()
        ready = complete_feeds(ranges.filter(F.col("batch_id") <= batch_id).join(touched, "feed", "left_semi"))
        feeds = [r.feed for r in ready.collect()]  # names alone, of feeds that this batch completed
        if feeds:
            rows, _ = stop_times_rows(staged_lines(spark, out_dir, feeds, batch_id))
            _write_batch(rows, f"{out_dir}/stop_times", "feed")

    return run


def start_stop_times_stream(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start keeping ``{out_dir}/stop_times`` current from feed lines arriving at ``source``."""
    writer = (
        parquet_stream(spark, source, FEED_TEXT_SCHEMA, max_files).writeStream
        .foreachBatch(batch_writer(out_dir))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_stop_times(spark: SparkSession, out_dir: str) -> DataFrame:
    """Typed stop_times rows of every complete feed loaded so far."""
    empty = fd.empty_table(spark, MEMBER)
    if not store.exists(spark, f"{out_dir}/stop_times"):
        return empty
    return spark.read.schema(empty.schema).parquet(f"{out_dir}/stop_times").select(*empty.columns)


def feed_text_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed lines until drained and return the typed stop_times kept current per feed."""
    out_dir = run_folder(spark, "feed_text_stream_load")
    start_stop_times_stream(spark, f"{data_dir.rstrip('/')}/feed_text.parquet", out_dir).awaitTermination()
    return current_stop_times(spark, out_dir)
