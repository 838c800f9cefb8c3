"""Raw feed jobs: record repair, typed loads, member profiles and parse reports.

All jobs read ``feed_text`` (one row per physical line of each feed member)
and are pure DataFrame plans; ``write_feed_tables`` is the separate step that
stores the typed tables, rejects and the load report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragility.operators import headway as hw
from fragility.operators.spatial import stop_region_assignment
from fragility.session import checkpointed
from fragility.sources import feeds as fd
from fragility.sources import store
from fragility.sources.tables import Tables

QUARANTINE_COLUMNS = ["feed", "member", "first_line", "last_line", "reason", "record"]

# Plain decimal notation, optional exponent, optional surrounding white space.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _feed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).feed_text.select("feed", "member", "line_no", "line")


def feed_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical CSV records rebuilt by quote parity, with their line spans; the unclosed tail as one row."""
    numbered = fd.numbered_lines(fd.decoded_lines(_feed_text(spark, data_dir)))
    return fd.records(numbered, with_tail=True).select(
        "feed", "member", "record_no", "first_line", "last_line", "tail", "record"
    )


def stop_times_rows(feed_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed stop_times rows and rejected records of every feed in ``feed_text``."""
    split = fd.split_records(fd.member_records(feed_text, ["stop_times.txt"]))
    return fd.parse_member(split, "stop_times.txt")


def feed_stop_times_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed, typed stop_times rows of each raw feed (rejected records left out)."""
    rows, _ = stop_times_rows(_feed_text(spark, data_dir))
    return rows


def stops_rows(feed_text: DataFrame) -> DataFrame:
    """Stops of every feed in ``feed_text`` with both coordinates parsable as decimals, and their points."""
    split = fd.split_records(fd.member_records(feed_text, ["stops.txt"]), synonyms=None)
    values, _ = fd.typed_fields([("stop_id", "string"), ("stop_name", "string"),
                                 ("stop_lat", "string"), ("stop_lon", "string")])
    _, any_bad = fd.typed_fields(fd.MEMBER_TABLES["stops.txt"][1])
    s = split.filter(fd.rejection(any_bad).isNull()).select("feed", *values)
    ok = F.coalesce(F.col("stop_lat").rlike(DECIMAL_PATTERN) & F.col("stop_lon").rlike(DECIMAL_PATTERN), F.lit(False))
    lat = F.trim(F.col("stop_lat")).cast("double")
    lon = F.trim(F.col("stop_lon")).cast("double")
    return s.filter(ok).select(
        "feed", "stop_id", "stop_name", lat.alias("stop_lat"), lon.alias("stop_lon"),
        F.struct(lon.alias("lon"), lat.alias("lat")).alias("point"),
    )


def feed_stops_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of each raw feed with both coordinates, and their points (rejected records left out)."""
    return stops_rows(_feed_text(spark, data_dir))


def route_headways(feed_text: DataFrame, areas: DataFrame) -> DataFrame:
    """Median gap per (region, window, feed, route) on the timetables inside ``feed_text``."""
    calls, _ = stop_times_rows(feed_text)
    trips, _ = fd.parse_member(fd.split_records(fd.member_records(feed_text, ["trips.txt"])), "trips.txt")
    stops = stops_rows(feed_text).select(F.col("feed").alias("mode"), "stop_id", "stop_lat", "stop_lon")
    known = trips.filter(F.col("route_id").isNotNull()).withColumnRenamed("feed", "mode").dropDuplicates(["mode", "trip_id", "route_id"])
    windowed = hw.calls(calls.withColumnRenamed("feed", "mode"), known, stop_region_assignment(stops, areas))
    return hw.route_medians(hw.gaps(windowed, [*hw.ROUTE_KEYS, "stop_id"]), hw.ROUTE_KEYS)


def raw_feed_route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route headways of every further feed straight from its raw files, to compare new feeds with the loaded ones."""
    found = route_headways(_feed_text(spark, data_dir), Tables(spark, data_dir).admin_areas)
    return found.select(F.col("region_id").cast("int"), "window", F.col("mode").alias("feed"), "route_id", F.col("med_sec").cast("double"), "n_gaps")


def feed_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and expected member: presence, size, encoding guess, delimiter, header width, odd-quote lines."""
    lines = fd.decoded_lines(_feed_text(spark, data_dir))
    data_line = F.col("line_no") > 1
    stats = lines.groupBy(*fd.FILE_KEYS).agg(
        F.count("*").alias("lines"),
        (F.sum("nbytes") + F.count("*") - 1).alias("bytes"),
        F.bool_and("utf8").alias("all_utf8"),
        F.bool_and("cp1253").alias("all_cp1253"),
        F.count_if(data_line & (F.col("odd") == 1)).alias("odd_quote_lines"),
        F.min(F.when(data_line & (F.col("odd") == 1), F.col("line_no") - 1)).alias("first_odd_line"),
    )
    header = lines.filter(F.col("line_no") == 1).select(*fd.FILE_KEYS, "text")
    counts = [F.regexp_count(F.col("text"), F.lit(d)) for d in (",", ";", "\t")]
    delim = (
        F.when((counts[0] >= counts[1]) & (counts[0] >= counts[2]), F.lit(","))
        .when(counts[1] >= counts[2], F.lit(";"))
        .otherwise(F.lit("\t"))
    )
    header = header.withColumn("delimiter", delim).withColumn(
        "header_columns", F.size(fd.split_fields(F.col("text"), F.col("delimiter"))).cast("int")
    )
    feeds = lines.select("feed").distinct()
    expected = feeds.withColumn("member", F.explode(F.array(*[F.lit(m) for m in fd.EXPECTED_MEMBERS])))
    out = expected.join(stats, fd.FILE_KEYS, "left").join(header.drop("text"), fd.FILE_KEYS, "left")
    enc = F.when(F.col("lines").isNotNull(), _guessed_encoding(F.col("all_utf8"), F.col("all_cp1253")))
    return out.select(
        "feed", "member", F.col("lines").isNotNull().alias("present"), F.col("bytes").cast("bigint"),
        enc.alias("encoding"), F.col("lines").cast("bigint"), "delimiter", "header_columns",
        F.col("odd_quote_lines").cast("bigint"), F.col("first_odd_line").cast("bigint"),
    )


def _screened(feed_text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(numbered lines, data records with the ``reason`` they are rejected for, if any) of every member."""
    numbered = fd.numbered_lines(fd.decoded_lines(feed_text))
    split = fd.split_records(fd.records(numbered, with_tail=False))
    bad = F.lit(False)
    for member, (_, columns) in fd.MEMBER_TABLES.items():
        _, any_bad = fd.typed_fields(columns)
        bad = F.when(F.col("member") == member, any_bad).otherwise(bad)
    return numbered, split.withColumn("reason", fd.rejection(bad))


def feed_archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected records of every feed member, with the reason and the lines they span."""
    _, screened = _screened(_feed_text(spark, data_dir))
    return screened.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _guessed_encoding(utf8: F.Column, cp1253: F.Column) -> F.Column:
    return F.when(~utf8 & cp1253, "cp1253").otherwise("utf-8")


def _suspect_and_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines (position 0) and data lines with an odd number of quotes, decoded as their member's encoding."""
    raw = _feed_text(spark, data_dir)
    members = fd.decoded_lines(raw).groupBy(*fd.FILE_KEYS).agg(
        F.min("line_no").alias("header_line"),
        _guessed_encoding(F.bool_and("utf8"), F.bool_and("cp1253")).alias("encoding"),
    )
    # Quotes are ASCII, so each byte shown as one character tells their number in any of the encodings.
    odd = F.regexp_count(F.decode("line", "ISO-8859-1"), F.lit('"')) % 2 == 1
    lines = raw.filter(odd | (F.col("line_no") <= 1)).join(members, fd.FILE_KEYS)
    position = F.col("line_no") - F.col("header_line")
    return lines.filter(odd | (position == 0)).select(
        *fd.FILE_KEYS, "line_no", position.alias("position"), fd.decode_as("line", "encoding").alias("text")
    )


def feed_suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line with unbalanced quotes, its position among the member's data lines, and its text."""
    return _suspect_and_header_lines(spark, data_dir).filter(F.col("position") > 0)


def write_suspect_lines(spark: SparkSession, data_dir: str, root: str) -> str:
    """Each member's suspect lines below its header, one text file a member, as the next snapshot of ``root``."""
    path = f"{root.rstrip('/')}/{store.next_snapshot(spark, root)}"
    lines = checkpointed(_suspect_and_header_lines(spark, data_dir))
    damaged = lines.filter(F.col("position") > 0).select(*fd.FILE_KEYS).distinct()
    (
        lines.join(damaged, fd.FILE_KEYS, "left_semi").repartition(*fd.FILE_KEYS)
        .sortWithinPartitions(*fd.FILE_KEYS, "line_no").select(*fd.FILE_KEYS, "text")
        .write.mode("errorifexists").partitionBy(*fd.FILE_KEYS).text(path)
    )
    return path


def feed_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per present feed member: lines, header width, records loaded and rejected, tail lines dropped."""
    numbered, screened = _screened(_feed_text(spark, data_dir))
    per_file = numbered.groupBy(*fd.FILE_KEYS).agg(
        F.count("*").alias("lines"), F.count_if(F.col("tail")).alias("lines_dropped")
    )
    header_width = fd.records(numbered.filter(F.col("record_no") == 1), with_tail=False).select(
        *fd.FILE_KEYS, F.size(fd.split_fields(F.col("record"), F.lit(","))).cast("int").alias("header_columns")
    )
    loads = screened.groupBy(*fd.FILE_KEYS).agg(
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"), F.count("reason").alias("rows_rejected")
    )
    out = per_file.join(header_width, fd.FILE_KEYS, "left").join(loads, fd.FILE_KEYS, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "feed", "member", F.col("lines").cast("bigint"), "header_columns",
        F.coalesce(F.col("rows_loaded"), zero).alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), zero).alias("rows_rejected"),
        F.col("lines_dropped").cast("bigint"),
    )


def write_feed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load every member of every feed in ``data_dir``'s feed_text into typed tables below ``out_dir``.

    One table per known member (``stop_times``, ``stops``, ...), records of
    other members in ``other_records``, rejected ones in ``quarantine``. Every
    load writes a snapshot of its own and ``load_report`` last. Readers take
    each feed from its newest load with a finished report, so a load replaces
    all that its feeds held before, other feeds stay, and a load that stopped
    half-way does not count. Returns the load report.
    """
    _, screened = _screened(_feed_text(spark, data_dir))
    screened = checkpointed(screened)
    good = screened.filter(F.col("reason").isNull())
    tables = {
        table: good.filter(F.col("member") == member).select("feed", *fd.typed_fields(columns)[0])
        for member, (table, columns) in fd.MEMBER_TABLES.items()
    }
    tables["other_records"] = good.filter(~F.col("member").isin(list(fd.MEMBER_TABLES))).select(
        "feed", "member", "first_line", "last_line", "record"
    )
    tables["quarantine"] = screened.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    tables["load_report"] = feed_archive_load(spark, data_dir)
    snapshot = store.next_snapshot(spark, *[f"{out_dir}/{name}" for name in tables])
    for name, rows in tables.items():
        rows.write.mode("errorifexists").partitionBy("feed").parquet(f"{out_dir}/{name}/{snapshot}")
    return spark.read.schema(tables["load_report"].schema).parquet(f"{out_dir}/load_report/{snapshot}")


def _stored_rows(spark: SparkSession, out_dir: str, table: str, ddl: str) -> DataFrame:
    """Rows of a feed table from each feed's newest finished load."""
    finished = [int(name.split("=")[1]) for name in store.finished_snapshots(spark, f"{out_dir}/load_report")]
    if not finished:
        return spark.createDataFrame([], ddl)

    def read(name: str, columns: str) -> DataFrame:
        rows = spark.read.schema(f"{columns}, snapshot int").parquet(f"{out_dir}/{name}")
        return rows.filter(F.col("snapshot").isin(finished))

    newest = read("load_report", "feed string").groupBy("feed").agg(F.max("snapshot").alias("snapshot"))
    return read(table, ddl).join(newest, ["feed", "snapshot"], "left_semi").drop("snapshot")


def read_feed_table(spark: SparkSession, out_dir: str, member: str) -> DataFrame:
    """A stored member table with its declared types; empty but typed when nothing was stored."""
    table, columns = fd.MEMBER_TABLES[member]
    return _stored_rows(spark, out_dir, table, ", ".join(["feed string"] + [f"{n} {t}" for n, t in columns]))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored rejected records of each feed's newest load."""
    ddl = "feed string, member string, first_line long, last_line long, reason string, record string"
    return _stored_rows(spark, out_dir, "quarantine", ddl)


def feed_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed member: outcome and shape of three parse policies.

    * strict: every data record fits the header and no quote is left open;
      rows = data records.
    * skip_bad: records with more fields than the header are skipped; fails
      only on an unclosed quote at the end; rows = records kept.
    * no_quoting: each physical line is a record split on bare commas; fails
      when a data line has more fields than the header line.
    Failed policies have NULL rows.
    """
    feed_text = _feed_text(spark, data_dir)
    numbered = fd.numbered_lines(fd.decoded_lines(feed_text))
    recs = fd.records(numbered, with_tail=False).withColumn("fields", fd.split_fields(F.col("record"), F.lit(",")))
    per_rec = recs.groupBy(*fd.FILE_KEYS).agg(
        F.max(F.when(F.col("record_no") == 1, F.size("fields"))).alias("header_columns"),
        F.count_if(F.col("record_no") > 1).alias("records"),
        F.max(F.when(F.col("record_no") > 1, F.size("fields"))).alias("widest"),
    )
    over = recs.join(per_rec.select(*fd.FILE_KEYS, "header_columns"), fd.FILE_KEYS).groupBy(*fd.FILE_KEYS).agg(
        F.count_if((F.col("record_no") > 1) & (F.size("fields") > F.col("header_columns"))).alias("too_wide")
    )
    bare = numbered.select(*fd.FILE_KEYS, "line_no", "tail", F.size(F.split(F.col("text"), ",", -1)).alias("w"))
    bare_stats = bare.groupBy(*fd.FILE_KEYS).agg(
        F.max(F.when(F.col("line_no") == 1, F.col("w"))).alias("bare_header"),
        F.max(F.when(F.col("line_no") > 1, F.col("w"))).alias("bare_widest"),
        F.count_if(F.col("line_no") > 1).alias("bare_rows"),
        F.count_if(F.col("tail")).alias("tail_lines"),
    )
    j = per_rec.join(over, fd.FILE_KEYS).join(bare_stats, fd.FILE_KEYS)
    strict_ok = (F.col("tail_lines") == 0) & (F.col("too_wide") == 0)
    skip_ok = F.col("tail_lines") == 0
    bare_ok = F.coalesce(F.col("bare_widest") <= F.col("bare_header"), F.lit(True))
    return j.select(
        "feed", "member", F.col("header_columns").cast("int"),
        strict_ok.alias("strict_ok"), F.when(strict_ok, F.col("records")).alias("strict_rows"),
        skip_ok.alias("skip_bad_ok"), F.when(skip_ok, F.col("records") - F.col("too_wide")).alias("skip_bad_rows"),
        F.col("too_wide").alias("skipped_records"),
        bare_ok.alias("no_quoting_ok"), F.when(bare_ok, F.col("bare_rows")).alias("no_quoting_rows"),
        F.col("bare_header").cast("int").alias("no_quoting_columns"),
    )
