"""Raw feed text: decoding, record repair by quote parity, and typed loads.

Input is one row per physical line of a feed member: ``(feed, member,
line_no, line)`` with ``line`` the stored bytes without the newline. The
steps are:

1. ``decoded_lines``: UTF-8 text with undecodable bytes dropped and one
   trailing CR removed, plus per-line facts (quote parity, byte length,
   whether the bytes are valid UTF-8 or cp1253). Decoding runs in an
   Arrow-batched pandas UDF because Spark's own decoder substitutes rather
   than drops bad bytes and has no cp1253.
2. ``numbered_lines``: a line with an odd number of unescaped quotes
   toggles an open-quote state; a record ends at a line after which the state
   is closed. Record numbers are a running count, computed as a two-level
   prefix sum (within fixed chunks of lines, then over the chunks) so that
   no file has to be scanned by a single task.
3. ``records``: single-line records pass through untouched; only records
   spanning several lines (and the unclosed tail) are regrouped.
4. ``parse_member``: fields are split with standard CSV quoting, the first
   record is the header, conformed to canonical names; records become
   typed rows or rejects.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The members a feed archive is expected to hold.
EXPECTED_MEMBERS = [
    "agency.txt", "routes.txt", "trips.txt", "stops.txt",
    "calendar.txt", "calendar_dates.txt", "shapes.txt", "stop_times.txt",
]

# Header spellings (after conforming) mapped to canonical column names.
HEADER_SYNONYMS = {
    "tripid": "trip_id",
    "stopid": "stop_id",
    "stopsequence": "stop_sequence",
    "pickuptype": "pickup_type",
    "arrivaltime": "arrival_time",
    "departuretime": "departure_time",
    "dropoff_type": "drop_off_type",
    "drop_offtype": "drop_off_type",
}

_WEEK = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Canonical columns and types of each member's table.
MEMBER_TABLES = {
    "stop_times.txt": ("stop_times", [
        ("trip_id", "string"), ("arrival_time", "string"), ("departure_time", "string"), ("stop_id", "string"),
        ("stop_sequence", "bigint"), ("pickup_type", "bigint"), ("drop_off_type", "bigint"),
    ]),
    "stops.txt": ("stops", [
        ("stop_id", "string"), ("stop_code", "string"), ("stop_name", "string"), ("stop_lat", "double"),
        ("stop_lon", "double"), ("location_type", "bigint"), ("parent_station", "string"),
    ]),
    "trips.txt": ("trips", [
        ("route_id", "string"), ("service_id", "string"), ("trip_id", "string"), ("shape_id", "string"),
        ("direction_id", "bigint"), ("trip_headsign", "string"),
    ]),
    "routes.txt": ("routes", [
        ("route_id", "string"), ("agency_id", "string"), ("route_short_name", "string"),
        ("route_long_name", "string"), ("route_type", "bigint"), ("route_color", "string"),
    ]),
    "calendar.txt": ("calendar", [("service_id", "string")] + [(d, "bigint") for d in _WEEK]
                     + [("start_date", "string"), ("end_date", "string")]),
    "calendar_dates.txt": ("calendar_dates", [
        ("service_id", "string"), ("date", "string"), ("exception_type", "bigint"),
    ]),
    "shapes.txt": ("shapes", [
        ("shape_id", "string"), ("shape_pt_lat", "double"), ("shape_pt_lon", "double"),
        ("shape_pt_sequence", "bigint"), ("shape_dist_traveled", "double"),
    ]),
}

FILE_KEYS = ["feed", "member"]

# An integer field: optional sign and ASCII digits, nothing around them.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Lines per chunk of the two-level running count; a chunk is one window partition.
CHUNK_LINES = 1_000_000

@F.pandas_udf(T.StructType([
    T.StructField("text", T.StringType()), T.StructField("utf8", T.BooleanType()),
    T.StructField("cp1253", T.BooleanType()),
]))
def _decode(lines: pd.Series) -> pd.DataFrame:
    def valid(b: bytes, enc: str) -> bool:
        try:
            b.decode(enc)
            return True
        except UnicodeDecodeError:
            return False

    texts, utf8, cp = [], [], []
    for b in lines:
        t = b.decode("utf-8", "ignore")
        texts.append(t[:-1] if t.endswith("\r") else t)
        utf8.append(valid(b, "utf-8"))
        cp.append(valid(b, "cp1253"))
    return pd.DataFrame({"text": texts, "utf8": utf8, "cp1253": cp})


def split_row(text: str, delimiter: str = ",") -> list:
    """Fields of one CSV record: ``"`` quotes, ``""`` escapes a quote, empty fields are None.

    A field is quoted when it begins with a quote. After the closing quote its text
    goes on, bare, to the next delimiter; other quotes and line ends are ordinary text.
    """
    if text is None:
        return None
    if '"' not in text:
        return [f or None for f in text.split(delimiter)] if text else []
    fields, at = [], 0
    while True:
        quoted = ""
        if text.startswith('"', at):
            at, parts = at + 1, []
            while (end := text.find('"', at)) >= 0:
                parts.append(text[at:end])
                at = end + 1
                if not text.startswith('"', at):
                    break
                parts.append('"')
                at += 1
            else:
                parts.append(text[at:])
                at = len(text)
            quoted = "".join(parts)
        end = text.find(delimiter, at)
        fields.append(quoted + text[at : end if end >= 0 else None] or None)
        if end < 0:
            return fields
        at = end + len(delimiter)


@F.pandas_udf(T.StringType())
def decode_as(lines: pd.Series, encoding: pd.Series) -> pd.Series:
    """Bytes as text in the given encoding, undecodable bytes dropped, less one trailing carriage return."""
    return pd.Series([b.decode(e, "ignore").removesuffix("\r") for b, e in zip(lines, encoding)], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_fields(text: pd.Series, delimiter: pd.Series) -> pd.Series:
    """Vectorised ``split_row`` over a column of records and a column of delimiters."""
    return pd.Series([split_row(t, d) for t, d in zip(text, delimiter)], dtype=object)


def odd_quotes(text: Column) -> Column:
    """True when the count of ``"`` minus twice the count of ``""`` is odd."""
    return F.pmod(F.regexp_count(text, F.lit('"')) - 2 * F.regexp_count(text, F.lit('""')), F.lit(2)) == 1


def decoded_lines(feed_text: DataFrame) -> DataFrame:
    """``(feed, member, line_no, text, odd, nbytes, utf8, cp1253)`` per physical line."""
    d = feed_text.select("feed", "member", "line_no", F.length("line").alias("nbytes"), _decode("line").alias("d"))
    return d.select(
        "feed", "member", "line_no", F.col("d.text").alias("text"),
        odd_quotes(F.col("d.text")).cast("int").alias("odd"),
        "nbytes", F.col("d.utf8").alias("utf8"), F.col("d.cp1253").alias("cp1253"),
    )


def numbered_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Adds ``record_no`` (from 1 per file, header included), ``tail`` and ``single``.

    ``single`` marks a line that is a whole record by itself; ``tail`` marks
    lines after the last line that leaves the quote state closed.
    """
    c = lines.withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)))
    in_chunk = Window.partitionBy(*FILE_KEYS, "chunk").orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    # Parity after each line as if the chunk started closed; closed lines before it, likewise.
    c = c.withColumn("par", F.pmod(F.sum("odd").over(upto), F.lit(2)))
    c = c.withColumn("even_before", F.coalesce(F.sum((F.col("par") == 0).cast("int")).over(before), F.lit(0)))
    c = c.withColumn("rows_before", F.coalesce(F.count("*").over(before), F.lit(0)))

    per_chunk = c.groupBy(*FILE_KEYS, "chunk").agg(
        F.pmod(F.sum("odd"), F.lit(2)).alias("chunk_par"),
        F.count_if(F.col("par") == 0).alias("even_lines"),
        F.count("*").alias("n"),
    )
    prior = Window.partitionBy(*FILE_KEYS).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*FILE_KEYS)
    per_chunk = per_chunk.withColumn("enter_par", F.pmod(F.coalesce(F.sum("chunk_par").over(prior), F.lit(0)), F.lit(2)))
    per_chunk = per_chunk.withColumn(
        "closed_here", F.when(F.col("enter_par") == 0, F.col("even_lines")).otherwise(F.col("n") - F.col("even_lines"))
    )
    per_chunk = per_chunk.select(
        *FILE_KEYS, "chunk", "enter_par",
        F.coalesce(F.sum("closed_here").over(prior), F.lit(0)).alias("closed_prior"),
        F.sum("closed_here").over(whole).alias("closed_total"),
    )
    j = c.join(per_chunk, [*FILE_KEYS, "chunk"])
    closed_after = F.pmod(F.col("par") + F.col("enter_par"), F.lit(2)) == 0
    closed_in_chunk_before = F.when(F.col("enter_par") == 0, F.col("even_before")).otherwise(
        F.col("rows_before") - F.col("even_before")
    )
    record_no = F.col("closed_prior") + closed_in_chunk_before + 1
    return j.select(
        *FILE_KEYS, "line_no", "text", "odd", "nbytes", "utf8", "cp1253",
        record_no.cast("bigint").alias("record_no"),
        (record_no > F.col("closed_total")).alias("tail"),
        (closed_after & (F.col("odd") == 0)).alias("single"),
    )


def records(numbered: DataFrame, with_tail: bool = True) -> DataFrame:
    """``(feed, member, record_no, first_line, last_line, tail, record)``.

    A record's lines are joined with a newline, the tail's with spaces. Only
    multi-line records and the tail are regrouped; the rest pass through.
    """
    single = numbered.filter(F.col("single")).select(
        *FILE_KEYS, "record_no", F.col("line_no").alias("first_line"), F.col("line_no").alias("last_line"),
        F.lit(False).alias("tail"), F.col("text").alias("record"),
    )
    multi = numbered.filter(~F.col("single"))
    if not with_tail:
        multi = multi.filter(~F.col("tail"))
    grouped = multi.groupBy(*FILE_KEYS, "record_no").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max("tail").alias("tail"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
    )
    texts = F.transform("parts", lambda p: p["text"])
    grouped = grouped.select(
        *FILE_KEYS, "record_no", "first_line", "last_line", "tail",
        F.when(F.col("tail"), F.array_join(texts, " ")).otherwise(F.array_join(texts, "\n")).alias("record"),
    )
    return single.unionByName(grouped)


def conform_name(name: Column, synonyms: dict | None = HEADER_SYNONYMS) -> Column:
    """Header name to canonical form: no leading BOM, outer spaces or quotes; ``_`` for space and hyphen; lower case."""
    n = F.regexp_replace(name, "^\ufeff", "")
    n = F.regexp_replace(n, r"(?U)^\s+|\s+$", "")
    n = F.regexp_replace(n, '^"+|"+$', "")
    n = F.lower(F.regexp_replace(n, "[ -]", "_"))
    if synonyms:
        mapping = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
        n = F.coalesce(F.try_element_at(mapping, n), n)
    return n


def split_records(recs: DataFrame, synonyms: dict | None = HEADER_SYNONYMS) -> DataFrame:
    """Records with ``fields``; the header record is joined back to every record as ``header``."""
    parsed = recs.withColumn("fields", split_fields(F.col("record"), F.lit(",")))
    headers = parsed.filter(F.col("record_no") == 1).select(
        *FILE_KEYS,
        F.transform(
            "fields", lambda x: conform_name(F.coalesce(x, F.lit("")), synonyms)
        ).alias("header"),
    )
    return parsed.filter(F.col("record_no") > 1).join(headers, FILE_KEYS, "left")


def typed_fields(columns: list[tuple[str, str]]):
    """Per canonical column: the field at its header position, and whether an integer field is bad."""
    values, bad = [], []
    for name, typ in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        if typ == "string":
            values.append(raw.alias(name))
        else:
            v = raw.try_cast(typ) if typ != "bigint" else F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(typ))
            values.append(v.alias(name))
            if typ == "bigint":
                bad.append(raw.isNotNull() & v.isNull())
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    return values, any_bad


def rejection(any_bad: Column) -> Column:
    """Why a record of ``split_records`` is set aside, or NULL: too many fields, else a bad integer."""
    return F.when(F.size("fields") > F.size("header"), "too_many_fields").when(any_bad, "bad_integer")


def parse_member(split: DataFrame, member: str, synonyms_used: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows ``(feed, <columns>)`` and rejects of one member, from ``split_records`` output.

    A record is rejected when it has more fields than its header or an
    integer column holds non-integer text; missing trailing fields are NULL.
    """
    _, columns = MEMBER_TABLES[member]
    values, any_bad = typed_fields(columns)
    rows = split.filter(F.col("member") == member)
    screened = rows.select("feed", "member", "first_line", "last_line", "record", rejection(any_bad).alias("reason"), *values)
    ok = screened.filter(F.col("reason").isNull()).select("feed", *[n for n, _ in columns])
    rejected = screened.filter(F.col("reason").isNotNull()).select(
        "feed", "member", "first_line", "last_line", "reason", "record"
    )
    return ok, rejected


def member_records(feed_text: DataFrame, members: list[str] | None = None, with_tail: bool = False) -> DataFrame:
    """Records of the given members (all when None), tail excluded unless asked for."""
    src = feed_text if members is None else feed_text.filter(F.col("member").isin(members))
    return records(numbered_lines(decoded_lines(src)), with_tail=with_tail)


def empty_table(spark, member: str) -> DataFrame:
    """Empty typed table of a member, with its ``feed`` column."""
    _, columns = MEMBER_TABLES[member]
    ddl = ", ".join(["feed string"] + [f"{n} {t}" for n, t in columns])
    return spark.createDataFrame([], ddl)
