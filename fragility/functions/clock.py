"""Timetable clock text (``H:MM:SS`` service time) as column expressions.

Service time counts from the start of the service day and may pass 24:00, so
it is kept as integer seconds, never as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more ASCII digits, then two 2-digit fields. \A and \z anchor the whole
# text: Java's "$" would accept a trailing newline.
CLOCK_PATTERN = r"\A[0-9]+:[0-9]{2}:[0-9]{2}\z"

DAY_SECONDS = 86400

# Clock windows (start inclusive, end exclusive) in seconds of the day.
AM = ("AM", 7 * 3600, 10 * 3600)
PM = ("PM", 16 * 3600, 19 * 3600)
WINDOWS = (AM, PM)


def is_clock(text: Column) -> Column:
    """True when ``text`` is well-formed clock text (range of fields not checked)."""
    return F.coalesce(text.rlike(CLOCK_PATTERN), F.lit(False))


# Hours with more digits can't be turned into seconds exactly.
_EXACT_DIGITS = 14


def _hours(text: Column) -> Column:
    """Hours as a number that can be turned into seconds, however many digits the text has.

    Longer numbers keep their hour of the day. Their day becomes a negative one drawn
    from its hash, so times of different days stay far apart.
    """
    digits = F.ltrim(text, F.lit("0"))
    # 10**k is 16 modulo 24 from k = 3 on, so leading digits count by their sum modulo 3.
    lead = F.substring(digits, F.lit(1), F.greatest(F.length(digits) - 30, F.lit(0)))
    share = F.length(F.regexp_replace(lead, "[^147]", "")) + 2 * F.length(F.regexp_replace(lead, "[^258]", ""))
    number = F.right(digits, F.lit(30)).try_cast("decimal(38,0)") + 16 * F.pmod(share, F.lit(3))
    hour = F.pmod(number, F.lit(24).cast("decimal(38,0)"))
    day = F.pmod(F.xxhash64(lead, number - hour), F.lit(2**44)) + 1
    return F.when(F.length(text) <= _EXACT_DIGITS, text.try_cast("bigint")).when(
        F.length(digits) <= _EXACT_DIGITS, F.concat(F.lit("0"), digits).try_cast("bigint")
    ).otherwise(hour.cast("bigint") - 24 * day)


def service_seconds(text: Column) -> Column:
    """``h*3600 + m*60 + s`` for well-formed clock text, else NULL. ``07:75:00`` is accepted."""
    h = _hours(F.split_part(text, F.lit(":"), F.lit(1)))
    m = F.split_part(text, F.lit(":"), F.lit(2)).try_cast("bigint")
    s = F.split_part(text, F.lit(":"), F.lit(3)).try_cast("bigint")
    return F.when(is_clock(text), h * 3600 + m * 60 + s)


def with_service_seconds(df: DataFrame, text: str, out: str = "sec") -> DataFrame:
    """``df`` with ``out`` = service seconds of clock column ``text`` (NULL when malformed).

    The same value as ``service_seconds``, computed with one split of the text
    instead of three: the split is a column of its own projection, used three
    times by the next one.
    """
    parts = df.select("*", is_clock(F.col(text)).alias("_ok"), F.split(F.col(text), ":").alias("_parts"))
    def field(i: int) -> Column:
        return F.get(F.col("_parts"), i).try_cast("bigint")

    return parts.withColumn(out, F.when(F.col("_ok"), _hours(F.get(F.col("_parts"), 0)) * 3600 + field(1) * 60 + field(2))).drop(
        "_ok", "_parts"
    )


def clock_class(text: Column) -> Column:
    """'null', 'invalid', 'same_day' (hour < 24) or 'next_day' for a clock text."""
    hour = F.split_part(text, F.lit(":"), F.lit(1)).try_cast("bigint")
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(~is_clock(text), F.lit("invalid"))
        .when(hour < 24, F.lit("same_day"))
        .otherwise(F.lit("next_day"))
    )


def window_spec(windows=WINDOWS) -> Column:
    """Array literal of ``struct(window, w_start, w_end)`` for the given windows."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("window"), F.lit(start).alias("w_start"), F.lit(end).alias("w_end"))
            for name, start, end in windows
        ]
    )


def windows_of(sec: Column, windows=WINDOWS) -> Column:
    """Names of the windows holding ``sec mod 86400``; one scan tags all windows."""
    tod = F.pmod(sec, F.lit(DAY_SECONDS))
    hits = F.filter(window_spec(windows), lambda w: (tod >= w["w_start"]) & (tod < w["w_end"]))
    return F.transform(hits, lambda w: w["window"])
