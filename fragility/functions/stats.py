"""Statistics helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(col: Column | str) -> Column:
    """Exact median, linearly interpolated between the two middle values.

    Spark's ``percentile`` keeps a count per distinct value, so its buffer is
    bounded by the number of distinct values (at most 3,600 for headway gaps),
    and it aggregates partially before the shuffle.
    """
    return F.percentile(col, F.lit(0.5))


def exact_quantiles(col: Column | str, qs: list[float]) -> Column:
    """Array of exact interpolated quantiles (value at ``q*(n-1)`` of the sorted list)."""
    return F.percentile(col, F.array(*[F.lit(q) for q in qs]))


def round2(col: Column) -> Column:
    """Round half-up to 2 decimals (on the shortest decimal text of the double)."""
    return F.round(col, 2)


def capped_norm(raw: Column, cap: float) -> Column:
    """``min(raw / cap, 1)``; NULL stays NULL (``least`` alone would turn NULL into 1)."""
    return F.when(raw.isNotNull(), F.least(raw / F.lit(float(cap)), F.lit(1.0)))


def dow_sunday0(d: Column) -> Column:
    """Weekday number with Sunday = 0."""
    return (F.dayofweek(d) - 1).cast("int")
