"""Recovery headway gap: how much longer observed headways run than scheduled ones during events.

For each (region, clock window, date, feed, route, stop) the median observed
gap between consecutive arrivals is compared with the median scheduled gap of
the services running that date; the indicator is the median, over the pairs
on an event's dates, of the positive part of observed minus scheduled.
Both sides are ordinary grouped medians of windowed gaps, so the comparison
is an equi-join on those keys and the event is a join on (region, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.functions.stats import exact_median

STOP_KEYS = ["region_id", "window", "d", "mode", "route_id", "stop_id"]

RECOVERY_CODE = "T3_RECOVERY_HEADWAY_GAP"


def recovery_gap(observed: DataFrame, scheduled: DataFrame, event_days: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Median positive excess (minutes) of observed over scheduled median gaps per event and region.

    ``observed`` and ``scheduled`` are ``STOP_KEYS + [med_sec]``; ``event_days`` is
    ``(event_code, region_id, d)``. ``scheduled`` may have ``pattern`` in place of the
    date where ``observed`` has both. Pairs lacking either side are left out.
    Returns ``(event_code, region_id, pairs, value_raw)``, split further by the stop keys in ``by``.
    """
    keys = [key for key in [*STOP_KEYS, "pattern"] if key in scheduled.columns]
    pairs = observed.select(*{*STOP_KEYS, *keys}, F.col("med_sec").alias("obs")).join(
        scheduled.select(*keys, F.col("med_sec").alias("sched")), keys
    )
    excess = pairs.select("region_id", "d", *(by or []), F.greatest(F.col("obs") - F.col("sched"), F.lit(0.0)).alias("excess"))
    during = excess.join(event_days.select("event_code", "region_id", "d"), ["region_id", "d"])
    return during.groupBy("event_code", "region_id", *(by or [])).agg(
        F.count("*").alias("pairs"), (exact_median("excess") / 60.0).alias("value_raw")
    )
