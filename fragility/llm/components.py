"""Groups of linked items, and bounded tiles for comparing the members of a group.

Neither ever holds a whole group in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.storage import stored


def tiles(rows: DataFrame, key: str, order: str, most_rows: int) -> DataFrame:
    """``rows`` dealt so that any two rows of equal ``key`` meet in at least one tile.

    Adds tile_a and tile_b. The rows of a key are cut by a hash of ``order`` into
    parts of about ``most_rows``; each pair of parts has a tile, and each part with
    itself. A row goes to as many tiles as its key has parts.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parts = stored(counts.where(F.col("n") > most_rows).select(F.col(key).alias("full"), F.ceil(F.col("n") / most_rows).cast("int").alias("parts")), "tile-parts")
    cut = rows.join(parts, F.col(key) == F.col("full"), "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64(order, F.lit(11)), F.col("parts")).cast("int")
    return (
        cut.withColumn("tile_part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("tile_a", F.least("tile_part", "other"))
        .withColumn("tile_b", F.greatest("tile_part", "other"))
        .drop("full", "parts", "other")
    )


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The lowest number that each of ``n`` items reaches by the links a-b, going on from ``labels``."""
    labels = np.arange(n) if labels is None else labels
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, shorter := new[new]):
            new = shorter
        if np.array_equal(new, labels):
            return labels
        labels = new


def components(links: DataFrame) -> DataFrame:
    """node and component, its lowest node, for every node of ``links`` (a long, b long).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest one it sees, then its smaller ones. Each
    keeps all nodes connected and leaves no more links than before. Every round is written as a table.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(ordered, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).select(F.col("a").alias("node"), "low"), "lowest")
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(larger.distinct(), "links")
        lowest = stored(links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node"), "lowest")
        smaller = links.join(lowest, F.col("a") == F.col("node")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(lowest.select("node", "low")).distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
