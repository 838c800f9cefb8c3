"""Near-duplicate embeddings by exact cosine, with most of the work on few dimensions.

Unit vectors with cosine t or more lie at most sqrt(2 - 2t) apart. A grid of
that width over the two leading principal components brings any such pair into
the same or a neighbouring cell; cells of any size are compared in bounded
tiles. Every vector travels to as many tiles as its cell has parts, so parts are
as large as a task's memory allows, and a tile is compared block by block. A
block adds up products in order of the components' variance. After a slice of
dimensions, the norms of what is left bound the rest of every product, and
vectors that can't reach the threshold any more are left out. What remains is
checked in double precision on the original vectors.

The rotation is fitted on at most ``SAMPLE`` vectors and only affects speed.

Defined results for odd rows: vectors that are null, empty, zero or not finite
link with nothing, and so do vectors of different lengths; equal vectors are
compared once; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.components import components, lowest_linked, tiles
from fragility.llm.storage import stored

SAMPLE = 10_000
# A part of a tile has at most so many vectors, and fewer when they are long: at most so many numbers.
TILE_ROWS = 1 << 15
TILE_VALUES = 1 << 21
CHUNK_ROWS = 512
CHUNK_COLUMNS = 2048
SLICE = 16
PAIRS = 1 << 16
FORWARD = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Scaled to length 1; first by the largest component, so that squares neither overflow nor vanish."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def close_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Blocks of pairs (i from ``left``, j from ``right``) with cosine at or above ``threshold``.

    ``vectors`` are unit vectors in double precision, columns in order of variance.
    """
    short = vectors.astype(np.float32)
    rest = np.sqrt(np.maximum(0, 1 - np.cumsum(vectors**2, axis=1))).astype(np.float32)
    floor = np.float32(threshold - 1e-5)
    for at in range(0, len(left), CHUNK_ROWS):
        for begin in range(0, len(right), CHUNK_COLUMNS):
            rows, columns = left[at : at + CHUNK_ROWS], right[begin : begin + CHUNK_COLUMNS]
            total, start, end = np.zeros((len(rows), len(columns)), np.float32), 0, SLICE
            while len(columns):
                total += short[rows, start:end] @ short[columns, start:end].T
                if end >= short.shape[1]:
                    break
                alive = (total + rest[rows, end - 1][:, None] * rest[columns, end - 1] >= floor).any(axis=0)
                # Where a slice rules out nothing, further tests cost more than they save.
                start, end = end, short.shape[1] if alive.all() else end + SLICE
                columns, total = columns[alive], total[:, alive]
            i, j = np.nonzero(total >= floor)
            for k in range(0, len(i), PAIRS):
                a, b = rows[i[k : k + PAIRS]], columns[j[k : k + PAIRS]]
                near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
                yield a[near], b[near]


def _compare(rotation: np.ndarray, threshold: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit(np.stack(rows["embedding"].to_numpy()).astype(np.float64)) @ rotation
        part, home = rows["tile_part"].to_numpy(), rows["home"].to_numpy()
        copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
        at, n = np.arange(len(rows)), len(rows)
        first, second = part == key[3], part == key[4]
        # Two visitors of a cell meet elsewhere; within a part, each pair is taken in one order.
        jobs = [(at[first & home], at[second & home]), (at[first & home], at[second & ~home])]
        if key[3] != key[4]:
            jobs.append((at[first & ~home], at[second & home]))
        links, labels = np.zeros(n), at
        for number, (left, right) in enumerate(jobs):
            for a, b in close_pairs(vectors, left, right, threshold) if len(left) and len(right) else ():
                if number == 0 and key[3] == key[4]:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                labels = lowest_linked(n, a, b, labels)
        linked = links > 0
        return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "low": nodes[labels[linked]]})

    return run


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns in falling order of the spread that they explain."""
    values, axes = np.linalg.eigh(vectors.T @ vectors)
    return axes[:, np.argsort(-values)]


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``rows`` (vec_id, embedding)."""
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    digest = F.when(F.coalesce(usable, F.lit(False)), F.unhex(F.sha2(F.concat_ws(",", F.col("embedding").cast("array<string>")), 256)))
    every = rows.select(F.col("vec_id").cast("long"), "embedding", digest.alias("digest"))
    found = stored(every.select("vec_id", "digest"), "vector-digests")
    distinct = stored(
        every.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
        .where("node is not null").withColumn("size", F.size("embedding")), "distinct-vectors"
    )
    links = None
    for size in sorted(r["size"] for r in distinct.select("size").distinct().collect()):
        own = distinct.where(F.col("size") == size)
        share = min(1.0, SAMPLE / own.count())
        sample = own.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toPandas()["embedding"]
        rotation = principal_axes(unit(np.stack(sample).astype(np.float64))) if len(sample) else np.eye(size)
        one = _links(own, rotation, threshold)
        links = one if links is None else links.union(one)
    if links is None:
        return found.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = stored(links, "vector-links")
    groups = components(links.select(F.col("node").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "member")
    totals = links.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "linked")
    nodes = distinct.select("digest", "node", "copies").join(groups, F.col("node") == F.col("member"), "left").join(totals, F.col("node") == F.col("linked"), "left")
    named = stored(nodes.select(
        F.col("digest").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    ), "vector-groups")
    return found.join(named, F.col("digest") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def _links(distinct: DataFrame, rotation: np.ndarray, threshold: float) -> DataFrame:
    """node, links and the lowest linked node, from each tile."""
    width = math.sqrt(2 - 2 * threshold) + 1e-6

    def place(batches):
        for batch in batches:
            leading = unit(np.stack(batch["embedding"].to_numpy()).astype(np.float64)) @ rotation[:, :2]
            cells = np.floor(leading / width).astype(int)
            yield batch.assign(x=cells[:, 0], y=cells[:, 1] if cells.shape[1] > 1 else 0)

    placed = distinct.select("node", "copies", "embedding").mapInPandas(place, "node long, copies long, embedding array<float>, x int, y int")
    steps = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in FORWARD])
    sent = placed.withColumn("step", F.explode(steps)).select(
        "node", "copies", "embedding", F.struct((F.col("x") + F.col("step.dx")).alias("x"), (F.col("y") + F.col("step.dy")).alias("y")).alias("cell"),
        ((F.col("step.dx") == 0) & (F.col("step.dy") == 0)).alias("home"),
    )
    dealt = tiles(sent, "cell", "node", max(1, min(TILE_ROWS, TILE_VALUES // len(rotation)))).withColumns({"x": F.col("cell.x"), "y": F.col("cell.y"), "size": F.lit(len(rotation))})
    return dealt.groupBy("size", "x", "y", "tile_a", "tile_b").applyInPandas(_compare(rotation, threshold), "node long, links long, low long")
