"""Exact deduplication against an index of text digests seen before.

The index is a minimal perfect hash, cut into shards by digest. Each shard
places its n digests in n slots, level by level: a digest takes its bit at the
first level where no other digest hashes to the same bit, and the rank of that
bit is its slot. A slot holds the whole 32-byte digest, the id of the document
that stays and the number of copies. A look-up compares the whole digest with
the slot's, so texts that the index lacks are told apart for certain; these are
then grouped among themselves.

Defined results for odd rows: a null text equals the empty text; a null id is
smaller than any other; rows that repeat both id and text are copies of one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.llm.storage import shuffle_partitions, stored

DIGEST_BYTES = 32
BITS_PER_KEY = 1.5
DIGESTS_PER_SHARD = 50_000
INDEX_SCHEMA = "shard int, level_bits array<int>, bits binary, digests binary, winners array<long>, copies array<long>"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (its first 16 bytes as two numbers) falls among ``size`` bits of a level."""
    h = keys[:, 0] + np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) ^ keys[:, 1]
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return ((h ^ (h >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view(np.uint64)


def build_slots(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, all levels' bits, and the slot of each of the distinct digests."""
    keys, left = _keys(digests), np.arange(len(digests))
    sizes, bits, places, offset = [], [], np.zeros(len(digests), np.int64), 0
    while len(left):
        size = int(len(left) * BITS_PER_KEY) + 1
        at = _positions(keys[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        places[left[placed]] = offset + at[placed]
        left = left[~placed]
        sizes.append(size)
        bits.append(alone)
        offset += size
    bits = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[places] if len(digests) else places


def find_slots(sizes: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The slot each digest would have; -1 for those that fit no level. Others may still be strangers."""
    keys, left, offset = _keys(digests), np.arange(len(digests)), 0
    rank, slots = np.cumsum(bits) - 1, np.full(len(digests), -1, np.int64)
    for level, size in enumerate(sizes):
        at = offset + _positions(keys[left], level, size)
        hit = bits[at]
        slots[left[hit]] = rank[at[hit]]
        left = left[~hit]
        offset += size
    return slots


def _matrix(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    digests = _matrix(rows["digest"])
    sizes, bits, slots = build_slots(digests)
    order = np.argsort(slots)
    return pd.DataFrame({
        "shard": [key[0]], "level_bits": [sizes], "bits": [np.packbits(bits).tobytes()],
        "digests": [digests[order].tobytes()],
        "winners": [rows["winner"].astype("Int64").iloc[order].astype(object).where(lambda x: x.notna(), None).tolist()],
        "copies": [rows["copies"].to_numpy()[order].tolist()],
    })


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The sharded index over all distinct digests of ``history`` (digest binary, doc_id long); the largest id of equal ones wins."""
    winners = (
        history.groupBy("digest")
        .agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies"))
        .withColumn("shard", _shard(shards))
    )
    return stored(winners.groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA), "digest-index")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def _look_up(rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    found = pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "digest": rows["digest"]})
    found["winner"], found["copies"] = pd.array([None] * len(rows), "Int64"), pd.array([None] * len(rows), "Int64")
    if len(index) and len(rows):
        shard, digests = index.iloc[0], _matrix(rows["digest"])
        sizes = list(shard["level_bits"])
        bits = np.unpackbits(np.frombuffer(shard["bits"], np.uint8))[: sum(sizes)].astype(bool)
        slots = find_slots(sizes, bits, digests)
        held = np.frombuffer(shard["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
        same = (slots >= 0) & (held[slots] == digests).all(axis=1)
        winners = pd.array(shard["winners"], "Int64") if len(held) else []
        found.loc[same, "winner"] = winners[slots[same]]
        found.loc[same, "copies"] = np.asarray(shard["copies"])[slots[same]]
    return found


def look_up(rows: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``rows`` (doc_id, digest) with winner and copies from the index, null for texts that it lacks.

    A shard that gets many rows (one text may make up a third of a corpus) is
    dealt to several tasks, each with a copy of the shard.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("shard", _shard(shards))
    counts = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    per_task = max(1, rows.count() // max(shards, 4 * shuffle_partitions(spark)))
    parts = stored(counts.select("shard", F.ceil(F.col("n") / (2 * per_task)).cast("int").alias("parts")), "shard-parts")
    dealt = rows.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")).drop("parts")
    every_part = parts.select("shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    copies = index.join(every_part, "shard")
    return (
        dealt.groupBy("shard", "part")
        .cogroup(copies.groupBy("shard", "part"))
        .applyInPandas(_look_up, "doc_id long, digest binary, winner long, copies long")
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    Half of the documents, chosen by hash, are the history, and all their digests are
    indexed. Every document is looked up. New ones that the index knows join the group of
    their slot; new ones that it lacks are grouped among themselves.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")), "digests")
    is_new = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(2)) == 1
    shards = max(4 * shuffle_partitions(docs.sparkSession), rows.count() // DIGESTS_PER_SHARD)
    found = stored(look_up(rows, build_index(rows.where(~is_new), shards), shards), "look-ups")
    known = found.where("copies is not null")
    joined = known.where(is_new).groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("more"))
    members = known.join(joined, "digest", "left").select(
        "doc_id", "digest", F.greatest("winner", "newest").alias("keep_id"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("group_size")
    )
    strangers = found.where("copies is null").select("doc_id", "digest")
    groups = strangers.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    every = members.unionByName(strangers.join(groups, "digest").select(*members.columns))
    return every.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    kept = exact_groups(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), text_digest(F.col("text")).alias("digest"))
    once = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
    return once.dropDuplicates(["id", "digest"]).select("row.*")
