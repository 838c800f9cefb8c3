"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A fingerprint is mapped to the bit counts of 32 two-bit segments. The Manhattan
distance of two such count vectors never exceeds the number of bits in which
the fingerprints differ. Cutting the vector into one part more than bits may
differ leaves at least one part at distance zero, so linked fingerprints share
a grid cell of some part. Within a cell, total bit counts rule out more pairs,
and the rest are verified on all 64 bits. Cells of any size are compared in
bounded tiles, and each tile returns a link per fingerprint at most, enough to
keep its groups connected.

Defined results for odd rows: a null text is an empty one; texts without words
have fingerprint zero; rows that repeat both id and text are copies of one document;
a missing id comes after all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.llm.components import components, lowest_linked, tiles
from fragility.llm.storage import stored
from fragility.llm.text import slices

SEED = 42
TILE_ROWS = 1024
SEGMENTS = 32
CHUNK = 1 << 15
NO_ID = 2**63 - 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority of each bit over the hashes of all shingles, as a signed 64-bit number."""
    found = (text or "").encode().lower().split()  # for bytes, both touch ASCII only
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(found) - shingle_words + 1)].tolist()
    ends = (ends - 1)[min(shingle_words, len(found)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (long) and text_hash of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found, batch.column("text_hash")], names=["doc_id", "fingerprint", "text_hash"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash())
    return rows.mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def _text_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _cells(most_bits: int) -> Column:
    """An array with the grid cell of each part of the count vector."""
    bounds = np.linspace(0, SEGMENTS, most_bits + 2).round().astype(int)
    value = F.col("fingerprint")
    low = F.lit(0x5555555555555555)
    # Two bits for each segment's count: both bits of the segment added up.
    ones, twos = value.bitwiseXOR(F.shiftrightunsigned(value, 1)).bitwiseAND(low), value.bitwiseAND(F.shiftrightunsigned(value, 1)).bitwiseAND(low)
    counts = ones.bitwiseOR(F.shiftleft(twos, 1))
    masks = [((1 << 2 * int(b)) - (1 << 2 * int(a)) + (1 << 63)) % (1 << 64) - (1 << 63) for a, b in zip(bounds, bounds[1:])]
    return F.array(*[F.xxhash64(F.lit(part), counts.bitwiseAND(F.lit(mask))) for part, mask in enumerate(masks)])


def _links(most_bits: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        total = np.bitwise_count(values).astype(np.int64)
        order = np.argsort(total, kind="stable")
        values, total, nodes = values[order], total[order], rows["fingerprint"].to_numpy()[order]
        upto = np.searchsorted(total, total + most_bits, side="right")
        labels = np.arange(len(values))
        for at in range(0, len(values), 256):
            end = min(at + 256, len(values))
            near = np.bitwise_count(values[at:end, None] ^ values[None, at : upto[end - 1]]) <= most_bits
            a, b = np.nonzero(near)
            labels = lowest_linked(len(values), a + at, b + at, labels)
        linked = labels != np.arange(len(values))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})

    return run


def _groups(docs: DataFrame, shingle_words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all texts; and for each distinct one (``of``) id and text_hash of its group's first document."""
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_hash")).alias("first")), "distinct-fingerprints")
    dealt = tiles(nodes.select("fingerprint", F.explode(_cells(most_bits)).alias("cell")), "cell", "fingerprint", TILE_ROWS)
    links = dealt.select("cell", "tile_a", "tile_b", "fingerprint").groupBy("cell", "tile_a", "tile_b").applyInPandas(_links(most_bits), "a long, b long")
    groups = components(links)
    members = stored(
        nodes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(F.col("fingerprint").alias("of"), F.coalesce("component", "fingerprint").alias("component"), "first"),
        "group-members",
    )
    firsts = members.groupBy("component").agg(F.min("first").alias("first"))
    return found, stored(members.drop("first").join(firsts, "component").select("of", "first.*"), "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest id reachable by links of ``most_bits`` or fewer bits."""
    found, named = _groups(docs, shingle_words, most_bits)
    return found.join(named.select("of", "id"), F.col("fingerprint") == F.col("of")).select(
        "doc_id", "fingerprint", F.when(F.col("id") != NO_ID, F.col("id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id, all columns unchanged."""
    kept = _groups(docs, shingle_words, most_bits)[1].select("id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), _text_hash())
    return rows.join(kept, ["id", "text_hash"], "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
