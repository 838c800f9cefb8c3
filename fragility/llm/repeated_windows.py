"""Removing every word of a passage that stood earlier in the corpus.

A window is ``WIDTH`` consecutive words of one text. Its minimiser is the group
of ``GRAM`` words in it with the lowest hash. Consecutive windows that share a
minimiser travel as one string to the minimiser's bucket; equal windows have
equal minimisers, so they meet there. Sorting the bucket's windows word for word finds
those that are equal, and all but the first of them are repeated.

A first reading counts minimisers. Those that occur once have no repeated
windows, and their strings stay where they are. The windows of very common ones,
such as those next to a widespread passage, travel singly, each to a bucket of its own
words. Both sets are bitmaps of fixed size. Of equal strings in
one slice of texts only the first travels, however many copies there are.

Texts are in the order of their id, then of a hash of the text, so a copy of a row with
the same id and text is the same document, and both lose the same words. Further
defined results for odd rows: a null text has no words; a null id comes first;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.bitmaps import bitmap_of, in_bitmap
from fragility.llm.storage import stored
from fragility.llm.text import slices, words

WIDTH = 20
GRAM = 5
# Minimisers that occur more often have their windows dealt singly.
COMMON = 500
SORTED_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
STRINGS = {"key": pa.int64(), "doc": pa.int64(), "digest": pa.int64(), "first": pa.int64(), "last": pa.int64(), "string": pa.large_string()}
RUNS = {"doc": pa.int64(), "digest": pa.int64(), "first": pa.int64(), "last": pa.int64()}


def mixed(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` items in a row."""
    n = max(0, len(hashes) - size + 1)
    state = hashes[:n]
    for i in range(1, size):
        state = ((state ^ (state >> np.uint64(31))) * MIX) + hashes[i : i + n]
    return (state ^ (state >> np.uint64(29))) * MIX


def lowest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Where the lowest of each ``reach`` hashes in a row stands, the first of them if several are equal."""
    placed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.append(placed, np.full(-len(hashes) % reach, 2**64 - 1, np.uint64)).reshape(-1, reach)
    upto = np.minimum.accumulate(padded, axis=1).ravel()
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(hashes) - reach + 1
    return (np.minimum(onward[:n], upto[reach - 1 : reach - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Slice:
    """The words of some texts, and the runs of windows that share a minimiser."""

    def __init__(self, texts: pa.Array):
        self.rows, self.words = words(texts)
        self.begins = np.searchsorted(self.rows, np.arange(len(texts)))
        coded = self.words.dictionary_encode()
        self.hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], np.uint64)[coded.indices.to_numpy()]
        starts = np.flatnonzero(self.rows[: max(0, len(self.rows) - WIDTH + 1)] == self.rows[WIDTH - 1 :])
        self.first = self.last = starts
        self.keys = np.zeros(0, np.uint64)
        if len(starts):
            grams = mixed(self.hashes, GRAM)
            at = lowest(grams, WIDTH - GRAM + 1)[starts]
            new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(starts, prepend=-9) != 1))
            self.first, self.last, self.keys = starts[new], starts[np.append(new[1:], len(starts)) - 1], grams[at[new]]

    def singly(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts of all windows of the runs at ``which``, and the hashes of their words."""
        n = (self.last - self.first + 1)[which]
        starts = np.repeat(self.first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return starts, mixed(self.hashes, WIDTH)[starts]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        keys, n = np.unique(Slice(batch.column("text")).keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def _strings(repeated, common):
    """Strings of windows that may be repeated; without a string, runs that are known to be."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = Slice(batch.column("text"))
            sent = np.flatnonzero(in_bitmap(repeated.value, own.keys))
            often = in_bitmap(common.value, own.keys[sent])
            single, single_keys = own.singly(sent[often])
            sent = sent[~often]
            first, last, keys = (np.concatenate(x) for x in ((own.first[sent], single), (own.last[sent], single), (own.keys[sent], single_keys)))
            sizes = pc.binary_length(own.words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            ends = np.cumsum(sizes)
            joined = " ".join(own.words.to_pylist()).encode()
            strings = pa.array([joined[a:b] for a, b in zip((ends - sizes)[first].tolist(), (ends[last + WIDTH - 1] - 1).tolist())], pa.large_binary()).cast(pa.large_string())
            row = own.rows[first]
            doc, digest = (batch.column(c).to_numpy()[row] for c in ("doc", "digest"))
            first, last = first - own.begins[row], last - own.begins[row]
            same = strings.dictionary_encode().indices.to_numpy()
            order = np.lexsort([first, digest, doc, same])
            copy = np.zeros(len(order), bool)
            # A copy of the whole row has the same place, and its windows are no more repeated than the row's.
            ahead = np.flatnonzero(np.append(True, np.diff(same[order]) != 0)[: len(order)])
            lead = order[np.repeat(ahead, np.diff(ahead, append=len(order)))]
            copy[order] = (doc[order] != doc[lead]) | (digest[order] != digest[lead]) | (first[order] != first[lead])
            keys = np.where(copy, (doc + first) * MIX.view(np.int64), keys.view(np.int64))
            strings = pc.if_else(pa.array(copy), pa.scalar(None, pa.large_string()), strings)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, doc, digest, first, last)] + [strings], schema=pa.schema(STRINGS))

    return run


def equal_windows(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string's words begin, and for the window from each word a number that only equal windows share."""
    lists = pc.split_pattern(strings, " ").combine_chunks()
    begins = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))[:-1]
    names = {1: lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)}

    def both(a: int, b: int) -> None:
        left, right = names[a][: max(0, len(names[a]) - b)], names[b][a:]
        n = min(len(left), len(right))
        _, names[a + b] = np.unique((left[:n] << 32) | right[:n], return_inverse=True)

    for a, b in ((1, 1), (2, 2), (4, 4), (8, 8), (16, 4)):
        both(a, b)
    return begins, names[WIDTH]


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``SORTED_BYTES``, never cut within a key."""
    held, full = [], 0
    for batch in slices(batches, "string", SORTED_BYTES):
        keys = batch.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if full >= SORTED_BYTES and (cut or held[-1].column("key")[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, full, batch = [], 0, batch.slice(cut)
        held, full = [*held, batch], full + batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, from strings sorted by key."""
    for table in _whole_keys(batches):
        known = table.filter(pc.is_null(table.column("string")))
        yield from known.select(list(RUNS)).to_batches()
        table = table.filter(pc.is_valid(table.column("string")))
        keys = table.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        table = table.filter(pa.array((np.append(False, same) | np.append(same, False))[: len(keys)]))
        if not len(table):
            continue
        doc, digest, first, last = (table.column(c).to_numpy() for c in RUNS)
        begins, names = equal_windows(table.column("string"))
        n = last - first + 1
        row = np.repeat(np.arange(len(n)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        name, start = names[begins[row] + within], first[row] + within
        order = np.lexsort([start, digest[row], doc[row], name])
        ahead = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
        lead = order[np.repeat(ahead, np.diff(ahead, append=len(order)))]
        repeated = np.zeros(len(order), bool)
        repeated[order] = (doc[row[order]] != doc[row[lead]]) | (digest[row[order]] != digest[row[lead]]) | (start[order] != start[lead])
        at = np.flatnonzero(repeated)
        new = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(row[at], prepend=-1) != 0))
        a, b = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row[a]], digest[row[a]], start[a], start[b])], schema=pa.schema(RUNS))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, found = words(batch.column("text"))
        begins = np.searchsorted(rows, np.arange(batch.num_rows))
        change = np.zeros(len(rows) + 1, np.int64)
        runs = batch.column("runs")
        of, runs = pc.list_parent_indices(runs).to_numpy(), runs.flatten()
        np.add.at(change, begins[of] + runs.field("first").to_numpy(), 1)
        np.add.at(change, begins[of] + runs.field("last").to_numpy() + WIDTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        kept = np.bincount(rows[~gone], minlength=batch.num_rows)
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept)).astype(np.int32), found.filter(pa.array(~gone)).cast(pa.string()))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.bincount(rows, minlength=batch.num_rows)), pa.array(np.bincount(rows[gone], minlength=batch.num_rows)), pc.binary_join(lists, " ")
        ], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the words that are ``kept`` of every text, one space between them."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(-(2**63))), "digest": F.xxhash64("text")})
    tally = texts.select("text").mapInArrow(_tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    tally = stored(tally, "minimisers")
    repeated, common = (context.broadcast(bitmap_of(tally.where(F.col("n") > least))) for least in (1, COMMON))
    strings = texts.select("doc", "digest", "text").mapInArrow(_strings(repeated, common), "key long, doc long, digest long, first long, last long, string string")
    runs = strings.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "doc long, digest long, first long, last long")
    runs = stored(runs, "runs").groupBy("doc", "digest").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = texts.join(runs, ["doc", "digest"], "left").select("doc_id", "text", F.coalesce("runs", F.array().cast("array<struct<first:long,last:long>>")).alias("runs"))
    return joined.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept string")
