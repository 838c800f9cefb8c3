"""Removing every byte of a passage that also stands elsewhere in the corpus.

A byte goes when some string of ``WIDTH`` bytes that covers it also starts at
another place. Each such string has an anchor, the place of its lowest hash of
``GRAM`` bytes; equal strings have equal anchors at equal offsets. Runs of
strings with one anchor form a context.

Contexts that occur more than once are repeated throughout. Other contexts
whose anchor occurs elsewhere go to the anchor's shard, along with one copy of each
repeated one. There a suffix array is built by induced sorting: suffixes are
classed as rising or falling, the substrings between local minima are sorted
by inducing and their names by recursive rank doubling, and all other suffixes
are induced from them in linear steps, one pass a bucket. Common prefixes of
neighbours, put back in text order, tell which strings are repeated.

Defined results for odd rows: a null text is empty; texts shorter than
``WIDTH`` bytes keep all bytes; rows that repeat an id are documents of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.answers import REQUEST, Answers, answered, by_split, by_split_table, deal, questions, record_batch, split_id, split_rows
from fragility.llm.storage import scanned_alike, shards_for, stored

WIDTH = 200
GRAM = 32
SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 20
SORTED_BYTES = 2 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_view(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


def contexts(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Columns first start, last start and anchor hash of the runs of strings with one anchor.

    ``data`` holds texts one after the other, and ``ends`` where each ends.
    """
    reach = WIDTH - GRAM + 1
    for begin in range(0, len(data) - WIDTH + 1, BLOCK_BYTES):
        block = data[begin : begin + BLOCK_BYTES + WIDTH - 1]
        eight = word_view(block)
        n = len(block) - GRAM + 1
        hashes = eight[:n] * MIX
        for at in (8, 16, 24):
            hashes = ((hashes ^ (hashes >> np.uint64(32))) + eight[at : at + n]) * MIX
        hashes ^= hashes >> np.uint64(29)
        placed = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
        padded = np.concatenate([placed, np.full(-n % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
        upto = np.minimum.accumulate(padded, axis=1).ravel()
        onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.arange(len(block) - WIDTH + 1)
        anchor = (np.minimum(onward[starts], upto[starts + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.ones(len(starts) + WIDTH, bool)
        for end in ends[(ends > begin) & (ends < begin + len(block))] - begin:
            inside[max(0, end - WIDTH + 1) : end] = False
        starts = starts[inside[: len(starts)]]
        if not len(starts):
            continue
        anchor = anchor[starts]
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-9) != 1))
        last = np.append(new[1:], len(starts)) - 1
        yield np.stack([(starts[new] + begin).astype(np.uint64), (starts[last] + begin).astype(np.uint64), hashes[anchor[new]]], axis=1)


def text_contexts(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, their ends, and for each context (first, last, anchor) and a hash of its bytes."""
    parts = [(t or "").encode() for t in texts.to_pylist()]
    joined, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
    found = np.concatenate([np.zeros((0, 3), np.uint64), *contexts(np.frombuffer(joined, np.uint8), ends)])
    hashed = xxhash.xxh3_64_intdigest
    digests = np.array([hashed(joined[a : b + WIDTH]) for a, b in found[:, :2].tolist()], np.uint64)
    return joined, ends, found, digests


def _types(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one; the last symbol is the single smallest."""
    turns = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    rises = np.append(text[turns[:-1]] < text[turns[:-1] + 1], True)
    return rises[np.searchsorted(turns, np.arange(len(text)))]


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """All suffixes in order, given those at local minima in order: falling ones from below, rising ones from above."""
    sizes = np.bincount(text)
    tops = np.cumsum(sizes)
    heads, tails, array = tops - sizes, tops.copy(), np.full(len(text), -1)

    def push(items: np.ndarray, up: bool) -> None:
        items = items[items > 0] - 1
        items = items[rising[items] != up]
        symbols = text[items]
        order = np.argsort(symbols, kind="stable")
        symbols, n = symbols[order], np.bincount(symbols, minlength=len(sizes))
        rank = np.arange(len(items)) - (np.cumsum(n) - n)[symbols]
        if up:
            array[heads[symbols] + rank] = items[order]
            heads[:] += n
        else:
            array[tails[symbols] - 1 - rank] = items[order]
            tails[:] -= n

    first = np.searchsorted(text[minima], np.arange(len(sizes) + 1))
    for symbol in np.flatnonzero(sizes):
        done = tops[symbol] - sizes[symbol]
        while done < heads[symbol]:
            part, done = array[done : heads[symbol]].copy(), heads[symbol]
            push(part, True)
        push(minima[first[symbol] : first[symbol + 1]], True)
    array[0], tails[0] = len(text) - 1, 0
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = tops[symbol]
        while tails[symbol] < done:
            part, done = array[tails[symbol] : done][::-1].copy(), tails[symbol]
            push(part, False)
        push(array[tops[symbol] - sizes[symbol] : heads[symbol]][::-1].copy(), False)
    return array


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``text``, small whole numbers that end with a single 0."""
    if len(text) == 1:
        return np.zeros(1, int)
    rising = _types(text)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    rough = _induce(text, rising, minima[np.argsort(text[minima], kind="stable")])
    is_minimum = np.zeros(len(text), bool)
    is_minimum[minima] = True
    order = rough[is_minimum[rough]]
    length = np.zeros(len(text), int)
    length[minima] = np.diff(minima, append=len(text) - 1) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    at, step = np.flatnonzero(same), 0
    while len(at):
        differ = text[a[at] + step] != text[b[at] + step]
        same[at[differ]] = False
        step += 1
        at = at[~differ & (length[a[at]] > step)]
    names = np.zeros(len(text), int)
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    ranks, span = names[minima], 1
    while ranks.max() + 1 < len(ranks):
        following = np.append(ranks[span:] + 1, np.zeros(min(span, len(ranks)), int))
        _, ranks = np.unique(ranks * (len(ranks) + 1) + following, return_inverse=True)
        span *= 2
    return _induce(text, rising, minima[np.argsort(ranks)])


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each part, which of its strings of ``WIDTH`` bytes also start elsewhere in the parts."""
    joined = np.frombuffer(b"\0".join(parts) + b"\0" * 9, np.uint8)
    sizes = np.array([len(p) for p in parts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = joined[: sizes.sum() + len(parts) + 1].astype(np.int64) + 2
    text[begins + sizes], text[-1] = 1, 0
    whole = np.zeros(len(text), bool)
    for begin, size in zip(begins, sizes):
        whole[begin : begin + size - WIDTH + 1] = True
    order = suffix_array(text)
    order = order[whole[order]]
    eight, common = word_view(joined), np.zeros(len(text), np.int32)
    at = np.arange(1, len(order))
    for offset in range(0, WIDTH, 8):  # permuted common prefixes with the suffix before, up to WIDTH
        at = at[eight[order[at] + offset] == eight[order[at - 1] + offset]]
        common[order[at]] = offset + 8
    found = common >= WIDTH
    found[order[:-1][found[order[1:]]]] = True
    return [found[begin : begin + size - WIDTH + 1] for begin, size in zip(begins, sizes)]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _ask(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, batch in by_split(batches, SLICE_BYTES):
            _, _, found, digests = text_contexts(batch.column("text"))
            for kind, keys in (("anchor", found[:, 2]), ("context", digests)):
                own, n = np.unique(keys, return_counts=True)
                yield deal(place, kind, own, n.astype(np.uint32), shards)

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers with the keys' total numbers."""
    for asked in questions(batches):
        yield from asked.answer(asked.totals(np.uint32)[:, 0].astype(np.uint32))


SPAN_TYPES = {"split": pa.int64(), "text_hash": pa.int64(), "first": pa.int64(), "last": pa.int64(), "anchor": pa.int64(), "context": pa.binary()}
RUN_TYPES = {"split": pa.int64(), "text_hash": pa.int64(), "first": pa.int64(), "last": pa.int64()}


def _spans(folder: str):
    """Repeated contexts as runs of starts, and the bytes of those that must be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, told = None, None
        for place, batch in by_split(batches, SLICE_BYTES):
            split = place[0]
            if split != current:
                current, told = split, Answers(folder, split)
            joined, ends, found, digests = text_contexts(batch.column("text"))
            keys, at = np.unique(found[:, 2], return_inverse=True)
            anchors = told.find(place, "anchor", keys)[0][at]
            keys, first, at = np.unique(digests, return_index=True, return_inverse=True)
            copies, owned = told.find(place, "context", keys)
            copies, once = copies[at], np.zeros(len(digests), bool)
            once[first] = owned
            compared = (anchors > copies) & once
            rows = np.flatnonzero((copies > 1) | compared)
            text = np.searchsorted(ends, found[rows, 0].astype(np.int64), side="right")
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            names = {t: xxhash.xxh3_64_intdigest(joined[begins[t] : ends[t]]) - (1 << 63) for t in np.unique(text).tolist()}
            out = []
            for row, t in zip(rows.tolist(), text.tolist()):
                a, b, anchor = (int(x) for x in found[row])
                span = split, names[t], a - int(begins[t]), b - int(begins[t])
                if copies[row] > 1:
                    out.append((*span, None, None))
                if compared[row]:
                    out.append((*span, anchor - (1 << 63), joined[a : b + WIDTH]) if copies[row] == 1 else (None, None, None, None, anchor - (1 << 63), joined[a : b + WIDTH]))
            if out:
                yield record_batch(out, SPAN_TYPES)

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts of the contexts of one shard, whole anchors at a time."""
    held = list(batches)
    if not held:
        return
    rows = pa.Table.from_batches(held).sort_by("anchor")
    anchors, sizes = rows.column("anchor").to_numpy(), pc.binary_length(rows.column("context")).to_numpy()
    groups = [0, *(np.flatnonzero(np.diff(anchors)) + 1), len(anchors)]
    cuts, full = [0], 0
    for a, b in zip(groups, groups[1:]):
        full += sizes[a:b].sum()
        if full >= SORTED_BYTES:
            cuts, full = [*cuts, int(b)], 0
    for a, b in zip(cuts, [*cuts[1:], len(anchors)]):
        if b > a:
            own = rows.slice(a, b - a)
            split, text, first, context = (own.column(c).to_pylist() for c in ("split", "text_hash", "first", "context"))
            out = [
                (s, t, f + x, f + y - 1)
                for s, t, f, flags in zip(split, text, first, repeated_starts(context)) if s is not None
                for x, y in _runs(flags)
            ]
            if out:
                yield record_batch(out, RUN_TYPES)


class Runs:
    """First and last repeated starts of each text of one split."""

    def __init__(self, folder: str, split: int):
        rows = split_rows(folder, split, ["text_hash", "first", "last"])
        self.names, self.first, self.last = (rows.column(c).to_numpy() if rows else np.zeros(0, np.int64) for c in ("text_hash", "first", "last"))
        order = np.argsort(self.names, kind="stable")
        self.names, self.first, self.last = self.names[order], self.first[order], self.last[order]

    def find(self, name: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.names, [name, name + 1]) if name < 2**63 - 1 else (np.searchsorted(self.names, name), len(self.names))
        return self.first[a:b], self.last[a:b]


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes that are ``kept`` of every text."""
    docs = scanned_alike(docs, "texts")
    shards = shards_for(docs)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), split_id().alias("split"))
    counts, _ = answered(rows.mapInArrow(_ask(shards), REQUEST), shards, _count)
    spans = stored(rows.mapInArrow(_spans(counts), "split long, text_hash long, first long, last long, anchor long, context binary"), "spans")
    compared = spans.where("context is not null").select(F.col("split").cast("long"), "text_hash", "first", "anchor", "context").repartition(shards, "anchor")
    runs = compared.mapInArrow(_compare, "split long, text_hash long, first long, last long").union(spans.where("context is null").select("split", "text_hash", "first", "last"))
    folder = by_split_table(runs, "repeated-runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, told = None, None
        for (split, _), batch in by_split(batches, SLICE_BYTES):
            if split != current:
                current, told = split, Runs(folder, split)
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = (text or "").encode()
                change = np.zeros(len(data) + 1, np.int32)
                first, last = told.find(xxhash.xxh3_64_intdigest(data) - (1 << 63))
                np.add.at(change, first, 1)
                np.add.at(change, last + WIDTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc_id, len(data), int(gone.sum()), len(_runs(gone)), kept))
            yield record_batch(out, {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})

    return rows.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

