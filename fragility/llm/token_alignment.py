"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers encode the same bytes, so the ends of their tokens are two sorted
lists of byte offsets. Merging them tells where a token of each list ends together
with one of the other (that closes a group) and which tokens overlap. The merge is cut
along its path: binary searches on diagonals find cuts that leave every piece
the same number of ends. Each piece finds its own overlaps, and a group that runs
over a cut is put together from the pieces' closed ends.

How many documents hold a pair of overlapping ids is counted over all texts. Each
slice of texts is stored once with its distinct pairs, which go to buckets by their
first id; a bucket adds them up, finds the most common partners of each id, and
its answers are joined to the slices.

Defined results for odd rows: texts that are null, empty or changed by a tokenizer
have no tokens; rows count as documents of their own, whatever their id; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.byte_bpe import PATTERN
from fragility.llm.storage import stored
from fragility.llm.text import slices

SLICE_BYTES = 4 << 20
# Token ends of both lists in one piece of the merge.
PIECE_ENDS = 1 << 16
# Texts for each task that adds up pairs.
BUCKET_BYTES = 32 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
SLICE = f"slice long, bucket int, pairs binary, docs binary, texts array<struct<doc_id: long, {MEASURES.replace(' ', ': ').replace(',:', ',')}>>, partners binary, times binary, sizes binary"
TEXT_TYPES = pa.struct([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())])
SLICE_TYPES = pa.schema([("slice", pa.int64()), ("bucket", pa.int32()), ("pairs", pa.binary()), ("docs", pa.binary()), ("texts", pa.list_(TEXT_TYPES)), ("partners", pa.binary()), ("times", pa.binary()), ("sizes", pa.binary())])

TOLD_TYPES = pa.schema([("slice", pa.int64()), ("told", pa.struct([("bucket", pa.int32()), ("counts", pa.binary())]))])


def packed(values: np.ndarray, kind: type) -> bytes:
    data = values.astype(kind).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), kind)


def read_byte_level_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a tokenizer file that writes each byte as a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Tokenizers:
    """Encodes texts with a byte-level vocabulary (A) and a SentencePiece model (B)."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.b.get_piece_size()
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(self.b.id_to_piece(list(range(n))))]
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes_a, self.sizes_b = np.zeros(max(vocabulary.values()) + 1, np.int64), np.array([len(p) for p in pieces])
        self.sizes_a[list(vocabulary.values())] = [len(t) for t in vocabulary]
        ids = [*range(len(self.sizes_a))], [*range(n)]
        self.written = pa.array([f"{i}{mark}" for every, marks in zip(ids, (",|", ",;")) for i in every for mark in marks], pa.large_string())

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of a space and each text, empty where the tokens don't spell exactly that."""
        none = np.zeros(0, np.int64)
        a = [self.a.encode_to_numpy(f" {t}").astype(np.int64) if t else none for t in texts]
        b = [np.array(ids, np.int64) for ids in self.b.encode([t or "" for t in texts], num_threads=1)]
        spelt = self.pieces.take(pa.array(np.concatenate([none, *b])))
        ends = np.frombuffer(spelt.buffers()[1], np.int64)[np.cumsum([0, *map(len, b)])]
        data = memoryview(spelt.buffers()[2] or b"").cast("B")
        for i, text in enumerate(texts):
            if not text or data[ends[i] : ends[i + 1]] != f" {text}".encode():
                a[i] = b[i] = none
        return a, b


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of sorted ``a`` and ``b`` that can be merged apart, ``work`` items each. Of equal items, that of ``a`` comes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonal[open_] - 1 - middle]
        low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
    cuts = list(zip(low.tolist(), (diagonal - low).tolist()))
    for (a0, b0), (a1, b1) in zip(cuts, cuts[1:]):
        yield a0, a1, b0, b1


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping tokens of A and B, given where their tokens end; and the last tokens of A and B in each group."""
    links, closed = [np.zeros((2, 0), np.int64)], [np.zeros((2, 0), np.int64)]
    for a0, a1, b0, b1 in merge_cuts(a, b, work):
        own_a, own_b = np.arange(a0, a1), np.arange(b0, b1)
        partner_a = b0 + np.searchsorted(b[b0:b1], a[a0:a1], "left")
        partner_b = a0 + np.searchsorted(a[a0:a1], b[b0:b1], "right")
        both = (partner_b > 0) & (a[partner_b - 1] == b[b0:b1])  # the end in A may lie in the piece before
        links += [np.stack([own_a, partner_a]), np.stack([partner_b[~both], own_b[~both]])]
        closed.append(np.stack([partner_b[both] - 1, own_b[both]]))
    return *np.concatenate(links, axis=1), *np.concatenate(closed, axis=1)


def aligned(texts: list[str | None], doc_ids: list, tokenizers: Tokenizers) -> tuple[list[dict], np.ndarray, np.ndarray]:
    """Measures of each text, the distinct pairs of ids that it holds linked (text * number of pairs + pair), and how often."""
    each_a, each_b = tokenizers.encode(texts)
    a, b = np.concatenate([np.zeros(0, np.int64), *each_a]), np.concatenate([np.zeros(0, np.int64), *each_b])
    ends_a, ends_b = np.cumsum([0, *map(len, each_a)]), np.cumsum([0, *map(len, each_b)])
    left, right, last_a, last_b = overlaps(np.cumsum(tokenizers.sizes_a[a]), np.cumsum(tokenizers.sizes_b[b]))
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    code = np.empty(len(a) + len(b), np.int64)  # in the order of groups, those of A first
    at_a, at_b = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a), np.arange(len(b)) + np.repeat(last_a + 1, size_b)
    code[at_a], code[at_b] = 2 * a, 2 * (b + len(tokenizers.sizes_a))
    code[at_a[last_a]] += 1
    code[at_b[last_b]] += 1
    written = tokenizers.written.take(pa.array(code))
    places, data = np.frombuffer(written.buffers()[1], np.int64)[ends_a + ends_b], memoryview(written.buffers()[2] or b"")
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends_a))
    n_groups, n_links = (np.bincount(text_of[x], minlength=len(texts)).tolist() for x in (last_a, left))
    rows = [
        {"doc_id": doc_id, "n_a": len(each_a[i]), "n_b": len(each_b[i]), "n_groups": n_groups[i], "n_links": n_links[i],
         "groups_sha256": hashlib.sha256(data[places[i] : places[i + 1] - 1]).hexdigest() if len(each_a[i]) else ""}
        for i, doc_id in enumerate(doc_ids)
    ]
    held = (text_of[left] * len(tokenizers.sizes_a) + a[left]) * len(tokenizers.sizes_b) + b[right]
    held.sort()
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    return rows, held[first], np.diff(first, append=len(held))


def _align(vocabulary, model, buckets: int):
    """One row for each slice of texts, and for each bucket the slice's pairs with the numbers of texts that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(vocabulary.value, model.value)
        size_b, every = len(tokenizers.sizes_b), len(tokenizers.sizes_a) * len(tokenizers.sizes_b)
        for batch in slices(batches, most_bytes=SLICE_BYTES):
            texts, held, times = aligned(batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), tokenizers)
            pairs, at = np.unique(held % every, return_inverse=True)
            bucket = ((pairs // size_b).astype(np.uint64) * MIX >> np.uint64(32)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            place, docs = np.empty_like(order), np.bincount(at, minlength=len(pairs))[order]
            place[order] = np.arange(len(order))
            pairs, bucket = pairs[order], bucket[order]
            name = uuid.uuid4().int >> 65
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
            rows = [{"slice": name, "bucket": int(bucket[a]), "pairs": packed(pairs[a:b], np.int64), "docs": packed(docs[a:b], np.int32)} for a, b in zip(cuts, cuts[1:]) if b > a]
            rows.append({
                "slice": name, "texts": texts, "partners": packed(place[at], np.int32), "times": packed(times, np.int32),
                "sizes": packed(np.bincount(held // every, minlength=len(texts)), np.int32),
            })
            yield pa.RecordBatch.from_pylist(rows, SLICE_TYPES)

    return run


def _add(size_b: int):
    """For each slice's pairs: how many texts hold them, negative if another partner of their first id is more common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                asked.setdefault(row["bucket"], []).append(row)
        for bucket, rows in asked.items():
            each = [unpacked(r["pairs"], np.int64) for r in rows]
            pairs, at = np.unique(np.concatenate(each), return_inverse=True)
            n = np.bincount(at, np.concatenate([unpacked(r["docs"], np.int32) for r in rows])).astype(np.int64)
            ids = pairs // size_b
            first = np.flatnonzero(np.diff(ids, prepend=-1))
            most = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(ids)))
            told = np.split(np.where(n == most, n, -n)[at], np.cumsum([len(e) for e in each])[:-1])
            yield pa.RecordBatch.from_pylist([{"slice": r["slice"], "told": {"bucket": bucket, "counts": packed(t, np.int64)}} for r, t in zip(rows, told)], TOLD_TYPES)

    return run


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(t["counts"], np.int64) for t in row["told"] or ())])
            sizes, times, counts = unpacked(row["sizes"], np.int32), unpacked(row["times"], np.int32), counts[unpacked(row["partners"], np.int32)]
            sums = [np.diff(np.append(0, np.cumsum(x))[np.append(0, np.cumsum(sizes))]) for x in (times * (counts > 0), times * np.abs(counts))]
            texts = pa.array(row["texts"], TEXT_TYPES)
            yield pa.RecordBatch.from_arrays([*texts.flatten(), *map(pa.array, sums)], names=[*TEXT_TYPES.names, "n_best", "count_sum"])


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """How the tokens of two vocabularies align in every text.

    Returns doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (of the ids, written as
    ``a1,a2|b1;a3|b2``), n_best (links of an id of A with its most common partner) and count_sum
    (over links, the number of documents that hold their pair). Both files (under 2 MB)
    are read where the job is started and sent to the tasks.
    """
    context = docs.sparkSession.sparkContext
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    vocabulary = read_byte_level_vocabulary(vocabulary_path)
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    parts = stored(rows.mapInArrow(_align(context.broadcast(vocabulary), context.broadcast(model), buckets), SLICE), "aligned")
    asked = parts.where("bucket is not null").select("slice", "bucket", "pairs", "docs").repartition(buckets, "bucket")
    told = asked.mapInArrow(_add(size_b), "slice long, told struct<bucket: int, counts: binary>")
    told = told.groupBy("slice").agg(F.sort_array(F.collect_list("told")).alias("told"))
    whole = parts.where("bucket is null").select("slice", "texts", "partners", "times", "sizes").join(told, "slice", "left")
    return whole.drop("slice").mapInArrow(_finish, f"doc_id long, {MEASURES}, n_best long, count_sum long")
