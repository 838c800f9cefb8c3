"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

Texts are split by the vocabulary's pattern. The distinct pieces of a slice of
texts are grouped by length into padded matrices of tokens, one row a piece.
In each round every row merges its leftmost pair of lowest rank; pairs are
looked up in a hash table, only around the last merge, and rows that can't
merge any more leave the matrix. Every remaining row loses one token a round,
so the matrix narrows by one column. Pieces above ``LONG_PIECE`` bytes are merged
one at a time, with all repeats of the lowest pair in the same round.

Defined results for odd rows: a null text is encoded as the empty text, which
has no tokens; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragility.llm.text import slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_PIECE = 256
NO_RANK = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Ranks of token pairs in an open hash table, looked up for whole arrays at once."""

    def __init__(self, pairs: dict[int, int]):
        keys, ranks = np.fromiter(pairs.keys(), np.int64), np.fromiter(pairs.values(), np.int32)
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NO_RANK)
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            won = self.keys[at] == keys
            self.ranks[at[won]] = ranks[won]
            keys, ranks, at = keys[~won], ranks[~won], (at[~won] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_RANK``; negative tokens are padding."""
        found = np.full(left.shape, NO_RANK)
        rows = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[rows].astype(np.int64) << 32) | right.ravel()[rows]
        at, out = self._slot(keys), found.ravel()
        while len(rows):
            held = self.keys[at]
            hit = held == keys
            out[rows[hit]] = self.ranks[at[hit]]
            on = ~hit & (held != -1)
            rows, keys, at = rows[on], keys[on], (at[on] + 1) & ((1 << self.bits) - 1)
        return out.reshape(left.shape)


class ByteBPE:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = np.empty(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.pairs = PairTable({
            (ranks[token[:i]] << 32) | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        })

    def _merge_matrix(self, pieces: list[bytes], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For pieces of at most ``width`` bytes: row numbers, numbers of tokens and token ids, as rows get done."""
        lengths = np.array([len(p) for p in pieces])
        tokens = np.full((len(pieces), width), -1, np.int32)
        tokens[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.look_up(tokens[:, :-1], tokens[:, 1:])
        rows = np.arange(len(pieces))
        while len(rows) and ranks.shape[1]:
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            on = lowest != NO_RANK
            if not on.all():
                yield rows[~on], (tokens[~on] >= 0).sum(axis=1), tokens[~on][tokens[~on] >= 0]
                rows, tokens, ranks, best, lowest = rows[on], tokens[on], ranks[on], best[on], lowest[on]
            every = np.arange(len(rows))
            tokens[every, best] = lowest
            kept = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, kept + (kept > best[:, None]), axis=1)
            kept = kept[:-1]
            ranks = np.take_along_axis(ranks, kept + (kept >= best[:, None]), axis=1)
            for at in (best - 1, best):
                near = (at >= 0) & (at < ranks.shape[1])
                r, c = every[near], at[near]
                ranks[r, c] = self.pairs.look_up(tokens[r, c], tokens[r, c + 1])
        if len(rows):
            yield rows, (tokens >= 0).sum(axis=1), tokens[tokens >= 0]

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Token ids of one long piece. A merged token only makes pairs of higher rank, so repeats can merge together."""
        tokens = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.look_up(tokens[:-1], tokens[1:])
        while len(ranks) and (lowest := ranks.min()) != NO_RANK:
            at = np.flatnonzero(ranks == lowest)
            run_start = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            tokens[at] = lowest
            tokens, ranks = np.delete(tokens, at + 1), np.delete(ranks, at)
            merged = at - np.arange(len(at))
            near = np.unique(np.concatenate([merged - 1, merged]))
            near = near[(near >= 0) & (near < len(ranks))]
            ranks[near] = self.pairs.look_up(tokens[near], tokens[near + 1])
        return tokens

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each piece's tokens start in the ids, how many there are, and the ids."""
        buckets: dict[int, list[int]] = {}
        whole, long = [], []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                whole.append(i)
            elif len(piece) > LONG_PIECE:
                long.append(i)
            else:
                buckets.setdefault(len(piece) if len(piece) <= 16 else 1 << (len(piece) - 1).bit_length(), []).append(i)
        done = [(np.array(whole, int), np.ones(len(whole), int), np.array([self.ranks[pieces[i]] for i in whole], np.int32))]
        for i in long:
            ids = self._merge_long(pieces[i])
            done.append((np.array([i]), np.array([len(ids)]), ids))
        for width, members in buckets.items():
            at = np.array(members)
            done += [(at[rows], n, ids) for rows, n, ids in self._merge_matrix([pieces[i] for i in members], width)]
        order, lengths, ids = (np.concatenate(x) for x in zip(*done))
        starts, counts = np.zeros(len(pieces), int), np.zeros(len(pieces), int)
        starts[order], counts[order] = np.cumsum(lengths) - lengths, lengths
        return starts, counts, ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and where each text's begin, with the end."""
        split = [self.split(text) if text else [] for text in texts]
        found = pa.array(chain.from_iterable(split), pa.large_string()).dictionary_encode()
        starts, lengths, ids = self.encode_pieces(found.dictionary.cast(pa.large_binary()).to_pylist())
        codes = found.indices.to_numpy()
        each = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(each)])
        flat = ids[np.repeat(starts[codes] - ends[:-1], each) + np.arange(ends[-1])]
        return flat, ends[np.cumsum([0, *map(len, split)])]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def tokenize(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """doc_id, token_ids array<int> and, with ``decode``, the bytes that the ids stand for.

    The rank file (under 1 MB) is read where the job is started and sent to the tasks.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBPE(ranks.value)
        for batch in slices(batches):
            ids, starts = bpe.encode(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))]
            if decode:
                columns.append(pa.array([bpe.decode(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "token_ids", "decoded"][: len(columns)])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>" + ", decoded binary" * decode)
