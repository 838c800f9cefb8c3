"""Text scores from a Katz backoff model of word pairs over the whole corpus.

A word pair seen r times after its first word's n occurrences has the
probability d r / n, with Good-Turing discounts d; any other pair backs off to
the second word's own probability times a weight that makes the first word's
distribution sum to exactly 1. Where all pairs of a word are too common for a
discount, one more occurrence is added to n, and other words share it. Single
words are treated alike, and what is left is the probability of the one unknown word.

Counts never pass through one task, and texts are never shuffled. Each split of
the input asks for the counts of its distinct words and pairs; requests are
dealt to shards by hash, added up there, and answered in a table partitioned by
split, from which the tasks that read the split again look up what they need.
Two more readings follow: one adds up what each context leaves, each pair
counted by one slice alone; the last scores every token, from pair to word.

Defined results for odd rows: a null text is empty and has only the end mark;
rows count as documents of their own, whatever their id; without training text
every token is unknown and has probability 1; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.llm.answers import ANSWER_TYPES, REQUEST, Answers, answered, by_split, deal, questions, record_batch, split_id
from fragility.llm.storage import scanned_alike, shards_for
from fragility.llm.text import words

SLICE_BYTES = 6 << 20
DISCOUNTED = 5
END = np.uint64(0x656E64)
MIX = np.uint64(0x9E3779B97F4A7C15)
# What a context leaves to other words, in occurrences for each unit of their own probability, and the occurrences added to it.
LEFT = np.dtype([("left", np.float64), ("added", np.uint8)])


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row number and hash of every token: each text's words with A-Z in lower case, then the end mark."""
    rows, found = words(texts)
    coded = pc.ascii_lower(found).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    n = len(texts)
    every = np.concatenate([rows, np.arange(n)]).astype(np.int64)
    order = np.argsort(every, kind="stable")  # an end mark comes after its text's words
    return every[order], np.concatenate([hashes[coded.indices.to_numpy()], np.full(n, END)])[order]


def pairs(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, where the end mark also opens a text, and the hash of both."""
    before = np.concatenate([[END], tokens[:-1]])[: len(tokens)]
    mixed = (before * MIX) ^ (before >> np.uint64(29))
    return before, ((mixed + tokens) * MIX) ^ (tokens >> np.uint64(31))


def discounts(tallies: np.ndarray) -> np.ndarray:
    """Good-Turing discounts for counts 0 to ``DISCOUNTED``, from how many items have each count."""
    n = tallies[: DISCOUNTED + 2].astype(float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        d = ((r + 1) * n[2:] / n[1:-1] / r - tail) / (1 - tail)
    usable = np.isfinite(d).all() and (d > 0).all() and (d < 1).all()
    return np.concatenate([[0], d if usable else (r - 0.5) / r])  # too few items for a smooth tally: half a count less


@dataclass
class Totals:
    """Numbers of training tokens and distinct words, what the unknown word gets, and the discounts of words and pairs."""

    tokens: int
    words: int
    left: float
    added: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, counts * _discount(self.word_discounts, counts), self.left) / (self.tokens + self.added)


def _discount(table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, table[np.minimum(counts, DISCOUNTED).astype(int)], 1.0)


def room(freed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences left to the unseen, given those that discounts free, and how many of them had to be added."""
    added = freed <= 0
    return np.where(added, 1.0, freed), added


def _ask_counts(shards: int):
    """Each slice's distinct words and pairs with their numbers in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, batch in by_split(batches, SLICE_BYTES):
            rows, tokens = token_hashes(batch.column("text"))
            training = batch.column("training").to_numpy(zero_copy_only=False)[rows].astype(float)
            for kind, keys in (("word", tokens), ("pair", pairs(tokens)[1])):
                own, at = np.unique(keys, return_inverse=True)
                yield deal(place, kind, own, np.bincount(at, training).astype(np.uint32), shards)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers with total counts, and tells how many keys have each count."""
    for asked in questions(batches):
        totals = asked.totals(np.uint32)[:, 0].astype(np.int64)
        tallies = np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        yield record_batch([(None, None, None, asked.kind, None, None, [*tallies.tolist(), int(totals.sum())])], ANSWER_TYPES)
        yield from asked.answer(totals.astype(np.uint32))


class Slice:
    """The tokens of one slice with what the corpus says about them."""

    def __init__(self, place: tuple[int, int], texts: pa.Array, told: Answers, totals: Totals):
        self.rows, tokens = token_hashes(texts)
        self.before, both = pairs(tokens)
        self.words, self.at = np.unique(tokens, return_inverse=True)
        counts, _ = told.find(place, "word", self.words)
        self.count = counts[self.at]
        self.before_at = np.concatenate([np.searchsorted(self.words, [END]), self.at[:-1]])[: len(self.at)]
        self.before_count = counts[self.before_at]
        keys, self.first, self.pair_at = np.unique(both, return_index=True, return_inverse=True)
        self.seen, self.owned = told.find(place, "pair", keys)
        self.kept = self.seen * _discount(totals.pair_discounts, self.seen)  # 0 for pairs that back off
        self.word = totals.word_probability(self.count)


def _ask_weights(folder: str, totals: Totals, shards: int):
    """For each word of a slice: the occurrences that discounts free from its pairs, as far as this slice owns them, and what their second words have of the words' distribution."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, told = None, None
        for place, batch in by_split(batches, SLICE_BYTES):
            if place[0] != current:
                current, told = place[0], Answers(folder, place[0])
            own = Slice(place, batch.column("text"), told, totals)
            mine = own.owned & (own.seen > 0)
            at = own.first[mine]
            sums = [np.bincount(own.before_at[at], part, len(own.words)) for part in ((own.seen - own.kept)[mine], own.word[at])]
            yield deal(place, "weight", own.words, np.stack(sums, axis=1), shards)

    return run


def _add_weights(unknown: float):
    """Answers with what every context leaves to the words that were not seen after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked in questions(batches):
            freed, covered = asked.totals(np.float64, 2).T
            answers = np.empty(len(freed), LEFT)
            left, answers["added"] = room(freed)
            answers["left"] = left / np.maximum(1 - covered, unknown)  # the unknown word is never covered; only rounding gets below it
            yield from asked.answer(answers)

    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every text, in log10.

    The model learns from the rows for which ``training`` holds. ``base_score``
    is that of single words with half a count added to each.
    """
    docs = scanned_alike(docs, "texts")
    shards = shards_for(docs)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("training"), split_id().alias("split"))
    counts, tallies = answered(rows.mapInArrow(_ask_counts(shards), REQUEST), shards, _add_counts)
    summed = {kind: np.zeros(DISCOUNTED + 4) for kind in ("word", "pair")}
    for row in tallies.select("kind", F.posexplode("tallies")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect():
        summed[row["kind"]][row["pos"]] = row["n"]
    n = int(summed["word"][-1])
    word_discounts = discounts(summed["word"])
    left, added = room(sum((1 - word_discounts[r]) * r * summed["word"][r] for r in range(1, DISCOUNTED + 1)))
    totals = Totals(n, int(summed["word"][1:-1].sum()), float(left), int(added), word_discounts, discounts(summed["pair"]))
    unknown = float(totals.word_probability(np.zeros(1))[0])
    weights, _ = answered(rows.mapInArrow(_ask_weights(counts, totals, shards), REQUEST), shards, _add_weights(unknown))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, told, backoff = None, None, None
        for place, batch in by_split(batches, SLICE_BYTES):
            if place[0] != current:
                current, told, backoff = place[0], Answers(counts, place[0]), Answers(weights, place[0], LEFT)
            own = Slice(place, batch.column("text"), told, totals)
            at, n = own.rows, own.count
            context = backoff.find(place, "weight", own.words)[0][own.before_at]
            kept = own.kept[own.pair_at]
            p = np.where(kept > 0, kept, context["left"] * own.word) / (own.before_count + context["added"])
            base = (n + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
            size = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.bincount(at, minlength=size)), pa.array(np.bincount(at, n > 0, size).astype(np.int64)),
                pa.array(np.full(size, totals.tokens)), pa.array(np.bincount(at, np.log10(base), size)), pa.array(np.bincount(at, np.log10(p), size)),
            ], names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
