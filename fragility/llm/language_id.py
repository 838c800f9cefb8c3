"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language has a model of the characters inside its words. All models lie in
one sorted array of n-gram hashes an order, with a column for each language:
what an n-gram keeps after discounting, and the weight its context gives to
the next shorter one. A text gets the language whose model needs the fewest
bits per character. The cross-entropy that 99.5% of known texts stay below is
calibrated on texts outside the training sample; texts above are flagged as
rejected, and their score is halved.

Training takes at most ``TEXTS_PER_LANGUAGE`` whole texts a language, chosen by
hash; every document is judged in whole.

Defined results for odd rows: null texts and texts without letters are
``und`` with score 0; rows with a null language teach nothing; without any
training text all is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragility.llm.storage import stored
from fragility.llm.text import slices, words

TEXTS_PER_LANGUAGE = 400
ORDER = 4
DISCOUNT = 0.75
CHARACTERS = 1 << 10
KNOWN_SHARE = 0.995
EDGE = 32


@dataclass
class LanguageModels:
    languages: list[str]
    # For each order: sorted n-gram hashes and kept probability, sorted context hashes and the weight of the shorter order.
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    most_bits: float = np.inf


def letters(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row number of each lower-case run of letters, and the runs."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())), r"\PL+", " ")
    return words(plain)


def _points(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all runs, each between ``EDGE`` marks, and the number of the run each belongs to."""
    text = " ".join(runs.to_pylist()) + " " if len(runs) else ""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return points, np.cumsum(points == EDGE) - (points == EDGE)


def _hashes(points: np.ndarray, order: int) -> np.ndarray:
    """For each character, a hash of it and the ``order`` - 1 before it, none from beyond the last edge."""
    start = np.maximum.accumulate(np.where(np.concatenate([[True], points[:-1] == EDGE])[: len(points)], np.arange(len(points)), 0))
    out = np.zeros(len(points), np.uint64)
    for back in range(order - 1, -1, -1):
        at = np.arange(len(points)) - back
        seen = np.where(at >= start, points[np.maximum(at, 0)], np.uint64(EDGE))
        out = (out + seen + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _values(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    out = values[at]
    out[keys[at] != hashes] = missing
    return out


def _context_hashes(points: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` - 1 characters before each character."""
    if order == 1:
        return np.zeros(len(points), np.uint64)
    starts = np.concatenate([[True], points[:-1] == EDGE])[: len(points)]
    hashes = _hashes(points, order - 1)
    edge = _hashes(np.array([EDGE], np.uint64), order - 1)[0]
    return np.where(starts, edge, np.concatenate([[edge], hashes[:-1]])[: len(points)])


def fit(counts: dict[str, tuple[pa.Array, np.ndarray]]) -> LanguageModels:
    """Models from each language's distinct runs of letters and their counts."""
    model = LanguageModels(sorted(counts))
    for order in range(1, ORDER + 1):
        parts, weights = [], []
        for language in model.languages:
            runs, times = counts[language]
            points, run = _points(runs)
            gram, context = _hashes(points, order), _context_hashes(points, order)
            if order == ORDER:
                key, first, inverse = np.unique(gram, return_index=True, return_inverse=True)
                n = np.bincount(inverse, times[run]).astype(float)
            else:  # shorter orders count the different characters before the n-gram
                _, once = np.unique(_hashes(points, order + 1), return_index=True)
                key, first, inverse = np.unique(gram[once], return_index=True, return_inverse=True)
                n, first = np.bincount(inverse).astype(float), once[first]
            own, at = np.unique(context[first], return_inverse=True)
            total, kinds = np.bincount(at, n), np.bincount(at)
            parts.append((key, np.maximum(n - DISCOUNT, 0) / total[at]))
            weights.append((own, DISCOUNT * kinds / total))
        model.grams.append(_columns(parts, 0.0))
        model.contexts.append(_columns(weights, 1.0))
    return model


def _columns(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing)
    for column, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), column] = v
    return keys, values


def bits(model: LanguageModels, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each run, its bits under each language's model, and its number of characters with the closing edge."""
    points, run = _points(runs)
    p = np.full((len(points), len(model.languages)), 1 / CHARACTERS)
    for order in range(1, ORDER + 1):
        kept = _values(model.grams[order - 1], _hashes(points, order), 0.0)
        p = kept + _values(model.contexts[order - 1], _context_hashes(points, order), 1.0) * p
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    return np.add.reduceat(-np.log2(p), starts, axis=0) if len(runs) else p, np.bincount(run, minlength=len(runs))


def judge(model: LanguageModels, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each text under each model, NaN for texts without letters."""
    rows, runs = letters(texts)
    distinct = runs.dictionary_encode()
    total, size = bits(model, distinct.dictionary)
    code, sums = distinct.indices.to_numpy(), np.full((len(texts), len(model.languages)), np.nan)
    length = np.bincount(rows, size[code], len(texts))
    for column in range(len(model.languages)):
        with np.errstate(invalid="ignore", divide="ignore"):
            sums[:, column] = np.bincount(rows, total[code, column], len(texts)) / length
    return sums, length


def train(docs: DataFrame, usable: Column) -> LanguageModels:
    """Models from the rows of ``docs`` for which ``usable`` (over doc_id) holds."""
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Distinct texts count, as copies are taken once.
    total = {r.lang: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not total:
        return LanguageModels([])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in total.items() for x in (lang, min(0.5, TEXTS_PER_LANGUAGE / n) if n > 20 else 1.0)])
    taken = F.when(place < share[F.col("lang")], "train").when(place >= 1 - share[F.col("lang")], "check")
    sample = stored(rows.select("lang", "text", taken.alias("use")).where("use is not null").dropDuplicates(), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at, runs = letters(batch.column("text"))
            table = pa.table({"lang": batch.column("lang").take(pa.array(at)), "run": runs.cast(pa.string())})
            yield from table.group_by(["lang", "run"]).aggregate([([], "count_all")]).select(["lang", "run", "count_all"]).rename_columns(["lang", "run", "n"]).combine_chunks().to_batches()

    counted = sample.where("use = 'train'").mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    counts = {}
    for lang in sorted(set(table.column("lang").to_pylist())):
        own = table.filter(pc.equal(table.column("lang"), lang)).sort_by("run")
        counts[lang] = own.column("run").combine_chunks(), own.column("n").to_numpy()
    if not counts:
        return LanguageModels([])
    model = fit(counts)

    def cross_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, length = judge(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(found[length > 0].min(axis=1))], names=["bits"])

    known = sample.where("use = 'check'").mapInArrow(cross_entropies, "bits double").agg(F.percentile("bits", F.lit(KNOWN_SHARE))).first()[0]
    model.most_bits = known if known is not None else np.inf
    return model


def identify(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score from 0 to 1, bits per character, and whether the text is unlike all known languages."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, "und"], object)
        for batch in slices(batches):
            n = batch.num_rows
            best, score, least = np.full(n, len(model.languages)), np.zeros(n), np.full(n, np.nan)
            if model.languages:
                found, length = judge(model, batch.column("text"))
                some = length > 0
                best[some], least[some] = found[some].argmin(axis=1), found[some].min(axis=1)
                odds = np.exp2(-4 * (found[some] - least[some, None]))
                score[some] = 1 / odds.sum(axis=1)
            rejected = least > model.most_bits
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(np.where(rejected, score / 2, score)), pa.array(least, from_pandas=True), pa.array(rejected)],
                names=["doc_id", "lang_pred", "score", "bits", "rejected"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, bits double, rejected boolean")
