"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over the presence of words and word beginnings, of those
that are commoner in toxic text than in text at large, is trained with the
non-negative positive-unlabelled risk: with prior p of toxic text, the loss of
taking text as clean is the unlabelled loss less p times the toxic examples'
loss, and must not fall below zero; where it does, the step goes back up. The
training sample is bounded (``MOST_TOXIC``, ``MOST_UNLABELLED`` texts, chosen by hash, equal texts once);
every document is scored in whole.

Defined results for odd rows: a null text scores as the empty text; labels that
are null or name no document are ignored; without any toxic example nothing is
toxic and every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fragility.llm.storage import stored
from fragility.llm.text import slices, words

MOST_TOXIC = 4_000
MOST_UNLABELLED = 12_000
LEAST_TOXIC_TEXTS = 5
LEAST_LIFT = 2.0
BEGINNINGS = (4, 6)
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-#~|=+^%$@&/\\…¡¿«»“”„"


@dataclass
class ToxicityModel:
    words: list[str]
    weights: np.ndarray
    bias: float


def features(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row numbers, and lower-case words without outer punctuation and the beginnings of longer ones, ending in ~."""
    rows, found = words(texts)
    found = pc.utf8_trim(pc.utf8_lower(found), characters=PUNCTUATION)
    all_rows, parts = [rows], [found]
    end = pa.scalar("", pa.large_string())
    for length in BEGINNINGS:
        longer = pc.greater(pc.utf8_length(found), length)
        start = pc.utf8_slice_codeunits(found.filter(longer), 0, length)
        all_rows.append(rows[longer.to_numpy(zero_copy_only=False)])
        parts.append(pc.binary_join_element_wise(start, pa.scalar("~", pa.large_string()), end))
    return np.concatenate(all_rows), pa.concat_arrays(parts)


def known_features(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and vocabulary number of every known feature, once for each text."""
    rows, found = features(texts)
    at = pc.index_in(found, value_set=vocabulary)
    known = pc.is_valid(at).to_numpy(zero_copy_only=False)
    pairs = np.unique(rows[known].astype(np.int64) * len(vocabulary) + at.drop_null().to_numpy())
    return np.divmod(pairs, max(1, len(vocabulary)))


def fit_non_negative_pu(rows, columns, toxic, unlabelled, n_columns: int, prior: float, steps: int = 200, decay: float = 5e-4):
    """Weights and bias that minimise the non-negative PU risk under logistic loss, by Adam on the whole sample.

    ``rows`` and ``columns`` say which text has which feature; ``toxic`` marks
    the confirmed examples, ``unlabelled`` those that stand for text at large.
    """
    w, moment, square = np.zeros(n_columns + 1), np.zeros(n_columns + 1), np.zeros(n_columns + 1)
    w[-1] = np.log(prior / (1 - prior))
    confirmed = prior * toxic / max(1, toxic.sum())
    clean = unlabelled / max(1, unlabelled.sum()) - confirmed
    for step in range(1, steps + 1):
        g = np.clip(np.bincount(rows, w[columns], len(toxic)) + w[-1], -50, 50)
        p = 1 / (1 + np.exp(-g))
        as_clean = clean * p
        slope = as_clean + confirmed * (p - 1) if clean @ np.logaddexp(0, g) >= 0 else -as_clean
        grad = np.append(np.bincount(columns, slope[rows], n_columns), slope.sum()) + decay * np.append(w[:-1], 0)
        moment, square = 0.9 * moment + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= 0.1 * (1 - step / (steps + 1)) * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """A model from the ``docs`` rows for which ``usable`` (over doc_id) holds, and their labels."""
    spark = docs.sparkSession
    marks = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = docs.where(usable).select("doc_id", "text", F.xxhash64("text").alias("hash"))
    marked = rows.select("doc_id", "hash").join(marks, "doc_id", "left")
    # Rates and prior are of distinct texts, as the sample is, so copies take no room in it.
    distinct_texts = stored(marked.groupBy("hash").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")), "toxicity-marks")
    n, n_toxic, n_clean = distinct_texts.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    if not n_toxic:
        return ToxicityModel([], np.zeros(0), -np.inf)
    prior = min(0.9, max(1e-4, n_toxic / (n_toxic + n_clean)))
    place = F.pmod(F.col("hash"), F.lit(1 << 30)) / float(1 << 30)
    picked = distinct_texts.select(
        "doc_id", (F.coalesce(F.col("toxic") > 0, F.lit(False)) & (place < MOST_TOXIC / n_toxic)).alias("toxic"), (place < MOST_UNLABELLED / n).alias("unlabelled")
    ).where("toxic or unlabelled")
    sample = stored(rows.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic", "unlabelled"), "toxicity-sample")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at, found = features(batch.column("text"))
            once = pa.table({"row": at, "feature": found.cast(pa.string())}).group_by(["row", "feature"]).aggregate([])
            row = once.column("row").combine_chunks()
            named = pa.table({"feature": once.column("feature"), "toxic": batch.column("toxic").take(row), "unlabelled": batch.column("unlabelled").take(row)})
            counted = named.set_column(1, "toxic", named.column("toxic").cast(pa.int64())).set_column(2, "unlabelled", named.column("unlabelled").cast(pa.int64()))
            sums = counted.group_by("feature").aggregate([("toxic", "sum"), ("unlabelled", "sum")]).select(["feature", "toxic_sum", "unlabelled_sum"])
            yield from sums.rename_columns(["feature", "toxic", "unlabelled"]).combine_chunks().to_batches()

    n_toxic, n = (max(1, x) for x in sample.agg(F.count_if("toxic"), F.count_if("unlabelled")).first())
    counts = sample.mapInArrow(distinct, "feature string, toxic long, unlabelled long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
    telling = counts.where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (F.col("toxic") / n_toxic >= LEAST_LIFT * F.col("unlabelled") / n))
    vocabulary = [r.feature for r in telling.orderBy("feature").collect()]  # as many as the bounded sample has

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(vocabulary, pa.large_string())
        for batch in slices(batches):
            at, column = known_features(batch.column("text"), value_set)
            starts = np.searchsorted(at, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(column, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("unlabelled"), lists], names=["toxic", "unlabelled", "columns"])

    table = sample.mapInArrow(known, "toxic boolean, unlabelled boolean, columns array<int>").toArrow().combine_chunks()
    lists = table.column("columns").combine_chunks()
    at, columns = pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()
    toxic, unlabelled = (table.column(c).to_numpy().astype(float) for c in ("toxic", "unlabelled"))
    weights, bias = fit_non_negative_pu(at, columns, toxic, unlabelled, len(vocabulary), prior)
    return ToxicityModel(vocabulary, weights, bias)


def score(docs: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs``, and the toxicity of its column ``text`` from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value_set = pa.array(sent.value.words, pa.large_string())
        for batch in slices(batches):
            at, column = known_features(batch.column("text"), value_set)
            g = np.bincount(at, sent.value.weights[column], batch.num_rows) + sent.value.bias
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(1 / (1 + np.exp(-g)))], names=[*columns, "toxicity"])

    schema = StructType([*(docs.schema[c] for c in columns), StructField("toxicity", DoubleType())])
    return docs.select(*columns, *{"text"}.difference(columns)).mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more, all columns unchanged."""
    scored = score(docs.select(F.struct("*").alias("row"), "text"), train(docs, labels, F.lit(True)), ["row"])
    return scored.where("toxicity < 0.5").select("row.*")
