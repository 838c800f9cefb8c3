import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragility.llm import toxicity

DOCS = "doc_id long, text string, toxic string, toxicity int"


def corpus():
    """Made-up texts; every fifth has mild insults made up for the test."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeioulnrst"), 5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(600):
        text = list(rng.choice(words, rng.integers(5, 80)))
        if i % 5 == 0:
            text[2:2] = rng.choice(["numpty", "blockhead!", "Twit", "nincompoop"], 3)
        rows.append((i, " ".join(text), "", None))
        labels.append((i, int(i % 5 == 0)))
    return rows, labels


def scores(spark, rows, labels, usable):
    docs = spark.createDataFrame(rows, DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(docs, marks, usable)
    return toxicity.score(docs, model, ["doc_id"]).collect()


def test_held_out_texts_are_told_apart(spark):
    rows, labels = corpus()
    odd = [(1000, None, None, None), (1001, "", None, None), (None, "plain", None, None), (1002, "twit blockhead numpty", None, 1), (1003, "calm " * 50000, None, 1)]
    found = scores(spark, rows + odd, labels + [(None, 1), (7, None), (9999, 1)], F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False)))
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.toxicity <= 1 for r in found)
    by_id = {r.doc_id: r.toxicity for r in found}
    right = [(by_id[i] >= 0.5) == (i % 5 == 0) for i in range(0, 600, 3)]
    assert np.mean(right) > 0.97
    assert by_id[1002] > 0.5 > max(by_id[1000], by_id[1003])
    assert by_id[1000] == by_id[1001]


def test_copies_take_no_room_in_the_sample(spark):
    """One toxic text, made up for the test like all others, has 200,000 copies."""
    rows, labels = corpus()
    copies = spark.range(1000, 201_000).selectExpr("id AS doc_id", "'utter rot' AS text", "'' AS toxic", "0 AS toxicity")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int").union(copies.selectExpr("doc_id", "1"))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train(docs.union(copies), marks, F.lit(True))
    assert {"numpty", "blockhead", "twit", "nincompoop"} <= set(model.words)
    right = [(r.toxicity >= 0.5) == (r.doc_id % 5 == 0) for r in toxicity.score(docs, model, ["doc_id"]).collect()]
    assert np.mean(right) > 0.97


def test_without_toxic_examples_all_is_clean(spark):
    rows, labels = corpus()
    assert {r.toxicity for r in scores(spark, rows[:20], [(1, 0)], F.lit(True))} == {0.0}
    assert scores(spark, [], labels, F.lit(True)) == []


def test_risk_stays_with_the_prior():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    has = np.where(truth, rng.random(4000) < 0.9, rng.random(4000) < 0.05)
    confirmed = truth & (rng.random(4000) < 0.3)
    rows = np.flatnonzero(has)
    weights, bias = toxicity.fit_non_negative_pu(rows, np.zeros(len(rows), int), confirmed.astype(float), np.ones(4000), 1, 0.2, decay=0)
    assert 1 / (1 + np.exp(-bias - weights[0])) == pytest.approx(truth[has].mean(), abs=0.1)


def plain_risk(weight, bias, has, confirmed, prior):
    """The non-negative risk of one feature's classifier, text by text."""
    loss = lambda g, positive: math.log1p(math.exp(-g if positive else g))
    found, missed, clean, n_confirmed = 0.0, 0.0, 0.0, sum(confirmed)
    for feature, known in zip(has, confirmed):
        g = weight * feature + bias
        clean += loss(g, False) / len(has)
        if known:
            found += prior * loss(g, True) / n_confirmed
            missed += prior * loss(g, False) / n_confirmed
    return found + max(0.0, clean - missed)


def test_weights_have_the_least_risk_of_all_tried():
    rng = np.random.default_rng(4)
    truth = rng.random(500) < 0.3
    has = np.where(truth, rng.random(500) < 0.8, rng.random(500) < 0.1)
    confirmed = truth & (rng.random(500) < 0.5)
    rows = np.flatnonzero(has)
    (weight,), bias = toxicity.fit_non_negative_pu(rows, np.zeros(len(rows), int), confirmed.astype(float), np.ones(500), 1, 0.3, steps=2000, decay=0)
    risk = lambda w, b: plain_risk(w, b, has.tolist(), confirmed.tolist(), 0.3)
    least = min(risk(w, b) for w in np.arange(-1, 8, 0.5) for b in np.arange(-6, 2, 0.5))
    assert risk(weight, bias) <= least + 1e-3


def test_toxic_documents_leave_with_all_columns_kept(spark):
    rows, labels = corpus()
    docs = spark.createDataFrame(rows + [(None, None, None, 5)], DOCS)
    kept = toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert kept.schema == docs.schema
    assert 475 <= kept.count() <= 490
