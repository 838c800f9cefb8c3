from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragility.llm.katz import discounts, score_texts

DOCS = "doc_id long, text string, split string, shard int"


def tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").encode().decode().replace("\x0b", " ").split(" ") if w] + ["</s>"]


def corpus():
    rng = np.random.default_rng(8)
    words = [f"W{i}" for i in range(60)] + ["É"]
    p = 1 / np.arange(1, 62)
    texts = [" ".join(rng.choice(words, rng.integers(1, 40), p=p / p.sum())) for _ in range(300)]
    return texts + [None, "", "never seen words", "w1 w2 " * 20000] + [texts[0]] * 20 + ["set phrase"] * 12 + ["set w1"]


def slow_scores(texts, training):
    """The same model in dictionaries."""
    words, pairs = Counter(), Counter()
    for text in training:
        found = tokens(text)
        words.update(found)
        pairs.update(zip(["</s>", *found], found))
    tally = lambda counts: np.array([sum(min(c, 7) == r for c in counts.values()) for r in range(8)])
    d_word, d_pair = discounts(tally(words)), discounts(tally(pairs))
    n = sum(words.values())
    cut = lambda d, c: d[c] if c <= 5 else 1.0
    size = lambda counts: sum(counts) + (min(counts) > 5)  # one more where nothing is discounted
    single = {w: c * cut(d_word, c) / size(words.values()) for w, c in words.items()}
    unknown = 1 - sum(single.values())
    sizes = {w: size([c for (a, _), c in pairs.items() if a == w]) for w in words}
    kept = {p: c * cut(d_pair, c) / sizes[p[0]] for p, c in pairs.items()}
    weight = {}
    for w in words:
        own = {b: p for (a, b), p in kept.items() if a == w}
        weight[w] = (1 - sum(own.values())) / (1 - sum(single[b] for b in own)) if own else 1.0
        every = sum(own.values()) + weight[w] * (unknown + sum(p for b, p in single.items() if b not in own))
        assert every == pytest.approx(1)
    out = []
    for text in texts:
        found = tokens(text)
        out.append((
            len(found), sum(t in words for t in found), n, sum(log10((words[t] + 0.5) / (n + 0.5 * (len(words) + 1))) for t in found),
            sum(log10(kept.get((a, b)) or weight.get(a, 1.0) * single.get(b, unknown)) for a, b in zip(["</s>", *found], found)),
        ))
    return out


def test_scores_equal_a_model_in_dictionaries(spark, scratch_dir):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    docs.repartition(5).write.parquet(f"{scratch_dir}/docs")
    expected = slow_scores(texts, [t for i, t in enumerate(texts) if i % 5 != 1])
    files = spark.read.parquet(f"{scratch_dir}/docs")
    for table in (docs, files, files.repartition(3), files.where("doc_id < 50").union(files.where("doc_id >= 50"))):
        found = sorted(map(tuple, score_texts(table, F.col("doc_id") % 5 != 1).collect()))
        assert [r[0] for r in found] == list(range(len(texts)))
        for row, right in zip(found, expected):
            assert row[1:] == pytest.approx(right, rel=1e-9)


def test_pairs_seen_once_have_their_own_probability(spark):
    docs = spark.createDataFrame([(0, "a b", "", 0), (1, "a b", "", 0)], DOCS)
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") == 0).collect()}
    assert found[1] == pytest.approx(3 * log10(0.5))  # half of each single count goes to unseen pairs


def test_common_phrases_leave_room_for_other_words(spark):
    docs = spark.createDataFrame([(i, "a b", "", 0) for i in range(10)] + [(10, "a c", "", 0)], DOCS)
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 10).collect()}
    # Each pair has 10 of 11 occurrences; c takes its share of the last one: 1/31 of the 21/31 that b leaves.
    assert found[10] == pytest.approx(log10(10 / 11) + log10(1 / 11 / 21) + log10(10 / 31))


def test_no_training_text_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0), (None, None, "", 0)], DOCS)
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
