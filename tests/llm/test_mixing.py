from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fragility.llm.mixing import hypergeometric, mix, mixed_documents, split_quotas, word_count

SCHEMA = "doc_id long, text string, source string, size int, block string"


def targets(sizes: dict) -> dict:
    """Shares of the total by weight, capped again and again until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, total = {s: i % 3 + 1 for i, s in enumerate(names)}, sum(sizes.values())
    capped = set()
    while True:
        rest = total - sum(3 * sizes[s] for s in capped)
        w = sum(weight[s] for s in names if s not in capped)
        out = {s: 3.0 * sizes[s] if s in capped else weight[s] * rest / w for s in names}
        over = {s for s in names if s not in capped and out[s] > 3 * sizes[s]}
        if not over:
            return out
        capped |= over


def corpus():
    rows = [(i, "word " * (i % 37 + 1), "big", 0, "") for i in range(900)]
    rows += [(1000 + i, " a\tb\n" * (i % 5), f"s{i % 6}", 0, "") for i in range(300)]
    return rows + [(5000, None, "s1", 0, ""), (5001, "only one", None, 0, ""), (5002, "", "empty", 0, ""), (None, "x y", "s2", 0, ""), (7, "word", "big", 0, "")]


def test_words_near_targets_and_never_above_three_copies(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    rows = docs.select(F.struct("doc_id").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    found = mix(rows).select("doc_id", "size", "source_size", "target", "shards").collect()
    assert len(found) == len(corpus())
    sizes = Counter()
    by_doc = defaultdict(list)
    for doc_id, text, source, *_ in corpus():
        sizes[source] += len((text or "").split())
        by_doc[doc_id].append(source)
    expected, taken = targets(sizes), Counter()
    for r in found:
        assert len(r.shards) <= 3
        source = by_doc[r.doc_id][0]
        assert r.target == pytest.approx(expected[source])
        taken[source] += r["size"] * len(r.shards)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 37
    again = mix(rows).select("doc_id", "size", "source_size", "target", "shards").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([(1, 700), (2, 5), (3, 0), (4, 319)], "source_no int, quota long")
    rows = split_quotas(quotas, 4, 1).collect()
    by_source, by_shard = Counter(), Counter()
    for r in rows:
        assert r.quota >= 0
        by_source[r.source_no] += r.quota
        by_shard[r.shard] += r.quota
    assert by_source == {1: 700, 2: 5, 3: 0, 4: 319}
    assert set(by_shard.values()) == {64}


def test_draws_follow_the_hypergeometric_distribution(spark):
    draws = spark.range(4000).select(
        hypergeometric(F.lit(40).cast("long"), F.lit(10).cast("long"), F.lit(20).cast("long"), (F.col("id") + 0.5) / 4000).alias("k")
    ).groupBy("k").count().collect()
    from math import comb

    found = {r.k: r["count"] for r in draws}
    for k in range(11):
        assert found.get(k, 0) == pytest.approx(4000 * comb(10, k) * comb(30, 20 - k) / comb(40, 20), abs=1.01)


def test_mixed_documents_keep_the_columns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.where("doc_id != 7").groupBy("doc_id").count().collect()) <= 3
    assert mixed_documents(docs.limit(0)).count() == 0
