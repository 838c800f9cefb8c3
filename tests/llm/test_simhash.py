import numpy as np
import xxhash

from fragility.llm.components import components
from fragility.llm.simhash import drop_near_copies, fingerprint, near_duplicate_groups

DOCS = "doc_id long, text string, node string, fingerprint int"


def slow_fingerprint(text, k):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(marks):
    """Smallest id reachable by links of four bits or fewer."""
    groups = {i: i for i in range(len(marks))}
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                a, b = groups[i], groups[j]
                groups = {k: min(a, b) if v in (a, b) else v for k, v in groups.items()}
    return groups


def corpus():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefghij"), 4)) for _ in range(300)] + ["É", "Ab"]
    texts = [None, "", " \t", "one", "One ", "a b c", "x\x1cy z w"]
    for _ in range(25):
        base = list(rng.choice(words, 300))
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.integers(0, 300)] = "changed"
    return texts + ["same text here again"] * 40 + ["long " * 40000]


def test_groups_equal_brute_force(spark):
    texts = corpus()
    marks = [slow_fingerprint(t, 4) for t in texts]
    assert [fingerprint(t, 4) % (1 << 64) for t in texts] == marks
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == slow_groups(marks)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))


def test_large_cells_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("fragility.llm.simhash.TILE_ROWS", 7)
    texts = corpus()[:80]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == slow_groups([slow_fingerprint(t, 4) for t in texts])


def test_odd_ids(spark):
    docs = spark.createDataFrame([(None, "alone", "", 0), (None, "pair of it", "", 0), (3, "pair of it", "", 0), (3, "pair of it", "", 0)], DOCS)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_groups(docs).collect()) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [(None, "first"), (None, "second"), (None, "first"), (3, "third"), (3, "fourth"), (3, "third")]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in texts], DOCS)
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == ["first", "fourth", "second", "third"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(260, 259), (5, 5), (9, 8), (8, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 261)]} | {8: 8, 9: 8}
    assert found == expected
