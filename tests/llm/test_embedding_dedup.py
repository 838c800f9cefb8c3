import numpy as np

from fragility.llm import embedding_dedup
from fragility.llm.components import tiles
from fragility.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, node string, copies int"


def corpus():
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=24) for _ in range(120)]
    for i in range(0, 120, 3):
        for spread in (0.05, 0.2, 0.3):
            vectors.append(vectors[i] + rng.normal(size=24) * spread)
    vectors += [vectors[0]] * 30 + [vectors[1] * 1e-30, vectors[1] * 1e30]
    rows = [v.astype(np.float32).tolist() for v in vectors]
    return rows + [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]


def slow(rows, threshold=0.95):
    usable = [r is not None and len(r) > 0 and all(x is not None and np.isfinite(x) for x in r) and any(r) for r in rows]
    unit = [np.array(r, float) / np.linalg.norm(np.array(r, float)) if ok else None for r, ok in zip(rows, usable)]
    links, groups = [0] * len(rows), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and len(rows[i]) == len(rows[j]) and unit[i] @ unit[j] >= threshold:
                links[i] += 1
                links[j] += 1
                low, high = sorted((groups[i], groups[j]))
                groups = [low if g == high else g for g in groups]
    return [(i, n, g) for i, (n, g) in enumerate(zip(links, groups))]


def test_links_equal_brute_force(spark, monkeypatch):
    rows = corpus()
    table = spark.createDataFrame([(i, r, "", 0) for i, r in enumerate(rows)], SCHEMA)
    expected = slow(rows)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == expected
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 16)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == expected


def test_links_do_not_depend_on_blocks(spark, monkeypatch):
    rows = corpus()
    table = spark.createDataFrame([(i, r, "", 0) for i, r in enumerate(rows)], SCHEMA)
    for name, value in (("CHUNK_ROWS", 7), ("CHUNK_COLUMNS", 5), ("SLICE", 3)):
        monkeypatch.setattr(embedding_dedup, name, value)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == slow(rows)


def test_a_full_cell_sends_each_vector_to_few_tiles(spark, monkeypatch):
    sent = []

    def counted(*args):
        sent.append(tiles(*args))
        return sent[-1]

    monkeypatch.setattr(embedding_dedup, "tiles", counted)
    rng = np.random.default_rng(5)
    # All have the same direction but for a little noise, so that they share a cell.
    rows = (np.eye(8)[0] + rng.normal(size=(5000, 8)) * 0.01).astype(np.float32).tolist()
    found = near_duplicate_vectors(spark.createDataFrame([(i, r, "", 0) for i, r in enumerate(rows)], SCHEMA))
    assert found.where("n_links = 4999 and component_id = 0").count() == 5000
    assert sent[0].count() == 5000 * len(embedding_dedup.FORWARD)


def test_tables_without_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in near_duplicate_vectors(spark.createDataFrame([(4, None, "", 0)], SCHEMA)).collect()] == [(4, 0, 4)]
