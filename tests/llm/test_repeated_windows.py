import re

import numpy as np
import pytest

from fragility.llm.repeated_windows import COMMON, remove_repeated_windows

DOCS = "doc_id long, text string, doc string, key int"


def corpus():
    rng = np.random.default_rng(7)
    vocabulary = np.array([f"w{i}" for i in range(300)] + ["É", "wörd,", "W1", "."])
    new = lambda n: " ".join(rng.choice(vocabulary, int(n)))
    passage, other = new(60), new(19)
    texts = [new(n) for n in rng.integers(0, 90, 60)]
    texts += [texts[3], texts[9]] * 4 + [f"{new(n)}\t{passage}\n {new(9)}" for n in rng.integers(0, 40, 30)]
    texts += [other + " x", other + " y", None, "", "same " * 70, "a b c " * 30, new(40) + " " + passage[:200].replace(" ", "\x0b"), new(400) + " " + passage]
    long = new(300).split(" ")
    return texts + [" ".join([*long[:i], "#", *long[i + 1 :]]) for i in (0, 19, 20, 150, 299)] + [" ".join(long * 2)]


def slow(rows):
    """In the order of ids: windows seen before lose their words."""
    seen, out = {}, []
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(found) - 19):
            if seen.setdefault(tuple(found[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone |= set(range(i, i + 20))
        out.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return out


def removed(spark, rows, parts=5):
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in rows], DOCS).repartition(parts)
    return sorted(map(tuple, remove_repeated_windows(docs).collect()), key=str)


def test_removed_words_equal_brute_force(spark):
    rows = list(enumerate(corpus()))
    assert removed(spark, rows) == sorted(slow(rows), key=str)


def test_windows_next_to_a_very_common_passage(spark):
    rng = np.random.default_rng(2)
    common = " ".join(f"c{i}" for i in range(22))
    texts = [f"{rng.integers(99)} {rng.integers(3)} {common} {rng.integers(3)} {rng.integers(99)} end" for _ in range(COMMON + 200)]
    rows = list(enumerate(texts))
    assert removed(spark, rows) == sorted(slow(rows), key=str)


def test_rows_without_id_and_repeated_rows(spark):
    text, other = " ".join(f"w{i}" for i in range(25)), " ".join(f"w{i}" for i in range(5, 30))
    found = removed(spark, [(None, text), (None, text), (5, other), (5, other), (7, text), (8, None)])
    assert [r[:3] for r in found] == [(5, 25, 20), (5, 25, 20), (7, 25, 25), (8, 0, 0), (None, 25, 0), (None, 25, 0)]


def test_no_rows(spark):
    assert remove_repeated_windows(spark.createDataFrame([], DOCS)).count() == 0
