from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fragility.llm.exact_dedup import build_slots, drop_exact_copies, exact_groups, find_slots

SCHEMA = "doc_id long, text string, digest int, row string"


def digests(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 256, (n, 32), dtype=np.uint8)


@given(st.integers(0, 2000), st.integers(0, 99))
@settings(max_examples=30, deadline=None)
def test_slots_are_a_permutation_and_are_found_again(n, seed):
    rows = digests(seed, n)
    sizes, bits, slots = build_slots(rows)
    assert sorted(slots) == list(range(n))
    assert (find_slots(sizes, bits, rows) == slots).all()


def test_groups_equal_brute_force(spark):
    texts = ["a", "b", "", None, "a ", "long " * 20000, "A"]
    rows = [(i, texts[i * 7 % 11 % 7], 1, "x") for i in range(60)] + [(None, "a", 2, None), (None, "alone", 2, None), (100 + 1, "hot", 0, "")]
    rows += [(1000 + i, "hot", 0, "") for i in range(300)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    found = exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = sorted((str(d), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for d in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_one_row_of_each_text_stays_with_all_its_columns(spark):
    rows = [(1, "x", 5, "p"), (2, "x", 6, "q"), (2, "x", 6, "q"), (3, None, 7, "r"), (None, "y", 8, "s")]
    kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(2, "x", 6, "q"), (3, None, 7, "r"), (None, "y", 8, "s")], key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == 0
    assert drop_exact_copies(empty).count() == 0
