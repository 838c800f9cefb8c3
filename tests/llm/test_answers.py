import itertools

import numpy as np

from fragility.llm.answers import Question


def test_owners_do_not_depend_on_the_order_of_requests():
    keys = [[1, 2, 3], [2, 3, 5], [1, 5, 8], [8]]
    rows = [{"shard": 0, "split": i // 2, "mark": -i, "keys": np.array(k, np.uint64).tobytes()} for i, k in enumerate(keys)]
    found = set()
    for order in itertools.permutations(rows):
        answers = [r for batch in Question("word", list(order)).answer(np.arange(5)) for r in batch.to_pylist()]
        found.add(tuple(sorted((r["split"], r["mark"], r["values"], r["owned"]) for r in answers)))
    assert len(found) == 1
    owned = [bit for *_, bits in found.pop() for bit in np.unpackbits(np.frombuffer(bits, np.uint8))]
    assert sum(owned) == 5
