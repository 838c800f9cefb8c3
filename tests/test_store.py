"""Indicator store merges, snapshots, and index arithmetic."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fragility.sources import store
from tests.helpers import rows

D0, D1 = dt.date(2024, 1, 1), dt.date(2024, 12, 31)


def ind_rows(spark, data):
    return spark.createDataFrame([(r, c, D0, D1, raw, norm, src) for r, c, raw, norm, src in data], store.INDICATOR_SCHEMA)


def test_upsert_updates_named_columns_and_keeps_others(spark):
    old = ind_rows(spark, [(1, "A", 1.0, 0.1, "old"), (2, "A", 2.0, 0.2, "old"), (1, "B", 9.0, 0.9, "old")])
    new = ind_rows(spark, [(1, "A", None, None, "new"), (3, "A", 3.0, 0.3, "new")])
    got = {(r.region_id, r.indicator_code): r for r in
           store.upsert(old, new, store.INDICATOR_KEYS, ["value_raw", "value_norm", "source"]).collect()}
    assert set(got) == {(1, "A"), (2, "A"), (1, "B"), (3, "A")}
    assert got[(1, "A")].value_raw is None and got[(1, "A")].source == "new"
    assert got[(2, "A")].value_raw == 2.0 and got[(1, "B")].source == "old"
    assert got[(3, "A")].value_norm == 0.3


def test_upsert_is_idempotent(spark):
    old = ind_rows(spark, [(1, "A", 1.0, 0.1, "old")])
    new = ind_rows(spark, [(1, "A", 5.0, 0.5, "new"), (2, "A", 3.0, 0.3, "new")])
    keys, cols = store.INDICATOR_KEYS, ["value_raw", "value_norm", "source"]
    once = store.upsert(old, new, keys, cols)
    assert rows(store.upsert(once, new, keys, cols)) == rows(once)


def test_snapshots_skip_unfinished_writes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "store")
    a = ind_rows(spark, [(1, "A", 1.0, 0.1, "x")])
    p1 = store.write_snapshot(a, root)
    # A stopped job leaves a snapshot folder without its success marker.
    os.makedirs(os.path.join(root, "snapshot=000002"))
    assert store.finished_snapshots(spark, root) == [os.path.basename(p1)]
    p3 = store.upsert_snapshot(spark, root, ind_rows(spark, [(2, "A", 2.0, 0.2, "y")]), store.INDICATOR_SCHEMA,
                               store.INDICATOR_KEYS, ["value_raw", "value_norm", "source"])
    assert p3.endswith("snapshot=000003")
    assert store.read_current(spark, root, store.INDICATOR_SCHEMA).count() == 2


def test_append_takes_values_only_and_refuses_known_keys(spark):
    def frame(*rows_):
        return spark.createDataFrame(rows_, "region int, code string, v double")

    old = frame((1, "a", 1.0))
    assert rows(store.append_checked(old, frame((2, "a", 2.0), (1, "a", None)), ["region", "code"], "v")) == [(1, "a", 1.0), (2, "a", 2.0)]
    for clash in (frame((1, "a", 3.0)), frame((2, "a", 2.0), (2, "a", 4.0))):
        with pytest.raises(ValueError, match="present already"):
            store.append_checked(old, clash, ["region", "code"], "v")


def test_codes_must_have_one_row_in_the_catalog(spark):
    catalog = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "code string, x int")
    rows_of = lambda *codes: spark.createDataFrame([(c, i) for i, c in enumerate(codes)], "code string, v int")
    assert rows(store.with_known_codes(rows_of("a", "a"), catalog, "code")) == [("a", 0), ("a", 1)]
    for code, n in (("b", 2), ("c", 0), (None, 0)):
        with pytest.raises(Exception, match=f"has {n} rows in the catalog"):
            store.with_known_codes(rows_of("a", code), catalog, "code").collect()
