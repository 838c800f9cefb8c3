"""What the jobs add to their operators: folds, digests and derived columns, on a small made-up table."""

import hashlib
import zlib

import pytest

from fragility.llm import jobs

TEXTS = ["one two three", "one two three", None, "", "Quatre cinq", "x " * 300, "one two three", "sept\thuit\n neuf"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 2 else "fr", ["a", "b", None][i % 3]) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic long").write.parquet(f"{path}/labels.parquet")
    return path


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(df):
    found = {r.doc_id: r for r in df.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_folds(spark, folder):
    for job, divisor, held in ((jobs.text_log_probabilities, 5, 1), (jobs.toxicity_scores, 5, 0), (jobs.document_languages, 4, 2)):
        assert {i: r.held_out for i, r in by_id(job(spark, folder)).items()} == {i: remainder(i, divisor) == held for i in range(len(TEXTS))}
    assert all(r.predicted == (r.score >= 0.5) for r in jobs.toxicity_scores(spark, folder).collect())


def test_equal_texts(spark, folder):
    found = by_id(jobs.exact_duplicate_groups(spark, folder))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert tuple(found[i])[1:5] == (max(same), len(same), i == max(same), sha(text or ""))


def test_digests_of_what_is_left(spark, folder):
    windows, passages, tokens = (by_id(job(spark, folder)) for job in (jobs.repeated_window_removal, jobs.repeated_passage_removal, jobs.token_round_trip))
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert tokens[i].decoded_sha256 == sha(text)
        if i != 5:
            assert tuple(windows[i])[1:] == (len(text.split()), 0, sha(" ".join(text.split())))
            assert tuple(passages[i])[1:] == (len(text.encode()), 0, 0, sha(text))
    assert (windows[5].n_words, windows[5].n_removed) == (300, 299)
    assert (passages[5].n_removed, passages[5].n_spans) == (600, 1)


def test_taken_words(spark, folder):
    found = by_id(jobs.source_mix(spark, folder))
    sizes = {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert {i: r["size"] for i, r in found.items()} == sizes
    for i, r in found.items():
        assert r.source_size == sum(n for j, n in sizes.items() if j % 3 == i % 3)
        assert r.taken == r["size"] * len(r.shards) and r.taken <= 3 * r["size"]


def test_fingerprints_are_hexadecimal(spark, folder):
    found = by_id(jobs.near_duplicate_fingerprints(spark, folder))
    assert found[2].fingerprint == found[3].fingerprint == "0" * 16
    assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 for r in found.values())
    assert found[6].component_id == found[0].component_id == 0
