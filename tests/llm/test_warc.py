import io
import os

import zstandard

from fragility.llm import warc

SCHEMA = "page_id long, url string, html string, payload int, digest string"


def pages():
    rows = [(i, f"http://x.example/{i}", f"<p>{i % 7}</p>" * (i % 50), 0, "") for i in range(400)]
    return rows + [(900, None, None, 0, ""), (901, "a\r\nb c", "", 0, ""), (None, "u", "no id", 0, ""), (902, "u", "WARC/1.1\r\n\r\n" + "é" * 3_000_000, 0, ""), (903, "u", "once", 0, ""), (903, "u", "once", 0, "")]


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 5000)
    folder = f"file://{scratch_dir}/bundles"
    index = warc.write_bundles(spark.createDataFrame(pages(), SCHEMA), folder)
    found = warc.read_records(index, folder).collect()
    by_text = {}
    for page_id, _, html, *_ in pages():
        by_text.setdefault(html or "", []).append(page_id)
    assert len(found) == len(pages())
    texts = {page_id: html or "" for page_id, _, html, *_ in pages()}
    for r in found:
        data = texts[r.page_id].encode()
        first = max((i for i in by_text[texts[r.page_id]] if i is not None), default=None)
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
        if r.page_id == first:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", first, b"")
    one = warc.read_records(index.where("page_id = 399"), folder).collect()
    assert [r.page_id for r in one] == [399]


def test_bundles_are_ordinary_zstandard_files(spark, scratch_dir):
    folder = f"file://{scratch_dir}/bundles"
    warc.write_bundles(spark.createDataFrame(pages()[:50], SCHEMA), folder)
    text = b""
    for name in os.listdir(f"{scratch_dir}/bundles"):
        with open(f"{scratch_dir}/bundles/{name}", "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == 50


def test_short_payloads_are_never_revisits(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "", "short", 0, ""), (2, "", "short", 0, "")], SCHEMA)
    index = warc.write_bundles(rows, f"file://{scratch_dir}/a", least_bytes=6)
    assert {r.record_type for r in warc.read_records(index, f"file://{scratch_dir}/a").collect()} == {"response"}
    empty = warc.write_bundles(rows.limit(0), f"file://{scratch_dir}/b")
    assert warc.read_records(empty, f"file://{scratch_dir}/b").count() == 0
