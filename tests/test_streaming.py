"""Streaming jobs: multi-batch arrival, late data and restart from the checkpoint."""

from __future__ import annotations

import os

import pandas as pd
from fragility.plans.feeds import feed_stop_times_load
from fragility.streaming import feeds as feed_streams
from tests.helpers import rows


def _write_chunks(pdf: pd.DataFrame, folder: str, bounds, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        pdf.iloc[lo:hi].to_parquet(os.path.join(folder, f"part-{start + i:03d}.parquet"), index=False)


def test_feed_stream_equals_batch_load_after_restart(spark, mid_dir, scratch_dir):
    lines = pd.read_parquet(os.path.join(mid_dir, "feed_text.parquet"))
    shuffled = lines.sample(frac=1.0, random_state=7).reset_index(drop=True)
    n = len(shuffled)
    src, out = os.path.join(scratch_dir, "feed_in"), os.path.join(scratch_dir, "feed_out")
    _write_chunks(shuffled, src, [(0, n // 3), (n // 3, n // 2)])
    feed_streams.start_stop_times_stream(spark, src, out, max_files=1).awaitTermination()
    partial = feed_streams.current_stop_times(spark, out)
    seen = shuffled.iloc[: n // 2]
    st = seen[seen.member == "stop_times.txt"]
    totals = lines[lines.member == "stop_times.txt"].groupby("feed").line_no.max()
    complete = {f for f, g in st.groupby("feed") if g.line_no.nunique() == totals[f]}
    assert {r.feed for r in partial.select("feed").distinct().collect()} <= complete

    _write_chunks(shuffled, src, [(n // 2, n)], start=2)
    feed_streams.start_stop_times_stream(spark, src, out, max_files=1).awaitTermination()
    assert rows(feed_streams.current_stop_times(spark, out)) == rows(feed_stop_times_load(spark, mid_dir))


def test_feed_stream_replay_of_a_batch_repeats_nothing(spark, mid_dir, scratch_dir):
    lines = pd.read_parquet(os.path.join(mid_dir, "feed_text.parquet"))
    src, out = os.path.join(scratch_dir, "feed_in2"), os.path.join(scratch_dir, "feed_out2")
    _write_chunks(lines, src, [(0, len(lines))])
    feed_streams.start_stop_times_stream(spark, src, out).awaitTermination()
    once = rows(feed_streams.current_stop_times(spark, out))
    # Running the batch function again for the same batch id (as after a crash) changes nothing.
    batch = spark.read.parquet(src)
    feed_streams.batch_writer(out)(batch, 0)
    assert rows(feed_streams.current_stop_times(spark, out)) == once


def test_an_incomplete_feed_is_not_read_again(spark, scratch_dir, monkeypatch):
    read = []
    staged = feed_streams.staged_lines
    monkeypatch.setattr(feed_streams, "staged_lines", lambda spark, out, feeds, batch: read.append((batch, sorted(feeds))) or staged(spark, out, feeds, batch))
    header = b"trip_id,arrival_time,departure_time,stop_id,stop_sequence"
    text = {1: header, 2: b"t,07:00:00,07:00:00,a,1", 3: b"t,07:05:00,07:05:00,b,2", 4: b"t,07:09:00,07:09:00,c,3"}
    batches = [[("f", 4), ("f", 2)], [("f", 1), ("g", 1), ("g", 2)], [("f", 2), ("f", 4)], [("f", 3), ("g", 4)], [("g", 3)]]  # made-up arrival
    run = feed_streams.batch_writer(scratch_dir)
    for i, lines in enumerate(batches):
        run(spark.createDataFrame([(f, "stop_times.txt", n, text[n]) for f, n in lines], feed_streams.FEED_TEXT_SCHEMA), i)
    assert read == [(1, ["g"]), (3, ["f"]), (4, ["g"])]
    assert sorted((r.feed, r.stop_id) for r in feed_streams.current_stop_times(spark, scratch_dir).collect()) == [(f, s) for f in "fg" for s in "abc"]
