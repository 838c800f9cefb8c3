"""Raw feed jobs against a line-by-line Python rebuild of the same definitions."""

from __future__ import annotations

import csv
import glob
import os
from collections import defaultdict

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fragility.plans import feeds as feed_jobs
from fragility.sources import feeds as fd
from tests.helpers import rows

SYN = fd.HEADER_SYNONYMS


def decode(b: bytes) -> str:
    t = b.decode("utf-8", "ignore")
    return t[:-1] if t.endswith("\r") else t


def is_odd(t: str) -> bool:
    return (t.count('"') - 2 * t.count('""')) % 2 == 1


def rebuild(lines):
    """[(record_no, first, last, tail, text)] from [(line_no, bytes)] of one file."""
    out, cur, state = [], [], False
    for no, b in sorted(lines):
        t = decode(b)
        cur.append((no, t))
        if is_odd(t):
            state = not state
        if not state:
            out.append((len(out) + 1, cur[0][0], cur[-1][0], False, "\n".join(x for _, x in cur)))
            cur = []
    if cur:
        out.append((len(out) + 1, cur[0][0], cur[-1][0], True, " ".join(x for _, x in cur)))
    return out


def fields(text):
    row = next(csv.reader([text.replace("\n", "\ue000")]), [])
    return [f.replace("\ue000", "\n") if f != "" else None for f in row]


def conform(name, synonyms):
    n = (name or "")
    n = n[1:] if n.startswith("\ufeff") else n
    n = n.strip().strip('"').replace(" ", "_").replace("-", "_").lower()
    return synonyms.get(n, n) if synonyms else n


def as_int(v):
    if v is None:
        return None, False
    try:
        return int(v.strip()), False
    except ValueError:
        return None, True


def load_member(lines, columns, synonyms=SYN):
    recs = [r for r in rebuild(lines) if not r[3]]
    if not recs:
        return [], []
    header = [conform(h, synonyms) for h in fields(recs[0][4])]
    ok, bad = [], []
    for r in recs[1:]:
        f = fields(r[4])
        vals, reject = [], len(f) > len(header)
        for name, typ in columns:
            raw = f[header.index(name)] if name in header and header.index(name) < len(f) else None
            if typ == "bigint":
                v, b = as_int(raw)
                reject |= b
                vals.append(v)
            elif typ == "double":
                try:
                    vals.append(float(raw) if raw is not None else None)
                except ValueError:
                    vals.append(None)
            else:
                vals.append(raw)
        (bad if reject else ok).append((r, vals))
    return ok, bad


def files(feed_text: pd.DataFrame):
    out = defaultdict(list)
    for f, m, no, b in zip(feed_text.feed, feed_text.member, feed_text.line_no, feed_text.line):
        out[(f, m)].append((no, bytes(b)))
    return out


# Made-up raw feed lines exercising every repair rule.
ODD_LINES = [
    ("f1", "stop_times.txt", [
        b'\xef\xbb\xbf"Trip ID",arrival-time,departuretime,stopid,Stop Sequence,extra\r',
        b't1,07:00:00,07:00:00,001,1,x\r',
        b't1,07:05:00,07:05:00,"00\r',
        b'2",2,y',
        b't1,07:10:00,07:10:00,003,three,z',
        b't1,07:15:00,07:15:00,004,4,z,too,many',
        b't1,,,"005",5,"a ""quoted"" note"',
        b't2,7:05:00,7:05:00,006,1,\xff\xfe',
        b't2,08:00:00,08:00:00,007,2,"open tail',
        b'more tail',
    ]),
    ("f2", "stop_times.txt", [
        b'trip_id;arrival_time;stop_id;stop_sequence',
        b't9;06:00:00;100;1',
    ]),
    ("f1", "stops.txt", [
        b'stop_id,stop_name,stop_lat,stop_lon',
        b'001,"Alpha, North",37.9,23.7',
        b'002,\xc1\xe8\xde\xed\xe1,37.8,23.6',
        b'003,Gamma,,23.5',
        b'004,Delta,abc,23.4',
        b'005,"Eps\nilon",1e1,-2.5',
    ]),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rows_ = [(f, m, i + 1, line) for f, m, lines in ODD_LINES for i, line in enumerate(lines)]
    pdf = pd.DataFrame(rows_, columns=["feed", "member", "line_no", "line"])
    d = tmp_path_factory.mktemp("odd_feed")
    pdf.to_parquet(os.path.join(d, "feed_text.parquet"))
    return str(d)


def _data(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "feed_text.parquet")).toPandas()


@pytest.fixture(params=["odd", "sf0.1"])
def any_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else os.path.join(data_root, "sf0.1")


def test_record_repair(spark, any_dir):
    want = []
    for (f, m), lines in files(_data(spark, any_dir)).items():
        want += [(f, m, *r) for r in rebuild(lines)]
    got = rows(feed_jobs.feed_record_repair(spark, any_dir))
    assert got == sorted(want, key=repr)


def test_record_numbers_across_chunks(spark, odd_dir):
    lines = fd.decoded_lines(spark.read.parquet(os.path.join(odd_dir, "feed_text.parquet")))
    small = fd.records(fd.numbered_lines(lines, chunk_lines=2)).collect()
    whole = fd.records(fd.numbered_lines(lines)).collect()
    assert sorted(map(tuple, small), key=repr) == sorted(map(tuple, whole), key=repr)


def test_stop_times_load(spark, any_dir):
    _, cols = fd.MEMBER_TABLES["stop_times.txt"]
    want = []
    for (f, m), lines in files(_data(spark, any_dir)).items():
        if m == "stop_times.txt":
            ok, _ = load_member(lines, cols)
            want += [(f, *v) for _, v in ok]
    got = rows(feed_jobs.feed_stop_times_load(spark, any_dir))
    assert got == sorted(want, key=repr)


def test_stops_load(spark, any_dir):
    want = []
    for (f, m), lines in files(_data(spark, any_dir)).items():
        if m != "stops.txt":
            continue
        recs = [r for r in rebuild(lines) if not r[3]]
        header = [conform(h, None) for h in fields(recs[0][4])]
        for r in recs[1:]:
            x = fields(r[4])
            get = lambda n: x[header.index(n)] if n in header and header.index(n) < len(x) else None
            if len(x) > len(header) or as_int(get("location_type"))[1]:
                continue
            try:
                lat, lon = float(get("stop_lat")), float(get("stop_lon"))
            except (TypeError, ValueError):
                continue
            want.append((f, get("stop_id"), get("stop_name"), lat, lon, (("lat", lat), ("lon", lon))))
    got = rows(feed_jobs.feed_stops_load(spark, any_dir))
    assert got == sorted(want, key=repr)


def test_rejected_stops_are_left_out(spark):
    lines = ["stop_id,stop_name,stop_lat,stop_lon,location_type", "1,a,38.0,23.0,0", "2,b,38.0,23.0,0,more", "3,c,38.0,23.0,platform", "4,d,38.0,23.0"]
    text = spark.createDataFrame([("f", "stops.txt", i + 1, line.encode()) for i, line in enumerate(lines)], "feed string, member string, line_no long, line binary")
    assert sorted(r.stop_id for r in feed_jobs.stops_rows(text).collect()) == ["1", "4"]


def test_route_headways_straight_from_raw_lines(spark):
    members = {  # a made-up feed around one square region
        "stops.txt": ["stop_id,stop_name,stop_lat,stop_lon", "01,a,38.5,23.5", "1,b,38.5,23.5", "9,far,50.0,23.5", "5,none,,"],
        "trips.txt": ["route_id,service_id,trip_id", "r,s,t1", "r,s,t2", "r,s,t3", ",s,t4", "q,s,t5,too,many", "r,s,t1"],
        "stop_times.txt": ["trip_id,arrival_time,departure_time,stop_id,stop_sequence"] + [f"{t},{c},{c},{s},1" for t, c, s in [
            ("t1", "07:00:00", "01"), ("t2", "07:10:00", "01"), ("t2", "07:10:00", "01"), ("t3", "31:30:00", "01"), ("t3", "07:40:00", "01"),
            ("t1", "07:05:00", "1"), ("t4", "07:06:00", "01"), ("t5", "07:07:00", "01"), ("t1", "07:02:00", "9"), ("t9", "07:03:00", "01"), ("t1", "x", "01"),
        ]],
    }
    lines = [(feed, m, i + 1, line.encode()) for feed in ("f", "g") for m, text in members.items() if (feed, m) != ("g", "trips.txt") for i, line in enumerate(text)]
    ring = [(23.0, 38.0), (24.0, 38.0), (24.0, 39.0), (23.0, 39.0), (23.0, 38.0)]
    areas = spark.createDataFrame([(7, [[ring]])], "region_id int, geom array<array<array<struct<lon:double,lat:double>>>>")
    text = spark.createDataFrame(lines, "feed string, member string, line_no long, line binary")
    assert [tuple(r) for r in feed_jobs.route_headways(text, areas).collect()] == [(7, "AM", "f", "r", 1200.0, 2)]


@given(st.text(st.sampled_from('",ab; \ue000\ue001'), max_size=25))
@settings(max_examples=500, deadline=None)
def test_records_split_as_the_csv_module_does(text):
    assert fd.split_row(text) == [f or None for f in next(csv.reader([text]), [])]


def test_archive_load_accounts_for_every_line(spark, any_dir):
    data = files(_data(spark, any_dir))
    got = {(r.feed, r.member): r for r in feed_jobs.feed_archive_load(spark, any_dir).collect()}
    assert set(got) == set(data)
    for key, lines in data.items():
        r = got[key]
        recs = rebuild(lines)
        dropped = sum(x[2] - x[1] + 1 for x in recs if x[3])
        assert r.lines == len(lines) and r.lines_dropped == dropped
        cols = fd.MEMBER_TABLES.get(key[1], (None, []))[1]
        ok, bad = load_member(lines, cols)
        assert (r.rows_loaded, r.rows_rejected) == (len(ok), len(bad))
        spanned = sum(x[2] - x[1] + 1 for x, _ in ok + bad)
        header_lines = recs[0][2] - recs[0][1] + 1 if recs and not recs[0][3] else 0
        assert r.lines - header_lines - r.lines_dropped == spanned


def test_member_profile(spark, any_dir):
    data = files(_data(spark, any_dir))
    got = {(r.feed, r.member): r for r in feed_jobs.feed_member_profile(spark, any_dir).collect()}
    feeds = {f for f, _ in data}
    assert set(got) == {(f, m) for f in feeds for m in fd.EXPECTED_MEMBERS}
    for (f, m), r in got.items():
        lines = sorted(data.get((f, m), []))
        if not lines:
            assert not r.present and r.bytes is None and r.lines is None
            continue
        raw = b"\n".join(b for _, b in lines)
        try:
            raw.decode("utf-8")
            enc = "utf-8"
        except UnicodeDecodeError:
            try:
                raw.decode("cp1253")
                enc = "cp1253"
            except UnicodeDecodeError:
                enc = "utf-8"
        head = decode(lines[0][1])
        counts = {d: head.count(d) for d in (",", ";", "\t")}
        delim = max((",", ";", "\t"), key=lambda d: (counts[d], -(",;\t".index(d))))
        odd = [no - 1 for no, b in lines[1:] if is_odd(decode(b))]
        assert (r.present, r.bytes, r.encoding, r.lines) == (True, len(raw), enc, len(lines))
        assert r.delimiter == delim
        assert r.header_columns == len(next(csv.reader([head], delimiter=delim)))
        assert (r.odd_quote_lines, r.first_odd_line) == (len(odd), min(odd) if odd else None)


def _feed_folder(spark, root, members: dict) -> str:
    """A data folder whose feed_text holds the given invented members: {(feed, member): lines}."""
    data = [(f, m, no, line.encode()) for (f, m), lines in members.items() for no, line in enumerate(lines, 1)]
    spark.createDataFrame(data, "feed string, member string, line_no long, line binary").write.parquet(f"{root}/feed_text.parquet")
    return root


def test_a_reload_replaces_all_of_its_feeds_and_no_others(spark, scratch_dir):
    first = _feed_folder(spark, f"{scratch_dir}/first", {
        ("a", "routes.txt"): ["route_id,route_type", "007,3", "8,tram"],
        ("a", "shapes.txt"): ["shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence", "s,1.5,2.5,1"],
        ("b", "routes.txt"): ["route_id,route_type", "9,3", "9,3,3"],
        ("b", "notes.txt"): ["note", "kept as it is"],
    })
    out = f"{scratch_dir}/out"
    assert feed_jobs.read_feed_table(spark, out, "routes.txt").count() == 0
    report = rows(feed_jobs.write_feed_tables(spark, first, out))
    assert len(report) == 4

    def stored(member):
        return sorted((r.feed, r[1]) for r in feed_jobs.read_feed_table(spark, out, member).collect())

    def rejected():
        return sorted((r.feed, r.first_line, r.reason) for r in feed_jobs.read_quarantine(spark, out).collect())

    assert stored("routes.txt") == [("a", "007"), ("b", "9")] and stored("shapes.txt") == [("a", "s")]
    assert rejected() == [("a", 3, "bad_integer"), ("b", 3, "too_many_fields")]
    assert spark.read.parquet(f"{out}/other_records").first().record == "kept as it is"

    corrected = _feed_folder(spark, f"{scratch_dir}/second", {("a", "stops.txt"): ["stop_id", "1"]})
    for _ in range(2):
        feed_jobs.write_feed_tables(spark, corrected, out)
        assert stored("routes.txt") == [("b", "9")] and stored("shapes.txt") == [] and stored("stops.txt") == [("a", "1")]
        assert rejected() == [("b", 3, "too_many_fields")]


def test_quarantine_and_suspect_lines_agree_with_the_reports(spark, any_dir):
    report = {(r.feed, r.member): r for r in feed_jobs.feed_archive_load(spark, any_dir).collect()}
    bad = feed_jobs.feed_archive_quarantine(spark, any_dir).groupBy("feed", "member").count().collect()
    assert {(r.feed, r.member): r["count"] for r in bad} == {k: r.rows_rejected for k, r in report.items() if r.rows_rejected}
    suspects = feed_jobs.feed_suspect_lines(spark, any_dir).collect()
    by_member = {}
    for r in suspects:
        assert r.text.count('"') % 2 == 1
        by_member.setdefault((r.feed, r.member), []).append(r.position)
    for r in feed_jobs.feed_member_profile(spark, any_dir).filter("present").collect():
        found = by_member.get((r.feed, r.member), [])
        assert (len(found), min(found, default=None)) == (r.odd_quote_lines, r.first_odd_line)


def test_suspect_lines_are_written_below_their_header(spark, scratch_dir):
    data = _feed_folder(spark, f"{scratch_dir}/in", {
        ("a", "stops.txt"): ["stop_id,stop_name", '1,"open', "2,fine", '3,again"'], ("a", "trips.txt"): ["trip_id", "1"],
    })
    path = feed_jobs.write_suspect_lines(spark, data, f"{scratch_dir}/suspects")
    written = [p for p in glob.glob(f"{path}/*/*/*.txt")]
    assert len(written) == 1 and open(written[0]).read().splitlines() == ["stop_id,stop_name", '1,"open', '3,again"']


def test_parse_report_tells_what_each_policy_reads(spark, scratch_dir):
    data = _feed_folder(spark, f"{scratch_dir}/in", {
        ("a", "stops.txt"): ["id,name", "1,x", "2,y"],
        ("a", "trips.txt"): ["id,name", '1,"a,b"', "2,y,z"],
        ("b", "stops.txt"): ["id,name", "1,x", '2,"open'],
    })
    got = {(r.feed, r.member): r for r in feed_jobs.feed_parse_report(spark, data).collect()}

    def policies(feed, member):
        r = got[feed, member]
        return (r.strict_ok, r.strict_rows), (r.skip_bad_ok, r.skip_bad_rows), (r.no_quoting_ok, r.no_quoting_rows)

    assert policies("a", "stops.txt") == ((True, 2), (True, 2), (True, 2))
    assert policies("a", "trips.txt") == ((False, None), (True, 1), (False, None))
    assert policies("b", "stops.txt") == ((False, None), (False, None), (True, 2))
