"""Reports on classifiers, charsets and sessions against plain Python on small tables made up for these tests."""

import io
import random

from pyspark.sql import functions as F

from trawl.operators import learning as L
from trawl.operators import visits as V
from trawl.plans import learning, text, visits
from trawl.sources import text as source


def test_area_under_curve_counts_ties_half(spark):
    r = random.Random(1)
    rows = [(i, r.randrange(6) / 2, r.random() < 0.4) for i in range(80)]
    scored = spark.createDataFrame(rows, "id long, score double, good boolean").repartition(7)
    pairs = [(a > b) + (a == b) / 2 for _, a, x in rows if x for _, b, y in rows if not y]
    assert abs(L.area_under_curve(scored, F.col("good"), "id") - sum(pairs) / len(pairs)) < 1e-12
    assert L.area_under_curve(scored.where("good"), F.col("good"), "id") is None


def test_classifier_report_adds_up(spark, sf001):
    r = learning.classifier_report(spark, sf001).first()
    points = learning.valid_points(spark, sf001)
    assert r.n_train + r.n_test == points.count() and r.tp + r.fp + r.tn + r.fn == r.n_test
    w = L.logistic_regression(points.where("point_id % 5 <> 0"))
    held = [(p.y > 0, sum(a * b for a, b in zip(p.x, w))) for p in points.where("point_id % 5 = 0").collect()]
    assert r.tp == sum(y and s > 0 for y, s in held) and r.accuracy == sum(y == (s > 0) for y, s in held) / len(held)
    pairs = [(a > b) + (a == b) / 2 for x, a in held if x for y, b in held if not y]
    assert abs(r.auc - sum(pairs) / len(pairs)) < 1e-9


def test_lines_of_every_range_come_once():
    r = random.Random(2)
    for codec in ("latin-1", "utf-16-be", "utf-32-be"):
        newline = "\n".encode(codec)
        lines = ["".join(r.choice("ab\rĀਅé" if codec != "latin-1" else "ab\ré") for _ in range(r.randrange(9))) for _ in range(60)]
        data = "\n".join(lines).encode(codec)
        for size in (4, 12, 40, 10_000):
            found = [x.decode(codec) for start in range(0, len(data), size) for x in source.lines_from(io.BytesIO(data), start, start + size, newline)]
            assert found == (lines if lines[-1] else lines[:-1])


def test_charsets_round_trip(spark, tmp_path):
    # U+0100 before U+0A05 holds the bytes of a newline in UTF-16, but across the two characters
    lines = ["a,\"b\"\t c ", "", "", "é\r", "Āਅ", "x🙂y", " "]
    rows = [(i, "/d", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "line_id long, doc_path string, line_no long, line string").write.parquet(f"{tmp_path}/text_lines.parquet")
    got = {(r.charset, r.line): (bytes(r.encoded), r.n) for r in text.write_text_charsets(spark, str(tmp_path)).collect()}
    want = {}
    for charset in ("ISO-8859-1", "UTF-16BE"):
        stored = [line.encode(charset, "replace") for line in lines]
        want |= {(charset, b.decode(charset)): (b, stored.count(b)) for b in stored}
    assert got == want


def log_line(ip, time, request="GET /a?x=1 HTTP/1.1"):
    return f'{ip} - - [{time}] "{request}" 200 5 "-" "agent"'


def test_sessions_with_seams_zones_and_copies(spark, tmp_path):
    day = "12/May/2025:"
    times = ["09:50:00 +0000", "12:19:59 +0200", "10:49:59 +0000", "11:20:00 +0000", "25:00:00 +0000", "23:40:00 +0000"]
    rows = [(i, "f", None, log_line("1.1.1.1", day + t, f"GET /{i} HTTP/1.1")) for i, t in enumerate(times)]
    rows += [(9, "f", None, log_line("1.1.1.1", "13/May/2025:00:05:00 +0000", "GET"))] + rows[:2] + [(7, "f", None, "junk")]
    spark.createDataFrame(rows, "line_id long, log_file string, received timestamp, line string").write.parquet(f"{tmp_path}/access_log.parquet")
    got = sorted((r.session_no, r.hits, r.bytes, r.entry, r.exit) for r in visits.visitor_sessions(spark, str(tmp_path)).collect())
    assert got == [(1, 3, 15, "GET /0 HTTP/1.1", "GET /2 HTTP/1.1"), (2, 1, 5, "GET /3 HTTP/1.1", "GET /3 HTTP/1.1"), (3, 2, 10, "GET /5 HTTP/1.1", "GET")]
    flow = {(r.page, r.next_page): r.n for r in visits.page_flow(spark, str(tmp_path)).collect()}
    assert flow == {(None, "/0"): 1, ("/0", "/1"): 1, ("/1", "/2"): 1, ("/2", None): 1, (None, "/3"): 1, ("/3", None): 1, (None, "/5"): 1, ("/5", None): 1}


def test_sessions_of_odd_lines(spark, tmp_path):
    at = "12/May/2025:10:04:59 +0000"
    rows = [(3, log_line("1.1.1.1", at, "GET /b")), (3, log_line("1.1.1.1", at, "GET /a")), (None, log_line("1.1.1.1", at, "GET /n")),  # an id with two texts, and none
            (None, log_line("1.1.1.1", at, "GET /n")), (4, None), (5, ""), (6, log_line("1.1.1.1", "12/May/2025:10:34:59 +0000", "GET /c")), (7, log_line("01.1.1.1", at))]
    for name, some in (("odd", rows), ("none", [])):
        lines = spark.createDataFrame(some, "line_id long, line string").selectExpr("line_id", "'f' AS log_file", "timestamp'2025-05-12' AS received", "line")
        lines.repartition(3).write.parquet(f"{tmp_path}/{name}/access_log.parquet")
    got = sorted((r.ip, r.session_no, r.hits, r.bytes, r.entry, r.exit) for r in visits.visitor_sessions(spark, f"{tmp_path}/odd").collect())
    assert got == [("01.1.1.1", 1, 1, 5, "GET /a?x=1 HTTP/1.1", "GET /a?x=1 HTTP/1.1"), ("1.1.1.1", 1, 4, 20, "GET /n", "GET /c")]
    assert visits.visitor_sessions(spark, f"{tmp_path}/none").count() == 0


def test_log_moments(spark):
    times = ["31/May/2025:23:30:00 -0500", "31/Jun/2025:10:00:00 +0000", "01/May/2025:10:00:60 +0000", "01/may/2025:10:00:00 +0000", "01/May/2025:10:00:00\t+0000"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(V.utc_day(V.log_moment(F.col("t"))).cast("string").alias("d"))
    assert [r.d for r in rows.collect()] == ["2025-06-01", None, None, None, None]


def test_documents_are_written_in_order(spark, tmp_path):
    from trawl.sources.files import write_documents

    lines = [(f"/a b/{i % 3}.txt", i, f"é{i}") for i in range(5000)]
    written = write_documents(spark.createDataFrame(lines, "path string, line_no long, line string").repartition(7), str(tmp_path))
    assert {r.path: r.length for r in written.collect()} == {str(p): p.stat().st_size for p in (tmp_path / "a b").iterdir()}
    assert (tmp_path / "a b" / "1.txt").read_text().splitlines() == [line for p, _, line in lines if p.endswith("1.txt")]
