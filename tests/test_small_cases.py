"""Hand-built inputs with known answers, including the awkward corners of each operator."""

import pytest
from pyspark.sql import functions as F

from trawl.functions.text import single_space_tokens, whitespace_tokens
from trawl.operators import files as FS
from trawl.operators import graph as G
from trawl.operators import learning as L
from trawl.operators import ranking
from trawl.operators import text as T
from trawl.operators import weblog as W
from trawl.operators.aggregate import grouped_average


@pytest.mark.parametrize("line,ws,single", [
    ("a  b ", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("", [], [""]),
    ("  ", [], []),
    ("x\r", ["x"], ["x\r"]),
])
def test_tokenizers(spark, line, ws, single):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(whitespace_tokens("line").alias("w"), single_space_tokens("line").alias("s")).first()
    assert row["w"] == ws
    assert row["s"] == single


def test_first_field_and_trim(spark):
    # Made-up access-line fragments.
    rows = [(" 1.2.3.4 x",), ("host",), ("\t9.9.9.9 y",), ("",)]
    df = W.extract_ip(spark.createDataFrame(rows, "line string"))
    trimmed = W.extract_ip(spark.createDataFrame(rows, "line string"), trim=True)
    assert [r.ip for r in df.collect()] == ["", "host", "\t9.9.9.9", ""]
    assert [r.ip for r in trimmed.collect()] == ["", "host", "9.9.9.9", ""]


def test_locate_ranges_and_invalid_addresses(spark):
    # Made-up ranges and addresses, including malformed ones.
    ranges = spark.createDataFrame(
        [(16909056, 16909311, "C1", "X", "P", "c", "h"),   # 1.2.3.0 - 1.2.3.255
         (167772160, 167837695, None, "Y", "Q", "d", "h")],  # 10.0.0.0 - 10.0.255.255
        "ip_lo bigint, ip_hi bigint, cncode string, country string, province string, city string, hisen string")
    ips = spark.createDataFrame([("1.2.3.4",), ("10.0.5.5",), ("1.2.3.256",), ("01.2.3.4",), ("1.2.3",),
                                 ("::1",), ("1.2.4.1",)], "ip string")
    got = {r.ip: (r.cncode, r.province) for r in W.locate_ips(ips, ranges).collect()}
    assert got["1.2.3.4"] == ("C1", "P")
    assert got["01.2.3.4"] == ("C1", "P")
    assert got["10.0.5.5"] == (None, "Q")
    for bad in ["1.2.3.256", "1.2.3", "::1", "1.2.4.1"]:
        assert got[bad] == (None, None)
    assert W.filter_located(W.locate_ips(ips, ranges)).count() == 2


def test_log_rollup_null_key(spark):
    # Made-up access lines: one user twice, one anonymous line, one junk line, one '-' byte count.
    lines = [
        (1, '1.1.1.1 - bob [10/Oct/2000:13:55:36 -0700] "GET /a HTTP/1.0" 200 100 "r" "ua"'),
        (2, '1.1.1.1 - bob [10/Oct/2000:13:55:37 -0700] "GET /a HTTP/1.0" 200 50 "r" "ua" tail'),
        (3, '2.2.2.2 - - [10/Oct/2000:13:55:38 -0700] "GET /b HTTP/1.0" 200 7 "r" "ua"'),
        (4, 'junk line'),
        (5, '3.3.3.3 - eve [10/Oct/2000:13:55:38 -0700] "GET /c HTTP/1.0" 304 - "r" "ua"'),
    ]
    df = W.parse_combined_log(spark.createDataFrame(lines, "line_id bigint, line string"))
    named = F.col("matched") & (F.col("user") != "-")
    keyed = df.select(F.when(named, F.col("user")).alias("user"), F.coalesce("bytes", F.lit(0)).alias("b"))
    got = {r.user: (r.n, r.bytes) for r in keyed.groupBy("user").agg(F.count("*").alias("n"),
                                                                      F.sum("b").alias("bytes")).collect()}
    assert got["bob"] == (2, 150)
    assert got[None] == (2, 7)
    assert got["eve"] == (1, 0)


def test_grouped_average_parsing(spark):
    df = spark.createDataFrame([("g", "2", "-"), ("g", "4.5", "-"), ("g", "-", "-")], "k string, a string, b string")
    d = grouped_average(df, ["k"], ["a", "b"], "double", ["a", "b"]).first()
    i = grouped_average(df, ["k"], ["a", "b"], "int", ["a", "b"]).first()
    assert d["a"] == pytest.approx(3.25) and d["b"] == 0.0 and d["n"] == 3
    assert i["a"] == pytest.approx(2.0) and i["b"] == 0.0


def test_range_bucket_and_key_length(spark):
    df = spark.createDataFrame([(10870,), (10871,), (65225,), (65226,)], "pv long")
    assert [r.b for r in df.select(ranking.range_bucket(F.col("pv")).alias("b")).collect()] == [0, 1, 5, 5]
    keys = spark.createDataFrame([("a",), ("abcde",), ("abcdef",), ("😀",), ("",)], "k string")
    assert [r.b for r in keys.select(ranking.key_length_bucket(F.col("k")).alias("b")).collect()] == [1, 5, 0, 2, 0]


def test_top_k_tie_goes_to_larger_key(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 5)], "ip string, pv long")
    got = ranking.top_k(df, [F.desc("pv"), F.desc("ip")], 2).orderBy("rank").collect()
    assert [(r.rank, r.ip) for r in got] == [(1, "c"), (2, "b")]


def test_global_position_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = ranking.with_position(df, [F.col("v")]).select("v", "pos").toPandas()
    assert (got["pos"] == got["v"] + 1).all()
    grouped = df.withColumn("g", (F.col("v") >= 1000).cast("int"))
    pos = ranking.with_position(grouped, [F.col("g"), F.col("v")], restart_on=["g"]).toPandas()
    assert (pos.loc[pos.g == 0, "pos"] == pos.loc[pos.g == 0, "v"] + 1).all()
    assert (pos.loc[pos.g == 1, "pos"] == pos.loc[pos.g == 1, "v"] - 999).all()


def test_shuffle_is_a_repeatable_permutation(spark):
    df = spark.range(0, 300, numPartitions=5).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.pos for r in ranking.shuffle_rows(df, "k", 7).collect()}
    b = {r.k: r.pos for r in ranking.shuffle_rows(df.repartition(3), "k", 7).collect()}
    c = {r.k: r.pos for r in ranking.shuffle_rows(df, "k", 8).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 301))
    assert a != c


def test_share_of_total_zero_total(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0)], "id long, v double")
    assert all(r.share is None for r in ranking.share_of_total(df, "v").collect())


def test_preview_keeps_whole_lines(spark):
    df = spark.createDataFrame([("d", i, "x" * 1500) for i in (1, 2, 3)], "doc string, n long, line string")
    row = T.preview(df, "doc", "n", 2000).first()
    assert row.n_lines == 2 and len(row.preview) == 3002


GRAPH = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 2), (3, 4)]


def test_matrix_pagerank_small_graph(spark):
    edges = spark.createDataFrame(GRAPH, "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in range(1, 5)], "node_id long")
    w = {(r.src, r.dst): r.weight for r in G.transition_weights(edges, 4).collect()}
    assert w[(1, 2)] == pytest.approx(0.320833, abs=1e-6)
    ranker = G.MatrixRanker(edges, nodes)
    start = spark.createDataFrame([(i, 1.0) for i in range(1, 5)], "node_id long, rank double")
    one = {r.node_id: r.rank for r in ranker.step(start).collect()}
    assert [one[i] for i in range(1, 5)] == pytest.approx([0.1125, 0.820833, 1.245833, 0.5375], abs=1e-6)
    shares = ranking.share_of_total(ranker.run(start, 10), "rank")
    got = {r.node_id: r.share for r in shares.collect()}
    assert [got[i] for i in range(1, 5)] == pytest.approx([0.038064, 0.292175, 0.392616, 0.277146], abs=1e-5)


def test_link_pagerank_small_graph(spark):
    edges = spark.createDataFrame(GRAPH, "src long, dst long")
    one = {r.id: r.rank for r in G.link_pagerank(edges, 1).collect()}
    assert one == pytest.approx({2: 1.0, 3: 1.425, 4: 0.575})
    ten = {r.id: r.rank for r in G.link_pagerank(edges, 10).collect()}
    assert set(ten) == {2, 3, 4}
    assert [ten[2], ten[3], ten[4]] == pytest.approx([0.341808, 0.444074, 0.341808], abs=1e-6)


def test_closure_small_graph(spark):
    edges = spark.createDataFrame(GRAPH, "src long, dst long")
    result = G.transitive_closure(edges)
    assert result.count == 9
    assert {(r.src, r.dst) for r in result.pairs.collect()} == {(a, b) for a in (1, 2, 3) for b in (2, 3, 4)}


def test_logistic_small_case(spark):
    pts = spark.createDataFrame([(1.0, [1.0, 0.0]), (-1.0, [0.0, 2.0])], "y double, x array<double>")
    assert L.logistic_gradient(pts, [0.0, 0.0]) == pytest.approx([-0.5, 1.0])
    assert L.logistic_regression(pts, 1, initial=[0.0, 0.0]) == pytest.approx([0.5, -1.0])


def test_changed_files(spark):
    schema = "path string, is_dir boolean, mtime long"
    before = spark.createDataFrame([("x", False, 1), ("y", False, 1), ("z", False, 1)], schema)
    after = spark.createDataFrame([("x", False, 1), ("y", False, 2), ("w", False, 1)], schema)
    assert {(r.path, r.change) for r in FS.changed_files(before, after).collect()} == {("y", "modified"), ("w", "new")}


def test_path_helpers(spark):
    df = spark.createDataFrame([("hdfs://nn1.example:8020/a/b c/d.txt",), ("/top",)], "path string")
    rows = FS.normalize_listing(df).collect()
    assert (rows[0].path, rows[0].parent, rows[0].name) == ("/a/b c/d.txt", "/a/b c", "d.txt")
    assert (rows[1].path, rows[1].parent, rows[1].name) == ("/top", "/", "top")
    anc = df.select(FS.ancestors(FS.strip_scheme(F.col("path"))).alias("a")).collect()
    assert anc[0].a == ["/a", "/a/b c"] and anc[1].a == []


def test_read_delimited_short_records(spark):
    from pyspark.sql import types as Ty

    from trawl.sources.text import read_delimited
    schema = Ty.StructType([Ty.StructField("a", Ty.LongType()), Ty.StructField("b", Ty.StringType()),
                            Ty.StructField("c", Ty.DoubleType())])
    df = spark.createDataFrame([("1\tx\t2.5",), ("2\ty",), ("z\t\t",)], "line string")
    rows = read_delimited(df, schema).collect()
    assert [tuple(r) for r in rows] == [(1, "x", 2.5), (2, "y", None), (None, "", None)]
    with pytest.raises(Exception):
        read_delimited(df, schema, strict=True).collect()


def test_read_tagged_uses_parent_folder(spark, tmp_path):
    from trawl.sources.text import read_tagged
    for folder in ("ranks", "matrix"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part-0").write_text(f"{folder}-line\n")
    got = {(r.tag, r.line) for r in read_tagged(spark, str(tmp_path)).collect()}
    assert got == {("ranks", "ranks-line"), ("matrix", "matrix-line")}


def test_batch_word_count_restarts_each_batch(spark):
    from trawl.streaming.jobs import batch_word_count
    first = {r.word: r.n for r in batch_word_count(spark.createDataFrame([("a b a",)], "line string")).collect()}
    second = {r.word: r.n for r in batch_word_count(spark.createDataFrame([("a c",)], "line string")).collect()}
    assert first == {"a": 2, "b": 1} and second == {"a": 1, "c": 1}


def test_extended_log_needs_tail(spark):
    # Made-up access lines with and without a tail after the agent.
    line = '1.2.3.4 - - [10/Oct/2000:13:55:36 -0700] "GET /a HTTP/1.0" 200 10 "ref" "A B C" tail'
    no_tail = '1.2.3.4 - - [10/Oct/2000:13:55:36 -0700] "GET /a HTTP/1.0" 200 10 "ref" "A B C"'
    df = spark.createDataFrame([(1, line), (2, no_tail)], "line_id long, line string")
    rows = {r.line_id: r for r in W.parse_extended_log(df).collect()}
    assert rows[1].matched and rows[1].agent_first == "A" and rows[1].agent_last == "C" and rows[1].tail == "tail"
    assert not rows[2].matched and rows[2].ip is None


def test_regex_groups_with_separator_inside(spark):
    # Made-up log line whose request text holds the U+0001 separator used internally.
    line = '1.2.3.4 - bob [10/Oct/2000:13:55:36 -0700] "GET /a\u0001b HTTP/1.0" 200 10 "r" "ua"'
    row = W.parse_combined_log(spark.createDataFrame([(line,)], "line string")).first()
    assert row.matched and row.request == "GET /a\u0001b HTTP/1.0" and row.bytes == 10


@pytest.mark.parametrize("text,lines,kept,length", [("x", 3000, 1000, 2000), ("", 3000, 2000, 2000), ("", 1500, 1500, 1500)])
def test_preview_long_documents(spark, text, lines, kept, length):
    df = spark.range(1, lines + 1).select(F.lit("d").alias("doc"), F.col("id").alias("n"), F.lit(text).alias("line"))
    row = T.preview(df, "doc", "n", 2000).first()
    assert (row.n_lines, len(row.preview)) == (kept, length)


def test_path_readers(spark, tmp_path):
    from trawl.operators.learning import read_labeled_points
    from trawl.sources.text import preview_text, read_delimited
    from pyspark.sql import types as Ty
    (tmp_path / "pts").mkdir()
    (tmp_path / "pts" / "a.txt").write_text("1 0.5 2\n-1 ? 1\n-1.0 3 4 extra\n")
    got = sorted((r.y, r.x) for r in read_labeled_points(spark, str(tmp_path / "pts"), dims=2).collect())
    assert got == [(-1.0, [3.0, 4.0]), (1.0, [0.5, 2.0])]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "d.csv").write_text("1,2,3.5\n4\t5\t6\n")
    schema = Ty.StructType([Ty.StructField(n, Ty.DoubleType()) for n in "abc"])
    rows = sorted(tuple(r) for r in read_delimited((spark, str(tmp_path / "csv")), schema, "[\t,]").collect())
    assert rows == [(1.0, 2.0, 3.5), (4.0, 5.0, 6.0)]
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "t.txt").write_text("\n".join("y" * 1500 for _ in range(3)) + "\n")
    row = preview_text(spark, str(tmp_path / "docs")).first()
    assert row.n_lines == 2 and len(row.preview) == 3002


def test_matrix_vector_product(spark):
    from trawl.operators.graph import matrix_vector_product
    m = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.5), (2, 3, 1.0)], "src long, dst long, weight double")
    v = spark.createDataFrame([(1, 2.0), (2, 4.0)], "id long, value double")
    assert {r.id: r.value for r in matrix_vector_product(m, v).collect()} == {2: 1.0, 3: 5.0}
