"""Jobs without a fixed answer (sketches, streams) checked against exact results and their laws."""

import pandas as pd
import pytest

from trawl.plans import streams as S
from trawl.plans import text, weblog
from trawl.streaming.jobs import batch_word_count
from trawl.tables import table


@pytest.fixture(scope="module")
def exact(spark, sf001):
    hits = weblog.hits_per_ip(spark, sf001).toPandas()
    return {
        "hits": hits,
        "pv": int(weblog.page_views(spark, sf001).first().pv),
        "uv": int(weblog.unique_visitors(spark, sf001).first().uv),
        "vpp": weblog.visitors_per_province(spark, sf001).toPandas(),
    }


def _close(estimate, truth):
    return abs(estimate - truth) <= (1 if truth < 20 else 0.05 * truth)


def test_basic_laws(spark, sf001, exact):
    assert exact["hits"].pv.sum() == exact["pv"]
    assert exact["uv"] <= exact["pv"]
    assert (exact["hits"].pv >= 1).all()
    lf = weblog.line_frequency(spark, sf001).toPandas()
    assert lf.n.sum() == exact["pv"]
    share = weblog.share_of_hits(spark, sf001).toPandas()
    assert share.share.sum() == pytest.approx(1.0)
    shuffled = weblog.shuffle_hits(spark, sf001).toPandas()
    assert sorted(shuffled.pos) == list(range(1, len(exact["hits"]) + 1))
    vpp = exact["vpp"]
    assert (vpp.uv <= vpp.pv).all()


def test_approx_unique_visitors(spark, sf001, exact):
    est = weblog.approx_unique_visitors(spark, sf001).first().uv_estimate
    assert _close(est, exact["uv"])


def test_approx_visitors_per_province(spark, sf001, exact):
    est = weblog.approx_visitors_per_province(spark, sf001).toPandas()
    merged = exact["vpp"].merge(est, on="province", how="outer")
    assert merged.uv_estimate.notna().all() and merged.uv.notna().all()
    assert all(_close(e, t) for e, t in zip(merged.uv_estimate, merged.uv))


def test_approx_heavy_hitters(spark, sf001, exact):
    got = weblog.approx_heavy_hitter_ips(spark, sf001).toPandas()
    hits, total = exact["hits"], exact["pv"]
    must = set(hits[hits.pv >= 0.01 * total].ip)
    never = set(hits[hits.pv < 0.005 * total].ip)
    assert must <= set(got.ip)
    assert not (never & set(got.ip))
    truth = dict(zip(hits.ip, hits.pv))
    assert all(abs(e - truth[i]) <= 0.005 * total for i, e in zip(got.ip, got.pv_estimate))


def test_approx_hit_quantiles(spark, sf001, exact):
    got = weblog.approx_hit_quantiles(spark, sf001).toPandas()
    values = sorted(exact["hits"].pv)
    n = len(values)
    assert list(got.q) == [0.5, 0.9, 0.99, 1.0]
    for q, v in zip(got.q, got.pv_at):
        if q == 1.0:
            assert v == values[-1]
            continue
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _per_word(df):
    return df.groupby("word").n.sum().sort_index()


def _chatter_truth(spark, folder):
    lines = S.kafka_decode_lines(spark, folder, "chatter").toPandas()
    batch = spark.createDataFrame(lines[["line"]])
    from trawl.streaming.jobs import batch_word_count
    return batch_word_count(batch).toPandas().set_index("word").n.sort_index()


def test_stream_word_count_laws(spark, sf001):
    got = S.stream_word_count(spark, sf001, max_per_trigger=150).toPandas()
    assert got.batch_id.nunique() > 1
    assert (got.n >= 1).all()
    pd.testing.assert_series_equal(_per_word(got), _chatter_truth(spark, sf001), check_names=False)


def test_stream_restart_exactly_once(spark, sf001):
    got = S.stream_word_count_restart(spark, sf001, batches=5).toPandas()
    assert got.batch_id.nunique() > 1
    assert not got.duplicated(["batch_id", "word"]).any()
    pd.testing.assert_series_equal(_per_word(got), _chatter_truth(spark, sf001), check_names=False)


def test_stream_event_and_ip_counts(spark, sf001):
    messages = S.kafka_decode_lines(spark, sf001, "weblog,chatter").count()
    events = S.stream_event_count(spark, sf001, max_per_trigger=100).toPandas()
    assert events.batch_id.nunique() > 1 and events.n.sum() == messages and (events.n >= 1).all()
    ips = S.stream_hits_per_ip(spark, sf001, max_per_trigger=100).toPandas()
    weblog_lines = S.kafka_decode_lines(spark, sf001, "weblog").toPandas()
    truth = weblog_lines.line.str.split(" ", n=1).str[0].value_counts().sort_index()
    pd.testing.assert_series_equal(ips.groupby("ip").pv.sum().sort_index(), truth, check_names=False)


def test_line_source_word_count(spark, sf001):
    lines = [r.line.encode() + b"\n" for r in table(spark, sf001, "text_lines").select("line").collect()]

    def connect(start, in_vain):  # every connection breaks off after a thousand bytes
        yield b"".join(lines[start:])[:1000 * 2 ** in_vain]
        raise ConnectionResetError

    got = S.follow_feed(spark, connect, len(lines), batch_word_count, "word string, n bigint", batches=3).toPandas()
    assert got.batch_id.nunique() == 3
    truth = text.word_count_single_space(spark, sf001).toPandas().set_index("word").n.sort_index()
    pd.testing.assert_series_equal(_per_word(got), truth, check_names=False)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from trawl.plans import graph, measures
    jobs = [weblog.hits_per_ip, weblog.top_ips_per_file, text.word_count_by_folder, measures.grouped_average,
            graph.extend_paths]
    before = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_closure_is_idempotent_and_contains_edges(spark, sf001):
    from trawl.operators.graph import transitive_closure
    from trawl.tables import table
    edges = table(spark, sf001, "tree_edges")
    first = transitive_closure(edges)
    again = transitive_closure(first.pairs)
    assert again.count == first.count
    assert edges.select("src", "dst").subtract(first.pairs).count() == 0


def test_matrix_shares_sum_to_one(spark, sf001):
    from trawl.plans import graph
    shares = graph.matrix_pagerank(spark, sf001).toPandas()
    assert shares.share.sum() == pytest.approx(1.0)
    assert (shares.share > 0).all()
