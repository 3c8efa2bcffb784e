"""Replayed logs, stores other than the local disk, charsets and long-running graph jobs, on small made-up input."""

import pandas as pd
import pyarrow.fs as pafs
import pytest

from trawl.operators import graph as G
from trawl.plans import measures
from trawl.sources import files
from trawl.sources.text import write_lines
from trawl.streaming import jobs
from trawl.streaming.replay import OffsetRangeReader, Replay


def test_ranges_cover_every_offset_once_from_the_lowest_stored():
    reader = OffsetRangeReader({"a": 2_000_000, "b": 0}, {"a": 2_000_005, "b": 1}, 2)
    at, seen = reader.initialOffset(), []
    while True:
        rows, end = reader.read(at)
        if end == at:
            break
        assert list(rows) == list(reader.readBetweenOffsets(at, end)) != []
        seen += reader.readBetweenOffsets(at, end)
        at = end
    assert [r for r in seen if r[0] == "a"] == [("a", 2_000_000, 2_000_002), ("a", 2_000_002, 2_000_004), ("a", 2_000_004, 2_000_005)]
    assert [r for r in seen if r[0] == "b"] == [("b", 0, 1)]


def test_replayed_batches_read_each_record_once(spark, tmp_path):
    rows = [(part, 100 + i, f"{part}-{i}") for part in ("x", "y") for i in range(10)]
    spark.createDataFrame(rows + rows[:5], "part string, at long, line string").repartition(4).write.parquet(f"{tmp_path}/log")
    replay = Replay(spark.read.parquet(f"{tmp_path}/log"), ["part"], "at", 4)
    query = jobs.run_per_batch(replay.ranges(), replay.records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.processAllAvailable()
    query.stop()
    out = jobs.read_batches(spark, f"{tmp_path}/out", "part string, at long, line string").collect()
    assert sorted((r.part, r["at"], r.line) for r in out) == sorted(rows)
    assert {r.batch_id for r in out} == {0, 1, 2}


def test_gaps_between_offsets_make_no_batches(spark, tmp_path):
    rows = [(part, i * step, f"{part}-{i}") for part, step in (("wide", 10), ("dense", 1)) for i in range(12)]
    replay = Replay(spark.createDataFrame(rows, "part string, at long, line string"), ["part"], "at", 4)
    query = jobs.run_per_batch(replay.ranges(), replay.records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.processAllAvailable()
    query.stop()
    out = jobs.read_batches(spark, f"{tmp_path}/out", "part string, at long, line string").collect()
    assert sorted((r.part, r["at"], r.line) for r in out) == sorted(rows)
    assert {r.batch_id for r in out} == {0, 1, 2}


def test_invalid_bytes_do_not_stop_decoding(spark):
    messages = spark.createDataFrame([("t", 0, 1, b"ok"), ("t", 0, 2, b"a\xffb"), ("t", 0, 2, b"a\xffb")], "topic string, partition int, offset long, value binary")
    assert sorted(r.line for r in jobs.decode_messages(messages).collect()) == ["a�b", "ok"]


@pytest.mark.parametrize("charset", ["ISO-8859-1", "GBK", "UTF-16LE", "UTF-16"])
def test_lines_survive_other_charsets(spark, tmp_path, charset):
    lines = ["a,b", "", ' "quoted" ', "back\\slash", "中文" if charset != "ISO-8859-1" else "café"]
    write_lines(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), f"{tmp_path}/out", charset=charset)
    data = b"".join(p.read_bytes() for p in (tmp_path / "out").glob("part-*"))
    assert data.decode("UTF-16BE" if charset == "UTF-16" else charset) == "".join(x + "\n" for x in lines)


def test_folders_of_a_bucket_store_are_walked_and_read(tmp_path, monkeypatch):
    (tmp_path / "bucket/a/b").mkdir(parents=True)
    (tmp_path / "bucket/a/b/f.txt").write_bytes(b"deep")
    store = pafs.SubTreeFileSystem(str(tmp_path), pafs.LocalFileSystem())

    def resolve(uri):
        assert uri.startswith("s3://")
        return store, uri.removeprefix("s3://")

    monkeypatch.setattr(files, "_fs", resolve)
    folder, found = "s3://bucket", []
    for _ in range(3):
        entry = next(files._list_children(iter([pd.DataFrame({"dir": [folder]})]))).iloc[0]
        assert entry["parent"] == folder
        folder = entry["path"]
        found.append(folder)
    assert found == ["s3://bucket/a", "s3://bucket/a/b", "s3://bucket/a/b/f.txt"]
    body = pd.concat(files._read_files(None)(iter([pd.DataFrame({"path": found[-1:]})])))
    assert body.values.tolist() == [["s3://bucket/a/b/f.txt", 4, b"deep"]]


def test_file_bodies_come_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES", 10)
    paths = [str(tmp_path / str(i)) for i in range(6)]
    for path in paths:
        with open(path, "wb") as f:
            f.write(b"12345")
    batches = list(files._read_files(None)(iter([pd.DataFrame({"path": paths})])))
    assert [len(b) for b in batches] == [2, 2, 2, 0]


def test_local_entries_have_block_size_and_replication(spark, tmp_path):
    (tmp_path / "f").write_text("x")
    entry = files.list_tree(spark, str(tmp_path)).first()
    assert entry.block_size > 0 and entry.replication == 1


def test_closure_rounds_follow_single_edges_and_leave_no_table(spark):
    before = {t.name for t in spark.catalog.listTables()}
    result = G.transitive_closure(spark.createDataFrame([(i, i + 1) for i in range(8)], "src long, dst long"))
    assert (result.count, result.rounds) == (36, 8)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert result.pairs.distinct().count() == 36


def test_ranks_do_not_depend_on_how_links_are_split(spark, monkeypatch):
    edges = spark.createDataFrame([(0, i) for i in range(1, 20)] + [(i, 0) for i in range(1, 10)], "src long, dst long")
    whole = {r.id: r.rank for r in G.link_pagerank(edges, 3).collect()}
    monkeypatch.setattr(G, "LINKS_PER_PIECE", 3)
    split = {r.id: r.rank for r in G.link_pagerank(edges, 3).collect()}
    assert split == pytest.approx(whole)


def test_short_records_are_quarantined_once(spark, tmp_path):
    spark.createDataFrame([(1, "a\tb"), (2, "a\tb\tc\td\t1\t2")], "record_id long, record string").write.parquet(f"{tmp_path}/measure_records.parquet")
    for _ in range(2):
        assert measures.read_measure_records(spark, str(tmp_path), f"{tmp_path}/short").count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/short").collect()] == [(1, "a\tb", 2)]
