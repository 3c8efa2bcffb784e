"""Writers, quarantines and idempotent re-runs."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from trawl.operators.ingest import ingest_lines
from trawl.plans import measures, learning
from trawl.sources import files as FSRC
from trawl.sources.text import read_lines, write_key_values, write_lines
from trawl.tables import table


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_write_modes(spark):
    target = os.path.join(_fresh(), "out")
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    write_lines(df, target, mode="append")
    write_lines(df, target, mode="append")
    assert read_lines(spark, target).count() == 4
    write_lines(df, target, mode="overwrite")
    assert read_lines(spark, target).count() == 2
    with pytest.raises(AnalysisException):
        write_lines(df, target, mode="errorifexists")
    write_lines(df, target, mode="ignore")
    assert read_lines(spark, target).count() == 2


def test_other_charset(spark):
    target = os.path.join(_fresh(), "latin")
    write_lines(spark.createDataFrame([("café",)], "line string"), target, mode="overwrite", charset="ISO-8859-1")
    data = b"".join(open(os.path.join(target, f), "rb").read() for f in os.listdir(target) if f.startswith("part"))
    assert data.strip() == "café".encode("latin-1")


def test_key_values_fail_on_existing(spark):
    target = os.path.join(_fresh(), "kv")
    df = spark.createDataFrame([("w", 3)], "word string, n long")
    write_key_values(df, "word", "n", target)
    assert [r.line for r in read_lines(spark, target).collect()] == ["w\t3"]
    with pytest.raises(AnalysisException):
        write_key_values(df, "word", "n", target)


def test_ingest_rerun_adds_nothing(spark, sf001):
    target = os.path.join(_fresh(), "ingest")
    raw = table(spark, sf001, "access_log")
    first = ingest_lines(spark, raw, target).count()
    second = ingest_lines(spark, raw, target).count()
    distinct = raw.select("line_id").distinct().count()
    assert first == second == distinct
    parsed = spark.read.parquet(target).where("table = 'parsed'")
    assert parsed.where(~F.col("matched")).count() == 0


def test_quarantines_hold_the_rejects(spark, odd):
    q = os.path.join(_fresh(), "q")
    measures.read_measure_records(spark, odd, quarantine=q)
    assert spark.read.parquet(q).where("n_fields >= 6").count() == 0
    q2 = os.path.join(_fresh(), "q2")
    good = learning.read_labeled_points(spark, odd, quarantine=q2).count()
    assert good + spark.read.parquet(q2).count() == table(spark, odd, "labeled_points").count()


def test_folder_tree_round_trip(spark):
    root = _fresh()
    made = {"a/b/one.txt": b"1\n2\n", "a/_hidden.txt": b"h\n", "a/.dot": b"", "c/two.txt": b"x" * 5000}
    for rel, data in made.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as f:
            f.write(data)
    inv = FSRC.list_tree(spark, root).toPandas()
    files = inv[~inv.is_dir]
    assert sorted(os.path.relpath(p, root) for p in files.path) == sorted(made)
    assert set(os.path.relpath(p, root) for p in inv[inv.is_dir].path) == {"a", "a/b", "c"}
    whole = FSRC.read_whole_files(spark, FSRC.list_tree(spark, root)).toPandas()
    assert {os.path.relpath(p, root): bytes(c) for p, c in zip(whole.path, whole.content)} == made
    head = FSRC.read_whole_files(spark, FSRC.list_tree(spark, root), max_bytes=100).toPandas()
    assert head.length.max() == 100
    for keyed in (True, False):
        packed = os.path.join(_fresh(), "packed")
        FSRC.pack_sequence_files(FSRC.read_whole_files(spark, FSRC.list_tree(spark, root)), packed, keyed=keyed)
        back = FSRC.read_sequence_files(spark, packed).toPandas()
        assert sorted(bytes(v) for v in back.value) == sorted(made.values())
        assert back.key.notna().all() if keyed else back.key.isna().all()


def test_copy_dataset_flattens(spark):
    src = _fresh()
    for i, rel in enumerate(["x/1/part.txt", "x/2/part.txt", "y/part.txt"]):
        os.makedirs(os.path.dirname(os.path.join(src, rel)), exist_ok=True)
        with open(os.path.join(src, rel), "w") as f:
            f.write(f"row{i}\n")
    dst = os.path.join(_fresh(), "flat")
    FSRC.copy_dataset(spark, src, dst, "text", "overwrite")
    assert sorted(r.value for r in spark.read.text(dst).collect()) == ["row0", "row1", "row2"]
    assert all(not os.path.isdir(os.path.join(dst, f)) for f in os.listdir(dst))
    FSRC.copy_dataset(spark, src, dst, "text", "ignore")
    assert spark.read.text(dst).count() == 3
