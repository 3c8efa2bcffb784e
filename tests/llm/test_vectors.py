"""Vector codes and hard negatives against plain searches over all rows; all vectors are made up for these tests."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trawl.llm.hard_negatives import mine_hard_negatives
from trawl.llm.vector_codes import SlicedEntries, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int"


def made_up_vectors(n, seed):
    """Clusters with ties and repeated vectors, and rows that can't be used."""
    r = np.random.default_rng(seed)
    x = r.integers(-3, 4, (8, 32))[r.integers(0, 8, n)] / 4 + r.integers(-4, 5, (n, 32)) / 8
    x[n // 2:n // 2 + 20] = x[0]
    rows = [(int(i), v.tolist(), int(r.integers(0, 4)) if i % 11 else None) for i, v in zip(r.permutation(n), x)]
    return rows + [(n, None, 1), (n + 1, [0.5] * 31 + [None], 1), (n + 2, [float("inf")] * 32, 1), (n + 3, [float("nan")] * 32, 2)]


def usable(rows):
    keep = sorted((i, v, label) for i, v, label in rows if v and all(c is not None and np.isfinite(c) for c in v))
    return [i for i, *_ in keep], np.floor(np.array([v for _, v, _ in keep]) * 256).astype(np.int64), [label for *_, label in keep]


def test_sliced_entries_find_the_first_nearest():
    r = np.random.default_rng(2)
    for spread in (3, 100, 5000):
        entries, x = r.integers(-spread, spread, (64, 4)), r.integers(-2 * spread, 2 * spread, (500, 4))
        far = ((x[:, None] - entries)**2).sum(axis=2)
        entry, distance = SlicedEntries(entries).nearest(x)
        assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_vector_codes_against_plain_search(spark, tmp_path):
    rows = made_up_vectors(600, 3)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, x, labels = usable(rows)
    parts = x.reshape(len(x), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()
    far = lambda: ((parts[:, :, None] - books)**2).sum(axis=3)
    for _ in range(2):
        nearest = far().argmin(axis=2)
        for part, entry in {(p, e) for row in nearest for p, e in enumerate(row)}:
            books[part, entry] = parts[nearest[:, part] == entry, part].sum(axis=0) // (nearest[:, part] == entry).sum()
    codes, errors = far().argmin(axis=2), far().min(axis=2).sum(axis=1)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = {(i, "".join(f"{c:02x}" for c in code), e, sum(f for f, o in zip(errors, labels) if o == label), digest) for i, code, e, label in zip(ids, codes, errors, labels)}
    assert {tuple(r) for r in vector_codes(spark, str(tmp_path)).collect()} == want


def test_vector_codes_of_few_or_no_vectors(spark, tmp_path):
    for name, rows in (("none", []), ("unusable", [(1, None, 1)]), ("short", [(1, [0.5], 1)]), ("one", [(5, [0.5] * 16, None), (5, [0.5] * 16, None)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    got = {name: [(r.code, r.error) for r in vector_codes(spark, f"{tmp_path}/{name}").collect()] for name in ("none", "unusable", "short", "one")}
    assert got == {"none": [], "unusable": [], "short": [(None, None)], "one": [("00" * 16, 0)] * 2}


@pytest.mark.parametrize("scale", [1, 60_000])  # the larger one needs 64-bit integers
def test_hard_negatives_against_all_pairs(spark, scale):
    rows = [(i, v and [c if c is None else c * scale for c in v], label) for i, v, label in made_up_vectors(500, 4)]
    docs = spark.createDataFrame(rows + rows[:9], SCHEMA).withColumns({"score": F.lit("x"), "rank": F.lit("y")})
    got = {tuple(r) for r in mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()}
    ids, x, labels = usable([r for r in rows if r[2] is not None])
    x, want = np.clip(x, -(1 << 24), 1 << 24), set()
    for a in range(len(ids)):
        if ids[a] % 10 == 0:
            score = (x @ x[a]).tolist()
            order = sorted(range(len(ids)), key=lambda j: (-score[j], ids[j]))
            for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
                found = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
                want |= {(ids[a], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(found, 1)}
    assert got == want and len(want) > 100


def test_hard_negatives_without_rows_or_with_zero_scores(spark):
    zero = [(1, [0.0, 0.0], 1), (2, [1.0, 0.0], 1), (0, [1.0, 0.0], 2), (3, [1.0], 2), (None, [1.0, 1.0], 2)]
    jobs = [mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1) for rows in ([], zero[:2], zero)]
    assert [[tuple(r) for r in job.collect()] for job in jobs] == [[], [], [(1, 2, 1, 0, 0, 0)]]
