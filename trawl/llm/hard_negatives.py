"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are compared with all rows, a block of anchors with a block of rows at a time.  A first pass finds each anchor's
positives.  The second sends on only the pairs that can be among the first few negatives of one of them.
A single shuffle then brings each anchor's pairs together in descending order of score, and they stream past
once: a positive opens a window of scores, and the negatives that follow fall into the open windows.  So no
anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import stored
from trawl.llm.integer_vectors import integer_vector
from trawl.operators.ranking import top_k_per_group
from trawl.session import ship_code

ANCHOR_BLOCK, ROW_BLOCK = 16_384, 4_096
SLICE = 256  # anchors scored at once
PAIR = "anchor long, id long, score long"


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``; in floating point, which is faster, where that is exact too."""
    most = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if most * 100 < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_of(values: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``n`` largest allowed values of each row; of equal ones those further left."""
    least = np.iinfo(np.int64).min
    left, rows, out = np.where(allowed, values, least), np.arange(len(values)), []
    for _ in range(min(n, values.shape[1])):
        column = left.argmax(axis=1)
        found = left[rows, column] > least
        out.append((rows[found], column[found]))
        left[rows, column] = least
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*out, strict=True) if out else ((), ())))


def _compare(choose):
    """Pairs that ``choose`` picks from the scores of a block of anchors and a block of rows."""
    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            matrix = lambda t: np.asarray(t["vector"].combine_chunks().flatten(), np.int64).reshape(len(t), -1)
            ids, x = np.asarray(rows["id"]), matrix(rows)
            for start in range(0, len(anchors), SLICE):
                own = anchors.slice(start, SLICE)
                values = scores(matrix(own), x)
                same = np.asarray(own["label"])[:, None] == np.asarray(rows["label"])
                i, j = choose(own, values, same, np.asarray(own["id"])[:, None] == ids)
                out.append((np.asarray(own["id"])[i], ids[j], values[i, j]))
        return pa.table(dict(zip(("anchor", "id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    return compare


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, lower: int = 50, upper: int = 95,
) -> DataFrame:
    """For each row that meets the condition ``anchors`` and each of its positives, the best negatives in the positive's window.

    Scores are inner products in fixed-point integers; equal scores go by the smaller id.  Positives are the ``positives`` best other
    rows of the anchor's label.  Negatives are the ``negatives`` best rows of other labels that score from ``lower`` to ``upper``
    percent of the positive.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, or with null or non-finite components, take no part.  Of several rows with one id, the
    smallest by label and vector counts.  Vectors of unlike lengths don't meet.
    """
    ship_code()
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), integer_vector(embedding).alias("vector"), anchors.alias("anchor")).alias("r")).where("id is not null and r.label is not null and r.vector is not null")
    rows = stored(usable.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*", F.size("r.vector").alias("size")), "rows")
    n = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks = {"a": 1 + n["anchors"] // ANCHOR_BLOCK, "b": 1 + n["rows"] // ROW_BLOCK}
    own = lambda side: F.pmod(F.xxhash64("id"), F.lit(blocks[side])).alias(side)
    every = lambda side: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[side] - 1).cast("long"))).alias(side)
    cell = ["size", "a", "b"]
    sought = rows.toDF(*rows.columns).select("id", "label", "vector", "size", own("b"), every("a")).groupBy(*cell)

    def best(own: pa.Table, values: np.ndarray, same: np.ndarray, itself: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return first_of(values, same & ~itself, positives)

    seeking = rows.where("anchor").select("id", "label", "vector", "size", own("a"))
    found = seeking.select("*", every("b")).groupBy(*cell).cogroup(sought).applyInArrow(_compare(best), PAIR)
    chosen = stored(top_k_per_group(found, ["anchor"], [F.desc("score"), F.asc("id")], positives).select("anchor", "id", "score"), "positives")

    def in_windows(own: pa.Table, values: np.ndarray, same: np.ndarray, itself: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists, at = own["windows"].to_pylist(), []
        for k in range(max(map(len, lists), default=0)):
            top = np.array([w[k] if k < len(w) else -1 for w in lists], np.int64)[:, None]  # nothing scores 50 % and at most 95 % of -1
            i, j = first_of(values, ~same & (values * 100 >= top * lower) & (values * 100 <= top * upper), negatives)
            at.append(i * values.shape[1] + j)
        return np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *at])), values.shape[1])

    windows = chosen.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("windows"))
    close = seeking.join(windows, "id").select("*", every("b")).groupBy(*cell).cogroup(sought).applyInArrow(_compare(in_windows), PAIR)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for at, score, negative, i in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id")), strict=True):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([i, score, 0])
                    continue
                for window in windows:
                    positive, top, met = window
                    if met < negatives and top * lower <= score * 100 <= top * upper:
                        window[2] += 1
                        out.append((anchor, positive, met + 1, i, top, score))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    pairs = chosen.withColumn("negative", F.lit(False)).unionByName(close.withColumn("negative", F.lit(True)))
    # a positive comes before negatives of the same score, as its window may begin there
    ordered = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return ordered.mapInArrow(stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
