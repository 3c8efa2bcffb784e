"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random direction; those close to a cut go
to both sides.  All pairs within a leaf are compared exactly.  A pair that meets in several leaves is
counted in the first of them only, so links are counted without ever being listed.  The cuts are fitted on a
bounded sample; every vector is sent through the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, stored
from trawl.llm.components import components

TREES = 8
LEAF_ROWS = 2_000
SPILL = 0.06  # share of a node's vectors on either side of its cut that go to both sides
SAMPLE_ROWS = 20_000
LEAST_SAMPLE = 32  # sample vectors that a node must have to be cut
BLOCK_ROWS = 2_000  # leaves of more than two blocks are compared in pairs of blocks


@dataclass
class Forest:
    """``directions`` by tree and depth; ``cuts`` by tree and node (heap order): lower and upper end of the overlap."""

    directions: np.ndarray
    cuts: np.ndarray

    def leaves(self, x: np.ndarray) -> list[np.ndarray]:
        """Numbers of all leaves that each row of ``x`` falls into, ascending."""
        rows, found = [], []
        trees, depth = self.directions.shape[:2]
        for tree in range(trees):
            at, node = np.arange(len(x)), np.zeros(len(x), np.int64)
            for level in range(depth):
                value = (x @ self.directions[tree, level])[at]
                low, high = self.cuts[tree, node].T
                left, right = value <= high, (value >= low) & (low <= high)
                at, node = np.r_[at[left], at[right]], np.r_[2 * node[left] + 1, 2 * node[right] + 2]
            rows.append(at)
            found.append(node + tree * (2 << depth))
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((found, rows))
        return np.split(found[order], np.cumsum(np.bincount(rows, minlength=len(x)))[:-1]) if len(x) else []


def fit_forest(sample: np.ndarray, n_rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS, spill: float = SPILL) -> Forest:
    """Cut at sample medians until leaves would hold about ``leaf_rows`` of ``n_rows``, or the sample runs out."""
    depth = max(0, int(np.ceil(np.log2(max(1, n_rows) / leaf_rows))))
    depth = min(depth, max(0, int(np.log2(max(1, len(sample)) / LEAST_SAMPLE))))
    directions = np.random.default_rng(5).standard_normal((trees, depth, sample.shape[1]))
    cuts = np.zeros((trees, (2 << depth) - 1, 2))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            value = sample @ directions[tree, level]
            for n in range((1 << level) - 1, (2 << level) - 1):
                own = value[node == n]
                low, middle, high = np.quantile(own, [0.5 - spill, 0.5, 0.5 + spill]) if len(own) else (0, 0, 0)
                cuts[tree, n] = low, high
                node[node == n] = np.where(own <= middle, 2 * n + 1, 2 * n + 2)
    return Forest(directions, cuts)


def units(vectors: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision; all vectors have as many components."""
    x = np.asarray(vectors.flatten().cast(pa.float64())).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and in ``b`` of all pairs with a cosine of at least ``least``; within one array, each pair once."""
    same, left, right = a is b, [], []
    for start in range(0, max(1, len(a)), 1000):
        first = start if same else 0
        i, j = np.nonzero(a[start:start + 1000] @ b[first:].T >= least)
        left.append(i + start)
        right.append(j + first)
    i, j = np.concatenate(left), np.concatenate(right)
    return (i[i < j], j[i < j]) if same else (i, j)


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, the first row that it reaches over the links ``(i, j)``."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, i, first[j])
        np.minimum.at(new, j, first[i])
        new = new[new]
        if (new == first).all():
            return first
        first = new


def leaf_blocks(rows: Column) -> Column:
    """Number of blocks for a leaf: one while it is no larger than the two blocks that a task compares at a time anyway."""
    return F.when(rows <= 2 * BLOCK_ROWS, F.lit(1).cast("long")).otherwise(F.ceil(rows / BLOCK_ROWS))


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x, part = units(table["vector"].combine_chunks()), table["block"].to_numpy()
        leaf, one, other = (table[c][0].as_py() for c in ("leaf", "one", "other"))
        if one == other:
            i, j = near_pairs(x, x, least)
        else:
            rows, others = np.flatnonzero(part == one), np.flatnonzero(part == other)
            i, j = near_pairs(x[rows], x[others], least)
            i, j = rows[i], others[j]
        linked, numbers = np.unique(np.r_[i, j], return_inverse=True)  # most vectors of a leaf have no links
        i, j = np.split(numbers, 2)
        table = table.select(["id", "copies", "leaves"]).take(pa.array(linked))
        ids, copies, lists = table["id"].to_numpy(), table["copies"].to_numpy(), table["leaves"].to_pylist()
        width = max(map(len, lists), default=0)
        leaves = np.array([v + [-1] * (width - len(v)) for v in lists], np.int64)
        counts = np.zeros(len(ids), np.int64)
        earlier = np.where((leaves >= 0) & (leaves < leaf), leaves, -1)
        for start in range(0, len(i), 20_000):  # a pair counts in the first leaf that it shares
            a, b = i[start:start + 20_000], j[start:start + 20_000]
            met = np.zeros(len(a), bool)
            for column in range(width):
                value = earlier[a, column]
                met |= (value >= 0) & (earlier[b] == value[:, None]).any(axis=1)
            np.add.at(counts, a[~met], copies[b[~met]])
            np.add.at(counts, b[~met], copies[a[~met]])
        return pa.table({"id": ids, "n": counts, "first": ids[smallest_reachable(len(ids), i, j)]})

    return compare


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", least: float = 0.95) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine of at least ``least``, and ``component_id`` is the smallest id
    reachable over such links.  Vectors that are null, empty or zero, or have null or non-finite components, have no
    links; vectors of unlike lengths are never linked, and each length has a forest of its own.
    """
    x = F.col(embedding).cast("array<double>")
    valid = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = stored(vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(valid, F.sha2(F.array_join(x, ","), 256)).alias("digest"), F.when(valid, x).alias("vector")), "vectors")
    distinct = stored(rows.where("digest is not null and vec_id is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct")
    lengths = distinct.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).where("n > 1").orderBy("size").collect()
    out = rows.join(distinct.select("digest", "id", "copies"), "digest", "left")
    if lengths:
        forests, leaves = {}, 0
        for size, n in lengths:
            picked = F.pmod(F.xxhash64("digest"), F.lit(1_000_003)) <= int(min(1.0, SAMPLE_ROWS / n) * 1_000_003)
            sample = distinct.where((F.size("vector") == size) & picked).orderBy("digest").select("vector").toArrow()
            forest = fit_forest(units(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, size)), n)
            forests[size] = leaves, vars(forest)
            leaves += TREES * (2 << forest.directions.shape[1])
        shared = vectors.sparkSession.sparkContext.broadcast(forests)

        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = {size: (first, Forest(**parts)) for size, (first, parts) in shared.value.items()}
            for batch in batches:
                sizes, found = np.diff(np.asarray(batch.offsets)), [[]] * len(batch)
                for size in trees.keys() & set(sizes.tolist()):
                    own, (first, forest) = np.flatnonzero(sizes == size), trees[size]
                    for i, numbers in zip(own, forest.leaves(units(batch.take(pa.array(own)))), strict=True):
                        found[i] = numbers + first
                yield pa.array(found, pa.list_(pa.int64()))

        placed = stored(distinct.withColumn("leaves", F.arrow_udf(find, "array<long>")("vector")), "placed").withColumn("leaf", F.explode("leaves"))
        blocks = placed.groupBy("leaf").agg(leaf_blocks(F.count("*")).alias("blocks"))
        dealt = placed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))  # as many leaves as the forest has
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        paired = dealt.withColumn("with", other).withColumns({"one": F.least("block", "with"), "other": F.greatest("block", "with")})
        paired = paired.select("id", "copies", "vector", "leaves", "leaf", "block", "one", "other")  # the grouping sends all columns it is given
        met = stored(paired.groupBy("leaf", "one", "other").applyInArrow(_compare(least), "id long, n long, first long"), "met")
        groups = components(met, "id", "first")
        linked = met.groupBy("id").agg(F.sum("n").alias("n"))
        out = out.join(linked, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    else:
        out = out.withColumns({"n": F.lit(0), "component": F.lit(None).cast("long")})
    component = F.coalesce("component", "id", "vec_id")
    return out.select("vec_id", (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding to others with a cosine of at least 0.95.

    One row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id of its group), ``kept`` (that id is its own).
    """
    return link_vectors(documents(spark, folder, "embeddings").select("vec_id", "embedding"))
