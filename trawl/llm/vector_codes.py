"""Vector compression: each of 16 parts of a vector becomes the number of its nearest codebook entry.

The nearest of up to 64 entries is found by slicing and intersecting.  For each dimension the entries'
coordinates are sorted, and each place in that order carries a 64-bit mask of the entries before it.  Two masks
give the entries within a radius in that dimension, and their intersection over all dimensions is the
set of candidates.  If the nearest candidate lies within the radius, no other entry can be nearer; else the
search is repeated with a radius that reaches it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, stored
from trawl.llm.integer_vectors import integer_vector

PARTS, ENTRIES, UPDATES = 16, 64, 2
RADIUS = 16  # to begin with


class SlicedEntries:
    """The entries of one part's codebook, sliced along every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that differ from each row of ``x`` by at most ``radius`` in every dimension."""
        masks = np.full(len(x), 0xFFFFFFFFFFFFFFFF, np.uint64)
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, side="right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each row of ``x``, the first of equally near ones."""
        entry, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        left, radius = np.arange(len(x)), np.full(len(x), RADIUS, np.int64)
        while len(left):
            masks = self.within(x[left], radius)
            row, candidate = np.nonzero(np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            far = ((x[left[row]] - self.entries[candidate])**2).sum(axis=1)
            rows, first = np.unique(row, return_index=True)
            radius *= 4  # where there is no candidate
            if len(rows):
                best = np.minimum.reduceat(far, first)
                at = np.flatnonzero(far == np.repeat(best, np.diff([*first, len(row)])))
                entry[left[rows]] = candidate[at[np.unique(row[at], return_index=True)[1]]]
                distance[left[rows]] = best
                radius[rows] = np.where(best <= (radius[rows] // 4)**2, 0, np.ceil(np.sqrt(best.astype(np.float64))).astype(np.int64) + 1)
            left, radius = left[radius > 0], radius[radius > 0]
        return entry, distance


def assign(slices: list[SlicedEntries], vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of all vectors (row, part, position), numbers of their nearest entries, and squared distances."""
    x = np.asarray(vectors.flatten(), np.int64).reshape(len(vectors), len(slices), -1)
    found = [s.nearest(x[:, i]) for i, s in enumerate(slices)]
    entries, distances = (np.stack(f, axis=1) for f in zip(*found, strict=True))
    return x, entries, distances


def update_codebooks(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace every entry by the mean of the parts nearest to it, rounded down; entries without parts stay.

    Each task adds up its own parts, so no more than one row for each task and number of a codebook is shuffled.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, sums, counts = [SlicedEntries(b) for b in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            x, entries, _ = assign(slices, batch.column("vector"))
            for part in range(len(books)):
                np.add.at(sums[part], entries[:, part], x[:, part])
                counts[part] += np.bincount(entries[:, part], minlength=len(counts[part]))
        used = np.flatnonzero(np.repeat(counts.ravel(), books.shape[2]))
        yield pa.record_batch({"at": pa.array(used), "total": pa.array(sums.ravel()[used]), "n": pa.array(np.repeat(counts.ravel(), books.shape[2])[used])})

    found = rows.select("vector").mapInArrow(add_up, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    new = books.ravel().copy()
    new[found["at"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
    return new.reshape(books.shape)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, position) to decode them with.

    One row per vector without null or non-finite components: ``vec_id``, ``label``, ``code`` (two hex digits a part) and ``error``,
    the squared distance to what the code stands for.  Codebooks start from the vectors with the smallest ids; null
    ids come last.  All vectors must have as many components as the first, a multiple of 16; others get a null code and error.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), integer_vector(embedding).alias("vector")).where("vector is not null")
    rows = stored(usable, "vectors")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(ENTRIES).toPandas()["vector"]
    width = len(first[0]) if len(first) else 0
    if not width or width % PARTS:
        return rows.select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), np.zeros((PARTS, 0, 0), np.int64)
    seeds = np.array([v for v in first if len(v) == width], np.int64)
    books = np.ascontiguousarray(seeds.reshape(len(seeds), PARTS, -1).transpose(1, 0, 2))
    same = rows.where(F.size("vector") == width)
    for _ in range(UPDATES):
        books = update_codebooks(same, books)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = [SlicedEntries(b) for b in books]
        for batch in batches:
            _, entries, distances = assign(slices, batch)
            codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(distances.sum(axis=1))], ["code", "error"])

    coded = same.select("vec_id", "label", F.arrow_udf(encode, "struct<code: string, error: long>")("vector").alias("c")).select("vec_id", "label", "c.*")
    others = rows.where(F.size("vector") != width).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    return coded.unionByName(others), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding to 16 codebook numbers, and tell how much each vector and each label loses by that.

    One row per usable vector: ``vec_id``, ``code``, ``error``, ``label_error`` (the sum over all vectors of its label) and
    ``codebooks_sha256``, a digest of all codebook entries.
    """
    coded, books = compress_vectors(documents(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded, "codes")
    losses = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "losses")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of")), "left").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
