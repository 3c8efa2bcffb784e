"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text becomes its runs of five words, each labelled with how often it occurred before.  A sketch keeps
the two smallest of them under a random hash in the order in which the text has them, so texts agree
on it if they share words in the same order.  Texts that agree on all sketches of a band meet in
a bucket.  There each is aligned with the bucket's centre, the text that meets most others; an original
meets more texts than its edited copies do.  Texts apart from the centre choose a centre again, until no link is new.

That joins large groups at a small cost, but says nothing of two texts that were never centres.  So every two texts
of a bucket that are still in different groups are then compared by longer signatures, and aligned if those agree.  Only links
that join two groups leave the task.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, keeps_columns, possibly_in, stored
from trawl.llm.components import components

WORDS = 5
SIMILARITY = 0.8
BANDS, SKETCHES_PER_BAND = 14, 2
MAX_CACHED_WORDS = 300_000
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * SKETCHES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE = 256
SIGNATURE_MULTIPLIERS = np.random.default_rng(12).integers(1, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that signatures have equal at least, among the first 64 and among all; a similar pair has fewer once in 100,000 times.
GLANCE, GLANCE_EQUAL, LEAST_EQUAL = 64, 35, 172
BLOCK_SHINGLES = 500_000  # buckets with more are compared in pairs of blocks
COMPARED = 200  # texts whose shingles are looked up at once


class WordHashes(dict):
    """64-bit hashes of words, remembered as they are met."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def labelled_shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words in text order, each labelled with its number of earlier occurrences."""
    if len(hashes) < WORDS:
        return np.zeros(0, np.uint64)
    n = len(hashes) - WORDS + 1
    runs = np.zeros(n, np.uint64)
    for i in range(WORDS):
        runs = mixed(runs + hashes[i:i + n])
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if not first.all():
        place = np.arange(n)
        runs[order] += (place - np.maximum.accumulate(np.where(first, place, 0))).astype(np.uint64)
    return mixed(runs)


def band_keys(shingles: np.ndarray) -> list[int]:
    """One key a band, from the ordered pairs of smallest shingles of its sketches."""
    if len(shingles) < 2:
        return []
    places = np.empty((2, len(MULTIPLIERS)), np.int64)
    for i, multiplier in enumerate(MULTIPLIERS):
        ranks = shingles * multiplier
        places[0, i] = ranks.argmin()
        ranks[places[0, i]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        places[1, i] = ranks.argmin()
    sketches = shingles[places.min(axis=0)] * np.uint64(3) + shingles[places.max(axis=0)]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketches.reshape(BANDS, SKETCHES_PER_BAND).T:
        keys = mixed(keys + column)
    return keys.astype(np.int64).tolist()


def signature(shingles: np.ndarray) -> bytes:
    """One byte for the smallest shingle under each of many hashes: texts agree on about the share of shingles they have in common."""
    least = np.full(SIGNATURE, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 256):
        least = np.minimum(least, (shingles[start:start + 256, None] * SIGNATURE_MULTIPLIERS).min(axis=0))
    return least.astype(np.uint8).tobytes()


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles matched by an alignment within a diagonal band, over all shingles of both texts.

    The band is as wide as texts of the least similarity can drift apart.  Inputs are labelled, so each is a set.
    """
    least = SIMILARITY * max(len(a), len(b))
    if min(len(a), len(b)) < least:
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    at_b = at_b[np.abs(at_a - at_b) <= max(len(a), len(b)) - least + WORDS]
    matched = len(at_b)
    if matched >= least and not (np.diff(at_b) > 0).all():
        tails: list[int] = []  # longest increasing subsequence
        for place in at_b.tolist():
            spot = bisect_left(tails, place)
            tails[spot:spot + 1] = [place]
        matched = len(tails)
    return matched / max(1, len(a) + len(b) - matched)


def _band_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for batch in texts:
        yield pa.array([band_keys(labelled_shingles(hashes.of(t or ""))) for t in batch.to_pylist()], pa.list_(pa.int64()))


def _signatures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for batch in texts:
        shingles = [labelled_shingles(hashes.of(t)) for t in (v.as_py() for v in batch)]
        columns = [pa.array([signature(s) for s in shingles], pa.binary()), pa.array([s.tobytes() for s in shingles], pa.binary())]
        yield pa.StructArray.from_arrays(columns, ["signature", "shingles"])


class Groups:
    """Groups that are joined one by one."""

    def __init__(self, labels: np.ndarray):
        self.own = np.unique(labels, return_inverse=True)[1]
        self.parents = np.arange(self.own.max(initial=-1) + 1)

    def of(self, rows: np.ndarray) -> np.ndarray:
        found = self.parents[self.own[rows]]
        while (self.parents[found] != found).any():
            found = self.parents[found]
        return found

    def join(self, a: int, b: int) -> None:
        first, second = self.of(np.array([a, b]))
        self.parents[first] = second


def could_be_similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of ``others`` have enough shingles in common with ``one`` to be similar, whatever their order."""
    sizes = np.array([len(o) for o in others])
    known, every = np.sort(one), np.concatenate(others)
    common = np.add.reduceat(known[np.minimum(np.searchsorted(known, every), len(known) - 1)] == every, np.cumsum(sizes) - sizes, dtype=np.int64)
    return common >= SIMILARITY * (len(one) + sizes - common)


def _links_in_cells(table: pa.Table) -> pa.Table:
    """Links between similar texts of different groups, of the ``seeks`` rows with the ``sought`` rows of their cell.

    Once a link joins two groups, no further one between them is sought, so there are fewer links than texts.
    """
    table = table.sort_by("cell")
    cell, ids, labels, seeks, sought, main = (table[c].to_numpy() for c in ("cell", "id", "group", "seeks", "sought", "main"))
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    shingles, groups, out = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]], Groups(labels), []
    for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(cell)) + 1):
        right = rows[sought[rows]]
        glance = np.ascontiguousarray(signs[right, :GLANCE].T)
        every = rows[seeks[rows]]
        for left in np.split(every, range(100, len(every), 100)):
            equal = np.zeros((len(left), len(right)), np.uint8)
            for column in range(GLANCE):
                equal += signs[left, column, None] == glance[column]
            # two texts outside the main group both seek each other
            wanted = (labels[left, None] != labels[right]) & (main[right] | (ids[left, None] < ids[right]))
            i, j = np.nonzero((equal >= GLANCE_EQUAL) & wanted)
            alike = (signs[left[i]] == signs[right[j]]).sum(axis=1) >= LEAST_EQUAL
            i, j = i[alike], j[alike]
            for one, some in zip(left[np.unique(i)], np.split(right[j], np.flatnonzero(np.diff(i)) + 1), strict=False):
                for others in np.split(some, range(COMPARED, len(some), COMPARED)):
                    others = others[groups.of(others) != groups.of(np.array([one]))]
                    if len(others):
                        for other in others[could_be_similar(shingles[one], [shingles[o] for o in others])]:
                            first, second = groups.of(np.array([one, other]))
                            if first != second and aligned_similarity(shingles[one], shingles[other]) >= SIMILARITY:
                                groups.join(one, other)
                                out.append((ids[one], ids[other]))
    return pa.table(dict(zip(("centre", "id"), np.array(out, np.int64).reshape(-1, 2).T, strict=True)))


def links_apart(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """``centre`` and ``id`` of similar texts that share a bucket (``key``) but no ``group``: enough of them to join all such groups.

    In each bucket, the texts outside its largest group seek among all others, so one large group costs no more than its size.
    Large buckets are cut into blocks by the length of their texts.  Texts that agree on several bands share several buckets;
    of buckets with the same texts, one is searched.
    """
    rows = members.join(signatures.select("id", (F.length("shingles") / 8 + SIGNATURE).alias("length")), "id")
    texts = F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("texts")  # the same for the same texts in any order
    sizes = rows.groupBy("key", "group").agg(F.sum("length").alias("n"), texts).groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top"), F.sum("texts").alias("texts"))
    sizes = sizes.where("n > top.n").groupBy("texts", "n", "top").agg(F.min("key").alias("key"))
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES)
    mixed_buckets = sizes.select("key", F.col("top.group").alias("top"), blocks(F.col("n")).alias("all_blocks"), blocks(F.col("n") - F.col("top.n")).alias("seeking_blocks"))
    rows = stored(rows.join(mixed_buckets, "key").withColumn("main", F.col("group") == F.col("top")), "apart")
    dealt = F.col("length") * (F.col("seeking_blocks") + F.when(F.col("main"), 0).otherwise(F.col("all_blocks") - 1))
    bins = 1 + int((rows.agg(F.sum(dealt)).first()[0] or 0) // (2 * BLOCK_SHINGLES))
    own = lambda n: F.pmod(F.xxhash64("id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    # a text that seeks and is sought in the same cell goes there once
    sought = rows.withColumn("b", own(F.col("all_blocks"))).withColumn("a", each("seeking_blocks")).withColumns({"seeks": ~F.col("main") & (F.col("a") == own(F.col("seeking_blocks"))), "sought": F.lit(True)})
    seeking = rows.where("not main").withColumn("a", own(F.col("seeking_blocks"))).withColumn("b", each("all_blocks")).where(F.col("b") != own(F.col("all_blocks"))).withColumns({"seeks": F.lit(True), "sought": F.lit(False)})
    cells = seeking.unionByName(sought).select(F.xxhash64("key", "a", "b").alias("cell"), "id", "group", "seeks", "sought", "main").join(signatures, "id")
    return cells.groupBy(F.pmod("cell", F.lit(bins)).alias("bin")).applyInArrow(_links_in_cells, "centre long, id long")


def _similar(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    hashes, last, shingles = WordHashes(), None, np.zeros(0, np.uint64)
    for centres, texts in pairs:
        out = []
        for centre, text in zip(centres.to_pylist(), texts.to_pylist(), strict=True):
            if centre != last:  # pairs come by centre
                last, shingles = centre, labelled_shingles(hashes.of(centre))
            out.append(aligned_similarity(shingles, labelled_shingles(hashes.of(text))) >= SIMILARITY)
        yield pa.array(out, pa.bool_())


def near_duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``digest`` of its text, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id among all texts linked to this one, equal or similar; ``kept`` marks the row with that id.
    Null texts count as empty, and texts of less than six words only match equal ones.  Where all ids of a class are
    null, its rows have a null ``class_id`` and are kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sketched = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.sha2(body, 256).alias("digest"), F.arrow_udf(_band_keys, "array<long>")(body).alias("keys")), "sketches")
    distinct = stored(sketched.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")).where("id is not null"), "texts")
    met = distinct.select("id", F.explode("keys").alias("key"))
    sizes = stored(met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    shared = possibly_in(met, sizes, "key").join(sizes, "key")  # most keys belong to one text only and needn't be shuffled again
    popular = shared.groupBy("id").agg(F.sum("n").alias("met"))
    members = stored(shared.join(popular, "id").select("key", "id", "met"), "members")

    # the filter lets nearly only wanted rows through, so that other texts aren't shuffled to find that out
    texts = possibly_in(docs.select(F.col(doc_id).cast("long").alias("id"), body.alias("text")), members, "id").join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = stored(texts, "candidates")
    def similar(pairs: DataFrame) -> DataFrame:
        # few texts are centres, so the others are left out before texts are shuffled to meet them
        centres = texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text")).join(pairs.select("centre").distinct(), "centre", "left_semi")
        compared = pairs.join(texts, "id").join(centres, "centre")
        return stored(compared.where(F.arrow_udf(_similar, "boolean")("centre_text", "text")).select("centre", "id"), "similar")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.withColumn("group", F.col("id")) if links is None else rows.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component")

    links, apart = None, members.withColumn("group", F.col("id"))
    while True:
        # the centre of a bucket meets most texts; the smallest id of those that meet as many
        best = F.max(F.struct("met", (-F.col("id")).alias("least"), "group"))
        centres = apart.groupBy("key").agg(best.alias("c"), F.count("*").alias("n")).where("n > 1").select("key", (-F.col("c.least")).alias("centre"), F.col("c.group").alias("centre_group"))
        others = stored(apart.join(centres, "key").where(F.col("group") != F.col("centre_group")), "others")
        found = similar(others.select("centre", "id").distinct())
        if not found.head(1):
            break
        links = found if links is None else links.union(found)
        groups = components(links, "centre", "id")
        apart = grouped(others.select("key", "id", "met"))

    placed = stored(grouped(members.select("key", "id")), "placed")
    several = placed.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b").select("key")
    open_ids = placed.join(several, "key", "left_semi").select("id").distinct()
    signatures = stored(texts.join(open_ids, "id", "left_semi").select("id", F.arrow_udf(_signatures, "struct<signature: binary, shingles: binary>")("text").alias("s")).select("id", "s.*"), "signatures")
    found = stored(links_apart(placed.join(several, "key", "left_semi"), signatures), "similar")
    if found.head(1):
        links = found if links is None else links.union(found)
        groups = components(links, "centre", "id")
    rows = sketched.join(distinct.select("digest", "id"), "digest", "left")
    if links is not None:
        rows = rows.join(groups, F.col("id") == F.col("node"), "left").withColumn("id", F.coalesce("component", "id"))
    return rows.select("doc_id", "digest", F.col("id").alias("class_id"), F.col("doc_id").eqNullSafe(F.col("id")).alias("kept"))


@keeps_columns
def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep one row of each class of equal or near-equal texts: the one with the smallest id, whole and unchanged."""
    key = lambda digest, i: F.concat_ws(":", digest, F.coalesce(i.cast("string"), F.lit("none"))).alias("_row")
    kept = near_duplicate_classes(docs, text, doc_id).where("kept").select(key(F.col("digest"), F.col("doc_id"))).distinct()
    keyed = docs.withColumn("_row", key(F.sha2(F.coalesce(F.col(text), F.lit("")), 256), F.col(doc_id).cast("long")))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every document among equal and near-equal ones.

    One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``kept`` (this document stays).
    """
    return near_duplicate_classes(documents(spark, folder).select("doc_id", "text")).select("doc_id", "class_id", "kept")
