"""Graph operators: adjacency lists, two PageRank variants and transitive closure.

Iterative jobs are driver loops over DataFrames.  Each round's result is
checkpointed to the session's checkpoint folder, which cuts the lineage (the
plan does not grow with the number of rounds) and lets a lost executor's work
be re-read instead of recomputed from the first round.  The link tables that
every round joins against are hash-partitioned on the join key and persisted:
a persisted table keeps its partitioning, so each round shuffles only the
(much smaller) rank vector, and a lost block is rebuilt from the short scan
lineage.  The links of a source with very many of them are spread over several
partitions.  Only scalars reach the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.session import checkpoint_dir

log = logging.getLogger(__name__)


LINKS_PER_PIECE = 1_000_000


class StoredLinks:
    """Weighted links ``(src, dst, _w, _deg)`` kept for many rounds, and their sources.

    The links of a source are split by target into pieces of about ``LINKS_PER_PIECE``.
    Both tables keep their partitioning, so a round only shuffles ranks.
    """

    def __init__(self, links: DataFrame, src: str = "src", dst: str = "dst"):
        parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pieces = F.ceil(F.col("_deg") / LINKS_PER_PIECE).cast("int")
        self.links = (links.select(F.col(src).alias("_src"), F.col(dst).alias("_dst"), "_w", pieces.alias("_pieces"))
                      .withColumn("_piece", F.pmod(F.xxhash64("_dst"), F.col("_pieces")).cast("int"))
                      .repartition(parts, "_src", "_piece").persist(StorageLevel.MEMORY_AND_DISK))
        self.sources = (self.links.groupBy(F.col("_src").alias("id")).agg(F.max("_pieces").alias("_pieces"))
                        .persist(StorageLevel.MEMORY_AND_DISK))

    def received(self, ranks: DataFrame) -> DataFrame:
        """``(id, _in)``: what each target gets when every source passes ``rank * _w`` along its links."""
        piece = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        spread = ranks.join(self.sources, "id").select(F.col("id").alias("_src"), "rank", piece.alias("_piece"))
        return (self.links.join(spread, ["_src", "_piece"]).groupBy(F.col("_dst").alias("id"))
                .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))

    def close(self) -> None:
        self.sources.unpersist()
        self.links.unpersist()


def distinct_edges(*edge_sets: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Union of edge sets without repeated edges."""
    edges = edge_sets[0].select(src, dst)
    for other in edge_sets[1:]:
        edges = edges.unionByName(other.select(src, dst))
    return edges.distinct()


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per source: its distinct out-neighbours sorted ascending, and their number."""
    adj = distinct_edges(edges, src=src, dst=dst).groupBy(src).agg(F.sort_array(F.collect_list(dst)).alias("neighbors"))
    return adj.withColumn("degree", F.size("neighbors").cast("int"))


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None, src: str = "src",
                       dst: str = "dst") -> DataFrame:
    """For each distinct edge, ``rank(src) / outdeg(src)`` (rank 1.0 when no ranks are given)."""
    links = _weighted_links(distinct_edges(edges, src=src, dst=dst), src, dst)
    if ranks is None:
        return links.select(src, dst, F.col("_w").alias("contribution"))
    return (links.join(ranks.select(F.col("id").alias(src), "rank"), src)
            .select(src, dst, (F.col("rank") * F.col("_w")).alias("contribution")))


def _weighted_links(distinct: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct edges with ``_w = 1 / outdeg(src)``; degrees come from a partial-aggregated count."""
    deg = distinct.groupBy(src).agg(F.count(F.lit(1)).alias("_deg"))
    return distinct.join(deg, src).select(src, dst, (F.lit(1.0) / F.col("_deg")).alias("_w"), "_deg")


def link_pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
                  src: str = "src", dst: str = "dst") -> DataFrame:
    """Unnormalised link ranking: ``rank = (1 - d) + d * sum(rank(src) / outdeg(src))``.

    Ranks start at 1.0 for every page with an out-edge.  A page that receives
    nothing in a round drops out, so the result lists pages with in-edges.
    The weighted links are built and partitioned once; rounds only shuffle ranks.
    """
    checkpoint_dir(edges.sparkSession)
    links = StoredLinks(_weighted_links(distinct_edges(edges, src=src, dst=dst), src, dst), src, dst)
    ranks = links.sources.select("id", F.lit(1.0).alias("rank"))
    try:
        for _ in range(iterations):
            rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("_in")
            ranks = links.received(ranks).select("id", rank.alias("rank")).checkpoint(eager=True)
    finally:
        links.close()
    return ranks


def matrix_vector_product(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """``out[j] = sum over i of M[i, j] * v[i]`` for a sparse matrix ``(src, dst, weight)`` and
    a vector ``(id, value)``; rows of ``j`` that receive nothing are absent."""
    return (matrix.join(vector, matrix["src"] == vector["id"])
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("weight") * F.col("value")).alias("value")))


def transition_weights(edges: DataFrame, n: int, damping: float = 0.85) -> DataFrame:
    """Sparse damped transition matrix: one row per distinct edge with its cell value.

    ``deg(i)`` counts edge rows, repeats included, while a repeated edge sets
    its cell once: ``weight = (1 - d) / n + d / deg(src)``.  Cells without an
    edge all hold ``(1 - d) / n`` and are not materialised.
    """
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    return (edges.distinct().join(deg, "src")
            .select("src", "dst", (F.lit((1.0 - damping) / n) + F.lit(damping) / F.col("_deg")).alias("weight"),
                    "_deg"))


@dataclass
class MatrixRanker:
    """Repeated products of a rank vector with the damped transition matrix, kept sparse.

    ``r'[j] = (1 - d) / n * sum(r[i], i has out-edges) + d * sum(r[i] / deg(i), distinct i -> j)``
    equals the dense product, where every row of a node with out-edges spreads
    ``(1 - d) / n`` to all n columns.  Nodes without out-edges pass nothing on.
    """

    edges: DataFrame
    nodes: DataFrame
    damping: float = 0.85

    def __post_init__(self):
        checkpoint_dir(self.edges.sparkSession)
        self.n = self.nodes.count()
        weights = transition_weights(self.edges, max(self.n, 1), self.damping)
        self.links = StoredLinks(weights.select("src", "dst", (F.lit(self.damping) / F.col("_deg")).alias("_w"), "_deg"))

    def step(self, ranks: DataFrame) -> DataFrame:
        """One product ``r -> r'`` for a vector of ``(node_id, rank)`` over all nodes."""
        if self.n == 0:
            return ranks
        # Rank held by nodes with out-edges, spread evenly over all n nodes (a scalar subquery).
        ranks = ranks.select(F.col("node_id").alias("id"), "rank")
        held = ranks.join(self.links.sources, "id", "left_semi").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        teleport = held * F.lit((1.0 - self.damping) / self.n)
        received = self.links.received(ranks).withColumnRenamed("id", "node_id")
        return (self.nodes.select("node_id").join(received, "node_id", "left")
                .select("node_id", (teleport + F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")))

    def run(self, ranks: DataFrame, iterations: int) -> DataFrame:
        for _ in range(iterations):
            ranks = self.step(ranks).checkpoint(eager=True)
        return ranks

    def close(self) -> None:
        self.links.close()


@dataclass
class Closure:
    pairs: DataFrame
    count: int
    rounds: int


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None,
                       table_name: str | None = None) -> Closure:
    """All pairs joined by a path of one or more edges, by semi-naive iteration.

    Known pairs live in a table bucketed on ``(src, dst)``; each round extends
    only the pairs found in the previous round by one edge, removes those
    already known with a bucket-aligned anti join (the known pairs are never
    shuffled again), and appends the rest.  Iteration stops when a round finds
    nothing new.  The edges are persisted, and each round's new pairs are
    checkpointed.  A table named by the caller stays in the catalog; otherwise
    only its files do, which the returned pairs read.
    """
    import uuid

    from trawl.session import scratch_path

    spark = edges.sparkSession
    checkpoint_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = table_name or f"closure_{uuid.uuid4().hex[:10]}"
    location = scratch_path(spark, name)

    def append(pairs: DataFrame, mode: str) -> None:
        (pairs.write.mode(mode).format("parquet").bucketBy(buckets, "src", "dst")
         .option("path", location).saveAsTable(name))

    base = (distinct_edges(edges, src=src, dst=dst).select(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    append(base, "errorifexists")
    step = base.select(F.col("src").alias("_via"), F.col("dst").alias("_to"))
    frontier, rounds = base, 0
    try:
        while max_rounds is None or rounds < max_rounds:
            rounds += 1
            extended = (frontier.join(step, frontier["dst"] == step["_via"])
                        .select(frontier["src"], step["_to"].alias("dst")).distinct())
            new = extended.join(spark.table(name), ["src", "dst"], "left_anti").checkpoint(eager=True)
            if new.isEmpty():
                break
            append(new, "append")
            frontier = new
    finally:
        base.unpersist()
        if table_name is None:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    pairs = spark.read.schema(base.schema).parquet(location)
    count = pairs.count()
    log.info("transitive closure: %d pairs after %d rounds", count, rounds)
    return Closure(pairs, count, rounds)


def linked_groups(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Nodes joined by a chain of links, whichever way each points: ``node_id``, ``group_id`` (the smallest node) and ``n_nodes``.

    In each round every node points to the smallest of itself and its neighbours, and what remains are the links between the
    nodes pointed to.  Whole neighbourhoods shrink to one node at a time, so long chains take few rounds.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    groups = links.select(F.explode(F.array("a", "b")).alias("node_id")).distinct().withColumn("group_id", F.col("node_id")).checkpoint()
    left = links.where("a <> b").distinct().checkpoint()
    while not left.isEmpty():
        either = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = either.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to")).checkpoint()
        groups = groups.join(steps, F.col("group_id") == F.col("node"), "left").select("node_id", F.coalesce("to", "group_id").alias("group_id")).checkpoint()
        moved = left.join(steps, F.col("a") == F.col("node")).select(F.col("to").alias("a"), "b")
        left = moved.join(steps, F.col("b") == F.col("node")).select("a", F.col("to").alias("b")).where("a <> b").distinct().checkpoint()
    return groups.join(groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_nodes")), "group_id").select("node_id", "group_id", "n_nodes")


def extend_paths(edges: DataFrame) -> DataFrame:
    """Two-step pairs ``(x, z)`` from edges ``(x, y)`` and ``(y, z)``, with the number of ways.

    Repeated edges are first folded into a multiplicity, so the join sees
    each distinct edge once and multiplies the counts.
    """
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    left = mult.select(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("_m").alias("_m1"))
    right = mult.select(F.col("src").alias("y"), F.col("dst").alias("z"), F.col("_m").alias("_m2"))
    return (left.join(right, "y").groupBy(F.col("x").alias("src"), F.col("z").alias("dst"))
            .agg(F.sum(F.col("_m1") * F.col("_m2")).cast("long").alias("n")))
