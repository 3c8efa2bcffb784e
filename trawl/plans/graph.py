"""Graph jobs: link ranking over ``page_links``, matrix ranking over ``rank_edges`` and
``rank_vector``, and path jobs over ``tree_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import graph as G
from trawl.operators import ranking
from trawl.tables import table

ITERATIONS = 10
DAMPING = 0.85


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "page_links")


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's distinct out-links, sorted, with the out-degree."""
    return G.adjacency_lists(_links(spark, folder), "src_url", "dst_url")


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """The link table without repeated links."""
    return G.distinct_edges(_links(spark, folder), src="src_url", dst="dst_url")


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's starting rank of 1.0 sends along each distinct out-link."""
    return G.rank_contributions(_links(spark, folder), src="src_url", dst="dst_url")


def link_pagerank(spark: SparkSession, folder: str, iterations: int = ITERATIONS) -> DataFrame:
    """Unnormalised damped link ranking after ``iterations`` rounds."""
    ranks = G.link_pagerank(_links(spark, folder), iterations, DAMPING, "src_url", "dst_url")
    return ranks.select(F.col("id").alias("url"), "rank")


def top_ranked_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k highest-ranked pages after link ranking."""
    ranks = link_pagerank(spark, folder)
    return ranking.top_k(ranks, [F.desc("rank"), F.desc("url")], k, "position").select("position", "url", "rank")


def _ranker(spark: SparkSession, folder: str) -> tuple[G.MatrixRanker, DataFrame]:
    vector = table(spark, folder, "rank_vector")
    return G.MatrixRanker(table(spark, folder, "rank_edges"), vector.select("node_id"), DAMPING), vector


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The damped transition matrix of the numbered graph, one row per distinct edge."""
    n = table(spark, folder, "rank_vector").count()
    return G.transition_weights(table(spark, folder, "rank_edges"), max(n, 1), DAMPING).drop("_deg")


def matrix_vector_step(spark: SparkSession, folder: str) -> DataFrame:
    """The starting rank vector multiplied once by the damped transition matrix."""
    ranker, vector = _ranker(spark, folder)
    step = ranker.step(vector.select("node_id", "rank")).checkpoint(eager=True)
    ranker.close()
    return step.select("node_id", F.col("rank").alias("value"))


def matrix_pagerank(spark: SparkSession, folder: str, iterations: int = ITERATIONS) -> DataFrame:
    """Ten damped matrix-vector steps from the given vector, then shares of the total."""
    ranker, vector = _ranker(spark, folder)
    ranks = ranker.run(vector.select("node_id", "rank"), iterations)
    ranker.close()
    return ranking.share_of_total(ranks, "rank").select("node_id", "share", "share6")


def normalize_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The rank vector as shares of its total; a zero total gives nulls."""
    vector = table(spark, folder, "rank_vector")
    return ranking.share_of_total(vector, "rank").select("node_id", "share", "share6")


def extend_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Two-step pairs of the tree edges and the number of ways each arises."""
    return G.extend_paths(table(spark, folder, "tree_edges"))


def transitive_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs joined by a directed path; the number of pairs found is reported."""
    result = G.transitive_closure(table(spark, folder, "tree_edges"))
    print(f"transitive closure: {result.count} pairs after {result.rounds} rounds")
    return result.pairs


def linked_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which nodes of the forest hang together through links of any kind, and how large each such group is."""
    return G.linked_groups(table(spark, folder, "tree_edges"))


# ---------------------------------------------------------------- reference SQL

def _link_rank_sql(rounds: int) -> str:
    parts = [
        "WITH e AS (SELECT DISTINCT src_url AS s, dst_url AS d FROM page_links)",
        "deg AS (SELECT s, count(*) AS k FROM e GROUP BY s)",
        "l AS (SELECT e.s, e.d, 1.0::DOUBLE / deg.k AS w FROM e JOIN deg USING (s))",
        "r0 AS (SELECT DISTINCT s AS id, 1.0::DOUBLE AS rank FROM e)",
    ]
    for i in range(1, rounds + 1):
        parts.append(f"r{i} AS (SELECT l.d AS id, 0.15::DOUBLE + 0.85::DOUBLE * sum(r{i-1}.rank * l.w) AS rank "
                     f"FROM l JOIN r{i-1} ON l.s = r{i-1}.id GROUP BY l.d)")
    return ",\n".join(parts) + f"\nSELECT id AS url, rank FROM r{rounds}"


def _matrix_sql(rounds: int) -> str:
    parts = [
        "WITH nodes AS (SELECT node_id FROM rank_vector)",
        "deg AS (SELECT src, count(*) AS k FROM rank_edges GROUP BY src)",
        "lw AS (SELECT DISTINCT e.src, e.dst, 0.85::DOUBLE / deg.k AS w FROM rank_edges e JOIN deg USING (src))",
        "v0 AS (SELECT node_id, rank FROM rank_vector)",
    ]
    for i in range(1, rounds + 1):
        p = f"v{i-1}"
        parts.append(
            f"v{i} AS (SELECT nodes.node_id, "
            f"(SELECT 0.15::DOUBLE / (SELECT count(*) FROM rank_vector) * coalesce(sum(rank), 0) FROM {p} "
            f"WHERE node_id IN (SELECT src FROM deg)) + coalesce(c.x, 0) AS rank FROM nodes LEFT JOIN "
            f"(SELECT lw.dst, sum({p}.rank * lw.w) AS x FROM lw JOIN {p} ON lw.src = {p}.node_id GROUP BY lw.dst) c "
            f"ON c.dst = nodes.node_id)")
    return ",\n".join(parts)


ADJACENCY_LISTS_SQL = """
SELECT src_url, list_sort(list(DISTINCT dst_url)) AS neighbors, CAST(count(DISTINCT dst_url) AS INTEGER) AS degree
FROM page_links GROUP BY src_url"""
DISTINCT_LINKS_SQL = "SELECT DISTINCT src_url, dst_url FROM page_links"
RANK_CONTRIBUTIONS_SQL = """
WITH e AS (SELECT DISTINCT src_url, dst_url FROM page_links)
SELECT src_url, dst_url, 1.0::DOUBLE / count(*) OVER (PARTITION BY src_url) AS contribution FROM e"""
LINK_PAGERANK_SQL = _link_rank_sql(ITERATIONS)
TOP_RANKED_PAGES_SQL = "WITH ranks AS (" + _link_rank_sql(ITERATIONS) + """)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, url DESC) AS INTEGER) AS position, url, rank
FROM ranks ORDER BY rank DESC, url DESC LIMIT 10"""
TRANSITION_MATRIX_SQL = """
WITH deg AS (SELECT src, count(*) AS k FROM rank_edges GROUP BY src)
SELECT DISTINCT e.src, e.dst, 0.15::DOUBLE / (SELECT count(*) FROM rank_vector) + 0.85::DOUBLE / deg.k AS weight
FROM rank_edges e JOIN deg USING (src)"""
MATRIX_VECTOR_STEP_SQL = _matrix_sql(1) + "\nSELECT node_id, rank AS value FROM v1"
MATRIX_PAGERANK_SQL = _matrix_sql(ITERATIONS) + f"""
SELECT node_id, rank / (SELECT sum(rank) FROM v{ITERATIONS}) AS share,
  round_even(rank / (SELECT sum(rank) FROM v{ITERATIONS}), 6) AS share6 FROM v{ITERATIONS}"""
NORMALIZE_RANKS_SQL = """
SELECT node_id, rank / (SELECT sum(rank) FROM rank_vector) AS share,
  round_even(rank / (SELECT sum(rank) FROM rank_vector), 6) AS share6 FROM rank_vector"""
EXTEND_PATHS_SQL = """
SELECT a.src, b.dst, CAST(count(*) AS BIGINT) AS n FROM tree_edges a JOIN tree_edges b ON a.dst = b.src GROUP BY 1, 2"""
TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE t(src, dst) AS (SELECT src, dst FROM tree_edges
  UNION SELECT t.src, e.dst FROM t JOIN tree_edges e ON t.dst = e.src)
SELECT src, dst FROM t"""
LINKED_GROUPS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM tree_edges UNION SELECT dst, src FROM tree_edges),
t(node_id, other) AS (SELECT a, a FROM e UNION SELECT t.node_id, e.b FROM t JOIN e ON t.other = e.a),
g AS (SELECT node_id, min(other) AS group_id FROM t GROUP BY node_id)
SELECT node_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_nodes FROM g"""
