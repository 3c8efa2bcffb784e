"""Which pages go together: recommendations from the pages that logged-in readers request, from the ``access_log`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators.overlap import recommend, related_items
from trawl.operators.visits import requested_page
from trawl.operators.weblog import parse_combined_log
from trawl.session import checkpoint_dir
from trawl.tables import table


def _reads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``user`` and ``page``; a set, so redelivered lines need no further care."""
    parsed = parse_combined_log(table(spark, folder, "access_log")).where(F.col("matched") & (F.col("user") != "-"))
    checkpoint_dir(spark)
    return parsed.select("user", requested_page(F.col("request")).alias("page")).where("page is not null").distinct().checkpoint()


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each page the ``k`` pages whose logged-in readers overlap most with its own."""
    return related_items(_reads(spark, folder), "page", "user", k)


def recommend_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For each logged-in reader ``k`` pages they haven't read, from the pages related to those they have."""
    reads = _reads(spark, folder)
    return recommend(reads, related_items(reads, "page", "user"), "page", "user", k)


_RELATED = r"""
WITH g AS (SELECT regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+\s[+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*',
  ['ip', 'ident', 'user', 'time', 'request']) AS g FROM access_log),
reads AS (SELECT DISTINCT g.user AS "user", split_part(split_part(g.request, ' ', 2), '?', 1) AS page FROM g
  WHERE g.user NOT IN ('-', '') AND split_part(split_part(g.request, ' ', 2), '?', 1) <> ''),
sizes AS (SELECT page, count(*) AS n FROM reads GROUP BY page),
pairs AS (SELECT a.page, b.page AS related, count(*) AS common FROM reads a JOIN reads b ON a.user = b.user AND a.page <> b.page GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT pairs.*, common / (a.n + b.n - common) AS similarity FROM pairs JOIN sizes a ON a.page = pairs.page JOIN sizes b ON b.page = related),
related AS (SELECT * FROM (SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related) AS INTEGER) AS rank, related, common, similarity FROM scored)
  WHERE rank <= 10)
"""

RELATED_PAGES_SQL = _RELATED + "SELECT * FROM related"
RECOMMEND_PAGES_SQL = _RELATED + """,
scores AS (SELECT reads.user, related AS page, CAST(round(sum(CAST(similarity AS DECIMAL(20, 18))), 9) AS DOUBLE) AS score
  FROM reads JOIN related USING (page) GROUP BY ALL),
ranked AS (SELECT scores.user, CAST(row_number() OVER (PARTITION BY scores.user ORDER BY score DESC, page) AS INTEGER) AS rank, page, score
  FROM scores ANTI JOIN reads ON reads.user = scores.user AND reads.page = scores.page)
SELECT * FROM ranked WHERE rank <= 10"""
