"""Jobs on visits to the site, from the ``access_log`` table: sessions, daily traffic, returning visitors and paths.

Times are the moments written in the log lines, zone included, and days are those of UTC, so late arrival changes nothing.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawl.operators import visits as V
from trawl.operators.weblog import ip_field, parse_combined_log
from trawl.tables import table


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of every address: a visit ends after thirty minutes without a request."""
    log = table(spark, folder, "access_log")
    return V.sessions(V.dated_requests(log, V.PAUSE, request=F.col("request"), bytes=F.col("bytes")))


def _visitor_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines with their trimmed ``visitor``, ``day`` (null if undated), ``bytes`` and whether they are ``errors``."""
    parsed = parse_combined_log(table(spark, folder, "access_log"))
    return parsed.select(
        "line_id", ip_field("line", trim=True).alias("visitor"), V.utc_day(V.log_moment(F.col("time"))).alias("day"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"), F.coalesce((F.col("status") >= 400).cast("int"), F.lit(0)).alias("errors")).distinct()


def daily_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, unique and first-time visitors, bytes and failed requests of each day.

    Lines without a real moment have a null day; its new visitors are those who have no dated line at all.
    """
    days = V.visitor_days(_visitor_lines(spark, folder), "bytes", "errors")
    return days.groupBy("day").agg(
        F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("uv"), F.count_if(F.col("day").eqNullSafe(F.col("first_day"))).alias("new_visitors"),
        F.sum("bytes").alias("bytes"), F.sum("errors").alias("errors"))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's first-time visitors come back on each later day."""
    days = V.visitor_days(_visitor_lines(spark, folder).where("day is not null"))
    back = days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))  # a row for each later day
    return back.withColumn("cohort", cohort).withColumn("share", F.col("visitors") / F.col("cohort"))


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Where visits begin, which page follows which, and where visits end, with the share of each step among all from its page."""
    steps = V.page_transitions(V.dated_requests(table(spark, folder, "access_log"), page=V.requested_page(F.col("request"))))
    return steps.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("page")))


_LINES = r"""
WITH parsed AS (SELECT line_id, regexp_replace(split_part(line, ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS visitor,
  regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+\s[+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*',
    ['ip', 'ident', 'user', 'time', 'request', 'status', 'bytes', 'referer', 'agent']) AS g
  FROM (SELECT DISTINCT line_id, line FROM access_log)),
lines AS (SELECT line_id, visitor, g.ip AS ip, g.request AS request,
  coalesce(try_cast(g.bytes AS BIGINT), 0) AS bytes,
  coalesce(try_cast(g.status AS INTEGER), 0) AS status,
  CASE WHEN regexp_full_match(g.time, '[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+\-][0-9]{4}')
    THEN try_strptime(g.time, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' END AS moment FROM parsed),
numbered AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY ip ORDER BY moment, line_id) AS BIGINT) AS session_no FROM (
  SELECT *, CASE WHEN epoch(moment) - epoch(lag(moment) OVER (PARTITION BY ip ORDER BY moment, line_id)) <= 1800 THEN 0 ELSE 1 END AS begins
  FROM lines WHERE moment IS NOT NULL)),
per_day AS (SELECT visitor, CAST(moment AS DATE) AS day, count(*) AS pv, sum(bytes) AS bytes, count(*) FILTER (status >= 400) AS errors
  FROM lines GROUP BY ALL),
days AS (SELECT *, min(day) OVER (PARTITION BY visitor) AS first_day FROM per_day)
"""

VISITOR_SESSIONS_SQL = _LINES + """
SELECT ip, session_no, min(moment) AS started, max(moment) AS ended, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes,
  first(request ORDER BY moment, line_id) AS entry, last(request ORDER BY moment, line_id) AS exit
FROM numbered GROUP BY ip, session_no"""
DAILY_TRAFFIC_REPORT_SQL = _LINES + """
SELECT day, CAST(sum(pv) AS BIGINT) AS pv, count(*) AS uv, count(*) FILTER (day IS NOT DISTINCT FROM first_day) AS new_visitors,
  CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(errors) AS BIGINT) AS errors FROM days GROUP BY day"""
VISITOR_RETENTION_SQL = _LINES + """,
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS visitors FROM days WHERE day IS NOT NULL GROUP BY ALL)
SELECT c.*, f.visitors AS cohort, c.visitors / f.visitors AS share FROM c JOIN c f ON f.first_day = c.first_day AND f.days_after = 0"""
PAGE_FLOW_SQL = _LINES + """,
pages AS (SELECT ip, session_no, moment, line_id, split_part(split_part(request, ' ', 2), '?', 1) AS page FROM numbered WHERE split_part(split_part(request, ' ', 2), '?', 1) <> ''),
steps AS (SELECT lag(page) OVER w AS page, page AS next_page FROM pages WINDOW w AS (PARTITION BY ip, session_no ORDER BY moment, line_id)
  UNION ALL SELECT last(page ORDER BY moment, line_id), NULL FROM pages GROUP BY ip, session_no),
n AS (SELECT page, next_page, count(*) AS n FROM steps GROUP BY ALL)
SELECT page, next_page, n, n / sum(n) OVER (PARTITION BY page) AS share FROM n"""
