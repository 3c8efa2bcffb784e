"""Web-traffic jobs over the ``access_log`` and ``ip_ranges`` tables.

Each job is a function of ``(spark, folder)`` that reads the tables it needs
from the folder and returns a DataFrame.  Redelivered log lines repeat their
``line_id`` with identical values, so every exact job counts one line per id.
The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import ranking, sketches
from trawl.operators import weblog as W
from trawl.functions.text import trim_control
from trawl.operators.relocation import relocate, store_hits
from trawl.session import scratch_path
from trawl.sources.text import write_key_values
from trawl.tables import table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "access_log")


def _ranges(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ip_ranges")


def _hits(spark: SparkSession, folder: str, trim: bool = False) -> DataFrame:
    """(ip, pv) over distinct lines; map-side partial counts keep the hot address cheap."""
    lines = W.distinct_lines(_log(spark, folder), ip=W.ip_field("line", trim))
    return lines.groupBy("ip").agg(F.count(F.lit(1)).alias("pv"))


def _valid_province_hits(spark: SparkSession, folder: str) -> DataFrame:
    """(ip, pv, province) for trimmed addresses with a valid location."""
    per_ip = _hits(spark, folder, trim=True)
    located = W.locate_ips(per_ip, _ranges(spark, folder), fields=["cncode", "province"])
    return W.filter_located(located).select("ip", "pv", "province")


# ---------------------------------------------------------------- reference SQL

_LINES = r"""
WITH lines AS (SELECT DISTINCT line_id, log_file, received, line FROM access_log),
raw_ip AS (SELECT line_id, log_file, line, split_part(line, ' ', 1) AS ip FROM lines),
trim_ip AS (SELECT line_id, line,
  regexp_replace(split_part(line, ' ', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ip FROM lines)
"""

_LOCATED = r""",
per_ip AS (SELECT ip, count(*) AS pv FROM trim_ip GROUP BY ip),
num AS (SELECT ip, pv,
  CASE WHEN regexp_full_match(ip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
   AND CAST(split_part(ip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 2) AS BIGINT) <= 255
   AND CAST(split_part(ip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
     + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
  FROM per_ip),
located AS (SELECT num.ip, num.pv, r.cncode, r.country, r.province, r.city, r.hisen
  FROM num LEFT JOIN ip_ranges r ON num.n BETWEEN r.ip_lo AND r.ip_hi),
valid AS (SELECT * FROM located WHERE cncode IS NOT NULL AND province IS NOT NULL
  AND length(regexp_replace(province, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) > 0 AND province <> 'null')
"""

EXTRACT_IP_SQL = _LINES + "SELECT line_id, ip FROM raw_ip"
PAGE_VIEWS_SQL = _LINES + "SELECT CAST(count(*) AS BIGINT) AS pv FROM lines"
DISTINCT_VISITORS_SQL = _LINES + "SELECT DISTINCT ip FROM trim_ip"
UNIQUE_VISITORS_SQL = _LINES + "SELECT CAST(count(DISTINCT ip) AS BIGINT) AS uv FROM trim_ip"
UNIQUE_VISITORS_UNTRIMMED_SQL = _LINES + "SELECT CAST(count(DISTINCT ip) AS BIGINT) AS uv FROM raw_ip"
LINE_FREQUENCY_SQL = _LINES + "SELECT line, count(*) AS n FROM lines GROUP BY line"
HITS_PER_IP_SQL = _LINES + "SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip"
SORTED_HIT_COUNTS_SQL = _LINES + """, h AS (SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip)
SELECT row_number() OVER (ORDER BY pv, ip) AS pos, pv, ip FROM h"""
TOP_IPS_SQL = _LINES + """, h AS (SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY pv DESC, ip DESC) AS INTEGER) AS rank, ip, pv
FROM h ORDER BY pv DESC, ip DESC LIMIT 10"""
TOP_IPS_PER_FILE_SQL = _LINES + """, h AS (SELECT log_file, ip, count(*) AS pv FROM raw_ip GROUP BY log_file, ip),
r AS (SELECT log_file, CAST(row_number() OVER (PARTITION BY log_file ORDER BY pv DESC, ip DESC) AS INTEGER) AS rank,
  ip, pv FROM h)
SELECT * FROM r WHERE rank <= 10"""
RANGE_BUCKET_SORT_SQL = _LINES + """, h AS (SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip),
b AS (SELECT CAST(least(pv // 10871, 5) AS INTEGER) AS bucket, pv, ip FROM h)
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY pv, ip) AS pos, pv, ip FROM b"""
LOCATE_IPS_SQL = _LINES + _LOCATED + "SELECT ip, cncode, country, province, city, hisen FROM located"
HITS_PER_PROVINCE_SQL = _LINES + _LOCATED + "SELECT province, CAST(sum(pv) AS BIGINT) AS pv FROM valid GROUP BY province"
PROVINCE_KEY_LENGTH_BUCKETS_SQL = _LINES + _LOCATED + r""",
hp AS (SELECT province, CAST(sum(pv) AS BIGINT) AS pv FROM valid GROUP BY province),
b AS (SELECT CAST(CASE WHEN strlen_utf16 BETWEEN 1 AND 5 THEN strlen_utf16 ELSE 0 END AS INTEGER) AS bucket,
  province, pv FROM (SELECT *, length(province) + length(regexp_replace(province, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
  AS strlen_utf16 FROM hp))
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY province) AS pos, province, pv FROM b"""
VISITORS_PER_PROVINCE_SQL = _LINES + _LOCATED + """
SELECT province, CAST(count(*) AS BIGINT) AS uv, CAST(sum(pv) AS BIGINT) AS pv FROM valid GROUP BY province"""
TOP_IPS_PER_PROVINCE_SQL = _LINES + _LOCATED + """,
r AS (SELECT province, CAST(row_number() OVER (PARTITION BY province ORDER BY pv DESC, ip DESC) AS INTEGER) AS rank,
  ip, pv FROM valid)
SELECT * FROM r WHERE rank <= 10"""
SHARE_OF_HITS_SQL = _LINES + """, h AS (SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip)
SELECT ip, pv, pv / (SELECT count(*) FROM lines) AS share,
  round_even(pv / (SELECT count(*) FROM lines), 6) AS share6 FROM h"""
TOP_IPS_LOCATED_SQL = _LINES + r""",
h AS (SELECT ip, count(*) AS pv FROM raw_ip GROUP BY ip),
t AS (SELECT CAST(row_number() OVER (ORDER BY pv DESC, ip DESC) AS INTEGER) AS rank, ip, pv,
  regexp_replace(ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tip FROM h ORDER BY pv DESC, ip DESC LIMIT 10),
num AS (SELECT *, CASE WHEN regexp_full_match(tip, '([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})')
   AND CAST(split_part(tip, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(tip, '.', 2) AS BIGINT) <= 255
   AND CAST(split_part(tip, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(tip, '.', 4) AS BIGINT) <= 255
  THEN CAST(split_part(tip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(tip, '.', 2) AS BIGINT) * 65536
     + CAST(split_part(tip, '.', 3) AS BIGINT) * 256 + CAST(split_part(tip, '.', 4) AS BIGINT) END AS n FROM t)
SELECT rank, ip, pv, r.cncode, r.country, r.province, r.city
FROM num LEFT JOIN ip_ranges r ON num.n BETWEEN r.ip_lo AND r.ip_hi"""

_PARSED = r""",
parsed AS (SELECT line_id, log_file, received,
  regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+\s[+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*') AS matched,
  regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([A-Za-z0-9_:/]+\s[+\-][0-9]{4})\] "(.+?)" ([0-9]{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*',
    ['ip', 'ident', 'user', 'time', 'request', 'status', 'bytes', 'referer', 'agent']) AS g
  FROM lines)
"""

INGEST_ACCESS_LOG_SQL = _LINES + _PARSED + """
SELECT line_id, log_file, received, matched,
  CASE WHEN matched THEN g.ip END AS ip, CASE WHEN matched THEN g.ident END AS ident,
  CASE WHEN matched THEN g.user END AS "user", CASE WHEN matched THEN g.time END AS time,
  CASE WHEN matched THEN g.request END AS request,
  CASE WHEN matched THEN TRY_CAST(g.status AS INTEGER) END AS status,
  CASE WHEN matched THEN CASE WHEN regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END END AS bytes,
  CASE WHEN matched THEN g.referer END AS referer, CASE WHEN matched THEN g.agent END AS agent
FROM parsed"""

LOG_ROLLUP_SQL = _LINES + _PARSED + """,
k AS (SELECT CASE WHEN matched AND g.user <> '-' THEN g.ip END AS ip,
  CASE WHEN matched AND g.user <> '-' THEN g.user END AS "user",
  CASE WHEN matched AND g.user <> '-' THEN g.request END AS request,
  CASE WHEN matched AND regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END AS b
  FROM parsed)
SELECT ip, "user", request, CAST(count(*) AS BIGINT) AS n, CAST(sum(b) AS BIGINT) AS bytes
FROM k GROUP BY ip, "user", request"""

TRAFFIC_SUMMARY_SQL = _LINES + _LOCATED + _PARSED + """
SELECT CAST((SELECT count(*) FROM lines) AS BIGINT) AS pv,
  CAST((SELECT count(DISTINCT ip) FROM trim_ip) AS BIGINT) AS uv,
  CAST(coalesce((SELECT sum(pv) FROM valid), 0) AS BIGINT) AS located_pv,
  CAST((SELECT count(DISTINCT province) FROM valid) AS BIGINT) AS provinces,
  CAST((SELECT count(*) FROM parsed WHERE matched) AS BIGINT) AS parsed"""


# ---------------------------------------------------------------- exact jobs

def extract_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Client address field of every distinct line, untrimmed and unvalidated."""
    return W.distinct_lines(_log(spark, folder), ip=W.ip_field("line"))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct lines, malformed ones included; 0 for an empty log."""
    return _log(spark, folder).agg(F.count_distinct("line_id").alias("pv"))


def distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The set of trimmed client addresses (no line dedup is needed for a set)."""
    return _log(spark, folder).select(W.ip_field("line", trim=True).alias("ip")).distinct()


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct trimmed client addresses."""
    return _log(spark, folder).agg(F.count_distinct(W.ip_field("line", trim=True)).alias("uv"))


def unique_visitors_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct client addresses as written."""
    return _log(spark, folder).agg(F.count_distinct(W.ip_field("line")).alias("uv"))


def line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct lines carry each exact line text."""
    lines = W.distinct_lines(_log(spark, folder), line=F.col("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def hits_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per untrimmed client address field."""
    return _hits(spark, folder)


def sorted_hit_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All per-address counts in ascending (pv, ip) order with their position.

    Also writes them as ``pv<TAB>ip`` lines, in order across part files, to a
    new folder (failing if it exists).
    """
    ordered = ranking.with_position(_hits(spark, folder), [F.col("pv"), F.col("ip")])
    ordered = ordered.sortWithinPartitions("pos")
    write_key_values(ordered, "pv", "ip", out or scratch_path(spark, "sorted_hit_counts"))
    return ordered.select("pos", "pv", "ip")


def top_ips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest client addresses; on equal counts the larger address text wins."""
    return ranking.top_k(_hits(spark, folder), [F.desc("pv"), F.desc("ip")], k).select("rank", "ip", "pv")


def top_ips_per_file(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest client addresses within each log file."""
    lines = W.distinct_lines(_log(spark, folder), log_file=F.col("log_file"), ip=W.ip_field("line"))
    per = lines.groupBy("log_file", "ip").agg(F.count(F.lit(1)).alias("pv"))
    top = ranking.top_k_per_group(per, ["log_file"], [F.desc("pv"), F.desc("ip")], k)
    return top.select("log_file", "rank", "ip", "pv")


def range_bucket_sort(spark: SparkSession, folder: str, buckets: int = 6, max_value: int = 65223,
                      out: str | None = None) -> DataFrame:
    """Per-address counts sorted ascending into equal-width count buckets.

    Each bucket is written as its own folder of sorted ``pv<TAB>ip`` lines.
    """
    hits = _hits(spark, folder).withColumn("bucket", ranking.range_bucket(F.col("pv"), buckets, max_value))
    ordered = ranking.with_position(hits, [F.col("bucket"), F.col("pv"), F.col("ip")], restart_on=["bucket"])
    ordered = ordered.sortWithinPartitions("bucket", "pos")
    (ordered.select("bucket", F.concat_ws("\t", F.col("pv").cast("string"), "ip").alias("value"))
     .write.mode("errorifexists").partitionBy("bucket").text(out or scratch_path(spark, "range_bucket_sort")))
    return ordered.select("bucket", "pos", "pv", "ip")


def locate_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Location of every distinct trimmed client address; nulls when not found."""
    ips = _log(spark, folder).select(W.ip_field("line", trim=True).alias("ip")).distinct()
    return W.locate_ips(ips, _ranges(spark, folder))


def hits_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per province, for lines whose address has a valid location."""
    return (_valid_province_hits(spark, folder).groupBy("province")
            .agg(F.sum("pv").cast("long").alias("pv")))


def province_key_length_buckets(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-province counts routed to six outputs by name length, sorted by name in each."""
    hp = hits_per_province(spark, folder).withColumn("bucket", ranking.key_length_bucket(F.col("province")))
    ordered = ranking.with_position(hp, [F.col("bucket"), F.col("province")], restart_on=["bucket"])
    ordered = ordered.sortWithinPartitions("bucket", "pos")
    (ordered.select("bucket", F.concat_ws("\t", "province", F.col("pv").cast("string")).alias("value"))
     .write.mode("errorifexists").partitionBy("bucket").text(out or scratch_path(spark, "province_buckets")))
    return ordered.select("bucket", "pos", "province", "pv")


def log_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unparsed lines share a null key."""
    parsed = W.parse_combined_log(_log(spark, folder))
    named = F.col("matched") & (F.col("user") != F.lit("-"))
    keyed = parsed.select(
        "line_id",
        F.when(named, F.col("ip")).alias("ip"),
        F.when(named, F.col("user")).alias("user"),
        F.when(named, F.col("request")).alias("request"),
        F.coalesce(F.col("bytes"), F.lit(0)).alias("b"),
    ).distinct()  # redelivered lines; only the parsed fields are shuffled
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").cast("long").alias("bytes"))


def top_ips_located(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest addresses with the location of their trimmed text."""
    top = top_ips(spark, folder, k).withColumn("_tip", trim_control(F.col("ip")))
    located = W.locate_ips(top, _ranges(spark, folder), ip_col="_tip",
                           fields=["cncode", "country", "province", "city"])
    return located.select("rank", "ip", "pv", "cncode", "country", "province", "city")


def visitors_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visitors and requests per valid province."""
    return (_valid_province_hits(spark, folder).groupBy("province")
            .agg(F.count(F.lit(1)).alias("uv"), F.sum("pv").cast("long").alias("pv")))


def top_ips_per_province(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k busiest trimmed addresses within each valid province."""
    top = ranking.top_k_per_group(_valid_province_hits(spark, folder), ["province"],
                                  [F.desc("pv"), F.desc("ip")], k)
    return top.select("province", "rank", "ip", "pv")


def share_of_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's share of all requests, exact and rounded half-even to 6 decimals."""
    return ranking.share_of_total(_hits(spark, folder), "pv").select("ip", "pv", "share", "share6")


def shuffle_hits(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Per-address counts in a repeatable random order for ``seed``."""
    return ranking.shuffle_rows(_hits(spark, folder), "ip", seed).select("ip", "pv", "pos")


def ingest_access_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse distinct raw lines into typed fields and store parsed and rejected lines.

    Parsed lines go to ``<target>/parsed`` and unmatched ones to
    ``<target>/quarantine``; ids already stored are skipped, so a rerun adds
    nothing.  Returns both tables read back.
    """
    from trawl.operators.ingest import ingest_lines
    target = target or scratch_path(spark, "access_log_ingest")
    return ingest_lines(spark, _log(spark, folder), target)


def parse_extended_log(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen fields of the extended log layout for every distinct line."""
    lines = W.distinct_lines(_log(spark, folder), line=F.col("line"))
    return W.parse_extended_log(lines).drop("line")


def traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: page views, unique visitors, validly located lines, provinces, parsed lines."""
    lines = W.distinct_lines(_log(spark, folder), ip=W.ip_field("line", trim=True),
                             ok=F.col("line").rlike(W.COMBINED_LOG_PATTERN))
    per_ip = lines.groupBy("ip").agg(F.count(F.lit(1)).alias("pv"), F.count_if("ok").alias("parsed"))
    located = W.locate_ips(per_ip, _ranges(spark, folder), fields=["cncode", "province"])
    valid = W.valid_location()
    return located.agg(
        F.coalesce(F.sum("pv"), F.lit(0)).cast("long").alias("pv"),
        F.count(F.lit(1)).alias("uv"),
        F.coalesce(F.sum(F.when(valid, F.col("pv"))), F.lit(0)).cast("long").alias("located_pv"),
        F.count_distinct(F.when(valid, F.col("province"))).alias("provinces"),
        F.coalesce(F.sum("parsed"), F.lit(0)).cast("long").alias("parsed"),
    )


# ---------------------------------------------------------------- approximate jobs

def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct trimmed addresses; no shuffle of lines."""
    return sketches.approx_distinct(_log(spark, folder).select(W.ip_field("line", trim=True).alias("ip")),
                                    "ip", "uv_estimate")


def approx_heavy_hitter_ips(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Addresses with at least ``support`` of all lines, with their counts."""
    lines = _log(spark, folder).select("line_id", W.ip_field("line").alias("ip"))
    return sketches.heavy_hitters(lines, "ip", "line_id", support).withColumnRenamed("estimate", "pv_estimate")


def approx_visitors_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct visitors per valid province."""
    ips = _log(spark, folder).select(W.ip_field("line", trim=True).alias("ip"))
    located = W.filter_located(W.locate_ips(ips, _ranges(spark, folder), fields=["cncode", "province"]))
    return located.groupBy("province").agg(
        F.approx_count_distinct("ip", sketches.DEFAULT_RSD).cast("double").alias("uv_estimate"))


def approx_hit_quantiles(spark: SparkSession, folder: str,
                         quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """Approximate quantiles of per-address counts, to choose range-sort boundaries."""
    return sketches.quantiles(_hits(spark, folder), "pv", quantiles).withColumnRenamed("value", "pv_at")

PARSE_EXTENDED_LOG_SQL = _LINES + r""",
p AS (SELECT line_id,
  regexp_full_match(line, '(\S*) (\S*) (\S*) \[(\S*) (\S*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) "(\S*)" "(\S*) (.*) (.*)" (.*)') AS matched,
  regexp_extract(line, '^(\S*) (\S*) (\S*) \[(\S*) (\S*)\] "(\S*) (\S*) (\S*)" (\S*) (\S*) "(\S*)" "(\S*) (.*) (.*)" (.*)$',
    ['ip', 'ident', 'user', 'time', 'zone', 'method', 'url', 'protocol', 'status', 'bytes', 'referer',
     'agent_first', 'agent_middle', 'agent_last', 'tail']) AS g
  FROM lines)
SELECT line_id, matched,
""" + ",\n".join(f'  CASE WHEN matched THEN g."{c}" END AS "{c}"' for c in W.EXTENDED_LOG_FIELDS) + "\nFROM p"


# ---------------------------------------------------------------- per-file and per-status summaries

def visitors_per_log_file(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and unique trimmed visitors of each log file (one host and day)."""
    lines = W.distinct_lines(_log(spark, folder), log_file=F.col("log_file"), ip=W.ip_field("line", trim=True))
    return lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv"))


def hits_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per HTTP status of the lines that parse as combined log format."""
    parsed = W.parse_combined_log(_log(spark, folder)).where("matched").select("line_id", "status", "bytes").distinct()
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").cast("long").alias("bytes"))


VISITORS_PER_LOG_FILE_SQL = _LINES + """,
f AS (SELECT l.log_file, t.ip FROM lines l JOIN trim_ip t USING (line_id))
SELECT log_file, CAST(count(*) AS BIGINT) AS pv, CAST(count(DISTINCT ip) AS BIGINT) AS uv FROM f GROUP BY log_file"""
HITS_PER_STATUS_SQL = _LINES + _PARSED + """
SELECT TRY_CAST(g.status AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS n,
  CAST(sum(CASE WHEN regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM parsed WHERE matched GROUP BY 1"""


def relocate_hits(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store all hits with their location, bring them to the next release of the IP ranges, and report the addresses that moved."""
    store = store or scratch_path(spark, "located_hits")
    store_hits(_log(spark, folder), _ranges(spark, folder), store)
    return relocate(spark, store, table(spark, folder, "ip_ranges_next"))


RELOCATE_HITS_SQL = _LINES + _LOCATED + """,
new AS (SELECT num.ip, r.cncode, r.country, r.province, r.city, r.hisen FROM num LEFT JOIN ip_ranges_next r ON num.n BETWEEN r.ip_lo AND r.ip_hi)
SELECT o.ip, o.pv, o.province AS old_province, o.city AS old_city, n.cncode, n.country, n.province, n.city, n.hisen FROM located o JOIN new n ON n.ip = o.ip
WHERE (o.cncode, o.country, o.province, o.city, o.hisen) IS DISTINCT FROM (n.cncode, n.country, n.province, n.city, n.hisen)"""
