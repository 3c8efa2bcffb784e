"""Access-log operators: address extraction, log parsing, and IP range lookup.

Every function takes and returns DataFrames, so they chain with
``DataFrame.transform``.  Parsing is done with built-in regex expressions; the
range lookup is an equi-join on the /16 block of the address followed by a
range check, which Spark runs as a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions.net import ipv4_block, ipv4_number
from trawl.functions.text import first_field, trim_control, with_regexp_groups

# Apache combined log format: host, identity, user, [time zone], "request",
# status, bytes, "referer", "agent", then anything.  Character classes are ASCII.
COMBINED_LOG_PATTERN = (
    '^([\\d.]+) (\\S+) (\\S+) \\[([\\w:/]+\\s[+\\-]\\d{4})\\] "(.+?)" (\\d{3}) ([\\d\\-]+) '
    '"([^"]+)" "([^"]+)".*'
)

# Extended layout: time and zone, method, url and protocol, and an agent of at
# least three space-separated parts are split out, and a tail must follow.
EXTENDED_LOG_PATTERN = (
    '^(\\S*) (\\S*) (\\S*) \\[(\\S*) (\\S*)\\] "(\\S*) (\\S*) (\\S*)" (\\S*) (\\S*) '
    '"(\\S*)" "(\\S*) (.*) (.*)" (.*)\\z'
)

EXTENDED_LOG_FIELDS = [
    "ip", "ident", "user", "time", "zone", "method", "url", "protocol", "status", "bytes",
    "referer", "agent_first", "agent_middle", "agent_last", "tail",
]

LOCATION_FIELDS = ["cncode", "country", "province", "city", "hisen"]



def distinct_lines(access_log: DataFrame, **derived: Column) -> DataFrame:
    """One row per line_id, keeping only the columns a job needs.

    Redelivered lines repeat with identical values, so a plain ``distinct``
    over the id and values derived from the line removes exactly the copies.
    It plans as a hash aggregate with a map-side pre-dedup (no sort), and
    projecting first keeps the shuffle narrow.
    """
    cols = [F.col("line_id")] + [c.alias(name) for name, c in derived.items()]
    return access_log.select(*cols).distinct()


def ip_field(line: Column | str = "line", trim: bool = False) -> Column:
    """Client address field of an access line, optionally trimmed."""
    ip = first_field(line)
    return trim_control(ip) if trim else ip


def extract_ip(lines: DataFrame, trim: bool = False, line_col: str = "line") -> DataFrame:
    """Add ``ip``: the text before the first space of each line, unvalidated."""
    return lines.withColumn("ip", ip_field(line_col, trim))


def parse_combined_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse the combined log format into typed fields.

    Adds ``matched`` and ip, ident, user, time, request, status (int), bytes
    (bigint; 0 when the field is not all digits, such as '-'), referer, agent.
    Unmatched lines get nulls.
    """
    names = ["ip", "ident", "user", "time", "request", "_status", "_bytes", "referer", "agent"]
    parsed = with_regexp_groups(lines, line_col, COMBINED_LOG_PATTERN, names)
    raw_bytes = F.col("_bytes")
    bytes_ = F.when(F.col("matched"), F.when(raw_bytes.rlike("^[0-9]+\\z"), raw_bytes.try_cast("long"))
                    .otherwise(F.lit(0)))
    return parsed.select(
        *lines.columns, "matched", "ip", "ident", "user", "time", "request",
        F.col("_status").cast("int").alias("status"), bytes_.cast("long").alias("bytes"), "referer", "agent")


def parse_extended_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split lines into the fifteen text fields of the extended layout; nulls when unmatched."""
    return with_regexp_groups(lines, line_col, EXTENDED_LOG_PATTERN, EXTENDED_LOG_FIELDS)


def range_index(ranges: DataFrame) -> DataFrame:
    """Explode inclusive IPv4 ranges into one row per /16 block they touch.

    For non-overlapping ranges the index has at most ``ranges + 65536`` rows,
    whatever the traffic, so its size is bounded by the dimension alone.
    """
    blocks = F.sequence(F.shiftright("ip_lo", 16), F.shiftright("ip_hi", 16))
    return ranges.select(F.explode(blocks).alias("_block"), "ip_lo", "ip_hi", *LOCATION_FIELDS)


def locate_ips(df: DataFrame, ranges: DataFrame, ip_col: str = "ip",
               fields: list[str] | None = None) -> DataFrame:
    """Left-join each address to the range holding it and add the location columns.

    Addresses that are not dotted-quad IPv4 text, or fall in no range, get
    nulls.  The join key is the /16 block, with the range test as a residual
    condition; Spark chooses the kind of join by the size of the ranges.  Addresses
    without a block get made-up negative ones, so a shuffle spreads them.
    """
    fields = fields or LOCATION_FIELDS
    index = range_index(ranges).select("_block", "ip_lo", "ip_hi", *fields)
    keyed = df.withColumn("_ipnum", ipv4_number(F.col(ip_col))).withColumn(
        "_block", F.coalesce(ipv4_block(F.col("_ipnum")), -1 - F.pmod(F.xxhash64(ip_col), F.lit(4096))))
    cond = (keyed["_block"] == index["_block"]) & keyed["_ipnum"].between(index["ip_lo"], index["ip_hi"])
    joined = keyed.join(index, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[index[f] for f in fields])


def valid_location() -> Column:
    """A location counts when cncode is set and province is set, not blank (after trimming code
    points up to U+0020) and not the text 'null'."""
    province = F.col("province")
    return (F.col("cncode").isNotNull() & province.isNotNull()
            & (F.length(trim_control(province)) > 0) & (province != F.lit("null")))


def filter_located(df: DataFrame) -> DataFrame:
    """Keep rows with a valid location."""
    return df.where(valid_location())
