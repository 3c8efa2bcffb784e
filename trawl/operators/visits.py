"""Visits: requests with real moments, sessions that end after a pause, and the days on which visitors come.

A visitor who makes a large share of all requests must not end up in one task.  So time is cut into slots as long
as the longest pause within a session: the requests of one visitor and slot always belong together.  Slots are
summed up first, and only their summaries, a few dozen a visitor and day at most, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.operators.weblog import parse_combined_log

PAUSE = 1800  # seconds without a request that a session may have

LOG_TIME_PATTERN = "^[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}(:[0-9]{2}){3} [+-][0-9]{4}\\z"


def log_moment(time: Column) -> Column:
    """Moment of a log time such as ``03/May/2025:10:00:00 +0200``; null if there is no such moment."""
    return F.when(time.rlike(LOG_TIME_PATTERN), F.try_to_timestamp(time, F.lit("dd/MMM/yyyy:HH:mm:ss xx")))


def utc_day(moment: Column) -> Column:
    """Date of a moment in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Start of a moment's hour in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)


def requested_page(request: Column) -> Column:
    """Second of the pieces between single spaces, up to its first ``?``; null if missing or empty."""
    return F.nullif(F.substring_index(F.get(F.split(request, " ", -1), 1), "?", 1), F.lit(""))


def dated_requests(access_log: DataFrame, slot_seconds: int | None = None, **derived: Column) -> DataFrame:
    """Distinct lines in combined log format that carry a real moment: ``line_id``, ``ip``, ``moment`` and the derived columns.

    With ``slot_seconds`` they also have their ``slot`` of time, and those of one ``ip`` and slot lie together: copies are
    dropped there, and grouping by both columns needs no further shuffle.
    """
    parsed = parse_combined_log(access_log).where("matched").withColumn("moment", log_moment(F.col("time")))
    requests = parsed.where("moment is not null").select("line_id", "ip", "moment", *[c.alias(n) for n, c in derived.items()])
    return (with_slot(requests, slot_seconds).repartition("ip", "slot") if slot_seconds else requests).distinct()


def with_slot(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Add the ``slot`` of time; within a slot no two requests are further apart than ``pause`` seconds."""
    return requests.withColumn("slot", F.floor(F.unix_seconds("moment") / pause))


def number_sessions(slots: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per ``ip``) to slots with the columns ``started`` and ``ended``."""
    past = Window.partitionBy("ip").orderBy("slot")
    seconds = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(past))
    begins = slots.withColumn("_begins", F.when(seconds <= pause, 0).otherwise(1))
    return begins.withColumn("session_no", F.sum("_begins").over(past)).drop("_begins")


def sessions(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """One row per visitor and session of requests with ``line_id``, ``ip``, ``moment``, ``slot``, ``request`` and ``bytes``.

    Slots may not be longer than ``pause``.  Their summaries are shuffled by visitor once, for numbers and sums alike.
    """
    line = F.struct("moment", "line_id", "request")
    slots = requests.groupBy("ip", "slot").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("bytes"), F.min(line).alias("first"), F.max(line).alias("last"),
    ).select("ip", "slot", F.col("first.moment").alias("started"), F.col("last.moment").alias("ended"), "hits", "bytes",
             F.col("first.request").alias("entry"), F.col("last.request").alias("exit"))
    return number_sessions(slots, pause).groupBy("ip", "session_no").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("hits").alias("hits"),
        F.sum("bytes").alias("bytes"), F.min_by("entry", "slot").alias("entry"), F.max_by("exit", "slot").alias("exit"))


def page_transitions(requests: DataFrame, pause: int = PAUSE) -> DataFrame:
    """How often ``next_page`` directly follows ``page`` within a session, of requests with ``line_id``, ``ip``, ``moment`` and ``page``.

    Requests without a page count for the session but are skipped in its path.  A null ``page`` is the path's start, a
    null ``next_page`` its end.  Steps within a slot are counted there; steps between slots come from their first and last pages.
    """
    slotted = with_slot(requests, pause)
    line = F.when(F.col("page").isNotNull(), F.struct("moment", "line_id", "page"))
    slots = slotted.groupBy("ip", "slot").agg(
        F.min("moment").alias("started"), F.max("moment").alias("ended"),
        F.min(line)["page"].alias("first"), F.max(line)["page"].alias("last"))
    path = Window.partitionBy("ip", "session_no").orderBy("slot")
    paged = number_sessions(slots, pause).where(F.col("first").isNotNull())
    seams = paged.select("first", "last", F.lag("last").over(path).alias("before"), F.lead("first").over(path).alias("after"))
    ends = F.when(F.col("after").isNull(), F.struct(F.col("last").alias("page"), F.lit(None).cast("string").alias("next_page")))
    between = seams.select(F.explode(F.array_compact(F.array(F.struct(F.col("before").alias("page"), F.col("first").alias("next_page")), ends))).alias("s")).select("s.*")
    # requests without a page stand apart and are dropped afterwards, so that both uses of the requests share one shuffle
    order = Window.partitionBy("ip", "slot", F.col("page").isNull()).orderBy("moment", "line_id")
    within = slotted.select("page", F.lead("page").over(order).alias("next_page")).where(F.col("next_page").isNotNull())
    return within.unionByName(between).groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("n"))


def visitor_days(lines: DataFrame, *sums: str) -> DataFrame:
    """One row per ``visitor`` and ``day`` with ``pv``, the given columns summed up, and ``first_day``, the visitor's earliest.

    A visitor has no more rows than there are days, so putting them together is cheap even for the most active one.
    """
    days = lines.groupBy("visitor", "day").agg(F.count(F.lit(1)).alias("pv"), *[F.sum(c).cast("long").alias(c) for c in sums])
    return days.withColumn("first_day", F.min("day").over(Window.partitionBy("visitor")))
