"""Stream jobs: per-batch counts over replayed message and line tables.

``kafka_records`` is replayed as a log of topic partitions
and ``text_lines`` as one sequence of lines numbered by ``line_id``.  Each job
runs a Structured Streaming query with a checkpoint, writes every batch's
result by batch id, drains the available data and returns the written table.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawl.operators.ranking import with_position
from trawl.operators.visits import log_moment, utc_hour
from trawl.operators.weblog import filter_located, ip_field, locate_ips, parse_combined_log
from trawl.sources.fs import path_exists
from trawl.streaming import jobs as J
from trawl.streaming.feed import Connect, feed_ranges, read_ranges
from trawl.streaming.replay import Replay
from trawl.streaming.sources import socket_lines
from trawl.streaming.totals import keep_totals, latest_totals
from trawl.session import scratch_path
from trawl.tables import table

TOPIC_KEY = ["topic", "partition"]

# Offsets per sequence in one batch of a replayed log; Spark reads them with many tasks.
MAX_OFFSETS_PER_TRIGGER = 10_000_000

# Lines that one reader of a feed asks for.
MAX_LINES_PER_READER = 100_000


def kafka_decode_lines(spark: SparkSession, folder: str, topics: str = "weblog,chatter") -> DataFrame:
    """Distinct messages of the given comma-separated topics, decoded as UTF-8 lines."""
    msgs = table(spark, folder, "kafka_records")
    return J.decode_messages(msgs, [t.strip() for t in topics.split(",") if t.strip()]).select(
        "topic", "partition", "offset", "line")


def _messages(spark: SparkSession, folder: str, max_per_trigger: int) -> Replay:
    log = table(spark, folder, "kafka_records").select(*TOPIC_KEY, "offset", "value")
    return Replay(log, TOPIC_KEY, "offset", max_per_trigger)


def _lines(spark: SparkSession, folder: str, max_per_trigger: int) -> Replay:
    return Replay(table(spark, folder, "text_lines").select("line_id", "line"), [], "line_id", max_per_trigger)


def _start(replay: Replay, transform, base: str, **options):
    """Start a query that writes ``transform`` of every batch's records below ``base``."""
    return J.run_per_batch(replay.ranges(), lambda ranges: transform(replay.records(ranges)), f"{base}/out",
                           f"{base}/checkpoint", **options)


def _limit_for(log: DataFrame, keys: list[str], offset: str, batches: int) -> int:
    """Offsets per trigger that give at least ``batches`` batches, within the usual limit."""
    spans = log.groupBy(*keys).agg(F.least(F.max(offset) - F.min(offset) + 1, F.count(offset)).alias("span"))  # gaps don't count
    longest = spans.agg(F.max("span")).first()[0] or 1
    return min(MAX_OFFSETS_PER_TRIGGER, math.ceil(longest / batches))


def _drain(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _result(spark: SparkSession, base: str, types: str) -> DataFrame:
    sink = f"{base}/out"
    if not path_exists(spark, sink):
        return spark.createDataFrame([], f"batch_id bigint, {types}")
    return J.read_batches(spark, sink, types)


def _chatter_words(batch: DataFrame) -> DataFrame:
    # A batch of the replayed log holds each record once already.
    return J.batch_word_count(J.decode_messages(batch, ["chatter"], dedup=False))


def _per_batch_messages(spark: SparkSession, folder: str, label: str, transform, types: str,
                        max_per_trigger: int, **options) -> DataFrame:
    base = scratch_path(spark, label)
    _drain(_start(_messages(spark, folder, max_per_trigger), transform, base, **options))
    return _result(spark, base, types)


def stream_word_count(spark: SparkSession, folder: str,
                      max_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Single-space word counts of the chatter topic, per micro-batch."""
    return _per_batch_messages(spark, folder, "stream_word_count", _chatter_words,
                               "word string, n bigint", max_per_trigger)


def stream_event_count(spark: SparkSession, folder: str,
                       max_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Messages per non-empty micro-batch, all topics."""
    return _per_batch_messages(spark, folder, "stream_event_count",
                               lambda b: J.batch_event_count(b, dedup=False), "n bigint", max_per_trigger)


def stream_hits_per_ip(spark: SparkSession, folder: str,
                       max_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Requests per client address per micro-batch of the weblog topic."""
    return _per_batch_messages(spark, folder, "stream_hits_per_ip",
                               lambda b: J.batch_hits_per_ip(J.decode_messages(b, ["weblog"], dedup=False)),
                               "ip string, pv bigint", max_per_trigger)


def _top_words(batch: DataFrame, rows: int = 10) -> DataFrame:
    return _chatter_words(batch).orderBy(F.desc("n"), F.asc("word")).limit(rows)


def stream_preview(spark: SparkSession, folder: str, rows: int = 10,
                   max_per_trigger: int = MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Print (and keep) the first ``rows`` rows of each batch's chatter word count, most frequent first."""
    return _per_batch_messages(spark, folder, "stream_preview", lambda b: _top_words(b, rows),
                               "word string, n bigint", max_per_trigger, preview_rows=rows)


def stream_word_count_restart(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The chatter word count run, stopped after its first batch, and resumed from its checkpoint.

    There are at least ``batches`` batches.  The second run continues from the
    checkpoint; a batch interrupted by the stop is replayed with the same
    offsets and overwrites its own output.
    """
    limit = _limit_for(table(spark, folder, "kafka_records"), TOPIC_KEY, "offset", batches)
    replay = _messages(spark, folder, limit)
    base = scratch_path(spark, "stream_word_count_restart")

    _stop_after_one_batch(_start(replay, _chatter_words, base))
    _drain(_start(replay, _chatter_words, base))
    return _result(spark, base, "word string, n bigint")


def _stop_after_one_batch(query) -> None:
    while query.isActive and query.lastProgress is None:  # reported once a batch is committed
        time.sleep(0.1)
    failure = query.exception()
    query.stop()
    if failure is not None:
        raise failure


def kafka_stream_restart_events(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """A ledger of all topics' messages over a stop and restart: how many each batch took, and which offsets it covered."""
    limit = _limit_for(table(spark, folder, "kafka_records"), TOPIC_KEY, "offset", batches)
    replay, base = _messages(spark, folder, limit), scratch_path(spark, "kafka_stream_restart_events")
    _stop_after_one_batch(_start(replay, J.batch_offsets, base))
    _drain(_start(replay, J.batch_offsets, base))
    return _result(spark, base, "topic string, partition int, n bigint, first_offset bigint, last_offset bigint")


def start_province_hours(lines: DataFrame, ranges: DataFrame, target: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a table of requests per hour and province of a stream of access lines (``line_id``, ``line``).

    A line counts in the hour that it was logged, however late it arrives, and once, however often.  Only dated lines with a valid
    location count.  Read the table with :func:`province_hours`.
    """
    parsed = parse_combined_log(lines.select("line_id", "line")).where("matched")
    dated = parsed.select("line_id", ip_field("line", trim=True).alias("ip"), utc_hour(log_moment(F.col("time"))).alias("hour")).where("hour is not null")
    located = filter_located(locate_ips(dated, ranges, fields=["cncode", "province"]))
    return keep_totals(located, "line_id", ["hour", "province"], "pv", target, checkpoint, trigger)


def province_hours(spark: SparkSession, target: str) -> DataFrame:
    """``hour``, ``province`` and ``pv`` as of the last batch."""
    return latest_totals(spark, target, "hour timestamp, province string, pv bigint")


def follow_feed(spark: SparkSession, connect: Connect, lines: int, transform, types: str, batches: int = 4) -> DataFrame:
    """Follow a feed's first ``lines`` lines in at least ``batches`` batches, connecting again whenever it breaks off.

    ``transform`` gets each batch's ``position``, ``line`` and ``connection``; its results, with columns of the given ``types``,
    come back with their ``batch_id``.  Several readers share a batch.
    """
    base = scratch_path(spark, "follow_feed")
    per_batch = max(1, min(MAX_OFFSETS_PER_TRIGGER, math.ceil(lines / batches)))
    share = min(MAX_LINES_PER_READER, math.ceil(per_batch / 2))
    _drain(J.run_per_batch(feed_ranges(spark, lines, per_batch), lambda ranges: transform(read_ranges(ranges, connect, share)),
                           f"{base}/out", f"{base}/checkpoint"))
    return _result(spark, base, types)


def store_feed(spark: SparkSession, connect: Connect, lines: int) -> DataFrame:
    """Every line of a feed with its ``position`` and the ``connection`` that delivered it, numbered from 1 over all readers."""
    stored = follow_feed(spark, connect, lines, lambda batch: batch, "position bigint, line string, connection string")
    first_lines = stored.groupBy("connection").agg(F.min("position").alias("first"))
    numbers = with_position(first_lines, [F.col("first")], "number").select("connection", F.col("number").cast("int"))
    return stored.join(numbers, "connection").select("position", "line", F.col("number").alias("connection"))


def socket_word_count(spark: SparkSession, folder: str, host: str | None = None, port: int | None = None,
                      interval: str = "1 second") -> DataFrame:
    """Single-space word counts per one-second batch of a line stream.

    With ``host`` and ``port`` the lines come from a TCP peer and the query
    runs until stopped (the running query is returned by
    :func:`start_socket_word_count`); otherwise ``text_lines`` is replayed as
    the line feed and drained.
    """
    base = scratch_path(spark, "socket_word_count")
    if host is not None:
        raise ValueError("a live socket query does not finish; use start_socket_word_count")
    _drain(_start(_lines(spark, folder, MAX_OFFSETS_PER_TRIGGER), J.batch_word_count, base, trigger=interval))
    return _result(spark, base, "word string, n bigint")


def start_socket_word_count(spark: SparkSession, host: str, port: int, sink: str, checkpoint: str,
                            interval: str = "1 second"):
    """Start the per-batch word count on lines from a TCP peer; returns the running query."""
    return J.run_per_batch(socket_lines(spark, host, port), J.batch_word_count, sink, checkpoint, trigger=interval)


KAFKA_DECODE_LINES_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS line FROM kafka_records
WHERE topic IN ('weblog', 'chatter')"""
