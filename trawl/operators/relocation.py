"""Stored hits with their locations, and their correction after a new release of the IP ranges.

Hits are stored in buckets of their address.  A correction looks up every stored address once in the new
release, and rewrites only the buckets that hold an address whose location changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators.weblog import LOCATION_FIELDS, distinct_lines, ip_field, locate_ips
from trawl.session import checkpoint_dir

HIT_COLUMNS = ["line_id", "ip", *LOCATION_FIELDS]


def _write(hits: DataFrame, path: str) -> None:
    """Replace the buckets that occur in ``hits``; large ones are split over several files."""
    (hits.select(*HIT_COLUMNS, "bucket").hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def store_hits(access_log: DataFrame, ranges: DataFrame, path: str) -> None:
    """Store every distinct line's id and trimmed address with the address's location."""
    buckets = int(access_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = distinct_lines(access_log, ip=ip_field("line", trim=True))
    _write(locate_ips(hits, ranges).withColumn("bucket", F.pmod(F.xxhash64("ip"), F.lit(buckets)).cast("int")), path)


def stored_hits(spark: SparkSession, path: str) -> DataFrame:
    """Stored hits, with their ``bucket``."""
    places = ", ".join(f"{c} string" for c in ["ip", *LOCATION_FIELDS])
    return spark.read.schema(f"line_id long, {places}, bucket int").parquet(path)


def relocate(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Bring the stored hits to a new release of the ranges.

    Returns one row per address whose location changed: ``ip``, ``pv`` (its hits), ``old_province``, ``old_city`` and the new
    location, null where the release lacks the address.  If the run stops midway, correcting again finishes it; correcting twice changes nothing.
    """
    checkpoint_dir(spark)
    hits = stored_hits(spark, path)
    old = [F.col(c).alias(f"old_{c}") for c in LOCATION_FIELDS]
    # an address has one location; after a broken-off run a bucket is either wholly old or wholly new
    addresses = hits.groupBy("ip", "bucket", *LOCATION_FIELDS).agg(F.count(F.lit(1)).alias("pv")).select("ip", "bucket", "pv", *old)
    differs = F.lit(False)
    for c in LOCATION_FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changed = locate_ips(addresses, ranges).where(differs).checkpoint()
    if not changed.isEmpty():
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]  # no more than there are buckets
        new = changed.select(F.col("ip").alias("_ip"), F.struct(*LOCATION_FIELDS).alias("_new"))
        moved = hits.where(F.col("bucket").isin(touched)).join(new, F.col("ip") == F.col("_ip"), "left")
        location = [F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in LOCATION_FIELDS]
        _write(moved.select("line_id", "ip", *location, "bucket").checkpoint(), path)  # the files read are replaced
    return changed.select("ip", "pv", "old_province", "old_city", *LOCATION_FIELDS)
