"""Idempotent ingestion of raw access lines into a parsed table and a quarantine."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.operators.weblog import parse_combined_log

INGESTED_COLUMNS = ["line_id", "log_file", "received", "matched", "ip", "ident", "user", "time",
                    "request", "status", "bytes", "referer", "agent"]

_TYPES = {"line_id": T.LongType(), "received": T.TimestampType(), "matched": T.BooleanType(),
          "status": T.IntegerType(), "bytes": T.LongType()}
INGESTED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType())) for c in INGESTED_COLUMNS + ["raw_line", "table"]])


def ingested_table(spark: SparkSession, target: str, buckets: int | None = None) -> str:
    """Register (or find) the ingested table stored at ``target`` and return its name.

    The table is partitioned into ``parsed`` and ``quarantine`` and bucketed
    on ``line_id``, so joins on the id with new lines never reshuffle it.  A new
    table gets as many buckets as the session has shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = "ingested_" + hashlib.sha1(target.encode("utf-8")).hexdigest()[:12]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in INGESTED_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet PARTITIONED BY (`table`) "
              f"CLUSTERED BY (line_id) INTO {buckets} BUCKETS LOCATION '{target}'")
    return name


def bucket_count(spark: SparkSession, name: str) -> int:
    """Number of buckets that a table was created with."""
    rows = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Num Buckets'").collect()
    return int(rows[0]["data_type"])


def ingest_lines(spark: SparkSession, raw: DataFrame, target: str, buckets: int | None = None) -> DataFrame:
    """Parse new distinct lines and append them to the table at ``target``.

    Redelivered copies are dropped by id, first within each task, so even a
    very repeated line costs one row per task.  That hash-partitions the lines on
    ``line_id``, as the table's buckets are: the anti join that drops ids stored by earlier runs reads the
    stored ids bucket by bucket and never shuffles them.  Reruns and retried
    runs therefore add nothing.  Parsed and quarantined lines are written by
    one job; quarantined rows keep the raw line for inspection.
    """
    name = ingested_table(spark, target, buckets)
    buckets = bucket_count(spark, name)
    lines = raw.select("line_id", "log_file", "received", "line").dropDuplicates(["line_id"])
    seen = spark.table(name).select("line_id")
    fresh = lines.join(seen, "line_id", "left_anti")
    parsed = parse_combined_log(fresh)
    out = parsed.select(
        *INGESTED_COLUMNS,
        F.when(~F.col("matched"), F.col("line")).alias("raw_line"),
        F.when(F.col("matched"), F.lit("parsed")).otherwise(F.lit("quarantine")).alias("table"),
    )
    (out.write.mode("append").format("parquet").partitionBy("table").bucketBy(buckets, "line_id")
     .saveAsTable(name))
    spark.catalog.refreshTable(name)
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """Both ingested tables, read back with the parsed-line columns."""
    return spark.table(ingested_table(spark, target)).select(*INGESTED_COLUMNS)
