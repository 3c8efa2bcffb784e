"""Micro-batch jobs: per-batch counts written idempotently by batch id.

Counts restart in every batch (nothing is carried across batches), so each
batch is an ordinary batch DataFrame handed to ``foreachBatch``.  A batch's
rows replace that batch's partition of the output table, which makes a
replayed batch after a restart overwrite, not duplicate, its earlier output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.functions.text import first_field, single_space_tokens

MESSAGE_KEY = ["topic", "partition", "offset"]


def decode_messages(messages: DataFrame, topics: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """Messages of the given topics with the value decoded as UTF-8 ``line``; the key is dropped.

    Bytes that are not valid UTF-8 become replacement characters, so one bad
    message does not stop a stream.

    With ``dedup`` a message redelivered under the same (topic, partition,
    offset) is kept once; a source that already delivers each offset once
    can skip that shuffle.
    """
    df = messages
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    df = df.select(*MESSAGE_KEY, F.make_valid_utf8(F.col("value").cast("string")).alias("line"))
    return df.distinct() if dedup else df


def batch_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Single-space token counts of one batch."""
    return (lines.select(F.explode(single_space_tokens(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def batch_event_count(messages: DataFrame, dedup: bool = True) -> DataFrame:
    """One row with the number of distinct messages of a non-empty batch."""
    distinct = messages.select(*MESSAGE_KEY).distinct() if dedup else messages
    return distinct.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)


def batch_offsets(messages: DataFrame) -> DataFrame:
    """Messages of one batch by topic and partition, with the lowest and highest offset; offsets must not repeat."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def batch_hits_per_ip(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests per untrimmed client address field of one batch."""
    return (lines.select(first_field(F.col(line_col)).alias("ip"))
            .groupBy("ip").agg(F.count(F.lit(1)).alias("pv")))


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace the ``batch_id`` partition of the Parquet table at ``path`` with ``df``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def run_per_batch(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                  trigger: str | None = None, preview_rows: int = 0):
    """Start a stream whose every batch is transformed and written to ``sink`` by batch id.

    With ``preview_rows`` the first rows of each batch's result are also
    printed.  Returns the running ``StreamingQuery``.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        if not preview_rows:
            write_batch(out, batch_id, sink)
            return
        out = out.persist()  # written and printed, computed once
        write_batch(out, batch_id, sink)
        print(f"-- batch {batch_id}")
        out.show(preview_rows, truncate=False)
        out.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_batches(spark: SparkSession, sink: str, ddl: str) -> DataFrame:
    """The output table of a per-batch job, ``batch_id`` first, then the columns of ``ddl``.

    The schema is declared, so a run whose batches produced no rows reads back
    as an empty table.
    """
    schema = T.StructType.fromDDL(f"{ddl}, batch_id bigint")
    cols = [f.name for f in schema.fields if f.name != "batch_id"]
    return spark.read.schema(schema).parquet(sink).select("batch_id", *cols)
