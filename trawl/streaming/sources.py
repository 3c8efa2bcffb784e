"""Stream sources for live feeds.

``kafka_lines`` and ``socket_lines`` read live peers (the Kafka connector
package must be on the classpath for the former).  Replays of stored tables go
through :mod:`trawl.streaming.replay`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_lines(spark: SparkSession, brokers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """Messages of comma-separated ``topics`` as text lines; the key is dropped."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topics)
           .option("startingOffsets", starting)
           .load())
    return raw.select("topic", "partition", "offset", F.col("value").cast("string").alias("line"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP peer, one row per line."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .withColumnRenamed("value", "line"))
