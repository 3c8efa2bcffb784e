"""Running totals of a stream in a table that every batch brings up to date.

A redelivered record counts once, however late it comes: the stream keeps the ids that it has counted in its
state, which lies on the executors' disks, so memory doesn't grow with the number of records.  Each batch writes the totals so far as a new version, made from the version before it, so a batch
repeated after a failure writes the same version again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawl.sources.fs import path_exists

STATE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    STATE + "rocksdb.changelogCheckpointing.enabled": "true",  # a batch saves only its own ids
    STATE + "rocksdb.boundedMemoryUsage": "true",
    STATE + "rocksdb.trackTotalNumberOfRows": "false",  # would look up every id once more
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state on disk; those with an older checkpoint keep it as they did."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def latest_totals(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version of the totals, or the newest before a given batch; empty if there is none.  ``schema`` lists their columns."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(f"{schema}, version bigint").parquet(table)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.agg(F.max("version")).first()[0]  # read from folder names
    return versions.where(F.col("version").eqNullSafe(F.lit(newest))).drop("version")


def keep_totals(records: DataFrame, record_id: str, keys: list[str], count: str, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start counting a stream's distinct records by ``keys`` into the versioned ``table``.

    Ids are kept for good, since copies may come at any time.  A restart with the same ``checkpoint`` goes on where the last
    run ended.  Batches follow each other at once, or in the interval ``trigger``.
    """
    types = dict(records.dtypes)
    schema = ", ".join(f"`{k}` {types[k]}" for k in keys) + f", `{count}` bigint"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
        totals = latest_totals(batch.sparkSession, table, schema, batch_id).unionByName(new).groupBy(*keys).agg(F.sum(count).alias(count))
        totals.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    stream = records.select(record_id, *keys).dropDuplicates([record_id])
    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    with state_on_disk(records.sparkSession):
        return (writer.trigger(processingTime=trigger) if trigger else writer).start()
