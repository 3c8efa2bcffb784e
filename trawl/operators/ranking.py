"""Sorting, positions and top-k.

Global positions are computed without funnelling rows through one task: the
data is range-partitioned and sorted, each partition's row count is gathered
(one small row per partition), and a row's position is its partition's offset
plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawl.session import checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition bounded top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    # The window runs over the k kept rows only.
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based ``rank``.

    The rank filter lets Spark insert a partial group limit before the shuffle,
    so at most k rows per group and map task cross the network, even for a
    group that holds a large share of the rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  restart_on: list[str] | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` over the whole DataFrame.

    The sort is range-partitioned across all tasks.  The sorted rows are
    checkpointed so partition ids and row indexes stay fixed, even if a task is
    re-run.  With ``restart_on`` (leading columns of ``order`` with few
    distinct values, such as a bucket number) the position restarts at 1 for
    each value.  ``order`` must be a total order for the result to be
    repeatable.
    """
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One small row per partition: its row count and first row id.
    sizes = sorted((r["_part"], r["_n"], r["_first"]) for r in
                   tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")).collect())
    offsets, running = [], 0
    for part, n, first in sizes:
        offsets.append((part, first, running))
        running += n
    offsets_df = df.sparkSession.createDataFrame(offsets, "_part int, _first long, _offset long")
    positioned = (tagged.join(F.broadcast(offsets_df), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("long")))
    if restart_on:
        starts = positioned.groupBy(*restart_on).agg(F.min(name).alias("_start"))
        positioned = (positioned.join(F.broadcast(starts), restart_on)
                      .withColumn(name, F.col(name) - F.col("_start") + 1))
    return positioned.drop("_part", "_seq", "_first", "_offset", "_start")


def shuffle_rows(df: DataFrame, key: str, seed: int, name: str = "pos") -> DataFrame:
    """A repeatable random permutation: order by a seeded hash of the key, ties by key."""
    return with_position(df, [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)], name)


def range_bucket(value: Column, buckets: int = 6, max_value: int = 65223) -> Column:
    """Equal-width bucket of a count: ``value div (max_value div buckets + 1)``, clamped to the last."""
    width = max_value // buckets + 1
    return F.least(F.floor(value / F.lit(width)), F.lit(buckets - 1)).cast("int")


def key_length_bucket(key: Column, low: int = 1, high: int = 5) -> Column:
    """Route keys of length ``low..high`` to that bucket and all others to 0."""
    from trawl.functions.text import utf16_length
    n = utf16_length(key)
    return F.when(n.between(low, high), n).otherwise(F.lit(0)).cast("int")


def share_of_total(df: DataFrame, value: str, scale: int = 6, share_col: str = "share") -> DataFrame:
    """Divide each value by the column total; also a half-even rounded copy.

    The total is a scalar subquery (a one-row aggregate computed once and
    handed to every task), so no window over all rows forces the data into
    one partition.  A zero total gives nulls.
    """
    total = df.agg(F.sum(value).cast("double")).scalar()
    out = df.withColumn(share_col, F.when(total != F.lit(0.0), F.col(value).cast("double") / total))
    return out.withColumn(f"{share_col}{scale}", F.bround(F.col(share_col), scale))
