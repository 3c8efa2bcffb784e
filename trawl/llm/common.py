"""Small helpers shared by the corpus operators: folds, stored intermediates, sampling bounds."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.session import scratch_path, ship_code


FILTER_BITS = 1 << 24


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keeps_columns(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a ``job`` that returns the columns it is given: columns whose names begin with ``_`` can't clash with its own.

    They have other names while it runs, save for those that the call names.
    """
    @functools.wraps(job)
    def run(docs: DataFrame, *args, **named) -> DataFrame:
        used = [a for a in (*args, *named.values()) if isinstance(a, str)]
        apart = [f"column {i}" if c.startswith("_") and c not in used else c for i, c in enumerate(docs.columns)]
        return job(docs.toDF(*apart), *args, **named).toDF(*docs.columns)

    return run


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of the id written as text, modulo ``folds`` (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds, F.lit(0))


def labelled_ids(labels: DataFrame, id_column: str, label_column: str, folds: int, bound: int | None = None) -> DataFrame:
    """Training ids with a 0/1 ``label``: known labels outside fold 0, one row per id.

    With ``bound``, a repeatable hash sample of about that many rows.
    """
    rows = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1) & (fold(id_column, folds) != 0))
        .groupBy(F.col(id_column).alias("label_id")).agg(F.max(F.col(label_column).cast("int")).alias("label"))
    )
    if bound is None:
        return rows
    share = min(1.0, bound / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("label_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1)


def possibly_in(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows whose long ``column`` may occur in ``wanted``: all that do, and few others while ``wanted`` has under some million values.

    A bit table of fixed size, 2 MB, is sent to all tasks; no shuffle takes place.
    """
    place = lambda: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    bits = F.expr("bit_or(shiftleft(1L, cast(pmod(place, 64) as int)))").alias("bits")
    found = wanted.select(place().alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("at")).agg(bits).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def hit(places: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in places:
            at = np.asarray(batch, np.int64)
            yield pa.array((shared.value[at >> 6] >> (at & 63)) & 1 == 1, pa.bool_())

    return rows.where(F.arrow_udf(hit, "boolean")(place()))


def documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read one Parquet table of ``folder``, and let executors run this package's code."""
    ship_code()
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
