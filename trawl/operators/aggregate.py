"""Grouped aggregates over delimited records and arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions.numbers import parse_decimal, parse_int32

PARSERS = {
    "double": lambda c: parse_decimal(c, trim_spaces=True),
    "int": parse_int32,
}


def split_record(record: Column, n: int, sep: str = "\t") -> tuple[list[Column], Column]:
    """Fields 1..n of a separated record (missing ones null, empty ones kept) and the field count."""
    parts = F.split(record, sep, -1)
    return [F.get(parts, i) for i in range(n)], F.size(parts)


def grouped_average(df: DataFrame, keys: list[str], values: list[str], parse: str = "double",
                    names: list[str] | None = None) -> DataFrame:
    """Per group: the record count ``n`` and the mean of each value column.

    Values that do not parse are skipped; a mean with nothing to average is
    0.0.  Each value column is averaged independently.
    """
    parser = PARSERS[parse]
    names = names or [f"avg_{v}" for v in values]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.coalesce(F.avg(parser(F.col(v))), F.lit(0.0)).alias(name) for v, name in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def vector_sum(df: DataFrame, column: str, size: int | None = None) -> DataFrame:
    """Element-wise sum of an array column: one row per position ``pos`` with ``total``.

    With a known ``size`` the sum is one global aggregate of ``size`` columns
    (partial sums per task, no shuffle of rows); otherwise positions are
    exploded and grouped.
    """
    if size is not None:
        sums = df.agg(*[F.sum(F.get(F.col(column), i)).alias(f"_s{i}") for i in range(size)],
                      F.count(F.lit(1)).alias("_rows"))
        pairs = [F.struct(F.lit(i).alias("pos"), F.col(f"_s{i}").alias("total")) for i in range(size)]
        return (sums.where(F.col("_rows") > 0).select(F.explode(F.array(*pairs)).alias("_r"))
                .select(F.col("_r.pos").cast("int").alias("pos"), F.col("_r.total").cast("double").alias("total")))
    return (df.select(F.posexplode(column).alias("pos", "v")).groupBy("pos")
            .agg(F.sum("v").cast("double").alias("total")).withColumn("pos", F.col("pos").cast("int")))
