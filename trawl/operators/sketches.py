"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

They trade exactness for shuffles: distinct counts merge fixed-size
HyperLogLog sketches instead of shuffling keys, and heavy hitters only
deduplicate the lines of a bounded candidate set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches (about 16k registers).
DEFAULT_RSD = 0.01

# Rank accuracy of percentile_approx: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, col: str, name: str = "estimate", rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct values of ``col`` (0 for no rows)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def heavy_hitters(rows: DataFrame, key: str, id_col: str, support: float = 0.01) -> DataFrame:
    """Keys holding at least ``support`` of the distinct ids, with exact counts.

    Rows may repeat (same id, same key).  The number of distinct ids comes from
    a HyperLogLog sketch, and a key is reported when its exact count reaches three
    quarters of the support, the middle of the accepted band.  A raw count is
    never below the exact one, so raw per-key counts, merged map-side, give the
    candidates, however often other rows repeat; only the candidates' rows are
    deduplicated.
    """
    ids = rows.agg(F.approx_count_distinct(id_col, DEFAULT_RSD)).scalar()
    least = ids * F.lit(0.75 * support)
    raw = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_raw"))
    candidates = raw.where(F.col("_raw") >= least).select(key)
    exact = (rows.join(candidates, key, "left_semi")
             .dropDuplicates([id_col])
             .groupBy(key).agg(F.count(F.lit(1)).alias("estimate")))
    return (exact.where(F.col("estimate") >= least)
            .select(key, F.col("estimate").cast("double").alias("estimate")))


def quantiles(df: DataFrame, col: str, qs: tuple[float, ...]) -> DataFrame:
    """One row per q: a value of ``col`` whose rank is within N/10000 of q*N; q = 1 is the exact maximum."""
    inner = [q for q in qs if q < 1.0]
    aggs = [F.max(col).alias("_max")]
    if inner:
        aggs.append(F.percentile_approx(col, inner, QUANTILE_ACCURACY).alias("_p"))
    row = df.agg(*aggs)
    pairs = [F.struct(F.lit(float(q)).alias("q"),
                      (F.col("_max") if q >= 1.0 else F.get(F.col("_p"), inner.index(q))).alias("value"))
             for q in qs]
    return (row.select(F.explode(F.array(*pairs)).alias("_r"))
            .select(F.col("_r.q").alias("q"), F.col("_r.value").cast("long").alias("value"))
            .where(F.col("value").isNotNull()))
