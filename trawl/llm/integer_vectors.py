"""Vectors in fixed-point integers, so that products and distances are exact and the same on every machine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 256  # to one unit
MOST = 1 << 24  # larger components count as this much, so that sums of products fit 64 bits


def integer_vector(vector: str) -> Column:
    """Components times 256, rounded down, as ``array<int>``; null if the vector or any component is null or not finite."""
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(F.greatest(F.lit(-MOST), F.least(F.lit(MOST), v * STEPS))).cast("int")))
