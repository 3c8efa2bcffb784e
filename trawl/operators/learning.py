"""Labelled points and full-batch logistic regression.

Gradients are one global aggregate of ``dims`` sums per round: each task adds
up its points and only ``dims`` partial sums per task are merged, so the
weight vector is the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawl.functions.numbers import DECIMAL_PATTERN
from trawl.operators.ranking import with_position

# Starting weights: 2 * nextDouble() - 1 for ten draws of java.util.Random seeded with 42.
START_WEIGHTS = [
    0.4551273600657362, 0.36644694351969087, -0.38256108933468047, -0.4458430198517267,
    0.33109790358914726, 0.8067445293443565, -0.2624341731773887, -0.44850386111659524,
    -0.07269284838169332, 0.5658035575800715,
]


def parse_points(lines: DataFrame, dims: int = 10, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Split ``label f1 .. f<dims>`` on single spaces; extra fields are ignored.

    Adds ``valid`` (at least ``dims + 1`` fields and the first ``dims + 1``
    all decimal numbers), ``y`` and ``x`` (array of doubles), null when invalid.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parts = F.split(F.col(line_col), " ", -1)
    head = F.slice(parts, 1, dims + 1)
    valid = (F.size(parts) >= dims + 1) & F.forall(head, lambda t: t.rlike(DECIMAL_PATTERN))
    return lines.select(
        *keep,
        valid.alias("valid"),
        F.when(valid, F.get(parts, 0).cast("double")).alias("y"),
        F.when(valid, F.transform(F.slice(parts, 2, dims), lambda t: t.cast("double"))).alias("x"),
    )


def read_labeled_points(spark, paths: str | list[str], dims: int = 10) -> DataFrame:
    """``(y, x)`` of the valid labelled points in text files, one point per line."""
    from trawl.sources.text import read_lines

    return parse_points(read_lines(spark, paths), dims, keep=[]).where("valid").select("y", "x")


def _dot(x: Column, w: list[float]) -> Column:
    total = None
    for i, wi in enumerate(w):
        term = F.get(x, i) * F.lit(float(wi))
        total = term if total is None else total + term
    return total


def logistic_gradient(points: DataFrame, weights: list[float]) -> list[float]:
    """Sum over points of ``(1 / (1 + exp(-y * w.x)) - 1) * y * x``; labels meant as -1 / +1."""
    factor = (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("y") * _dot(F.col("x"), weights))) - F.lit(1.0)) * F.col("y")
    scaled = points.select(factor.alias("_f"), "x")
    row = scaled.agg(*[F.sum(F.col("_f") * F.get(F.col("x"), i)).alias(f"g{i}") for i in range(len(weights))]).first()
    return [float(row[f"g{i}"] or 0.0) for i in range(len(weights))]


def logistic_regression(points: DataFrame, iterations: int = 10, initial: list[float] | None = None,
                        step: float = 1.0) -> list[float]:
    """Full-batch gradient descent ``w -= step * gradient`` from the starting weights.

    No averaging, intercept or penalty.  The parsed points are persisted
    (memory, spilling to disk) for the rounds; a lost block is recomputed from
    the short parse lineage.
    """
    w = list(initial or START_WEIGHTS)
    cached = points.select("y", "x").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(iterations):
            g = logistic_gradient(cached, w)
            w = [wi - step * gi for wi, gi in zip(w, g)]
    finally:
        cached.unpersist()
    return w


def score(points: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``score``, the weighted sum of each point's features; positive scores predict the positive label."""
    return points.withColumn("score", _dot(F.col("x"), weights))


def area_under_curve(scored: DataFrame, positive: Column, key: str) -> float | None:
    """Share of all pairs of a positive and a negative row in which the positive has the higher ``score``, ties counting half.

    It follows from the sum of the positives' ranks.  Rows are ranked by a distributed sort; rows with equal scores share
    the middle of their ranks.  ``key`` makes the order total.  None if one of the two kinds is missing.
    """
    ranked = with_position(scored.select("score", positive.alias("positive"), key), [F.col("score"), F.col(key)])
    ties = ranked.groupBy("score").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"), (F.min("pos") + F.max("pos")).alias("twice"))
    sums = ties.agg(F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(F.col("p").cast("decimal(19,0)") * F.col("twice")).alias("twice")).first()
    if not sums["p"] or not sums["n"]:
        return None
    return float(int(sums["twice"]) - sums["p"] * (sums["p"] + 1)) / (2 * sums["p"] * sums["n"])
