"""Learning jobs over ``labeled_points``: parsing with a quarantine, sums and logistic regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.operators import learning as L
from trawl.operators.aggregate import vector_sum as _vector_sum
from trawl.session import scratch_path
from trawl.tables import append_new, table

DIMS = 10
ITERATIONS = 10


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_points(table(spark, folder, "labeled_points"), DIMS, keep=["point_id", "line"])


def valid_points(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).where("valid").select("point_id", "y", "x")


def read_labeled_points(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Valid labelled points; malformed lines are written to a quarantine folder."""
    parsed = _parsed(spark, folder)
    malformed = parsed.where(~F.col("valid")).select("point_id", "line")
    append_new(malformed, quarantine or scratch_path(spark, "points_quarantine"), "point_id")
    return parsed.where("valid").select("point_id", "y", "x")


def vector_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of the feature vectors of all valid points."""
    return _vector_sum(valid_points(spark, folder), "x", DIMS)


def _vector_frame(spark: SparkSession, values: list[float], name: str) -> DataFrame:
    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField(name, T.DoubleType())])
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], schema)


def logistic_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic-loss gradient of all valid points at the starting weights."""
    g = L.logistic_gradient(valid_points(spark, folder), L.START_WEIGHTS)
    return _vector_frame(spark, g, "gradient")


def logistic_regression(spark: SparkSession, folder: str, iterations: int = ITERATIONS) -> DataFrame:
    """Weights after ``iterations`` full-batch unit steps from the starting weights."""
    w = L.logistic_regression(valid_points(spark, folder), iterations)
    return _vector_frame(spark, w, "weight")


def classifier_report(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """How well the logistic classifier predicts points that it didn't learn from: those whose id is divisible by ``folds``."""
    points = valid_points(spark, folder)
    held_out = F.col("point_id") % folds == 0
    training = points.where(~held_out)
    scored = L.score(points.where(held_out), L.logistic_regression(training, ITERATIONS)).select("point_id", "y", "score")
    truth, guess = F.col("y") > 0, F.col("score") > 0
    counts = scored.agg(*[F.count_if(c).alias(n) for n, c in (("tp", truth & guess), ("fp", ~truth & guess), ("tn", ~truth & ~guess), ("fn", truth & ~guess))]).first()
    n_test = sum(counts)
    accuracy = (counts["tp"] + counts["tn"]) / n_test if n_test else None
    row = (training.count(), n_test, *counts, accuracy, L.area_under_curve(scored, truth, "point_id"))
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, tp bigint, fp bigint, tn bigint, fn bigint, accuracy double, auc double")


_POINTS = r"""
WITH s AS (SELECT point_id, line, string_split(line, ' ') AS p FROM labeled_points),
v AS (SELECT point_id, CAST(p[1] AS DOUBLE) AS y, list_transform(p[2:11], lambda t: CAST(t AS DOUBLE)) AS x FROM s
  WHERE len(p) >= 11 AND len(list_filter(p[1:11],
    lambda t: regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 11)
"""
READ_LABELED_POINTS_SQL = _POINTS + "SELECT point_id, y, x FROM v"
VECTOR_SUM_SQL = _POINTS + """
SELECT CAST(i - 1 AS INTEGER) AS pos, sum(x[i]) AS total FROM v, range(1, 11) r(i)
GROUP BY i HAVING count(*) > 0"""


def _gradient_sql(w: list[float]) -> str:
    dot = " + ".join(f"x[{i + 1}] * {wi!r}" for i, wi in enumerate(w))
    return _POINTS + f""", f AS (SELECT x, (1.0 / (1.0 + exp(-y * ({dot}))) - 1.0) * y AS f FROM v)
SELECT CAST(i - 1 AS INTEGER) AS pos, sum(f * x[i]) AS gradient FROM f, range(1, 11) r(i) GROUP BY i"""


LOGISTIC_GRADIENT_SQL = _gradient_sql(L.START_WEIGHTS)
