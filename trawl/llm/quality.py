"""Quality classifier: Naive Bayes support vectors over byte n-gram indicators.

Each text becomes the set of its hashed byte 2- to 4-grams, with a few indicators of how
many of its word bigrams repeat one word.  Indicators are scaled by
the log ratio of their smoothed class counts, a linear hinge-loss model is fitted
on the scaled indicators by dual coordinate descent, and a logistic curve fitted on
rows that the model has not seen turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, fold, labelled_ids

BUCKETS = 1 << 17
REPEAT_BUCKETS = 5
MAX_TRAINING_ROWS = 8_000


def ngram_buckets(data: bytes, present: np.ndarray) -> np.ndarray:
    """Sorted buckets of the byte 2-, 3- and 4-grams in ``data``; ``present`` is an all-false scratch mask."""
    x = np.frombuffer(b"\n" + data + b"\n", np.uint8).astype(np.uint32)
    gram = x
    for n in range(1, 4):
        gram = gram[:-1] * np.uint32(0x01000193) + x[n:] + np.uint32(n)
        present[(gram * np.uint32(0x9E3779B1)) >> np.uint32(15)] = True
    words = data.split()
    repeats = sum(map(eq, words, islice(words, 1, None)))  # word bigrams that say the same word twice
    present[:REPEAT_BUCKETS] = [repeats * 2**k >= max(1, len(words)) for k in range(1, REPEAT_BUCKETS + 1)]
    found = np.flatnonzero(present)
    present[found] = False
    return found.astype(np.int32)


@dataclass
class NaiveBayesSvm:
    """``weights`` per bucket, and the slope and offset that map a margin to a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum()) / np.sqrt(len(buckets) + 1.0) + self.bias

    def probability(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket, the log of its share among label-1 indicators over that among label-0 ones."""
    counts = np.full((2, BUCKETS), smoothing)
    for buckets, label in zip(rows, labels, strict=True):
        counts[label, buckets] += 1
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, epochs: int = 8) -> NaiveBayesSvm:
    """Minimise hinge loss plus an L2 penalty by dual coordinate descent over the rows.

    The two classes get the same total cost, so that the rarer one is not ignored.
    """
    y = np.where(labels == 1, 1.0, -1.0)
    most = cost * len(y) / (2 * np.maximum(1, np.where(y > 0, (y > 0).sum(), (y < 0).sum())))
    norms = [np.sqrt(len(b) + 1.0) for b in rows]
    square = np.array([(scale[b] ** 2).sum() / n**2 + 1.0 for b, n in zip(rows, norms, strict=True)])
    duals, weights, bias, order = np.zeros(len(y)), np.zeros(BUCKETS), 0.0, np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(y)):
            buckets, norm = rows[i], norms[i]
            values = scale[buckets] / norm
            gradient = y[i] * (weights[buckets] @ values + bias) - 1
            moved = min(max(duals[i] - gradient / square[i], 0.0), most[i]) - duals[i]
            if moved:
                duals[i] += moved
                weights[buckets] += moved * y[i] * values
                bias += moved * y[i]
    return NaiveBayesSvm(weights * scale, bias)


def fit_logistic(x: np.ndarray, labels: np.ndarray, weight: np.ndarray | None = None, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(x, labels)``, by Newton's method with a small penalty."""
    weight = np.ones(len(x)) if weight is None else weight
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (weight * (labels - p)) - ridge @ beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> NaiveBayesSvm:
    """Fit on four fifths of the rows and calibrate on the rest; with fewer than two classes, a constant."""
    labels = np.asarray(labels, int)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return NaiveBayesSvm(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    late = np.arange(len(labels)) % 5 == 4
    train = ~late if len(set(labels[late].tolist())) == 2 and len(set(labels[~late].tolist())) == 2 else np.ones(len(labels), bool)
    held = late if not train.all() else train
    pick = lambda mask: [rows[i] for i in np.flatnonzero(mask)]
    model = fit_hinge(pick(train), labels[train], log_count_ratios(pick(train), labels[train]))
    margins = np.array([model.margin(b) for b in pick(held)])
    model.slope, model.offset = fit_logistic(margins, labels[held])
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    present = np.zeros(BUCKETS, bool)
    for batch in batches:
        found = [ngram_buckets(t or b"", present).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch({"label": batch.column("label"), "buckets": pa.array(found, pa.binary())})


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
                  folds: int = 5, max_rows: int = MAX_TRAINING_ROWS) -> NaiveBayesSvm:
    """Fit on a repeatable sample of about ``max_rows`` labelled documents outside fold 0."""
    sample = F.broadcast(labelled_ids(labels, doc_id, label, folds, max_rows))  # at most about max_rows ids
    rows = docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(sample, "label_id")
    found = rows.orderBy("label_id").select("label", "text").mapInArrow(_features, "label int, buckets binary").toArrow()
    return fit([np.frombuffer(b, np.int32) for b in found["buckets"].to_pylist()], np.array(found["label"].to_pylist(), int))


def score_quality(docs: DataFrame, model: NaiveBayesSvm, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` to every row; null texts count as empty.

    Existing columns named ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        present, fitted = np.zeros(BUCKETS, bool), NaiveBayesSvm(**shared.value)
        for batch in texts:
            yield pa.array([fitted.probability(ngram_buckets(t or b"", present)) for t in batch.cast(pa.binary()).to_pylist()], pa.float64())

    score = F.arrow_udf(probability, "double")
    return docs.withColumn("score", score(F.col(text))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (not used for learning), ``score``, ``predicted``.
    """
    docs = documents(spark, folder)
    model = train_quality(docs, documents(spark, folder, "labels"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
