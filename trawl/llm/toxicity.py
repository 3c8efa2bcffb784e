"""Toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme-value statistics.

Labelled documents give every word and word stem a log-odds of occurring in toxic rather
than clean documents, shrunk by a Dirichlet prior that follows its overall frequency.
One linear scan per text finds all segments of maximal total score.  A segment
of score S in a text of n words occurs by chance about ``starts * n * exp(-rate * S)`` times in
clean text; what segments exceed that by is the evidence, which a logistic curve fitted on
the labels turns into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, fold, labelled_ids, stored
from trawl.llm.quality import fit_logistic

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)
PRIOR_SHARE = 0.02  # weight of the Dirichlet prior, as a share of the labelled documents
LEAST_ODDS = 1.0  # log-odds of a unit that tells something
LEAST_Z = 3.0  # standard errors by which a unit's log-odds must differ from zero
LEAST_SHARE = 2e-5  # of labelled texts that hold a unit; as texts hold boundedly many units, this bounds the lexicon
GAP = 0.25  # score lost with every word that tells nothing
WORDS_PER_TEXT = 300  # turns a unit's share of texts into its share of words
MAX_CACHED_WORDS = 300_000
MAX_TRAINING_ROWS = 40_000


def units(word: str) -> set[str]:
    """What a word counts as: itself, and its leading letters as an open stem."""
    word = word.lower()
    return {word, *(word[:n] + "-" for n in STEMS if len(word) > n)}


@dataclass
class ToxicLexicon:
    """Positive log-odds of units; ``rate`` of the chance distribution, and the
    share of clean words at which a segment can start."""

    odds: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0
    starts: float = 1e-6


class WordScores(dict):
    """Scores of words as they are met; kept small by :meth:`trim`."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        score = max((self.odds.get(u, 0.0) for u in units(word)), default=0.0)
        self[word] = score = score if score > GAP else 0.0
        return score

    def trim(self) -> None:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()


def maximal_segments(hits: list[tuple[int, float]], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, score)`` of a text in which the words at ``hits`` score
    and every other word costs ``gap``; linear in the number of hits."""
    found: list[list] = []  # first, last, total before it, total with it, index of the nearest earlier one with a lower start
    total, at = 0.0, -1
    for position, score in hits:
        total -= gap * (position - at - 1)
        new = [position, position, total, total + score, -1]
        total, at = total + score, position
        back = len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= new[2]:
                back = found[back][4]
            if back < 0 or found[back][3] >= new[3]:
                new[4] = back
                found.append(new)
                break
            new = [found[back][0], new[1], found[back][2], new[3], -1]
            back, found = found[back][4], found[:back]
    return [(first, last, high - low) for first, last, low, high, _ in found]


def evidence(segments: list[tuple[int, int, float]], n_words: int, rate: float, starts: float) -> float:
    """Total by which segments beat chance: the sum of ``rate * score - log(1 + starts * n_words)`` where it is positive."""
    floor = np.log1p(starts * n_words)
    return float(sum(max(0.0, rate * score - floor) for _, _, score in segments))


def _unit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flushed() -> pa.RecordBatch:
        both = list(counts[0].keys() | counts[1].keys())
        out = pa.record_batch({"unit": pa.array(both, pa.string()), "clean": pa.array([counts[0][u] for u in both], pa.int64()), "toxic": pa.array([counts[1][u] for u in both], pa.int64())})
        counts[0].clear(), counts[1].clear()
        return out

    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[label].update(set().union(*map(units, set(WORD.findall(text or "")))))
            if len(counts[0]) + len(counts[1]) > 2 * MAX_CACHED_WORDS:
                yield flushed()
    yield flushed()


def chance_rate(odds: np.ndarray, share: np.ndarray, gap: float = GAP) -> float:
    """The positive root r of E[exp(r * score)] = 1 for clean text, by bisection; 1 if scores are never positive."""
    if not len(odds):
        return 1.0
    mean = lambda r: float((share * np.exp(np.minimum(r * odds, 500))).sum() + (1 - share.sum()) * np.exp(-r * gap))
    low, high = 0.0, 1.0
    while mean(high) < 1 and high < 4:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return max(high, 1e-3)


def train_lexicon(rows: DataFrame) -> ToxicLexicon:
    """Log-odds of units over labelled texts: columns ``text`` and ``label``, 1 for toxic and 0 for clean."""
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicLexicon()
    n_clean, n_toxic = sizes[0], sizes[1]
    n = n_clean + n_toxic
    counted = rows.select("text", "label").mapInArrow(_unit_counts, "unit string, clean long, toxic long").groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    weight = PRIOR_SHARE * n
    prior = weight * (F.col("clean") + F.col("toxic")) / n
    t, c = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(t / (n_toxic + weight - t)) - F.log(c / (n_clean + weight - c))
    kept = (
        counted.where((F.col("clean") + F.col("toxic") >= LEAST_SHARE * n) & (t < n_toxic + weight) & (c < n_clean + weight))
        .select("unit", odds.alias("odds"), (odds / F.sqrt(1 / t + 1 / c)).alias("z"), (c / n_clean).alias("share"))
        .where((F.col("odds") > LEAST_ODDS) & (F.col("z") >= LEAST_Z)).toPandas()
    )
    share = kept["share"].to_numpy(float) / WORDS_PER_TEXT
    rate = min(2.0, chance_rate(kept["odds"].to_numpy(float), share))
    return ToxicLexicon(dict(zip(kept["unit"], kept["odds"].tolist(), strict=True)), rate, float(np.clip(share.sum(), 1e-6, 1)))


PASSAGES = "struct<evidence: double, passages: array<struct<start: int, end: int, score: double>>>"


def find_toxic_passages(docs: DataFrame, lexicon: ToxicLexicon, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a struct: the text's total ``evidence``, and its ``passages`` with code-point offsets and scores."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon.odds, lexicon.rate, lexicon.starts))

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        odds, rate, starts = shared.value
        scores = WordScores(odds)
        for batch in texts:
            out = []
            for value in batch.to_pylist():
                words = WORD.findall(value or "")
                found = list(map(scores.__getitem__, words))
                hits = [(i, s) for i, s in enumerate(found) if s] if any(found) else []
                segments = maximal_segments(hits)
                spans = [m.span() for m in WORD.finditer(value)] if segments else []
                out.append({"evidence": evidence(segments, len(words), rate, starts), "passages": [{"start": spans[a][0], "end": spans[b][1], "score": s} for a, b, s in segments]})
                scores.trim()
            yield pa.array(out, pa.struct([("evidence", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return docs.withColumn(into, F.arrow_udf(scan, PASSAGES)(F.col(text)))


@dataclass
class ToxicityModel:
    """A lexicon, and the logistic curve from ``log(1 + evidence)`` to the probability of being toxic."""

    lexicon: ToxicLexicon
    slope: float = 1.0
    offset: float = -3.0


def train_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic", folds: int = 5, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from a repeatable sample of about ``max_rows`` labelled documents outside fold 0."""
    ids = F.broadcast(labelled_ids(labels, doc_id, label, folds, max_rows))  # at most about max_rows ids
    rows = stored(docs.select(F.col(doc_id).alias("label_id"), F.col(text).alias("text")).join(ids, "label_id").select("text", "label"), "labelled")
    lexicon = train_lexicon(rows)
    found = find_toxic_passages(rows, lexicon)
    bins = found.groupBy(F.round(F.log1p("toxicity.evidence"), 1).alias("x"), "label").agg(F.count("*").alias("n")).toPandas()
    if bins["label"].nunique() < 2:
        return ToxicityModel(lexicon)
    return ToxicityModel(lexicon, *fit_logistic(bins["x"].to_numpy(float), bins["label"].to_numpy(float), bins["n"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of being toxic, and ``passages``; null texts count as empty.

    Existing columns named ``score``, ``passages`` or ``toxicity`` are replaced.
    """
    found = find_toxic_passages(docs, model.lexicon, text)
    score = 1 / (1 + F.exp(-(F.log1p("toxicity.evidence") * model.slope + model.offset)))
    return found.withColumns({"score": score, "passages": F.col("toxicity.passages")}).drop("toxicity")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled ones.

    One row per document: ``doc_id``, ``held_out`` (not used for learning), ``score``, ``predicted``, ``n_passages``.
    """
    docs = documents(spark, folder)
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, documents(spark, folder, "labels")))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))
