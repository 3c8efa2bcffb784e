"""Score whole texts with a gated recurrent language model and a class-factored output.

A word's probability is that of its class, from the network's softmax, times that of the word within
its class, from counts.  Both learn from the whole training corpus.  The most frequent words are classes of
their own; all others fall into classes by their last letters.  So the network stays small while the
counts grow with the corpus and cover every word.

Frequent words are counted from a broadcast table: words that make up at least one token in a
million, of which there are never more than a million.  Counts of rarer words are joined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, fold, stored

END = b""  # the token that ends every text; words are never empty
OWN, POOLED = 47, 48
CLASSES = 1 + OWN + POOLED
HIDDEN = 24
#: Both gates are worked out from their inputs with the sign turned: 1 / (1 + exp(-x)).
TURNED = np.repeat(np.array([-1, 1], np.float32), [2 * HIDDEN, HIDDEN])
WINDOW = 16  # steps of truncated backpropagation
STREAMS = 48  # at least
SOFTMAX_TOKENS = 400  # whose class probabilities fit a core's cache
CHUNK_TOKENS = 2_000_000  # held by a task at once
PART_TOKENS = 500_000  # dealt to one file
#: Parts of the texts learned from between two averages: first, last (exclusive), and how often they are gone through.
PARTS, STEPS = 16, ((0, 1, 10), (1, 4, 3), (4, 16, 1))
FREQUENT_SHARE = 1e-6
SLICE_BYTES = 6_000_000  # text held as separate words at once
COUNTED_BYTES = 16_000_000  # the same, where words are only counted


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``size`` bytes, or single texts where those are longer."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + size
        end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield texts.slice(start, end - start)
        start = end


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokens of all texts, one after another, and the bounds of each text among them.

    Tokens are the words between ASCII white space, with A-Z in lower case, then ``END``.  Null texts count as empty.
    """
    # no function used here looks at other than ASCII bytes, so the text need not be valid
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
    # the empty string after a last blank is the end
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " ")))
    return found.flatten().view(pa.binary()), np.asarray(found.offsets)


def word_classes(words: pa.Array, own: list[bytes]) -> np.ndarray:
    """Class of each word: 0 for the end of a text, then the words of ``own``, then pools by the last two bytes."""
    tails = pc.binary_slice(words, -2).dictionary_encode()
    pools = np.array([1 + OWN + zlib.crc32(tail) % POOLED for tail in tails.dictionary.to_pylist()], np.int32)
    found = np.asarray(pc.fill_null(pc.index_in(words, value_set=pa.array([END, *own], pa.binary())), -1))
    return np.where(found < 0, pools[np.asarray(tails.indices)], found)


class GatedNetwork:
    """One gated recurrent layer over classes: ``embed`` (inputs to the gates), ``recur`` and ``out`` with its ``bias``."""

    def __init__(self, embed: np.ndarray, recur: np.ndarray, out: np.ndarray, bias: np.ndarray):
        self.embed, self.recur, self.out, self.bias = embed, recur, out, bias

    @classmethod
    def new(cls, seed: int = 3) -> GatedNetwork:
        r = np.random.default_rng(seed)
        draw = lambda *shape: (r.standard_normal(shape) * 0.15).astype(np.float32)
        return cls(draw(CLASSES, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, CLASSES), np.zeros(CLASSES, np.float32))

    def inward(self) -> tuple[np.ndarray, np.ndarray]:
        """``embed`` and ``recur`` as ``advance`` takes them."""
        return self.embed * TURNED, np.ascontiguousarray((self.recur * TURNED).T)


def advance(recur: np.ndarray, before: np.ndarray, into: np.ndarray, past: np.ndarray, new: np.ndarray, change: np.ndarray, after: np.ndarray) -> None:
    """One step of the recurrent layer for texts side by side, one a column.

    From the state ``before`` and the inputs ``into`` it fills the others; the first two thirds of ``into`` become the gates.
    """
    np.matmul(recur, before, out=past)
    gates = into[:2 * HIDDEN]
    gates += past[:2 * HIDDEN]
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    np.multiply(gates[HIDDEN:], past[2 * HIDDEN:], out=new)
    new += into[2 * HIDDEN:]
    np.tanh(new, out=new)
    np.subtract(new, before, out=change)
    np.multiply(change, gates[:HIDDEN], out=after)
    after += before


def summed_by(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the ``rows`` of each class."""
    sizes = np.bincount(classes, minlength=CLASSES)
    present = np.flatnonzero(sizes)
    out = np.zeros((CLASSES, rows.shape[1]), np.float32)
    out[present] = np.add.reduceat(rows[np.argsort(classes.astype(np.uint8), kind="stable")], (np.cumsum(sizes) - sizes)[present])
    return out


def train_network(net: GatedNetwork, texts: list[np.ndarray], rate: float = 0.01, passes: int = 1) -> None:
    """Fit ``net`` to class sequences by truncated backpropagation through time with Adam steps.

    Texts run through parallel streams; the state is carried from window to window and cleared after each text's end.
    """
    flow = np.concatenate([np.zeros(1, np.int32), *texts])
    size = len(flow) - 1
    streams = min(size, max(STREAMS, size // 4_000))
    length = -(-size // streams)
    flow = np.resize(flow, streams * length + 1)  # the last stream is filled up from the beginning
    given, target = (np.ascontiguousarray(flow[i:i + streams * length].reshape(streams, length).T) for i in (0, 1))
    # all weights lie in one array, the bias as a last row of ``out``; so do their slopes
    shapes = [v.shape for v in vars(net).values()]
    weights = np.concatenate([v.ravel() for v in vars(net).values()])
    slopes, first, second = np.zeros((3, len(weights)), np.float32)
    cuts = np.cumsum([np.prod(shape) for shape in shapes])
    net.embed, net.recur, net.out, net.bias = (v.reshape(shape) for v, shape in zip(np.split(weights, cuts[:-1]), shapes, strict=True))
    embed_slope, recur_slope, top_slope = (v.reshape(-1, n) for v, n in zip(np.split(slopes, cuts[:2]), (3 * HIDDEN, 3 * HIDDEN, CLASSES), strict=True))
    top, at = weights[cuts[1]:].reshape(HIDDEN + 1, CLASSES), 0
    by_row = lambda x: x.transpose(0, 2, 1)
    # streams lie along the last axis, so that gates are whole blocks of memory; every window uses the same memory
    block = lambda *shape: np.empty((min(WINDOW, length), *shape, streams), np.float32)
    space = [block(3 * HIDDEN), block(3 * HIDDEN), block(HIDDEN), block(HIDDEN), block(HIDDEN + 1), block(3, HIDDEN), block(HIDDEN), block(HIDDEN), block(HIDDEN)]
    space[4][:, HIDDEN] = 1  # what the bias is multiplied by
    few, column, ones = max(1, SOFTMAX_TOKENS // streams), np.arange(streams), np.ones(CLASSES, np.float32)
    for epoch in range(passes):
        h = np.zeros((HIDDEN, streams), np.float32)
        for start in range(0, length, WINDOW):
            inputs, wanted = given[start:start + WINDOW], target[start:start + WINDOW]
            goes_on, steps = (inputs != 0).astype(np.float32)[:, None], len(inputs)
            into, past, before, new, after, factors, stays, to_new, from_output = (x[:steps] for x in space)
            embed, recur = net.inward()
            into[:] = by_row(embed[inputs])
            for t in range(steps):
                np.multiply(h, goes_on[t], out=before[t])
                h = after[t, :HIDDEN]
                advance(recur, before[t], into[t], past[t], new[t], factors[t, 0], h)
            h = h.copy()
            overflows = np.abs(top).sum(axis=0).max() > 80  # states lie between -1 and 1
            top_slope[:] = 0
            for t in range(0, steps, few):
                states, hit = after[t:t + few], wanted[t:t + few]
                miss = top.T @ states
                if overflows:
                    miss -= miss.max(axis=1, keepdims=True)
                np.exp(miss, out=miss)
                total = ones @ miss
                miss[np.arange(len(hit))[:, None], hit, column] -= total
                share = (1 / total)[:, None]  # applied to the states, which are smaller
                np.matmul(net.out, miss, out=from_output[t:t + few])
                from_output[t:t + few] *= share
                top_slope += ((states * share) @ by_row(miss)).sum(axis=0)
            update, reset = into[:, :HIDDEN], into[:, HIDDEN:2 * HIDDEN]
            np.subtract(1, update, out=stays)
            np.multiply(new, new, out=to_new)
            np.subtract(1, to_new, out=to_new)
            to_new *= update
            # slopes of the three parts of ``past`` for each unit that comes back; the first holds the change of state
            factors[:, 0] *= update
            factors[:, 0] *= stays
            np.multiply(to_new, reset, out=factors[:, 2])
            np.subtract(1, reset, out=factors[:, 1])
            factors[:, 1] *= past[:, 2 * HIDDEN:]
            factors[:, 1] *= factors[:, 2]
            back = np.zeros_like(h)
            for t in range(steps - 1, -1, -1):
                unit = from_output[t]
                unit += back
                factors[t] *= unit
                np.matmul(net.recur, factors[t].reshape(3 * HIDDEN, streams), out=back)
                stays[t] *= unit
                back += stays[t]
                back *= goes_on[t]
            past_slopes = factors.reshape(into.shape)
            np.sum(before @ by_row(past_slopes), axis=0, out=recur_slope)
            np.multiply(to_new, from_output, out=factors[:, 2])  # now the slopes of ``into``
            embed_slope[:] = summed_by(inputs.ravel(), by_row(past_slopes).reshape(-1, 3 * HIDDEN))
            at += 1
            pace = rate * (1 - 0.9 * (epoch * length + start) / (passes * length))
            slopes /= inputs.size
            first += 0.1 * (slopes - first)
            second += 0.01 * (slopes * slopes - second)
            weights -= pace * (first / (1 - 0.9**at)) / (np.sqrt(second / (1 - 0.99**at)) + 1e-6)


def fit_network(coded: DataFrame) -> GatedNetwork:
    """Train on every row of ``codes``, the classes of a text as bytes.

    Each task goes on from the shared weights with its own texts; then the weights are averaged by the tokens learned
    from.  The first texts are gone through several times, so that the averages of later ones start from a common ground.
    """
    net = GatedNetwork.new()
    for step, (first, last, passes) in enumerate(STEPS):
        shared = coded.sparkSession.sparkContext.broadcast(vars(net))

        def learn(batches: Iterator[pa.RecordBatch], first=first, last=last, passes=passes, rate=0.01 / (step + 1), shared=shared) -> Iterator[pa.RecordBatch]:
            own = GatedNetwork(**{k: v.copy() for k, v in shared.value.items()})
            texts, held, learned, at = [], 0, 0, 0
            for batch in batches:
                for codes in batch.column("codes").to_pylist():
                    if first <= at % PARTS < last:
                        texts.append(np.frombuffer(codes, np.uint8).astype(np.int32))
                        held += len(codes)
                    at += 1
                    if held >= CHUNK_TOKENS:
                        train_network(own, texts, rate, passes)
                        texts, held, learned = [], 0, learned + held
            if held:
                train_network(own, texts, rate, passes)
            if learned + held:
                weights = np.concatenate([v.ravel() for v in vars(own).values()] + [np.ones(1)])
                yield pa.record_batch([pa.array(np.arange(len(weights))), pa.array(weights * (learned + held))], ["at", "total"])

        sums = coded.mapInArrow(learn, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
        if len(sums):
            total = sums.sort_values("at")["total"].to_numpy()
            sizes = np.cumsum([v.size for v in vars(net).values()])
            found = np.split((total[:-1] / total[-1]).astype(np.float32), sizes[:-1])
            net = GatedNetwork(**{k: x.reshape(v.shape) for (k, v), x in zip(vars(net).items(), found, strict=True)})
    return net


def score_classes(net: GatedNetwork, texts: list[np.ndarray], at_once: int = 512) -> np.ndarray:
    """Natural log-probability of each class sequence, from its first word to its end.

    Texts of like length run side by side, each with its own state all the way through.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    total, order, (embed, recur) = np.zeros(len(texts)), np.argsort(-sizes, kind="stable"), net.inward()
    ones, out, bias = np.ones(CLASSES, np.float32), np.ascontiguousarray(net.out.T), net.bias[:, None]
    for start in range(0, len(order), at_once):
        own = order[start:start + at_once]
        flow, begins = np.concatenate([texts[i] for i in own]), np.cumsum(sizes[own]) - sizes[own]
        h, given, scores = np.zeros((HIDDEN, len(own)), np.float32), np.zeros(len(own), np.int32), np.zeros(len(own))
        running = np.searchsorted(-sizes[own], -np.arange(sizes[own[0]]), side="left")  # texts longer than t
        for t, n in enumerate(running.tolist()):
            if n < h.shape[1] or not t:
                h = np.ascontiguousarray(h[:, :n])
                past, (new, change), column = np.empty((3 * HIDDEN, n), np.float32), np.empty((2, HIDDEN, n), np.float32), np.arange(n)
            advance(recur, h, np.ascontiguousarray(embed[given[:n]].T), past, new, change, after := np.empty_like(h))
            h, given = after, flow[begins[:n] + t]
            logits = out @ h
            logits += bias
            scores[:n] += logits[given, column]
            scores[:n] -= np.log(ones @ np.exp(logits, out=logits))
        total[own] = scores
    return total


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text").cast(pa.binary()), COUNTED_BYTES):
            yield pa.record_batch(tokens(texts)[0].value_counts().flatten(), ["word", "n"])


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (as bytes; empty for the end of a text) and ``n``, its occurrences."""
    return docs.select(F.col(text).alias("text")).mapInArrow(_counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


SCORED = "struct<n_tokens: long, n_known: long, counts_log: double, model_log: double, rare: array<struct<word: binary, times: int>>>"
RARE_ARROW = pa.struct([("word", pa.binary()), ("times", pa.int32())])
SCORED_ARROW = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts_log", pa.float64()), ("model_log", pa.float64()), ("rare", pa.list_(RARE_ARROW))])


def score_texts(docs: DataFrame, training: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of smoothed token frequencies alone.
    The network and the counts learn from all texts of ``training``.  Null texts count as empty.
    """
    counts = stored(count_tokens(training, text), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    frequent = {bytes(r.word): r.n for r in counts.where(F.col("n") >= FREQUENT_SHARE * total["n"]).toLocalIterator()}
    own = sorted((w for w in frequent if w != END), key=lambda w: (-frequent[w], w))[:OWN]

    def classes(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in words:
            yield pa.array(word_classes(batch.cast(pa.binary()), own), pa.int32())

    masses = np.ones(CLASSES)
    for r in counts.groupBy(F.arrow_udf(classes, "int")("word").alias("class")).agg((F.sum("n") + F.count("*")).alias("mass")).collect():
        masses[r["class"]] += r.mass

    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [pa.array([], pa.binary())]
            for slice_ in slices(batch.cast(pa.binary())):
                words, bounds = tokens(slice_)
                codes = word_classes(words, own).astype(np.uint8)
                parts.append(pa.Array.from_buffers(pa.binary(), len(slice_), [None, pa.py_buffer(bounds), pa.py_buffer(codes)]))
            yield pa.concat_arrays(parts)

    # dealt evenly, so that every task learns from all kinds of text and the averaged weights fit together
    codes = training.select(F.arrow_udf(coded, "binary")(F.col(text)).alias("codes")).repartition(1 + total["n"] // PART_TOKENS)
    net = fit_network(stored(codes, "codes"))
    shared = docs.sparkSession.sparkContext.broadcast((own, frequent, masses, vars(net)))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, frequent, masses, weights = shared.value
        net, known = GatedNetwork(**weights), pa.array(list(frequent), pa.binary())
        logs, class_of = np.array([*(np.log10(n + 1) for n in frequent.values()), 0.0]), np.array([*word_classes(known, own), 0], np.int32)
        # what a token of each class adds besides the log of its count: nothing left to tell where a class is one word
        adds, place = np.where(np.arange(CLASSES) > OWN, -np.log10(masses), 0.0), {w: i for i, w in enumerate(frequent)}
        adds[:1 + len(own)] -= logs[[place.get(w, -1) for w in [END, *own]]]
        for batch in texts:
            parts = [pa.array([], SCORED_ARROW)]
            for slice_ in slices(batch.cast(pa.binary())):
                words, bounds = tokens(slice_)
                starts, sizes = bounds[:-1], np.diff(bounds).astype(np.int64)
                places = np.asarray(pc.fill_null(pc.index_in(words, value_set=known), -1))
                ids, rare_at = class_of[places], np.flatnonzero(places < 0)
                rare = words.take(pa.array(rare_at)).dictionary_encode()
                kinds, kind = max(1, len(rare.dictionary)), np.asarray(rare.indices)
                ids[rare_at] = word_classes(rare.dictionary, own)[kind]
                owners = np.repeat(np.arange(len(sizes)), sizes)[rare_at]
                pairs, times = np.unique(owners * kinds + kind, return_counts=True)
                natural = score_classes(net, np.split(ids, starts[1:])) / np.log(10) + np.add.reduceat(adds[ids], starts)
                items = pa.StructArray.from_arrays([rare.dictionary.take(pa.array(pairs % kinds)), pa.array(times, pa.int32())], fields=list(RARE_ARROW))
                item_bounds = np.searchsorted(pairs, np.arange(len(sizes) + 1) * kinds)
                n_known = sizes - np.bincount(owners, minlength=len(sizes))
                columns = [pa.array(sizes), pa.array(n_known), pa.array(np.add.reduceat(logs[places], starts)), pa.array(natural), pa.ListArray.from_arrays(pa.array(item_bounds, pa.int32()), items)]
                parts.append(pa.StructArray.from_arrays(columns, fields=list(SCORED_ARROW)))
            yield pa.concat_arrays(parts)

    row = F.monotonically_increasing_id().alias("row")
    scored = stored(docs.select(F.col(doc_id).alias("doc_id"), F.arrow_udf(score, SCORED)(F.col(text)).alias("s")).select("doc_id", row, "s.*"), "scored")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times")
    found = rare.join(counts, "word").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log"))
    log = F.coalesce("log", F.lit(0.0))
    counts_log = F.col("counts_log") + log
    return scored.drop("rare").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total["n"]).cast("long").alias("train_tokens"),
        (counts_log - F.col("n_tokens") * float(np.log10(total["n"] + total["words"] + 1))).alias("base_score"), (counts_log + F.col("model_log")).alias("score"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a language model of the corpus.

    One row per document: ``doc_id``, ``held_out`` (not used for learning), ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.
    """
    docs, part = documents(spark, folder).select("doc_id", "text"), fold("doc_id", 7)
    scored = score_texts(docs, docs.where(part != 2))
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
