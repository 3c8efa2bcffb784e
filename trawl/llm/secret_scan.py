"""Secrets in texts, told apart by how widely each value is owned across the corpus.

A value that many owners share is a copied example; a random-looking value that few own is
likely a live credential.  Assignments, access keys and long hex strings are always
reported.  Other random-looking tokens are reported only where the corpus shows
that few owners hold them, since without a context only that tells a credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents, keeps_columns, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "bare")
EXAMPLE_OWNERS = 4  # a value held by so many owners is a copied example,
EXAMPLE_REPOSITORIES = 8  # and so is one that several owners hold in so many repositories; a single owner's stays theirs
LEAST_ENTROPY = 3.0  # bits a character, from which on a value looks random

FOUND = "struct<base: string, n_assign: long, n_access: long, n_hex: long, values: array<struct<kind: string, start: int, end: int, value: string, random: boolean>>>"


def looks_random(value: str) -> bool:
    """Letters and digits mixed, and little repetition."""
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return entropy >= LEAST_ENTROPY and any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def find_values(text: str) -> list[dict]:
    """All candidates by start, then kind: code-point span, the value's digest, whether it looks random."""
    spans = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b, _ in spans)
    reach = [0, *accumulate((b for _, b in known), max)]  # furthest end among the first n known spans
    free = lambda m: reach[bisect_left(known, (m.end(),))] <= m.start()
    spans += [(m.start(), 3, m.end(), m[0]) for m in BARE.finditer(text) if free(m) and looks_random(m[0])]
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return [{"kind": KINDS[k], "start": a, "end": b, "value": digest(v), "random": looks_random(v)} for a, k, b, v in sorted(spans)]


def joined(spans: list[dict]) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def _find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    value = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("random", pa.bool_())])
    kind = pa.struct([("base", pa.string()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("values", pa.list_(value))])
    for batch in texts:
        out = []
        for text in batch.to_pylist():
            values = find_values(text or "")
            count = Counter(v["kind"] for v in values)
            out.append({"base": joined([v for v in values if v["kind"] != "bare"]), "values": values} | {f"n_{k}": count[k] for k in KINDS[:3]})
        yield pa.array(out, kind)


def judge_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Scan every text, and judge each value found by its owners.

    Returns the scan, one row per input row (``text_key``, all other columns but the text, and the struct ``found``), and
    one row per distinct text with candidates: ``text_key`` and ``judged``, its values by start, each with ``verdict``
    'live', 'example' or 'weak'.  A repository is one value of ``repository`` of one ``owner``; null owners count as one.
    """
    find = F.arrow_udf(_find, FOUND)
    body = F.coalesce(F.col(text), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "text_key", "found")]
    scanned = stored(docs.select(*others, F.sha2(body, 256).alias("text_key"), find(body).alias("found")), "secrets")
    held = scanned.where(F.size("found.values") > 0)
    key = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    owned = (
        held.select(key(owner).alias("owner"), key(repository).alias("repository"), F.explode("found.values.value").alias("value"))
        .distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | ((F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES))
    verdict = F.when(copied, "example").when(F.col("v.random"), "live").otherwise("weak")
    judged = (
        held.groupBy("text_key").agg(F.first("found.values").alias("values")).select("text_key", F.explode("values").alias("v"))
        .withColumn("value", F.col("v.value")).join(owned, "value")
        .groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("v.start", "v.kind", "v.end", "owners", "repositories", verdict.alias("verdict")))).alias("judged"))
    )
    return scanned, judged


@keeps_columns
def redact_secrets(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "lang") -> DataFrame:
    """Replace every credential in ``text`` by ``[secret]``; copied examples and all other text stay.

    All rows and columns are kept.  Null texts stay null.
    """
    _, judged = judge_secrets(docs, text, owner, repository)
    spans = F.filter("judged", lambda j: (j["verdict"] != "example") & ((j["verdict"] == "live") | (j["kind"] != "bare")))

    def cut(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, found in texts:
            out = []
            for value, spans in zip(values.to_pylist(), found.to_pylist(), strict=True):
                parts, at = [], 0
                for span in spans or []:
                    if span["end"] > at:
                        parts += [value[at:span["start"]], "[secret]"] if span["start"] >= at else []
                        at = span["end"]
                out.append(value if value is None else "".join([*parts, value[at:]]))
            yield pa.array(out, pa.string())

    cuts = judged.select(F.col("text_key").alias("_key"), spans.alias("_spans")).where(F.size("_spans") > 0)
    rows = docs.withColumn("_key", F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).join(cuts, "_key", "left")
    to_cut = F.when(F.col("_spans").isNotNull(), F.col(text))  # other texts never go to Python
    new = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.arrow_udf(cut, "string")(to_cut, F.col("_spans")))
    return rows.withColumn(text, new).select([f"`{c}`" for c in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by kind, with the spans and how many are live or examples.

    One row per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the always reported
    spans), ``spans``, ``n_live``, ``n_example``.
    """
    scanned, judged = judge_secrets(documents(spark, folder).select("doc_id", "text", "source", "lang"))
    count = lambda verdict: F.coalesce(F.size(F.filter("judged", lambda j: j["verdict"] == verdict)), F.lit(0))
    shown = F.filter("judged", lambda j: (j["kind"] != "bare") | (j["verdict"] == "live"))
    rank = lambda j: F.array_position(F.array(*map(F.lit, KINDS)), j["kind"])
    ordered = F.array_sort(F.transform(shown, lambda j: F.struct(j["start"].alias("start"), rank(j).alias("rank"), F.concat_ws(":", j["kind"], j["start"], j["end"]).alias("said"))))
    rows = scanned.join(judged, "text_key", "left")
    return rows.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", F.sha2("found.base", 256).alias("base_sha256"),
        F.coalesce(F.concat_ws(",", F.transform(ordered, lambda s: s["said"])), F.lit("")).alias("spans"),
        F.greatest(count("live"), F.lit(0)).alias("n_live"), F.greatest(count("example"), F.lit(0)).alias("n_example"),
    )
