"""Prepare a training corpus: drop toxic and near-duplicate documents, redact secrets, mix sources, tokenize.

Each stage takes the documents that the one before kept and returns documents with the same columns; the
last returns token ids.  ``run`` writes every stage's result to the shared scratch folder and
reads it back, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.bpe import RANK_FILE, encode_texts, read_ranks
from trawl.llm.common import documents, stored
from trawl.llm.mixing import apply_mix
from trawl.llm.near_duplicates import drop_near_duplicates
from trawl.llm.secret_scan import redact_secrets
from trawl.llm.toxicity import score_toxicity, train_toxicity
from trawl.session import ship_code

TOXIC = 0.5  # probability from which on a document goes


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are not toxic, judged by a model trained on the labelled ones."""
    model = train_toxicity(docs, documents(spark, folder, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), F.col("text").alias("_text")), model, "_text")
    return scored.where(F.col("score") < TOXIC).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal or near-equal texts."""
    ship_code()
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    ship_code()
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, in training order; documents of scarce sources repeat."""
    return apply_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``source``, ``n_tokens``, ``ids``."""
    ship_code()
    tokens = encode_texts(docs.select("doc_id", "source", "text"), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)), offsets=False)
    return tokens.select("doc_id", "source", F.size("tokens.ids").cast("long").alias("n_tokens"), F.col("tokens.ids").alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", redact),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
