"""Mix sources to target weights along a curriculum that changes over training time.

Every source has a weight schedule over training time 0 to 1.  Its integral says how many words the
source has delivered by then.  Laying a source's documents end to end and inverting that integral
gives each document its training position; documents are then range-sorted by position.  A source
whose target exceeds its size is read again, up to a limit of passes.

Everything is DataFrame operations.  Running totals never gather a source in one task: documents lie
in hash order, cut into slices that are summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trawl.llm.common import documents, keeps_columns, stored

MAX_PASSES = 3


def count_words(text: str = "text") -> Column:
    """Number of runs without ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code-point order with null last.

    ``early`` is the source's rate at the start of training, relative to its mean: odd places start strong and fade,
    even ones start weak and grow.
    """
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), F.col("source")))
    return sources.withColumn("place", place).select("source", (F.pmod(F.col("place") - 1, F.lit(cycle)) + 1).cast("double").alias("weight"), F.when(F.col("place") % 2 == 1, 1.5).otherwise(0.5).alias("early"))


def resolve_targets(rows: list[tuple[int, float]], most: int = MAX_PASSES) -> list[float]:
    """Targets in words for ``(size, weight)`` of each source.

    All sizes together are shared by weight; a target stops at ``most`` times its source's size, and the excess is
    shared again by weight among the others until no target is above its limit.
    """
    total, capped = float(sum(size for size, _ in rows)), set()
    while True:
        left = total - sum(most * rows[i][0] for i in capped)
        weights = sum(w for i, (_, w) in enumerate(rows) if i not in capped)
        targets = [most * size if i in capped else left * w / weights for i, (size, w) in enumerate(rows)]
        over = {i for i, (size, _) in enumerate(rows) if i not in capped and targets[i] > most * size}
        if not over:
            return [float(t) for t in targets]
        capped |= over


def training_time(share: Column, early: Column) -> Column:
    """When a source has delivered ``share`` of its words, if its rate runs from ``early`` to ``2 - early`` times its mean.

    The rate's integral is ``early * t + (1 - early) * t**2``; this is its inverse.
    """
    return 2 * share / (early + F.sqrt(F.greatest(early * early + 4 * (1 - early) * share, F.lit(0.0))))


def mix_sources(docs: DataFrame, weights=cycling_weights, text: str = "text", source: str = "source", most: int = MAX_PASSES) -> DataFrame:
    """Plan the mix: one row per document with ``size``, ``source_size``, ``target``, ``taken``, ``positions`` and ``row_hash``.

    ``positions`` has the training time of every reading of the document, none if it is left out, and ``taken`` the words that
    they make.  ``row_hash`` identifies the row by its content, see :func:`row_hash`.  Columns of ``docs`` other than the text are kept, unless they have one of these names.
    ``weights`` maps a table of sources to one with ``source``, ``weight`` and ``early``.  The plan depends on ids and
    texts alone, not on partitioning.
    """
    made = ("size", "source_size", "target", "taken", "positions", "row_hash", "_source", "_slice")
    others = [c for c in docs.columns if c != text and c not in made]
    sized = stored(docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{source}`").cast("string").alias("_source"), count_words(text).alias("size"), row_hash(docs).alias("row_hash")), "sizes")

    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    slices = F.ceil(F.sqrt("n")).cast("long")  # as many slices as rows in a slice
    known = weights(totals.select(F.col("_source").alias("source"))).withColumnRenamed("source", "_source")
    plan = totals.join(known, totals["_source"].eqNullSafe(known["_source"])).select(totals["_source"], "source_size", slices.alias("slices"), "weight", "early")
    sources = plan.orderBy("_source").collect()  # one row per source
    targets = resolve_targets([(r.source_size, r.weight) for r in sources], most)
    schema = "_source string, source_size long, slices long, early double, target double"
    targeted = F.broadcast(docs.sparkSession.createDataFrame([(r._source, r.source_size, r.slices, r.early, t) for r, t in zip(sources, targets, strict=True)], schema))

    slice_of = F.floor((F.shiftrightunsigned("row_hash", 32) * F.col("slices")) / F.lit(2.0**32)).cast("long")
    spread = sized.join(targeted, sized["_source"].eqNullSafe(targeted["_source"])).drop(targeted["_source"]).withColumn("_slice", slice_of)
    order = W.partitionBy("_source", "_slice").orderBy("row_hash")
    sums = spread.groupBy("_source", "_slice").agg(F.sum("size").alias("_sum"))
    before = sums.select(F.col("_source").alias("_s"), F.col("_slice").alias("_n"), (F.sum("_sum").over(W.partitionBy("_source").orderBy("_slice")) - F.col("_sum")).alias("_before"))
    laid = spread.join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_n"))).withColumn("_from", F.col("_before") + F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
    # a reading counts if its middle lies before the target
    middle = F.col("_from") + F.col("size") / 2
    passes = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.greatest(F.lit(0), F.least(F.lit(most), F.ceil((F.col("target") - middle) / F.col("source_size"))))).cast("int")
    share = lambda k: F.coalesce(F.least(F.lit(1.0), (F.col("_from") + k * F.col("source_size")) / F.nullif(F.col("target"), F.lit(0.0))), F.lit(0.0))
    times = F.array(*(F.when(F.col("passes") > k, training_time(share(k), F.col("early"))) for k in range(most)))
    return laid.withColumn("passes", passes).select(
        *[F.col(f"`{c}`") for c in others], "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), F.array_compact(times).alias("positions"), "row_hash",
    )


def row_hash(docs: DataFrame) -> Column:
    """Hash of all columns of a row but maps; equal rows have equal hashes."""
    return F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind])


@keeps_columns
def apply_mix(docs: DataFrame, weights=cycling_weights, text: str = "text", source: str = "source", most: int = MAX_PASSES) -> DataFrame:
    """The mixed documents in training order: each as often as the mix reads it, with the columns of ``docs``.

    Rows that repeat another in all columns are all read like the one of them that is read most.
    """
    plan = mix_sources(docs, weights, text, source, most).groupBy(F.col("row_hash").alias("_hash")).agg(F.max(F.struct(F.size("positions"), "positions"))["positions"].alias("_positions"))
    rows = docs.withColumn("_row", row_hash(docs)).join(plan, F.col("_row") == F.col("_hash")).withColumn("_position", F.explode("_positions"))
    return rows.repartitionByRange("_position", "_row").sortWithinPartitions("_position", "_row").select([f"`{c}`" for c in docs.columns])


def mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of all documents with source weights 1, 2, 3, repeating, sorted by training position.

    One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``position``.
    """
    plan = mix_sources(documents(spark, folder).select("doc_id", "text", "source")).withColumn("position", F.get("positions", F.lit(0)))
    return plan.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "position")
