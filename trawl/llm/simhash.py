"""SimHash fingerprints of texts, and search for all fingerprints within a Hamming radius.

Every word of a text votes on the 64 bits of its fingerprint with the bits of its hash, weighted by
its length, since long words tell more than short ones.  Two fingerprints within radius r agree
on at least ``blocks - r`` of their blocks, so one table for every choice of that many blocks,
keyed by them, finds them by equality.

Everything is DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trawl.llm.common import documents, stored

BITS = 64
MAX_WEIGHT = 24
RADIUS = 3
BLOCKS = 6
TWO_LANES = (1 << 32) | 1  # one vote in the lower and one in the upper half of a long
BUCKETS_PER_PARTITION = 4


def words(text: Column) -> Column:
    return F.split(text, r"[\x20\x09-\x0D]+")


def votes(word: Column) -> list[Column]:
    """Sums over the words of a text: the total weight, then the weight of set bits i and i + 32 for i below 32, in two lanes."""
    weight = F.coalesce(F.least(F.length(word), F.lit(MAX_WEIGHT)), F.lit(0)).cast("long")
    bits = F.xxhash64(word)
    return [F.sum(weight).alias("_all"), *(F.sum(F.shiftrightunsigned(bits, i).bitwiseAND(F.lit(TWO_LANES)) * weight).alias(f"_v{i}") for i in range(32))]


def fingerprint_of_votes() -> Column:
    """The long whose bit i is set if more than half of the weight votes for it."""
    half = F.col("_all") / 2
    low = [F.when(F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)) > half, F.lit(1 << i)).otherwise(0) for i in range(32)]
    high = [F.when(F.shiftrightunsigned(f"_v{i}", 32) > half, F.lit(1 << i)).otherwise(0) for i in range(32)]
    total = lambda parts: sum(parts[1:], parts[0]).cast("long")
    return F.shiftleft(total(high), 32).bitwiseOR(total(low))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def fingerprints(docs: DataFrame, keys: list[str], texts: dict[str, str]) -> DataFrame:
    """One row per value of ``keys``, which must identify a row, with the fingerprint of each text column.

    ``texts`` maps text columns to the names of their fingerprints.  Null and empty texts get fingerprint 0.
    """
    each = F.explode(F.array(*(F.struct(F.lit(i).alias("_which"), F.coalesce(F.col(t), F.lit("")).alias("_text")) for i, t in enumerate(texts))))
    terms = docs.select(*keys, each.alias("_t")).select(*keys, "_t._which", F.explode(words(F.col("_t._text"))).alias("_word"))
    voted = terms.groupBy(*keys, "_which").agg(*votes(F.col("_word"))).select(*keys, "_which", fingerprint_of_votes().alias("_print"))
    return voted.groupBy(*keys).agg(*(F.max(F.when(F.col("_which") == i, F.col("_print"))).alias(name) for i, name in enumerate(texts.values())))


def with_neighbours(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal rows into ranges of ``doc_id`` such that each row's successor is in its range.

    Adds ``_range``, ``_place`` (1, 2, ... by id), ``_next`` (the successor's text) and ``_guest``: true for the copy of the next range's first row that
    closes every range.  The last range is closed by the very first row.  Rows with a null id come first.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(i / partitions) for i in range(partitions)))
    cuts = docs.agg(F.array_sort(F.array_distinct(F.array_append(F.percentile_approx(key, shares, 100 * partitions), F.min(key)))).alias("cuts")).first().cuts or [0]
    bounds = F.array(*(F.lit(c) for c in cuts))  # one id per range
    own = F.size(F.filter(bounds, lambda b: b <= F.col("_key"))) - 1
    homes = F.when(F.array_contains(bounds, F.col("_key")), F.array(F.struct(own.alias("r"), F.lit(False).alias("g")), F.struct(F.pmod(own - 1, F.lit(len(cuts))).alias("r"), F.lit(True).alias("g"))))
    dealt = docs.withColumn("_key", key).withColumn("_home", F.explode(F.coalesce(homes, F.array(F.struct(own.alias("r"), F.lit(False).alias("g"))))))
    by_id = W.partitionBy("_range").orderBy("_guest", "_key", text)
    return (
        dealt.withColumns({"_range": F.col("_home.r"), "_guest": F.col("_home.g")})
        .withColumns({"_place": F.row_number().over(by_id), "_next": F.lead(text).over(by_id)}).drop("_home", "_key")
    )


def table_keys(fingerprint: Column, radius: int = RADIUS, blocks: int = BLOCKS) -> Column:
    """Keys of a fingerprint in all block tables: the table's number and the bits of its blocks."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    signed = lambda mask: mask - (1 << 64) if mask >= 1 << 63 else mask
    masks = [signed(sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)) for chosen in combinations(range(blocks), blocks - radius)]
    return F.array(*(F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))


def find_within(prints: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of a query and a fingerprint at most ``radius`` bits apart: ``query``, ``fingerprint``, ``distance``.

    Both inputs have a column ``fingerprint``; equal ones count once, nulls not at all.
    """
    keyed = lambda df, name: df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(table_keys(F.col(name), radius, blocks)).alias("key"))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return keyed(queries, "query").join(keyed(prints, "fingerprint"), "key").where(distance <= radius).select("query", "fingerprint", distance.alias("distance")).distinct()


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, to see how likeness follows the share of common text.

    The edit replaces the last quarter of the text by the start of the next document.  One row per document: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``, and ``n_near``: for ids
    divisible by 50, how many other documents have a fingerprint within 3 bits.
    """
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 4) as int))"), F.coalesce(F.col("_next").substr(F.lit(1), quarter), F.lit("")))
    rows = with_neighbours(docs).withColumn("_edited", edited).withColumn("n_chars", F.length("text").cast("long")).withColumn("_digest", F.unhex(F.sha2("_edited", 256)))
    keys = ["_range", "_place", "_guest", "doc_id", "n_chars", "_digest"]
    prints = fingerprints(rows, keys, {"text": "fingerprint", "_edited": "edited"}).withColumn("next", F.lead("fingerprint").over(W.partitionBy("_range").orderBy("_place")))
    found = stored(prints.where("not _guest").select("doc_id", "n_chars", F.lower(F.hex("_digest")).alias("edited_sha256"), "fingerprint", "edited", "next"), "fingerprints")

    asked = found.where("doc_id % 50 = 0")
    sizes = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    near = find_within(found, asked).join(sizes, "fingerprint").groupBy("query").agg((F.sum("n") - 1).alias("n_near"))
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return found.join(near, (F.col("fingerprint") == F.col("query")) & (F.col("doc_id") % 50 == 0), "left").select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"), likeness(F.col("fingerprint"), F.coalesce("next", "fingerprint")).alias("near_next"), "n_near",
    )
