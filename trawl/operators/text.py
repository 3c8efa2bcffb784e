"""Text operators: tokenising, word counts, substring filters and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawl.functions.text import single_space_tokens, utf16_length, whitespace_tokens

PREVIEW_SLICES = 64

TOKENIZERS = {"whitespace": whitespace_tokens, "single_space": single_space_tokens}


def tokenize(lines: DataFrame, mode: str = "whitespace", line_col: str = "line",
             keep: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """One row per token (``word``), optionally with its 1-based position ``pos`` in the line."""
    tokens = TOKENIZERS[mode](F.col(line_col))
    keep = keep or []
    if with_position:
        return lines.select(*keep, F.posexplode(tokens).alias("pos", "word")).withColumn(
            "pos", (F.col("pos") + 1).cast("int"))
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count(lines: DataFrame, mode: str = "whitespace", line_col: str = "line",
               by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct token (per ``by`` group when given).

    Counting is a hash aggregate with a map-side partial count, so a very
    frequent word costs one row per task before the shuffle.
    """
    by = by or []
    return (tokenize(lines, mode, line_col, keep=by)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n")))


def search_index(lines: DataFrame, doc_col: str = "doc_path", line_col: str = "line") -> DataFrame:
    """Inverted index: ``word``, document, ``tf`` (its occurrences there), ``df`` (documents that hold it) and ``weight``.

    The weight ``tf * ln(documents / df)`` is 0 for a word that every document holds.  Occurrences are counted by word and document,
    so no task gathers a frequent word; the join that adds ``df`` has one row a word on one side, so adaptive
    execution can split the other.
    """
    counts = word_count(lines, line_col=line_col, by=[doc_col]).withColumnRenamed("n", "tf")
    found = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    documents = lines.agg(F.count_distinct(doc_col)).scalar()
    weight = F.col("tf") * F.ln(documents / F.col("df"))
    return counts.join(found, "word").select("word", doc_col, "tf", "df", weight.alias("weight"))


def keyword_count(lines: DataFrame, words: list[str], line_col: str = "line") -> DataFrame:
    """Occurrences of each target word among whitespace tokens; absent targets give no row."""
    return (tokenize(lines, "whitespace", line_col).where(F.col("word").isin(list(words)))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def count_lines_containing(lines: DataFrame, needles: list[str], line_col: str = "line") -> DataFrame:
    """Lines containing each needle as a substring; one row per needle, zero included.

    All needles are counted in a single pass as conditional counts, then
    turned into rows.
    """
    counts = lines.agg(*[F.count_if(F.col(line_col).contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)])
    pairs = [F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("n")) for i, n in enumerate(needles)]
    return counts.select(F.explode(F.array(*pairs)).alias("_r")).select("_r.needle", "_r.n")


def filter_lines(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive literal substring."""
    return lines.where(F.col(line_col).contains(needle))


def _kept_lines(lines: DataFrame, doc_col: str, order_col: str, limit: int, line_col: str) -> DataFrame:
    """Lines of ``lines`` whose preceding text in the document is shorter than ``limit``."""
    w = Window.partitionBy(doc_col).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    sized = lines.select(doc_col, order_col, line_col,
                         F.coalesce(F.sum(utf16_length(F.col(line_col)) + 1).over(w), F.lit(0)).alias("_before"))
    return sized.where(F.col("_before") < limit).select(doc_col, order_col, line_col)


def preview(lines: DataFrame, doc_col: str, order_col: str, limit: int = 2000,
            line_col: str = "line") -> DataFrame:
    """Leading lines of each document while the text kept so far is under ``limit``.

    Each kept line is followed by a newline; lengths are UTF-16 code units.
    Every kept line thus counts at least one, so a document keeps at most
    ``limit`` lines.  Others are cut off before the running length is taken: first within hashed slices of
    a document, so that several tasks share the sorting of a huge one, then within the whole document.
    """
    sliced = lines.select(doc_col, order_col, line_col, F.pmod(F.xxhash64(order_col), F.lit(PREVIEW_SLICES)).alias("_slice"))
    head = sliced
    for part in ([doc_col, "_slice"], [doc_col]):
        first = Window.partitionBy(*part).orderBy(order_col)
        head = head.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= limit).drop("_rn")
    gathered = _kept_lines(head, doc_col, order_col, limit, line_col).groupBy(doc_col).agg(
        F.sort_array(F.collect_list(F.struct(order_col, line_col))).alias("_lines"))
    text = F.concat_ws("", F.transform("_lines", lambda r: F.concat(r[line_col], F.lit("\n"))))
    return gathered.select(doc_col, text.alias("preview"), F.size("_lines").cast("int").alias("n_lines"))
