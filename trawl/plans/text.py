"""Text jobs over the ``text_lines`` table (one row per line of a document)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.functions.text import parent_folder_name
from trawl.operators import ranking
from trawl.operators import text as T
from trawl.session import scratch_path
from trawl.sources.text import read_encoded_lines, read_lines, write_key_values, write_lines
from trawl.tables import table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "text_lines")


_WS_TOKENS = r"""
WITH tok AS (SELECT line_id, doc_path,
  unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')) AS word FROM text_lines)
"""

WORD_COUNT_SQL = _WS_TOKENS + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY word"
WORD_COUNT_SINGLE_SPACE_SQL = r"""
WITH tok AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY word"""
KEYWORD_COUNT_SQL = _WS_TOKENS + """SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok
WHERE word IN ('hello', 'world') GROUP BY word"""
COUNT_LINES_CONTAINING_SQL = """
SELECT 'hello' AS needle, CAST(count(*) FILTER (WHERE contains(line, 'hello')) AS BIGINT) AS n FROM text_lines
UNION ALL
SELECT 'a' AS needle, CAST(count(*) FILTER (WHERE contains(line, 'a')) AS BIGINT) AS n FROM text_lines"""
FILTER_LINES_SQL = "SELECT line_id, doc_path, line_no, line FROM text_lines WHERE contains(line, 'hello')"
TOKENIZE_LINES_SQL = r"""
SELECT line_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS word FROM (
  SELECT line_id, list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS t FROM text_lines)"""
TOP_WORDS_SQL = _WS_TOKENS + """, c AS (SELECT word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word DESC LIMIT 10"""
PREVIEW_DOCUMENTS_SQL = r"""
WITH s AS (SELECT doc_path, line_no, line,
  coalesce(sum(length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')) + 1)
    OVER (PARTITION BY doc_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM text_lines)
SELECT doc_path, string_agg(line || chr(10), '' ORDER BY line_no) AS preview, CAST(count(*) AS INTEGER) AS n_lines
FROM s WHERE before < 2000 GROUP BY doc_path"""
TAG_LINES_BY_FOLDER_SQL = """
SELECT line_id, string_split(doc_path, '/')[-2] AS folder, line FROM text_lines"""
WORD_COUNT_BY_FOLDER_SQL = _WS_TOKENS + """
SELECT string_split(doc_path, '/')[-2] AS folder, word, CAST(count(*) AS BIGINT) AS n FROM tok GROUP BY 1, 2"""
WRITE_TEXT_LINES_SQL = """
SELECT regexp_replace(line, '\\r$', '') AS line, CAST(2 * count(*) AS BIGINT) AS n FROM text_lines GROUP BY 1"""


SEARCH_INDEX_SQL = _WS_TOKENS + """, c AS (SELECT word, doc_path, count(*) AS tf FROM tok GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word)
SELECT word, doc_path, tf, df, tf * ln((SELECT count(DISTINCT doc_path) FROM text_lines) / df) AS weight FROM c JOIN d USING (word)"""


def search_index(spark: SparkSession, folder: str) -> DataFrame:
    """For every word the documents that hold it, weighted by how telling the word is."""
    return T.search_index(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Whitespace-token counts, written as ``word<TAB>n`` part files to a new folder.

    The result is the written output read back (tokens never hold a tab or a
    line break), so the count is computed once.
    """
    target = out or scratch_path(spark, "word_count")
    write_key_values(T.word_count(_lines(spark, folder)), "word", "n", target)
    parts = F.split(F.col("line"), "\t", 2)
    return read_lines(spark, target).select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("n"))


def word_count_single_space(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of tokens split on single spaces, empty tokens included."""
    return T.word_count(_lines(spark, folder), mode="single_space")


def keyword_count(spark: SparkSession, folder: str, words: tuple[str, ...] = ("hello", "world")) -> DataFrame:
    """Occurrences of the target words as whole whitespace tokens."""
    return T.keyword_count(_lines(spark, folder), list(words))


def count_lines_containing(spark: SparkSession, folder: str,
                           needles: tuple[str, ...] = ("hello", "a")) -> DataFrame:
    """Number of lines containing each needle, zero included."""
    return T.count_lines_containing(_lines(spark, folder), list(needles))


def filter_lines(spark: SparkSession, folder: str, needle: str = "hello") -> DataFrame:
    """Text lines containing the needle."""
    return T.filter_lines(_lines(spark, folder), needle).select("line_id", "doc_path", "line_no", "line")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per whitespace token with its position in the line."""
    return T.tokenize(_lines(spark, folder), keep=["line_id"], with_position=True).select("line_id", "pos", "word")


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent whitespace tokens; ties go to the larger word."""
    counts = T.word_count(_lines(spark, folder))
    return ranking.top_k(counts, [F.desc("n"), F.desc("word")], k).select("rank", "word", "n")


def preview_documents(spark: SparkSession, folder: str, limit: int = 2000) -> DataFrame:
    """The first lines of each document, up to about ``limit`` characters."""
    return T.preview(_lines(spark, folder), "doc_path", "line_no", limit)


def tag_lines_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the name of its document's parent folder."""
    df = _lines(spark, folder)
    return df.select("line_id", parent_folder_name("doc_path").alias("folder"), "line")


def word_count_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace-token counts per parent folder of the documents."""
    df = _lines(spark, folder).select(parent_folder_name("doc_path").alias("folder"), "line")
    return T.word_count(df, by=["folder"])


def write_text_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the lines (overwrite), append them again, and count the lines read back."""
    target = out or scratch_path(spark, "text_lines")
    lines = _lines(spark, folder).select("line")
    write_lines(lines, target, mode="overwrite")
    write_lines(lines, target, mode="append")
    back = read_lines(spark, target)
    return back.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def write_text_charsets(spark: SparkSession, folder: str, charsets: tuple[str, ...] = ("ISO-8859-1", "UTF-16BE"),
                        out: str | None = None) -> DataFrame:
    """Write the lines as one text dataset per charset, and count the lines read back with their stored bytes."""
    target = out or scratch_path(spark, "text_charsets")
    lines, counts = _lines(spark, folder).select("line"), None
    for charset in charsets:
        write_lines(lines, f"{target}/{charset}", mode="overwrite", charset=charset)
        back = read_encoded_lines(spark, f"{target}/{charset}", charset).groupBy("line", "encoded").agg(F.count(F.lit(1)).alias("n"))
        own = back.select(F.lit(charset).alias("charset"), "line", "encoded", "n")
        counts = own if counts is None else counts.unionByName(own)
    return counts
