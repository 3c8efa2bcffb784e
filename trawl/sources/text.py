"""Line-oriented readers and writers.

Text outputs are plain part files written by Spark's text writer, one
line per row, in the order of the DataFrame's partitions.
"""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.session import ship_code


def read_lines(spark: SparkSession, paths: str | list[str], with_path: bool = False) -> DataFrame:
    """One row per line of a file or of every file below a folder: ``line`` (and ``path``)."""
    df = spark.read.option("recursiveFileLookup", "true").text(paths).withColumnRenamed("value", "line")
    if with_path:
        df = df.withColumn("path", F.col("_metadata.file_path"))
    return df


def read_tagged(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines tagged with the name of the folder holding their file."""
    df = spark.read.option("recursiveFileLookup", "true").text(paths)
    return df.select(F.try_element_at(F.split(F.col("_metadata.file_path"), "/"), F.lit(-2)).alias("tag"),
                     F.col("value").alias("line"))


def split_fields(line: Column, pattern: str, n: int) -> list[Column]:
    """Fields 1..n of a delimited line; missing fields are null, empty ones kept."""
    parts = F.split(line, pattern, -1)
    return [F.get(parts, i) for i in range(n)]


def read_delimited(df: DataFrame | tuple, schema: T.StructType, pattern: str = "\t",
                   line_col: str = "line", strict: bool = False) -> DataFrame:
    """Apply a positional schema to delimited lines.

    ``df`` is a DataFrame of lines or a ``(spark, paths)`` pair to read text
    files from.  ``pattern`` is a regex: a tab, a tab or comma, or runs of
    whitespace.  Fields are cast with ``try_cast``; a short line gives null
    fields, or an error with ``strict=True``.
    """
    if isinstance(df, tuple):
        df = read_lines(*df).select(line_col if line_col == "line" else F.col("line").alias(line_col))
    parts = F.split(F.col(line_col), pattern, -1)
    n = len(schema.fields)
    cols = [F.get(parts, i).try_cast(f.dataType) for i, f in enumerate(schema.fields)]
    if strict:
        # The check sits in every field, so pruning columns cannot skip it.
        short = F.size(parts) < F.lit(n)
        cols = [F.when(short, F.raise_error(F.lit(f"record has fewer than {n} fields"))).otherwise(c)
                .cast(f.dataType) for c, f in zip(cols, schema.fields)]
    return df.select(*[c for c in df.columns if c != line_col],
                     *[c.alias(f.name) for c, f in zip(cols, schema.fields)])


def write_key_values(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` text lines; by default fail when the target exists."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    df.select(line.alias("value")).write.mode(mode).text(path)


def stored_codec(charset: str) -> str:
    """Python's name of a charset; UTF-16 and UTF-32 are taken as big-endian without a mark."""
    codec = codecs.lookup(charset).name
    return {"utf-16": "utf-16-be", "utf-32": "utf-32-be"}.get(codec, codec)


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists", line_col: str = "line",
                charset: str = "UTF-8") -> None:
    """Write one text line per row.

    ``overwrite`` replaces the target, ``append`` adds to it (creating it when
    missing), ``errorifexists`` fails on an existing target and ``ignore``
    leaves it alone.  ``charset`` is any that Python knows; characters it lacks
    become ``?``, and UTF-16 and UTF-32 are written big-endian without a mark.
    """
    codec = stored_codec(charset)
    out, writer = F.col(line_col), {}
    if codec != "utf-8":
        ship_code()
        out = F.arrow_udf(_encoder(codec), "binary")(out).cast("string")  # the cast keeps the bytes as they are
        writer = {"lineSep": "\n".encode(codec).decode("ascii")}
    df.select(out.alias("value")).write.mode(mode).options(**writer).text(path)


def _encoder(codec: str):
    def encode(lines: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lines:
            yield pa.array([None if x is None else x.encode(codec, "replace") for x in batch.to_pylist()], pa.binary())
    return encode


RANGE_BYTES = 32 << 20  # of a file read by one task
READ_BYTES = 1 << 20


def lines_from(file, start: int, end: int, newline: bytes) -> Iterator[bytes]:
    """Lines that begin between two offsets of an open file, cut where ``newline`` stands at a multiple of its length."""
    unit = len(newline)
    at = max(0, start - unit)  # the line that begins at ``start`` follows a newline just before
    file.seek(at)
    held, begin, looked, skip = b"", 0, 0, start > 0
    while skip or at + begin < end:
        found = held.find(newline, looked)
        if found % unit and found >= 0:  # the end of one character and the beginning of the next
            looked = found + 1
        elif found >= 0:
            if not skip:
                yield held[begin:found]
            begin = looked = found + unit
            skip = False
        else:
            looked = max(begin, len(held) - unit + 1)
            more = file.read(READ_BYTES)
            if not more:
                if not skip and begin < len(held):
                    yield held[begin:]
                return
            held, at, looked, begin = held[begin:] + more, at + begin, looked - begin, 0


def read_encoded_lines(spark: SparkSession, path: str, charset: str) -> DataFrame:
    """Lines of the text files below ``path`` in any charset: ``line`` and ``encoded``, its bytes as stored.

    Lines end at newline characters only.  UTF-16 and UTF-32 are read big-endian without a mark, as :func:`write_lines` writes
    them.  Large files are read by several tasks.  Files whose names begin with ``_`` or ``.`` are skipped.
    """
    from trawl.sources.files import list_tree, open_file

    codec = stored_codec(charset)
    newline = "\n".encode(codec)
    files = list_tree(spark, path).where(~F.col("is_dir") & (F.col("length") > 0) & ~F.regexp_substr("path", F.lit("[^/]*$")).rlike("^[_.]"))
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = files.select("path", starts.alias("start")).repartition(spark.sparkContext.defaultParallelism)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch.to_pylist():
                with open_file(one["path"]) as file:
                    found = lines_from(file, one["start"], one["start"] + RANGE_BYTES, newline)
                    while some := list(itertools.islice(found, 10_000)):
                        yield pa.record_batch([pa.array([x.decode(codec) for x in some]), pa.array(some, pa.binary())], ["line", "encoded"])

    return ranges.mapInArrow(read, "line string, encoded binary")


def preview_text(spark: SparkSession, paths: str | list[str], limit: int = 2000) -> DataFrame:
    """``(path, preview, n_lines)``: the leading lines of each text file while under ``limit`` characters.

    Each file is read whole (files are the unit here), split into numbered
    lines, and previewed like documents of a line table.
    """
    from trawl.operators.text import preview

    files = spark.read.option("recursiveFileLookup", "true").text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), "value")
    body = F.regexp_replace("value", "\n\\z", "")
    lines = files.select("path", F.posexplode(F.split(body, "\n", -1)).alias("n", "line"))
    return preview(lines, "path", "n", limit)
