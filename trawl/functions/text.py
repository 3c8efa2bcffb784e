"""String column expressions shared by the text and log jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed by "trim": every code point from U+0000 to U+0020, the
# classic definition used by Java's String.trim().
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Whitespace that separates tokens: space, tab, newline, carriage return, form feed.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_field(line: Column | str) -> Column:
    """Text before the first space; the whole text when there is none, '' when it starts with one."""
    return F.substring_index(_col(line), " ", 1)


def trim_control(s: Column | str) -> Column:
    """Remove leading and trailing characters with code point at most U+0020."""
    return F.btrim(_col(s), F.lit(CONTROL_AND_SPACE))


def whitespace_tokens(line: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, newline, carriage return and form feed."""
    parts = F.split(_col(line), WHITESPACE_CLASS + "+", -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def single_space_tokens(line: Column | str) -> Column:
    """Split on each U+0020 the way Java's ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    text gives one empty token and a text of only spaces gives none.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def parent_folder_name(path: Column | str) -> Column:
    """Name of the folder holding a file: the path segment just before the file name."""
    return F.try_element_at(F.split(_col(path), "/", -1), F.lit(-2))


def utf16_length(s: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual Plane count twice."""
    c = _col(s)
    astral = F.length(F.regexp_replace(c, "[^\\x{10000}-\\x{10FFFF}]", ""))
    return F.length(c) + astral


SEPARATOR = "\u0001"
MATCH_MARK = "\u0000\u0001"


def with_regexp_groups(df: DataFrame, source: str, pattern: str, names: list[str],
                       matched_name: str = "matched") -> DataFrame:
    """Add ``matched`` and one column per group of ``pattern`` matched against ``source``.

    A single ``regexp_replace`` rewrites a matching text to a marker followed
    by its groups joined by U+0001, so one regex pass yields both the match
    flag and every group, instead of one pass per group.  A text that does
    not match comes back unchanged, without the marker.  Rare texts that
    already start with the marker are settled by ``rlike``, and texts whose
    groups hold U+0001 fall back to one ``regexp_extract`` per group, so the
    result is always exact.  Groups are null when the text does not match.

    The rewrite is kept in its own column so the optimizer cannot inline it
    into every group expression.  The results come as the only row of an
    inlined array, since the optimizer would copy the whole rewrite into every
    later filter on them, once for each mention.
    """
    n = len(names)
    c = F.col(source)
    joined = F.regexp_replace(c, pattern + "(?s:.*)", MATCH_MARK + SEPARATOR.join(f"${i}" for i in range(1, n + 1)))
    staged = df.withColumn("_rx", joined)
    rewritten = F.col("_rx").startswith(MATCH_MARK)
    staged = staged.select(
        "*",
        F.when(~rewritten, F.lit(False)).when(~c.startswith(MATCH_MARK), F.lit(True))
        .otherwise(c.rlike(pattern)).alias("_rx_ok"),
        F.when(rewritten, F.split(F.substring(F.col("_rx"), len(MATCH_MARK) + 1, 1 << 30), SEPARATOR, -1))
        .alias("_rx_parts"),
    )
    clean = F.col("_rx_ok") & (F.size("_rx_parts") == F.lit(n))
    groups = [
        F.when(clean, F.get(F.col("_rx_parts"), i)).when(F.col("_rx_ok"), F.regexp_extract(c, pattern, i + 1)).alias(name)
        for i, name in enumerate(names)
    ]
    found = F.struct(F.col("_rx_ok").alias(matched_name), *groups)
    return staged.select(*df.columns, F.inline(F.array(found)))
