"""File-set analytics on a listing (inventory) DataFrame.

A listing holds one row per entry with ``path``, ``is_dir``, ``length`` and
``mtime``; several listings can share a DataFrame, told apart by a snapshot
column.  Recursive totals are computed by exploding each file's ancestor
folders and aggregating, never by walking a tree on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A leading "scheme://authority" such as "hdfs://nn1.example:8020".
SCHEME_PREFIX = "^[A-Za-z][A-Za-z0-9+.\\-]*://[^/]*"


def strip_scheme(path: Column) -> Column:
    """Remove a leading ``scheme://host[:port]``; the rest is kept exactly."""
    return F.regexp_replace(path, SCHEME_PREFIX, "")


def parent_of(path: Column) -> Column:
    """The path up to its last '/', or '/' for a top-level entry."""
    parent = F.regexp_extract(path, "(?s)^(.*)/[^/]*\\z", 1)
    return F.when(parent == F.lit(""), F.lit("/")).otherwise(parent)


def name_of(path: Column) -> Column:
    return F.element_at(F.split(path, "/", -1), -1)


def normalize_listing(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Paths without scheme and host, plus ``parent`` and ``name`` columns."""
    norm = strip_scheme(F.col(path_col))
    out = listing.withColumn(path_col, norm)
    return out.withColumn("parent", parent_of(F.col(path_col))).withColumn("name", name_of(F.col(path_col)))


def ancestors(path: Column) -> Column:
    """All proper ancestor folders of an absolute path: '/a/b/c' gives ['/a', '/a/b']."""
    parts = F.split(path, "/", -1)
    ends = F.filter(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: i >= 2)
    return F.transform(ends, lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def directory_sizes(listing: DataFrame, snapshot: str = "snapshot_time") -> DataFrame:
    """Recursive byte total and file count under every directory entry, per listing.

    Each file contributes to each of its ancestors; totals are pre-aggregated
    per (listing, ancestor) before the join with the directory entries, so a
    folder holding most files costs one row per task.
    """
    files = listing.where(~F.col("is_dir"))
    contrib = (files.select(snapshot, F.explode(ancestors(F.col("path"))).alias("dir"), "length")
               .where(F.col("dir") != F.col("path"))
               .groupBy(snapshot, "dir").agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("n_files")))
    dirs = listing.where(F.col("is_dir")).select(snapshot, F.col("path").alias("dir")).distinct()
    return (dirs.join(contrib, [snapshot, "dir"], "left")
            .select(snapshot, "dir", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                    F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files")))


def leaf_directories(listing: DataFrame, snapshot: str = "snapshot_time") -> DataFrame:
    """Directory entries that are no other directory entry's parent, per listing."""
    dirs = listing.where(F.col("is_dir")).select(snapshot, F.col("path").alias("dir"))
    parents = dirs.select(snapshot, parent_of(F.col("dir")).alias("dir"))
    return dirs.distinct().join(parents, [snapshot, "dir"], "left_anti")


def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files of ``after`` that are new, or whose mtime differs from ``before``; deletions are not reported."""
    old = before.where(~F.col("is_dir")).select("path", F.col("mtime").alias("_old"))
    new = after.where(~F.col("is_dir")).select("path", "mtime")
    joined = new.join(old, "path", "left")
    change = F.when(F.col("_old").isNull(), F.lit("new")).when(F.col("_old") != F.col("mtime"), F.lit("modified"))
    return joined.select("path", change.alias("change"), "mtime").where(F.col("change").isNotNull())
