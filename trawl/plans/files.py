"""Jobs over ``file_entries``: two listings of a warehouse folder tree taken a day apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators import files as FS
from trawl.tables import table


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return FS.normalize_listing(table(spark, folder, "file_entries"))


def normalize_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Entries with scheme-free paths, parent folder and name."""
    return _listing(spark, folder).select("entry_id", "snapshot_time", "path", "parent", "name",
                                          "is_dir", "length", "mtime")


def directory_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and file count below every directory, per listing."""
    return FS.directory_sizes(_listing(spark, folder))


def leaf_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Directories without subdirectories, per listing."""
    return FS.leaf_directories(_listing(spark, folder))


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files new or modified between the earliest and the latest listing."""
    listing = _listing(spark, folder)
    bounds = table(spark, folder, "file_entries").agg(F.min("snapshot_time").alias("lo"),
                                                      F.max("snapshot_time").alias("hi")).first()
    if bounds["lo"] is None:
        return FS.changed_files(listing.limit(0), listing.limit(0))
    before = listing.where(F.col("snapshot_time") == F.lit(bounds["lo"]))
    after = listing.where(F.col("snapshot_time") == F.lit(bounds["hi"]))
    return FS.changed_files(before, after)


_NORM = r"""
WITH n AS (SELECT * REPLACE (regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS path)
  FROM file_entries),
p AS (SELECT *, CASE WHEN regexp_extract(path, '^(.*)/[^/]*$', 1) = '' THEN '/'
  ELSE regexp_extract(path, '^(.*)/[^/]*$', 1) END AS parent FROM n)
"""
NORMALIZE_FILE_LISTING_SQL = _NORM + """
SELECT entry_id, snapshot_time, path, parent, string_split(path, '/')[-1] AS name, is_dir, length, mtime FROM p"""
DIRECTORY_SIZES_SQL = _NORM + """
SELECT d.snapshot_time, d.path AS dir, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS bytes,
  CAST(count(f.path) AS BIGINT) AS n_files
FROM (SELECT DISTINCT snapshot_time, path FROM p WHERE is_dir) d
LEFT JOIN p f ON NOT f.is_dir AND f.snapshot_time = d.snapshot_time AND starts_with(f.path, d.path || '/')
GROUP BY d.snapshot_time, d.path"""
LEAF_DIRECTORIES_SQL = _NORM + """
SELECT DISTINCT snapshot_time, path AS dir FROM p d WHERE is_dir AND NOT EXISTS
  (SELECT 1 FROM p c WHERE c.is_dir AND c.snapshot_time = d.snapshot_time AND c.parent = d.path)"""
CHANGED_FILES_SQL = _NORM + """,
a AS (SELECT path, mtime FROM p WHERE NOT is_dir AND snapshot_time = (SELECT max(snapshot_time) FROM file_entries)),
b AS (SELECT path, mtime FROM p WHERE NOT is_dir AND snapshot_time = (SELECT min(snapshot_time) FROM file_entries))
SELECT a.path, CASE WHEN b.path IS NULL THEN 'new' ELSE 'modified' END AS change, a.mtime
FROM a LEFT JOIN b USING (path) WHERE b.path IS NULL OR b.mtime <> a.mtime"""
