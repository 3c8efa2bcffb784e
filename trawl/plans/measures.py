"""Jobs over ``measure_records``: six tab-separated fields per record.

Fields are code, region, category, grade and two measured values.  Records
with fewer than six fields are set aside in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.operators.aggregate import grouped_average as _grouped_average
from trawl.operators.aggregate import split_record
from trawl.session import scratch_path
from trawl.tables import append_new, table

FIELDS = ["c1", "c2", "c3", "c4", "c5", "c6"]


def records(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Records split into the declared six text fields, with the field count, a validity flag and ``extra`` columns."""
    df = table(spark, folder, "measure_records")
    fields, n = split_record(F.col("record"), len(FIELDS))
    return df.select("record_id", *[f.alias(name) for f, name in zip(fields, FIELDS)],
                     n.cast("int").alias("n_fields"), (n >= len(FIELDS)).alias("valid"), *extra)


def read_measure_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """All records as six fields; short records are also written to a quarantine folder."""
    short = records(spark, folder, "record").where(~F.col("valid")).select("record_id", "record", "n_fields")
    append_new(short, quarantine or scratch_path(spark, "measure_quarantine"), "record_id")
    return records(spark, folder)


def grouped_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of fields 5 and 6 per (region, category, grade), skipping values that do not parse."""
    valid = records(spark, folder).where("valid")
    return _grouped_average(valid, ["c2", "c3", "c4"], ["c5", "c6"], "double", ["avg5", "avg6"])


def grouped_average_int(spark: SparkSession, folder: str) -> DataFrame:
    """The same means counting only plain 32-bit integers."""
    valid = records(spark, folder).where("valid")
    return _grouped_average(valid, ["c2", "c3", "c4"], ["c5", "c6"], "int", ["avg5", "avg6"])


_FIELDS_SQL = r"""
WITH f AS (SELECT record_id, string_split(record, chr(9)) AS p FROM measure_records),
r AS (SELECT record_id, p[1] AS c1, p[2] AS c2, p[3] AS c3, p[4] AS c4, p[5] AS c5, p[6] AS c6,
  CAST(len(p) AS INTEGER) AS n_fields, len(p) >= 6 AS valid FROM f)
"""
READ_MEASURE_RECORDS_SQL = _FIELDS_SQL + "SELECT * FROM r"
GROUPED_AVERAGE_SQL = _FIELDS_SQL + r"""
SELECT c2, c3, c4, CAST(count(*) AS BIGINT) AS n,
  coalesce(avg(CASE WHEN regexp_full_match(trim(c5), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(c5) AS DOUBLE) END), 0.0) AS avg5,
  coalesce(avg(CASE WHEN regexp_full_match(trim(c6), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(c6) AS DOUBLE) END), 0.0) AS avg6
FROM r WHERE valid GROUP BY c2, c3, c4"""
GROUPED_AVERAGE_INT_SQL = _FIELDS_SQL + r"""
SELECT c2, c3, c4, CAST(count(*) AS BIGINT) AS n,
  coalesce(avg(CASE WHEN regexp_full_match(c5, '[+-]?[0-9]+') THEN TRY_CAST(c5 AS INTEGER) END), 0.0) AS avg5,
  coalesce(avg(CASE WHEN regexp_full_match(c6, '[+-]?[0-9]+') THEN TRY_CAST(c6 AS INTEGER) END), 0.0) AS avg6
FROM r WHERE valid GROUP BY c2, c3, c4"""
