"""Loading named Parquet tables from a folder, with declared schemas.

Every job reads its inputs through :func:`table`, so column pruning and filter
pushdown reach the Parquet scan and a drifting file schema fails loudly instead
of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "access_log": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("received", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "ip_ranges": T.StructType([
        T.StructField("ip_lo", T.LongType()),
        T.StructField("ip_hi", T.LongType()),
        T.StructField("cncode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("hisen", T.StringType()),
    ]),
    "ip_ranges_next": T.StructType([
        T.StructField("ip_lo", T.LongType()),
        T.StructField("ip_hi", T.LongType()),
        T.StructField("cncode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("hisen", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("doc_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "measure_records": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("record", T.StringType()),
    ]),
    "page_links": T.StructType([
        T.StructField("src_url", T.StringType()),
        T.StructField("dst_url", T.StringType()),
    ]),
    "rank_edges": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]),
    "rank_vector": T.StructType([
        T.StructField("node_id", T.LongType()),
        T.StructField("rank", T.DoubleType()),
    ]),
    "tree_edges": T.StructType([
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
    ]),
    "labeled_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "cell_mutations": T.StructType([
        T.StructField("mutation_id", T.LongType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("op", T.StringType()),
    ]),
    "file_entries": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("snapshot_time", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("length", T.LongType()),
        T.StructField("mtime", T.TimestampType()),
        T.StructField("atime", T.TimestampType()),
        T.StructField("owner", T.StringType()),
        T.StructField("grp", T.StringType()),
        T.StructField("permission", T.StringType()),
        T.StructField("replication", T.IntegerType()),
        T.StructField("block_size", T.LongType()),
    ]),
    "kafka_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` is not yet in the Parquet files at ``path``, so that a rerun adds nothing."""
    rows.limit(0).write.mode("append").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path).select(key)
    rows.join(stored, key, "left_anti").select(rows.columns).write.mode("append").parquet(path)
