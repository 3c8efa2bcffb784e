"""Folder trees as DataFrames: distributed listing, whole-file reads, sequence-file packing
and flat copies of nested datasets.

Listing walks the tree one level at a time: the directories of a level form a
DataFrame whose rows are listed in parallel by executors, and the
subdirectories found become the next level.  Each level is checkpointed, so
the number of driver round trips equals the depth of the tree and no listing
passes through the driver.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trawl.session import checkpoint_dir, ship_code

log = logging.getLogger(__name__)

INVENTORY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("mtime", T.TimestampType()),
    T.StructField("atime", T.TimestampType()),
    T.StructField("owner", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("permission", T.StringType()),
    T.StructField("block_size", T.LongType()),
    T.StructField("replication", T.IntegerType()),
])

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _fs(path: str):
    import pyarrow.fs as pafs
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def open_file(path: str):
    """A file of any store, open for reading at any position."""
    fs, inner = _fs(path)
    return fs.open_input_file(inner)


def _store(folder: str, inner: str) -> str:
    """What precedes a store's own paths in the URI of ``folder``, such as ``s3://``; empty for local folders."""
    if "://" not in folder or folder.startswith("file:"):
        return ""
    return folder.rstrip("/").removesuffix(inner.rstrip("/"))


def _local_details(path: str) -> dict:
    """Owner, group, permission, access time and block size, which the local file system has."""
    import grp
    import os
    import pwd
    import stat

    try:
        st = os.lstat(path)
    except OSError:
        return {}
    try:
        owner = pwd.getpwuid(st.st_uid).pw_name
    except KeyError:
        owner = str(st.st_uid)
    try:
        group = grp.getgrgid(st.st_gid).gr_name
    except KeyError:
        group = str(st.st_gid)
    return {"atime": pd.Timestamp(st.st_atime_ns // 1000, unit="us"), "owner": owner, "group": group,
            "permission": stat.filemode(st.st_mode)[1:], "block_size": st.st_blksize, "replication": 1}


def _list_children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs

    for batch in batches:
        rows = []
        for folder in batch["dir"]:
            fs, p = _fs(folder)
            local, store = isinstance(fs, pafs.LocalFileSystem), _store(folder, p)
            for info in fs.get_file_info(pafs.FileSelector(p, recursive=False)):
                is_dir = info.type == pafs.FileType.Directory
                row = {"path": store + info.path, "parent": store + (p.rstrip("/") or "/"), "is_dir": is_dir,
                       "length": 0 if is_dir else int(info.size or 0),
                       "mtime": pd.Timestamp(info.mtime_ns // 1000, unit="us") if info.mtime_ns is not None else None,
                       "atime": None, "owner": None, "group": None, "permission": None,
                       "block_size": None, "replication": None}
                if local:
                    row.update(_local_details(info.path))
                rows.append(row)
        yield pd.DataFrame(rows, columns=[f.name for f in INVENTORY_SCHEMA.fields])


def list_tree(spark: SparkSession, root: str, recursive: bool = True, parallelism: int | None = None) -> DataFrame:
    """Every entry below ``root`` with its metadata; fields a file system lacks are null."""
    checkpoint_dir(spark)
    ship_code()
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([(root,)], "dir string")
    levels = []
    depth = 0
    while True:
        depth += 1
        entries = (frontier.repartition(parallelism).mapInPandas(_list_children, INVENTORY_SCHEMA)
                   .checkpoint(eager=True))
        levels.append(entries)
        if not recursive:
            break
        frontier = entries.where(F.col("is_dir")).select(F.col("path").alias("dir"))
        if frontier.isEmpty():
            break
    log.info("listed %s in %d levels", root, depth)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def write_documents(lines: DataFrame, root: str, path: str = "path", order: str = "line_no", line: str = "line") -> DataFrame:
    """Write the lines of every document to a file at its path below ``root``, in order; returns ``path`` and ``length`` of each.

    Lines come sorted and go to the open file one by one, so a document may be larger than a task's memory.
    """
    checkpoint_dir(lines.sparkSession)
    ship_code()
    root = root.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, v) for batch in batches for p, v in zip(batch.column("path").to_pylist(), batch.column("line").to_pylist(), strict=True))
        for name, own in itertools.groupby(rows, key=lambda row: row[0]):
            fs, inner = _fs(root + name)
            fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
            length = 0
            with fs.open_output_stream(inner) as file:
                for _, text in own:
                    length += file.write(text.encode() + b"\n")
            yield pa.record_batch([pa.array([root + name]), pa.array([length])], ["path", "length"])

    ordered = lines.select(F.col(path).alias("path"), F.col(order).alias("at"), F.col(line).alias("line")).repartition("path").sortWithinPartitions("path", "at")
    return ordered.mapInArrow(write, "path string, length long").checkpoint(eager=True)


BATCH_BYTES = 32 << 20  # file bodies handed to Spark at once


def _read_files(max_bytes: int | None):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for path in (path for batch in batches for path in batch["path"]):
            fs, p = _fs(path)
            with fs.open_input_stream(p) as f:
                data = f.read() if max_bytes is None else f.read(max_bytes)
            rows.append((path, len(data), data))
            held += len(data)
            if held >= BATCH_BYTES:
                yield pd.DataFrame(rows, columns=["path", "length", "content"])
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=["path", "length", "content"])
    return read


def read_whole_files(spark: SparkSession, inventory: DataFrame | str, max_bytes: int | None = None,
                     parallelism: int | None = None) -> DataFrame:
    """``(path, length, content)`` of every file of an inventory (or below a root path),
    whole or its first ``max_bytes``.

    Starting from the listing keeps empty files and names beginning with '_'
    or '.', which file-format scans skip.
    """
    if isinstance(inventory, str):
        inventory = list_tree(spark, inventory)
    ship_code()
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    files = inventory.where(~F.col("is_dir")).select("path").repartition(parallelism)
    return files.mapInPandas(_read_files(max_bytes), FILE_SCHEMA)


DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def pack_sequence_files(files: DataFrame, out: str, keyed: bool = True, codec: str = DEFAULT_CODEC) -> None:
    """Pack ``(path, content)`` rows into block-compressed SequenceFiles, one per partition.

    Keys are the paths (``Text``) or, with ``keyed=False``, ``NullWritable``;
    values are the bytes (``BytesWritable``).  Many small files become a few
    large ones without funnelling them through one task.
    """
    ship_code()
    rows = files.select("path", "content").rdd.map(
        lambda r: (r["path"] if keyed else None, bytearray(r["content"])))
    rows.saveAsHadoopFile(
        out, "org.apache.hadoop.mapred.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text" if keyed else "org.apache.hadoop.io.NullWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
        compressionCodecClass=codec,
        conf={"mapreduce.output.fileoutputformat.compress.type": "BLOCK",
              "mapred.output.compression.type": "BLOCK"})


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` records of SequenceFiles; a null key stays null."""
    ship_code()
    rdd = spark.sparkContext.sequenceFile(path).map(
        lambda kv: (None if kv[0] is None else str(kv[0]), bytes(kv[1]) if kv[1] is not None else None))
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
    return spark.createDataFrame(rdd, schema)


def copy_dataset(spark: SparkSession, src: str, dst: str, fmt: str = "text", mode: str = "overwrite") -> None:
    """Gather every row of a nested dataset tree into one flat folder.

    Rows are kept and files get fresh, clash-free names.  ``mode`` is
    ``overwrite`` to replace, ``ignore`` to skip an existing target,
    ``append`` or ``errorifexists``.
    """
    rows = spark.read.option("recursiveFileLookup", "true").format(fmt).load(src)
    rows.write.mode(mode).format(fmt).save(dst)
