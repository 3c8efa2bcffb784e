"""Session helpers: a tuned local session for tools and tests, and shared scratch folders.

Jobs that cut lineage (iterative graph and learning jobs, global positions) use
``DataFrame.checkpoint()``, which writes to the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must name a shared folder;
only a local session falls back to a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def local_session(app_name: str = "trawl", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    scratch = checkpoint_dir or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", "2000")  # lines of a text preview: cuts them before the shuffle too
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Folder for reliable checkpoints and job outputs.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset, a local
    session gets a fresh temporary folder; a cluster session raises, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        key = sc.applicationId
        if key not in _LOCAL_SCRATCH:
            _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        configured = _LOCAL_SCRATCH[key]
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one job output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/out/{label}-{uuid.uuid4().hex[:12]}"


def ship_code(*modules) -> None:
    """Send this package's Python code along with the tasks that run it.

    Functions run by executors (``mapInPandas`` bodies, data sources, RDD
    lambdas) are then pickled by value, so executors need no installed copy
    of the package.  Extra ``modules`` are shipped the same way.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["trawl"])
    for module in modules:
        cloudpickle.register_pickle_by_value(module)
