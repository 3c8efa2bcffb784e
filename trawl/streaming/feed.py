"""Lines of a feed that may refuse, break off or end early at any time.

The feed numbers its lines from 0 and starts wherever a reader asks.  A stream hands out ranges of numbers, so a batch
repeated after a failure reads the same lines again and replaces what it wrote before; within a range the reader counts
the whole lines that it got and asks for the next one when it connects again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.session import ship_code
from trawl.streaming.replay import Replay

# Connects to the feed: takes the number of the first line wanted and how often in a row that line was asked for in
# vain, gives UTF-8 text in pieces of any size, every line ended by a newline.
Connect = Callable[[int, int], Iterable[bytes]]

ROWS = 5_000  # lines that a reader hands on at a time


def read_range(connect: Connect, start: int, stop: int, patience: int = 8, pause: float = 0.05) -> Iterator[tuple[int, str, str]]:
    """Number, text and connection of the lines from ``start`` until before ``stop``, each exactly once.

    Connects again after a refusal, a break or an early end; what came of a cut line is dropped and the line asked for
    again.  After ``patience`` connections in a row without a whole line the last error is raised.
    """
    at, in_vain = start, 0
    while at < stop:
        connection, begun, before, error = uuid.uuid4().hex, [], at, None
        try:
            for piece in connect(at, in_vain):
                begun.append(piece)
                if b"\n" not in piece:
                    continue
                *whole, rest = b"".join(begun).split(b"\n")
                begun = [rest]
                for line in whole[:stop - at]:
                    yield at, line.decode("utf-8", "replace"), connection
                    at += 1
                if at == stop:
                    return
        except OSError as e:  # refused and broken connections, timeouts
            error = e
        in_vain = in_vain + 1 if at == before else 0
        if in_vain == patience:
            raise ConnectionError(f"the feed gave no line {at} in {patience} connections") from error
        time.sleep(pause * 2 ** in_vain if in_vain else 0)


def read_ranges(ranges: DataFrame, connect: Connect, share: int) -> DataFrame:
    """``position``, ``line`` and ``connection`` of all lines in the ranges (``start``, ``stop``); each reader takes ``share`` lines."""
    ship_code()
    starts = F.explode(F.sequence("start", F.col("stop") - 1, F.lit(share).cast("long")))
    shares = ranges.select(starts.alias("start"), "stop").select("start", F.least(F.col("start") + share, "stop").alias("stop"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, stop in batch.itertuples(index=False):
                rows = []
                for row in read_range(connect, start, stop):
                    rows.append(row)
                    if len(rows) == ROWS:
                        yield pd.DataFrame(rows, columns=["position", "line", "connection"])
                        rows = []
                yield pd.DataFrame(rows, columns=["position", "line", "connection"])

    return shares.repartition(max(1, shares.count())).mapInPandas(read, "position long, line string, connection string")


def feed_ranges(spark: SparkSession, lines: int, per_batch: int) -> DataFrame:
    """Streaming ranges that cover the feed's first ``lines`` lines, ``per_batch`` at a time."""
    return Replay(spark.range(lines), [], "id", per_batch).ranges()
