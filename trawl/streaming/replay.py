"""A replayable stream over a stored log of offset-numbered records.

Records carry a sequence key (for example ``topic`` and ``partition``) and an
``offset`` within that sequence, like messages of a log broker.  The stream
itself only delivers offset ranges, one per sequence and micro-batch; the batch
function turns them into a filter on the stored table, so Spark's own reader
loads the records with as many tasks as they need.  A redelivered record lies in
the same range as its first copy, and a batch replayed after a restart
gets the same ranges from the query's checkpoint.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from trawl.session import ship_code

SOURCE_NAME = "replay_log"


class OffsetRangeReader(SimpleDataSourceStreamReader):
    """Cuts each sequence into ranges of at most ``limit`` offsets, or at its ``cuts`` if it has any.

    Positions are ``{sequence: next offset}``.
    """

    def __init__(self, starts: dict[str, int], ends: dict[str, int], limit: int, cuts: dict[str, list[int]] | None = None):
        self.starts, self.ends, self.limit, self.cuts = starts, ends, limit, cuts or {}

    def _stop(self, key: str, at: int) -> int:
        """End of the range that begins at an offset."""
        if key in self.cuts:
            return next((cut for cut in self.cuts[key] if cut > at), self.ends[key])
        return at + self.limit

    def initialOffset(self) -> dict:
        return self.starts

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        at = self.starts | start
        end = at | {key: max(at[key], min(last, self._stop(key, at[key]))) for key, last in self.ends.items()}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        at = self.starts | start
        return iter([(key, at[key], stop) for key, stop in end.items() if stop > at[key]])


class ReplayLogSource(DataSource):
    """The stream of offset ranges behind :class:`Replay`."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "sequence string, start bigint, stop bigint"

    def simpleStreamReader(self, schema) -> OffsetRangeReader:
        return OffsetRangeReader(json.loads(self.options["starts"]), json.loads(self.options["ends"]),
                                 int(self.options["limit"]), json.loads(self.options["cuts"]))


@dataclass
class Replay:
    """A stored log replayed in micro-batches of at most ``limit`` offsets per sequence.

    Sequences with wide gaps between their offsets are cut into batches of about ``limit`` records instead, so gaps take no time.
    """

    log: DataFrame
    keys: list[str]
    offset: str
    limit: int

    def ranges(self) -> DataFrame:
        """Streaming DataFrame of offset ranges, from the lowest to the highest stored offset."""
        spark = self.log.sparkSession
        ship_code()
        spark.dataSource.register(ReplayLogSource)
        bounds = (self.log.where(F.col(self.offset).isNotNull()).groupBy(*self.keys)
                  .agg(F.min(self.offset).alias("_first"), F.max(self.offset).alias("_last"), F.count(F.lit(1)).alias("_n")).collect())
        named = {json.dumps([b[k] for k in self.keys]): b for b in bounds if b["_first"] is not None}
        gappy = {key: math.ceil(b["_n"] / self.limit) for key, b in named.items() if b["_last"] - b["_first"] >= max(self.limit, 2 * b["_n"])}
        return (spark.readStream.format(SOURCE_NAME)
                .option("starts", json.dumps({key: b["_first"] for key, b in named.items()}))
                .option("ends", json.dumps({key: b["_last"] + 1 for key, b in named.items()}))
                .option("limit", str(self.limit)).option("cuts", json.dumps(self._cuts(gappy))).load())

    def _cuts(self, parts: dict[str, int]) -> dict[str, list[int]]:
        """Offsets that cut each sequence into so many parts of about the same number of records."""
        most = max(parts.values(), default=1)
        if most == 1:
            return {key: [] for key in parts}
        marks = F.percentile_approx(self.offset, [i / most for i in range(1, most)], max(10_000, 10 * most)).alias("_marks")
        found = {json.dumps([r[k] for k in self.keys]): r["_marks"] for r in self.log.groupBy(*self.keys).agg(marks).collect()}
        return {key: [found[key][most * i // n - 1] + 1 for i in range(1, n)] for key, n in parts.items()}

    def records(self, ranges: DataFrame) -> DataFrame:
        """The distinct records of a batch of ranges (one row per sequence)."""
        wanted = F.lit(False)
        for r in ranges.collect():
            inside = (F.col(self.offset) >= r["start"]) & (F.col(self.offset) < r["stop"])
            for key, value in zip(self.keys, json.loads(r["sequence"]), strict=True):
                inside = inside & F.col(key).eqNullSafe(F.lit(value))
            wanted = wanted | inside
        return self.log.where(wanted).distinct()
