"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.llm.common import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node with a link to another.

    Each round every node points to its smallest neighbour or itself, and links are redrawn between the nodes pointed to,
    until none are left.  Groups shrink by whole neighbourhoods, so large groups take few rounds.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = pairs.union(pairs.select("b", "a")).distinct()
    left, owner = stored(both, "links"), None
    while left.head(1):
        points = stored(left.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to")), "pointers")
        if owner is None:
            owner = points.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            owner = stored(owner.join(points, F.col("component") == F.col("from"), "left").select("node", F.coalesce("to", "component").alias("component")), "components")
        a_to = left.join(points, left["a"] == points["from"]).select(F.col("to").alias("a"), "b")
        left = stored(a_to.join(points, a_to["b"] == points["from"]).select("a", F.col("to").alias("b")).where("a <> b").distinct(), "links")
    return owner if owner is not None else left.select(F.col("a").alias("node"), F.col("b").alias("component"))
