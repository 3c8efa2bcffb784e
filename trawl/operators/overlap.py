"""Items with overlapping members, such as pages with the same readers, and recommendations from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawl.operators.ranking import top_k_per_group
from trawl.session import checkpoint_dir, ship_code

LEAST_BLOCKS, BLOCK_ROWS = 4, 1_000_000  # items are dealt into at least so many blocks, and one more for so many members of items
LIST_LENGTH = 100_000  # members of an item in one row, about


def _flat(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All members of a block's rows, with the row of each."""
    lists = block["members"].combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def best_of_block(block: pa.Table, others: pa.Table, k: int, least_common: int) -> Iterator[tuple]:
    """For every item of ``block`` its ``k`` most similar ``others``: ``item``, ``related``, ``common`` and ``similarity``."""
    names = sorted(set(others["item"].to_pylist()))  # equal similarities go by name
    place = {name: i for i, name in enumerate(names)}
    places = np.array([place[name] for name in others["item"].to_pylist()])
    sizes = np.zeros(len(names), np.int64)
    sizes[places] = others["n"].to_numpy()

    members, rows = _flat(others)
    order = np.argsort(members, kind="stable")
    items = places[rows[order]]  # of the first member, then of the next
    known, first, many = np.unique(members[order], return_index=True, return_counts=True)

    own, rows = _flat(block)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    at, rows = at[known[at] == own], rows[known[at] == own]
    own_names, own_sizes = block["item"].to_pylist(), block["n"].to_pylist()
    by_name = sorted(range(len(own_names)), key=own_names.__getitem__)  # an item with very many members has several rows
    bounds, i = np.searchsorted(rows, np.arange(len(own_names) + 1)), 0
    while i < len(by_name):
        name, size, common = own_names[by_name[i]], own_sizes[by_name[i]], np.zeros(len(names), np.int64)
        while i < len(by_name) and own_names[by_name[i]] == name:
            shared = at[bounds[by_name[i]]:bounds[by_name[i] + 1]]
            lengths = many[shared]
            ends = np.cumsum(lengths)
            common += np.bincount(items[np.repeat(first[shared] - ends + lengths, lengths) + np.arange(lengths.sum())], minlength=len(names))
            i += 1
        if name in place:
            common[place[name]] = 0
        found = np.flatnonzero(common >= max(1, least_common))
        similarity = common[found] / (size + sizes[found] - common[found])
        for j in np.argsort(-similarity, kind="stable")[:k].tolist():
            yield name, names[found[j]], int(common[found[j]]), float(similarity[j])


def related_items(members: DataFrame, item: str, member: str, k: int = 10, least_common: int = 2) -> DataFrame:
    """For each item the ``k`` others with the highest share of common members among all members of the two.

    ``members`` has one row for each item and member.  Returns the item, ``rank``, ``related``, ``common`` and ``similarity``; equal
    similarities go by ``related``.  Pairs with fewer than ``least_common`` common members don't count.

    Items are dealt into blocks, and each two blocks meet in a group of their own.  It counts the common members of all their
    pairs and hands on only the best of them, so pairs are never shuffled, however many items a member has.
    """
    checkpoint_dir(members.sparkSession)
    ship_code()
    links = members.select(F.col(item).alias("item"), F.col(member).alias("member"))
    sizes = links.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_common)
    numbers = links.select("member").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    part = F.pmod("number", F.ceil(F.col("n") / LIST_LENGTH))
    lists = links.join(sizes, "item").join(numbers, "member").groupBy("item", "n", part.alias("part")).agg(F.collect_list("number").alias("members")).checkpoint()
    blocks = LEAST_BLOCKS + (lists.agg(F.sum(F.size("members"))).first()[0] or 0) // BLOCK_ROWS

    own, other = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int")))
    left = lists.select("item", "n", "members", own.alias("a"), other.alias("b"))
    again = lists.toDF(*(f"{c}_" for c in lists.columns)).toDF(*lists.columns)  # the two sides of a group must not share columns
    right = again.select("item", "n", "members", other.alias("a"), own.alias("b"))
    kind = dict(links.dtypes)["item"]

    def meet(block: pa.Table, others: pa.Table) -> pa.Table:
        found = list(best_of_block(block, others, k, least_common)) if len(block) and len(others) else []
        item_type = block.schema.field("item").type
        types = [item_type, item_type, pa.int64(), pa.float64()]
        return pa.table({name: pa.array([row[i] for row in found], types[i]) for i, name in enumerate(("item", "related", "common", "similarity"))})

    pairs = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(meet, f"item {kind}, related {kind}, common long, similarity double")
    best = top_k_per_group(pairs, ["item"], [F.desc("similarity"), F.asc("related")], k)
    return best.select(F.col("item").alias(item), "rank", "related", "common", "similarity")


def recommend(members: DataFrame, related: DataFrame, item: str, member: str, k: int = 10) -> DataFrame:
    """For each member the ``k`` items not yet theirs with the highest sum of similarities to their own items.

    ``related`` comes from :func:`related_items`.  Scores are exact sums of similarities to 18 places, so they don't depend on the
    order, rounded to nine places; equal ones go by item.
    """
    billionths = F.col("similarity").cast("decimal(20,18)") * F.lit(10**9)
    whole = F.floor(billionths).cast("long")  # two whole numbers are much faster to add up than a long decimal
    similar = related.select(item, F.col("related").alias("_new"), whole.alias("_whole"), ((billionths - whole) * F.lit(10**9)).cast("long").alias("_rest"))
    new = members.select(member, item).join(similar, item).select(member, F.col("_new").alias(item), "_whole", "_rest", F.lit(False).alias("_own"))
    own = members.where(F.col(member).isNotNull()).select(member, item, F.lit(0).alias("_whole"), F.lit(0).alias("_rest"), F.lit(True).alias("_own"))
    sums = new.unionByName(own).groupBy(member, item).agg(F.sum("_whole").alias("_whole"), F.sum("_rest").alias("_rest"), F.max("_own").alias("_own"))
    score = (F.col("_whole") + F.expr(f"(_rest + {5 * 10**8}) div {10**9}")) / F.lit(1e9)
    return top_k_per_group(sums.where(~F.col("_own")).select(member, item, score.alias("score")), [member], [F.desc("score"), F.asc(item)], k).select(member, "rank", item, "score")
