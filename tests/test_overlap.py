"""Related items against a count of all pairs."""

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from trawl.operators import overlap


def all_pairs(rows, k, least_common):
    members = {}
    for item, member in rows:
        members.setdefault(item, set()).add(member)
    found = {item: [] for item in members}
    for a, b in combinations(members, 2):
        common = len(members[a] & members[b])
        if common >= least_common:
            similarity = common / len(members[a] | members[b])
            found[a].append((-similarity, b, common))
            found[b].append((-similarity, a, common))
    return sorted((item, rank, b, common, -s) for item, others in found.items() for rank, (s, b, common) in enumerate(sorted(others)[:k], 1))


@pytest.mark.parametrize("blocks, length", [(1, 100), (4, 100), (7, 3)])
def test_related_items_of_blocks_and_cut_lists(spark, monkeypatch, blocks, length):
    monkeypatch.setattr(overlap, "LEAST_BLOCKS", blocks)
    monkeypatch.setattr(overlap, "LIST_LENGTH", length)
    r = random.Random(blocks)
    rows = sorted({(f"item {int(r.paretovariate(0.6)) % 60}", f"member {r.randrange(40)}") for _ in range(900)} | {(f"item {i}", "reads all") for i in range(60)})
    got = overlap.related_items(spark.createDataFrame(rows, "item string, member string"), "item", "member", k=5)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 5, 2)


def test_pairs_are_not_shuffled(spark):
    rows = [(i, m) for i in range(300) for m in range(3)]
    got = overlap.related_items(spark.createDataFrame(rows, "item long, member long"), "item", "member", k=2)
    assert got.where("rank = 1").count() == 300
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroups" in plan and "Join" not in plan


def test_recommendations_are_exact_and_join_only_the_related_items(spark):
    r = random.Random(5)
    members = sorted({(f"item {r.randrange(40)}", f"member {r.randrange(12)}") for _ in range(150)})
    related = [(f"item {i}", f"item {j}", r.random()) for i in range(40) for j in r.sample([j for j in range(40) if j != i], 10)]
    kept = spark.createDataFrame(related, "item string, related string, similarity double")
    got = overlap.recommend(spark.createDataFrame(members, "item string, member string"), kept, "item", "member", k=7)
    exact = {(i, j): Decimal(s).quantize(Decimal(10) ** -18, ROUND_HALF_UP) for i, j, s in related}
    wanted = []
    for member in {m for _, m in members}:
        own = {i for i, m in members if m == member}
        sums = {}
        for (i, j), s in exact.items():
            if i in own and j not in own:
                sums[j] = sums.get(j, 0) + s
        best = sorted((-s.quantize(Decimal(10) ** -9, ROUND_HALF_UP), j) for j, s in sums.items())[:7]
        wanted += [(member, rank, j, float(-s)) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(wanted)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
