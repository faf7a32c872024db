import random
from collections import Counter, defaultdict
from functools import lru_cache

from pyspark.sql import functions as F

from lodestream.llm.sharding import assign_shards, deal, numbered
from tests.llm.helpers import documents


def placed(docs, shards):
    rows = assign_shards(docs, shards).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values(), default=0) - min((sizes[i] for i in range(shards)), default=0) <= 1
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    return rows


def test_even_shards_that_keep_equal_texts_together(spark):
    rng = random.Random(7)
    texts = [None, None, ""] + ["hot"] * 130 + [f"group {i}" for i in range(30) for _ in range(4)] + [f"one {i} é" for i in range(150)]
    rng.shuffle(texts)
    rows = placed(documents(spark, texts), 8)
    assert sorted(r.doc_id for r in rows) == [*range(len(texts))]
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id]].add(r.shard)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
    split = sum(len(where[f"group {i}"]) > 1 for i in range(30))
    assert split <= 3 and len(where["hot"]) <= 5


def shards_of_texts(docs, shards):
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    where = defaultdict(set)
    for r in placed(docs, shards):
        where[texts[r.doc_id]].add(r.shard)
    return where


def test_copies_meet_when_every_text_has_one(spark):
    docs = documents(spark, [f"text {i}" for i in range(80)])
    where = shards_of_texts(docs.union(docs), 8)
    assert len(where) == 80 and all(len(s) == 1 for s in where.values())


def test_a_group_larger_than_a_shard_parts_no_other(spark):
    where = shards_of_texts(documents(spark, ["hot"] * 100 + [f"pair {i // 2}" for i in range(160)] + [f"one {i}" for i in range(40)]), 8)
    assert len(where.pop("hot")) == 3
    assert all(len(s) == 1 for s in where.values())


def test_repeated_rows_are_numbered_in_several_tasks(spark):
    rows = spark.range(1000).selectExpr("cast(null as long) as doc_id", "'same' as text_key")
    found = numbered(rows, F.lit(0), "turn", copies_per_range=30).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.turn for r in found) == [*range(1000)]
    assert max(Counter(r.task for r in found).values()) < 600


def test_all_equal_and_few_and_none(spark):
    assert len(placed(documents(spark, ["same"] * 21), 4)) == 21
    assert len(placed(documents(spark, ["a", "b"]), 4)) == 2
    assert placed(documents(spark, ["a"]).where("false"), 4) == []
    twice = documents(spark, ["a", "b"])
    assert len(placed(twice.union(twice), 3)) == 4


@lru_cache(None)
def most_whole(groups: tuple[int, ...], room: tuple[int, ...]) -> int:
    """The largest number of groups that fit whole into the room, over all ways to place them."""
    if not groups:
        return 0
    size, rest = groups[0], groups[1:]
    tries = [most_whole(rest, room)]
    for i, free in enumerate(room):
        if free >= size:
            tries.append(1 + most_whole(rest, tuple(sorted([*room[:i], free - size, *room[i + 1 :]]))))
    return max(tries)


def test_at_most_one_group_more_is_cut_than_in_the_best_way_of_all():
    rng = random.Random(1)
    best = 0
    for _ in range(300):
        groups = sorted((rng.choice([1, 1, 1, 2, 2, 3, 4, 5]) for _ in range(rng.randrange(1, 12))), reverse=True)
        shards = rng.randrange(2, 5)
        quotas = [sum(groups) // shards + (i < sum(groups) % shards) for i in range(shards)]
        cut = len(deal(dict(Counter(groups)), quotas)[1]) - (len(groups) - most_whole(tuple(groups), tuple(sorted(quotas))))
        assert 0 <= cut <= 1
        best += cut == 0
    assert best > 270
