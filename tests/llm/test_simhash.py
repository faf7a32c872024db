import random

import numpy as np
import xxhash

from lodestream.llm import simhash
from lodestream.llm.components import connected_components
from tests.llm.helpers import documents


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], linked) -> dict[int, int]:
    group = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"W{i}" for i in range(60)]
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "É é x \x0b y"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=120)
        for _ in range(6):
            texts.append(" ".join(words))
            words = [*words]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == prints
    want = plain_components([*range(len(texts))], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 20


def test_split_buckets_find_the_same_groups(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    values = sorted({base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(7))) for _ in range(300)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = plain_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    for part_rows in (20, 4096):
        found = {r.node: r.component for r in connected_components(simhash.links(frame, part_rows=part_rows)).collect()}
        groups: dict[int, set[int]] = {}
        for v, s in zip(values, signed):
            groups.setdefault(found.get(s, s), set()).add(v)
        other: dict[int, set[int]] = {}
        for v, g in want.items():
            other.setdefault(g, set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, other.values()))


def test_long_chain_and_no_edges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}
    assert connected_components(edges.where("false")).count() == 0


def test_empty_table(spark):
    none = documents(spark, ["a"]).where("false")
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_copies(none).count() == 0


def test_one_row_of_each_group_stays(spark):
    one, two, three = ("a b c d e f", "g h i j k l", "m n o p q r")
    rows = [(5, one), (7, one.upper()), (3, two), (5, two), (None, three), (None, three), (9, "s t u"), (None, "s t u"), (4, "v w x")]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    kept = simhash.drop_copies(docs)
    assert kept.columns == docs.columns
    want = [(5, one), (3, two), (None, three), (9, "s t u"), (4, "v w x")]
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        str(r) for r in spark.createDataFrame(want, "doc_id long, text string").collect()
    )


def test_group_bucket_ignores_order():
    assert simhash.group_bucket(np.array([0, 7, 63, 1 << 40], np.int64), 3).tolist() == [0, 0, 0, 0]
    assert simhash.group_bucket(np.array([0, 255], np.int64), 3).tolist() == [0, 1]
