import random

import numpy as np

from lodestream.llm.decontaminate import align, contaminated, most_possible
from tests.llm.helpers import documents


def plain_align(a: list[int], b: list[int]) -> float:
    best, score = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            step = score[i - 1][j - 1] + (2 if x == y else -1)
            score[i][j] = max(0, step, score[i - 1][j] - 1, score[i][j - 1] - 1)
            best = max(best, score[i][j])
    return best / (2 * len(a))


def test_alignment_equals_plain_dynamic_program():
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.choices(range(5), k=rng.randrange(1, 15)) for _ in range(2))
        item, passage = np.array(a, np.uint64), np.array(b, np.uint64)
        assert align(item, passage) == plain_align(a, b) <= most_possible(item, passage)


def test_finds_full_and_edited_copies_only(spark):
    rng = random.Random(6)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    items = [words(30) for _ in range(20)]
    texts, want = [None, "", "a b"], set()
    for i, item in enumerate(items):
        edited = [w if k % 6 else "new" for k, w in enumerate(item)]
        edited.insert(14, "extra")
        for copy in (item, edited, [w.upper() + "!!" for w in item]):
            want.add((len(texts), i))
            texts.append(" ".join([*words(200), *copy, *words(50)]))
        texts.append(" ".join([*words(200), *item[:8], *words(50)]))
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (92, "a b")]
    frame = spark.createDataFrame(benchmark, "item_id long, text string")
    for block in (7, 1000):
        found = contaminated(documents(spark, texts), frame, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)


def test_a_passage_in_every_document_is_found_everywhere(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    frame = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert contaminated(documents(spark, [f"x{i} {passage} y{i}" for i in range(50)]), frame).count() == 50


def test_finds_copies_that_keep_less_than_half_of_the_triples(spark):
    item = [f"w{i}" for i in range(40)]
    edited = " ".join(w if k % 5 else "new" for k, w in enumerate(item))
    half = " ".join(item[10:30])
    frame = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for others in ([], [" ".join(item)] * 3):
        for copy in (edited, half):
            texts = [f"before it {copy} after it", "nothing here", *others]
            found = {r.doc_id for r in contaminated(documents(spark, texts), frame).collect()}
            assert found == {0, *range(2, len(texts))}


def test_equals_an_alignment_of_all_pairs(spark):
    """Items share a phrase, and words are replaced, lost or added at random in their copies."""
    rng = random.Random(8)
    phrase = [f"s{i}" for i in range(8)]
    items = [[*phrase, *(f"w{rng.randrange(300)}" for _ in range(rng.randrange(4, 30)))] for _ in range(60)]
    texts = []
    for item in items * 2:
        share = rng.choice([0.05, 0.15, 0.3])
        copy = [w for word in item for w in rng.choice([["new"], [], [word, "more"]] if rng.random() < share else [[word]])]
        texts.append([f"w{rng.randrange(300)}" for _ in range(rng.randrange(150))] + copy + phrase)
    texts.append(texts[0] * 30)
    number = {w: i for i, w in enumerate({w for words in items + texts for w in words})}
    coded = [[np.array([number[w] for w in words], np.uint64) for words in group] for group in (texts, items)]
    want = {(d, i): s for d, text in enumerate(coded[0]) for i, item in enumerate(coded[1]) if (s := align(item, text)) >= 0.5}
    frame = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contaminated(documents(spark, [" ".join(t) for t in texts]), frame).collect()}
    assert found.items() <= want.items() and len(found) >= 0.9 * len(want)


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    docs = documents(spark, ["a b c d"])
    assert contaminated(docs.where("false"), frame).count() == 0
    assert contaminated(docs, frame.where("false")).count() == 0
