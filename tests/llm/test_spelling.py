"""Near words and their forms against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lodestream.llm.spelling import near_words, variants, word_counts
from tests.llm.helpers import documents


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), form[word] and counts[form[word]]))
    return out


def random_words(letters: str, n: int, seed: int) -> dict[str, int]:
    pick = random.Random(seed)
    return {"".join(pick.choice(letters) for _ in range(pick.randrange(1, 9))): pick.choice([1, 5, 6, 30, 31, 900]) for _ in range(n)}


@pytest.mark.parametrize("counts", [
    random_words("ab", 250, 1),
    random_words("aéÿz", 400, 2),
    {"a" * k: 5**min(k, 12) for k in range(1, 40)},
    {"x" * 3000 + "ab" + "y" * 2000: 5, "x" * 3000 + "b" + "y" * 2000: 50, "x" * 3000 + "ab" + "y" * 1999: 7, "word": 2},
    {"single": 4},
])
def test_equals_all_pairs(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = variants(df).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert Counter(map(tuple, rows)) == Counter(plain(counts))


def test_many_words_behind_one_beginning(spark):
    words = ["common" + w for w in random_words("abcdefghij", 400, 3)] + ["", None]
    found = list(map(tuple, near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()))
    want = {(a, b) for a in words for b in words if a and b and is_near(a, b)}
    assert set(found) == want and len(found) == len(want)


def test_words_of_whole_texts(spark):
    texts = ["Garden gardeN, GARDENS-École école", None, "", "garden×8 garden\x00garden short ÉCOLES écoles écoles", "long" * 50_000 + " gardens"]
    found = {r.word: r.n for r in word_counts(documents(spark, texts), min_length=6, min_count=2).collect()}
    assert found == {"garden": 4, "gardens": 2, "écoles": 2}


def test_empty_table(spark):
    assert variants(word_counts(documents(spark, []))).collect() == []
