import random
import re
from collections import Counter, defaultdict
from math import isclose, log10

import pytest

from lodestream.llm import language_model
from tests.llm.helpers import documents


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"]


class Plain:
    """The same model with dictionaries."""

    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for text in texts:
            row = words(text)
            self.words.update(row)
            self.pairs.update(zip(["</s>", *row], row))
        self.after, self.followers = Counter(), defaultdict(list)
        for (a, b), n in self.pairs.items():
            self.after[b] += 1
            self.followers[a].append(n)
        self.d2, self.d1 = self.discounts(self.pairs.values()), self.discounts(self.after.values())

    @staticmethod
    def discounts(counts):
        n = [max(sum(c == k for c in counts), 1e-9) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]

    def chance(self, a, b):
        total, size = sum(self.after.values()), len(self.after)
        left = sum(self.d1[min(c, 3)] for c in self.after.values()) / total
        lower = max(self.after[b] - self.d1[min(self.after[b], 3)], 0) / total + left / (size + 1)
        if not self.followers.get(a):
            return lower
        n, seen = self.pairs[a, b], self.followers[a]
        return (max(n - self.d2[min(n, 3)], 0) + sum(self.d2[min(c, 3)] for c in seen) * lower) / sum(seen)


@pytest.mark.parametrize("pairs_at_once, fan_out, max_files", [(50, 3, 3), (60, 1024, 4), (1_000_000, 1024, 8192)])
def test_scores_equal_a_plain_model(spark, tmp_path, pairs_at_once, fan_out, max_files):
    rng = random.Random(11)
    vocabulary = [f"W{int(rng.paretovariate(0.8))}" for _ in range(4000)]
    texts = [None, "", "\n", "É x"] + [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    training, new = texts[:120], [*texts, "never seen words"]
    plain = Plain(training)
    assert isclose(sum(plain.chance("w1", w) for w in [*plain.words, "unknown"]), 1)
    limits = {"pairs_at_once": pairs_at_once, "fan_out": fan_out, "max_files": max_files}
    model = language_model.train(documents(spark, training), str(tmp_path), shard_bytes=1000, sample=0.5, **limits)
    assert model.layout.shards > 8 and len(list(tmp_path.iterdir())) <= 2 * min(max_files, model.layout.shards)
    assert (model.tokens, model.vocabulary) == (plain.words.total(), len(plain.words))
    rows = language_model.score(documents(spark, new), model).collect()
    assert len(rows) == len(new)
    for r in rows:
        row = words(new[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(row), sum(w in plain.words for w in row))
        base = sum(log10((plain.words[w] + 1) / (plain.words.total() + len(plain.words) + 1)) for w in row)
        assert isclose(r.base_score, base, rel_tol=1e-9)
        assert isclose(r.score, sum(log10(plain.chance(a, b)) for a, b in zip(["</s>", *row], row)), rel_tol=1e-9)


def test_empty_training_table(spark):
    docs = documents(spark, ["a b"])
    model = language_model.train(docs.where("false"))
    row = language_model.score(docs, model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert language_model.score(docs.where("false"), model).count() == 0
