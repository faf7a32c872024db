import os
import random
from collections import Counter
from math import inf, log

import numpy as np

from lodestream.llm import bpe, token_counts
from tests.llm.helpers import documents


def plain_count(word: bytes, scores: dict) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(-inf, 0)]
        for start in range(end):
            score = scores.get(word[start:end])
            if score is not None:
                options.append((best[start][0] + score, best[start][1] + 1))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def plain_split(word: bytes, scores: dict) -> list[bytes]:
    best: list = [(0.0, [])]
    for end in range(1, len(word) + 1):
        known = [start for start in range(end) if scores.get(word[start:end]) is not None]
        best.append(max(((best[s][0] + scores[word[s:end]], best[s][1] + [word[s:end]]) for s in known), key=lambda o: o[0]))
    return best[-1][1]


def test_counts_equal_a_plain_program_per_word(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    scores = token_counts.piece_scores(ranks)
    rng = random.Random(9)
    texts = [None, "", "internationalisation international inter", "日本語 😀", " " * 300, "a" * 500]
    texts += [" ".join("".join(rng.choices("etaoinshr", k=rng.randrange(1, 12))) for _ in range(40)) for _ in range(30)]
    rows = token_counts.count_tokens(documents(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = bpe._splitter().findall(texts[r.doc_id] or "")
        assert (r.n_words, r.n_tokens) == (len(words), sum(plain_count(w.encode(), scores) for w in words))
    assert token_counts.count_tokens(documents(spark, ["a"]).where("false"), ranks).count() == 0


def test_probabilities_follow_the_pieces_that_the_texts_use(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", "zebrafish zebrafish", "unbelievable zebrafish\n\nstripes", "日本語", "zebrafish zebrafish"] * 3
    uses = token_counts.learn_uses(documents(spark, texts), ranks)

    by_rank, vocabulary = token_counts.piece_scores(ranks), bpe._vocabulary(ranks)
    expected = Counter()
    for text in texts:
        for word in bpe._splitter().findall(text or ""):
            expected.update(vocabulary[piece] for piece in plain_split(word.encode(), by_rank))
    assert {i: n for i, n in enumerate(np.frombuffer(uses, np.int64).tolist()) if n} == expected

    learned = token_counts.piece_scores(ranks, uses)
    total = expected.total() + len(vocabulary)
    assert all(abs(learned[piece] - log((expected[rank] + 1) / total)) < 1e-9 for piece, rank in vocabulary.items())
    rows = token_counts.count_tokens(documents(spark, texts), ranks, uses).collect()
    for r in rows:
        words = bpe._splitter().findall(texts[r.doc_id] or "")
        assert r.n_tokens == sum(plain_count(w.encode(), learned) for w in words)
    empty = token_counts.learn_uses(documents(spark, ["a"]).where("false"), ranks)
    assert not np.frombuffer(empty, np.int64).any()
