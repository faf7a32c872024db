"""Statistics and terms of very long texts: right, and in memory that does not follow the longest line."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lodestream.llm import neighbours, quality, words
from tests.llm.helpers import documents


def test_words_across_blocks_hash_as_anywhere(monkeypatch):
    texts = ["one two", "", "x" * 40 + " two", "two" + " " * 30 + "one", "é" * 33, "x" * 40]
    whole = words.hashed_spans(*words.text_buffer(pa.array(texts)))
    for size in (1, 3, 7, 16):
        monkeypatch.setattr(words, "BLOCK", size)
        parts = words.hashed_spans(*words.text_buffer(pa.array(texts)))
        assert all(np.array_equal(a, b) for a, b in zip(whole, parts))


def test_terms_across_windows(monkeypatch):
    texts = pa.array(["some words words", "", None, "ab", "a longer text with more words", "end"])
    whole = neighbours.term_counts(texts)
    for size in (1, 5, 11):
        monkeypatch.setattr(neighbours, "WINDOW", size)
        assert np.array_equal(whole, neighbours.term_counts(texts))


@pytest.mark.parametrize("describe", [quality.text_statistics, neighbours.term_counts])
@pytest.mark.parametrize("text", ["x" * 30_000_000, "some words in a line " * 1_500_000], ids=["one word", "one line"])
def test_memory_for_one_long_line(describe, text):
    column = pa.array([text, "short"])
    describe(pa.array(["warm up"]))
    tracemalloc.start()
    describe(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6 + 12 * len(text)


def test_votes_equal_a_loop_over_all_neighbours(spark):
    """Scores against cosines and votes worked out one by one."""
    texts = [f"{'good prose about things' if i % 2 else 'zzz zzz qqq 111'} {i * 7919 % 101} {'more' * (i % 5)}" for i in range(60)]
    docs = documents(spark, [*texts, None, "", texts[0]])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = neighbours.fit(docs, labels, neighbours=7)
    rows = docs.select("doc_id", "text", neighbours.quality_score(model).alias("score")).collect()
    for r in rows:
        latent = model.embed(neighbours.term_counts(pa.array([r.text], pa.string())))[0]
        near = sorted(((float(np.dot(latent, v)), label) for v, label in zip(model.vectors, model.labels)), reverse=True)[:7]
        weights = [max(cosine, 1e-6) ** 4 for cosine, _ in near]
        expected = sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights)
        assert r.text in (None, "") or abs(r.score - expected) < 1e-3
        assert 0 <= r.score <= 1
