"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text is described by its character triples and by words that repeat the word
before them. A bounded sample of labelled texts spans a latent space (weighted
counts, reduced by singular vectors). Their vectors go to all tasks, which
compute exact cosines to each of them in blocks of documents; the closest ones
vote with their label, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestream.llm.words import hashed_words, text_buffer

TRIPLES = 2048
TERMS = TRIPLES + 1
BLOCK = 256
WINDOW = 1 << 20


def term_counts(column: pa.Array) -> np.ndarray:
    """Per text, the share of each hashed character triple, and of repeated words among words."""
    data, offsets = text_buffer(column)
    texts = len(offsets) - 1
    counts = np.zeros((texts, TERMS), np.float32)
    for lo in range(0, len(data) - 2, WINDOW):  # memory follows the window, not the texts
        wide = data[lo : lo + WINDOW + 2].astype(np.uint32)
        code = wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]
        term = (code * np.uint32(2654435761)) >> np.uint32(21)
        at = np.arange(lo, lo + len(term))
        a, b = np.searchsorted(offsets, [at[0], at[-1] + 1], side="right") - 1
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 2 < offsets[text + 1]
        cell = (text[inside] - a) * TRIPLES + term[inside]
        rows = min(b + 1, texts) - a
        counts[a : a + rows, :TRIPLES] += np.bincount(cell, minlength=rows * TRIPLES).reshape(rows, TRIPLES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words, first = hashed_words(data, offsets)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    owner = np.searchsorted(first, again, side="right") - 1
    owner = owner[first[owner] < again]
    counts[:, TRIPLES] = np.bincount(owner, minlength=texts) / np.maximum(np.diff(first), 1)
    return np.sqrt(counts)


@dataclass(frozen=True)
class Model:
    """``project`` maps weighted terms to the latent space, where ``vectors`` have ``labels``."""

    project: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, terms: np.ndarray) -> np.ndarray:
        latent = terms @ self.project
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, column: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(column), 0.5)
        cosine = self.embed(term_counts(column)) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 4000, dimensions: int = 64, neighbours: int = 15) -> Model:
    """Learn from at most ``max_labels`` labelled texts, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); pass only the rows to learn
    from. Without any, every text scores 0.5.
    """
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )

    @F.arrow_udf("binary")
    def described(texts: pa.Array) -> pa.Array:
        parts = (term_counts(texts.slice(i, BLOCK)) for i in range(0, len(texts), BLOCK))
        return pa.array([row.astype(np.float16).tobytes() for part in parts for row in part], pa.binary())

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", described("text").alias("terms"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .toPandas()
    )
    if rows.empty:
        return Model(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
    weighted = terms * rarity.astype(np.float32)
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    project = (rarity[:, None] * axes[:, -dimensions:]).astype(np.float32)
    model = Model(project, np.zeros((0, 1)), rows["quality"].to_numpy(np.float64), neighbours)
    return Model(project, model.embed(terms), model.labels, neighbours)


def quality_score(model: Model, text: str = "text") -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts are scored alike, as texts without terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(texts.slice(i, BLOCK)) for i in range(0, max(len(texts), 1), BLOCK)]))

    return score.asNondeterministic()(F.col(text))
