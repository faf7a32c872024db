"""Token counts under a unigram model, without producing the tokens.

The vocabulary is given; how probable its pieces are is learned from the
texts. Their distinct pre-tokens are counted once. Each is split into the pieces
with the highest joint probability, at first under probabilities that fall with
a piece's rank (Zipf's law), and the pieces used give the learned probabilities.

A sorted block of pre-tokens is a trie: neighbours share their prefix, so the
forward scores of a prefix are computed once and only the path to the current
word is held. Each word keeps the number of pieces at its end; a text's count is
the sum over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.llm.bpe import _splitter, _vocabulary

#: Words remembered per worker; the memory is emptied when it is full.
REMEMBERED = 1_000_000

#: Characters of text whose words a task counts before it sends them on.
_CHARS_AT_ONCE = 64 << 20


@lru_cache(maxsize=1)
def piece_scores(ranks: bytes, uses: bytes = b"") -> dict[bytes, float | None]:
    """Log-probability of every piece; None for endings of pieces that are no piece themselves.

    ``uses`` comes from ``learn_uses``; without it, probabilities fall with the rank.
    """
    vocabulary = _vocabulary(ranks)
    if uses:
        weights = np.frombuffer(uses, np.int64) + 1.0
    else:
        weights = 1 / np.arange(1, max(vocabulary.values()) + 2)
    logs = np.log(weights / weights[list(vocabulary.values())].sum()).tolist()
    scores: dict[bytes, float | None] = {piece[i:]: None for piece in vocabulary for i in range(1, len(piece))}
    return scores | {piece: logs[rank] for piece, rank in vocabulary.items()}


def _best_splits(keys: Iterable[bytes], scores: dict[bytes, float | None]) -> Iterator[tuple[list[int], list[int]]]:
    """For each of the sorted ``keys`` and each of its prefixes: where the last piece starts, and the number of pieces."""
    best, origin, pieces, previous = [0.0], [0], [0], b""
    for key in keys:
        shared = 0
        for a, b in zip(key, previous):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], origin[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(key) + 1):
            top, from_ = float("-inf"), 0
            for start in range(end - 1, -1, -1):
                score = scores.get(key[start:end], 0.0)
                if score is None:
                    continue
                if score == 0.0:  # no piece ends in these bytes, so no longer one does
                    break
                if best[start] + score > top:
                    top, from_ = best[start] + score, start
            best.append(top)
            origin.append(from_)
            pieces.append(pieces[from_] + 1)
        yield origin, pieces
        previous = key


def count_pieces(words: Iterable[str], scores: dict[bytes, float | None]) -> dict[str, int]:
    """Number of pieces in the most probable split of each distinct word."""
    keys = sorted((word.encode(), word) for word in words)
    return {word: pieces[-1] for (_, word), (_, pieces) in zip(keys, _best_splits((key for key, _ in keys), scores))}


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    chars = 0

    def flush() -> Iterator[pa.RecordBatch]:
        table = pa.table({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        yield from table.to_batches(max_chunksize=100_000)
        counts.clear()

    for batch in batches:
        for text in (value.as_py() for value in batch["text"]):
            counts.update(_splitter().findall(text))
            chars += len(text)
            if len(counts) > REMEMBERED or chars > _CHARS_AT_ONCE:
                yield from flush()
                chars = 0
    yield from flush()


def _uses(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    vocabulary, scores = _vocabulary(ranks), piece_scores(ranks)
    uses: Counter[int] = Counter()
    for batch in batches:
        keys = batch["word"].cast(pa.binary()).to_pylist()
        for key, n, (origin, _) in zip(keys, batch["n"].to_pylist(), _best_splits(keys, scores)):
            end = len(key)
            while end:
                uses[vocabulary[key[origin[end] : end]]] += n
                end = origin[end]
    yield pa.record_batch([pa.array(list(uses), pa.int32()), pa.array(list(uses.values()), pa.int64())], names=["rank", "n"])


def learn_uses(docs: DataFrame, ranks: bytes) -> bytes:
    """How often the best splits of all words of ``docs`` use each piece, as 64-bit integers by rank.

    Only these numbers, one per piece of the vocabulary, reach Spark's driver.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_distinct_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    used = words.sortWithinPartitions("word").mapInArrow(partial(_uses, ranks=ranks), "rank int, n long")
    uses = np.zeros(max(_vocabulary(ranks).values()) + 1, np.int64)
    for row in used.groupBy("rank").agg(F.sum("n").alias("n")).collect():
        uses[row.rank] = row.n
    return uses.tobytes()


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes, uses: bytes) -> Iterator[pa.RecordBatch]:
    scores, known = piece_scores(ranks, uses), {}
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            words = [_splitter().findall(text) for text in part["text"].to_pylist()]
            new = set().union(*words)
            if len(known) + len(new) > REMEMBERED:
                known = {}
            known |= count_pieces(new - known.keys(), scores)
            yield pa.record_batch(
                [
                    part["doc_id"],
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array([sum(map(known.__getitem__, w)) for w in words], pa.int64()),
                ],
                names=["doc_id", "n_words", "n_tokens"],
            )


def count_tokens(docs: DataFrame, ranks: bytes, uses: bytes = b"") -> DataFrame:
    """``doc_id``, ``n_words`` (pre-tokens) and ``n_tokens`` of every whole text.

    ``ranks`` is a rank file's content, ``uses`` what ``learn_uses`` found in a corpus. Null and empty texts count 0; repeated
    rows give repeated results; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(partial(_count, ranks=ranks, uses=uses), "doc_id long, n_words long, n_tokens long")
