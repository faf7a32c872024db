"""Find benchmark passages in training documents, edited copies included.

All word triples of a benchmark item are its seeds. A document that holds a
seed is aligned with the item around it by Smith-Waterman over words, so
replaced, added or lost words lower the score instead of hiding the copy.
Passages that share too few words with the item to reach the least score are
not aligned. That is counted for all items behind a passage's seeds at once, which
keeps phrases that many items share cheap and changes no result.
Benchmark items are a query set: they are worked on in blocks of bounded size,
each sent to all tasks, and every document is compared with every block where
it stands. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.llm.words import hashed_spans, text_buffer, windows
from lodestream.session import stage_table

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1

#: Everything in ASCII but letters and digits separates words here.
_NOT_WORD = np.ones(256, dtype=bool)
_NOT_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class Items:
    """Words and seeds of a block of benchmark items, all by number."""

    words: list[np.ndarray]  # hashes, per item
    vocabulary: np.ndarray  # distinct hashes, sorted
    numbers: np.ndarray  # place of each word of all items in ``vocabulary``
    starts: np.ndarray  # where each item begins in ``numbers``
    seeds: np.ndarray  # distinct word triples, sorted
    holders: np.ndarray  # items that hold each seed, seed by seed
    held: np.ndarray  # where each seed begins in ``holders``
    own: list[np.ndarray]  # places in ``seeds``, per item


def hashed_items(texts: list[str]) -> Items:
    """Words and seeds of benchmark texts; items under three words have no seed and match nothing."""
    hashes, _, _, first = hashed_spans(*text_buffer(pa.array(texts, pa.string())), gap=_NOT_WORD)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    found, _, runs = windows(hashes, first, SEED_WORDS)
    seeds, place = np.unique(found, return_inverse=True)
    pairs = np.unique(place * len(texts) + np.repeat(np.arange(len(texts)), np.diff(runs)))
    held = np.searchsorted(pairs, np.arange(len(seeds) + 1) * len(texts))
    own = [np.unique(place[a:b]) for a, b in zip(runs, runs[1:])]
    words = [hashes[a:b] for a, b in zip(first, first[1:])]
    return Items(words, vocabulary, numbers, first, seeds, pairs % len(texts), held, own)


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of two word sequences, as a share of the score of a full match."""
    slope = -GAP * np.arange(1, len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum(np.maximum.accumulate(np.maximum(step, 0) + slope) - slope, 0)
        above = np.concatenate([[0], row])
        best = max(best, int(row.max(initial=0)))
    return best / (MATCH * len(item))


def most_possible(item: np.ndarray, passage: np.ndarray) -> float:
    """A score that ``align`` cannot exceed: all words of the item that stand in the passage match."""
    return int(np.isin(item, passage).sum()) / len(item)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges ``starts[i] .. ends[i] - 1``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def possible_items(known: Items, seeds: np.ndarray, passage: np.ndarray, least: float) -> np.ndarray:
    """The items that hold one of ``seeds`` and share enough words with ``passage`` to score ``least``.

    All of them are counted at once, so a phrase that thousands of items share costs little.
    """
    items = np.unique(known.holders[_ranges(known.held[seeds], known.held[seeds + 1])])
    place = np.minimum(np.searchsorted(known.vocabulary, passage), len(known.vocabulary) - 1)
    present = np.zeros(len(known.vocabulary), bool)
    present[place[known.vocabulary[place] == passage]] = True
    starts, ends = known.starts[items], known.starts[items + 1]
    shared = np.concatenate([[0], np.cumsum(present[known.numbers[_ranges(starts, ends)]])])
    stops = np.cumsum(ends - starts)
    return items[(shared[stops] - shared[stops - (ends - starts)]) / (ends - starts) >= least]


def _scores(hashes: np.ndarray, at: np.ndarray, place: np.ndarray, known: Items, least: float) -> dict[int, float]:
    """Best score of each item in one text, given its words and its seeds (word index, place in ``known.seeds``).

    An alignment that reaches half of the full score spans at most twice the item's
    words, so each seed needs no more than that on either side.
    """
    best: dict[int, float] = {}
    reach = 2 * max(map(len, known.words))
    cuts = np.flatnonzero(np.diff(at // reach, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        around = hashes[max(0, at[a] - reach) : at[b - 1] + reach]
        for i in possible_items(known, np.unique(place[a:b]), around, least):
            near = 2 * len(known.words[i])
            hits = at[a:b][np.isin(place[a:b], known.own[i])]
            for group in np.split(hits, np.flatnonzero(np.diff(hits) > near) + 1):
                passage = hashes[max(0, group[0] - near) : group[-1] + near]
                if most_possible(known.words[i], passage) >= least:
                    best[i] = max(best.get(i, 0.0), align(known.words[i], passage))
    return {int(i): score for i, score in best.items() if score >= least}


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield batch.slice(start, 1024)


def _compare(batches: Iterator[pa.RecordBatch], known: Items, least: float) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        hashes, _, _, first = hashed_spans(*text_buffer(part["text"]), gap=_NOT_WORD)
        found, at, runs = windows(hashes, first, SEED_WORDS)
        place = np.minimum(np.searchsorted(known.seeds, found), len(known.seeds) - 1)
        hit = np.flatnonzero(known.seeds[place] == found)
        ends = np.searchsorted(hit, runs)
        ids, rows = part["doc_id"].to_pylist(), []
        for text in np.flatnonzero(np.diff(ends)):
            here, start = hit[ends[text] : ends[text + 1]], first[text]
            scores = _scores(hashes[start : first[text + 1]], at[here] - start, place[here], known, least)
            rows.extend((ids[text], item, score) for item, score in scores.items())
        yield pa.record_batch(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int32(), pa.float64()))],
            names=["doc_id", "item", "score"],
        )


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, block_items: int = 20_000) -> DataFrame:
    """Pairs ``doc_id``, ``item_id``, ``score`` where a document holds (an edited copy of) an item.

    ``score`` is 1 for a full copy; case, punctuation and line breaks do not
    count. A copy has to share three words in a row with the item, and ``min_score``
    has to be at least 0.5. At most
    ``block_items`` items are held on the driver and in a task at once. Null and
    empty texts and items match nothing; a repeated document or item gives
    repeated pairs. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    queries = benchmark.where("text is not null").select("item_id", "text").toLocalIterator()
    found = [spark.createDataFrame([], f"doc_id long, item_id {kind}, score double")]
    while block := list(islice(queries, block_items)):
        known = hashed_items([r.text for r in block])
        if len(known.seeds) == 0:
            continue
        pairs = texts.mapInArrow(partial(_compare, known=known, least=min_score), "doc_id long, item int, score double")
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item int, item_id {kind}")
        # Written here, so that the driver can let go of the block.
        found.append(stage_table(pairs.join(F.broadcast(names), "item").select("doc_id", "item_id", "score"), "benchmark-pairs"))
    return reduce(DataFrame.unionByName, found)
