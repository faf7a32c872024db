"""Group spelling variants of the words in a corpus.

Words that differ in one character are found with a trie whose edges are a
distributed table. A word that has not been changed yet can only stand on its own
path, and the nodes of that path are named by hashes of the word's prefixes. So the
states (word, position, node) of all levels are known at once, and one join with the
edges spends the one edit on each of them. What follows the edit has to be equal, so
a second join takes every spent state to the word that ends there, if one does.

Near the root an edit would lead to most of the trie. So the first half of a word is
changed in a second trie, of the words read backwards. Every number of characters has
tries of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.llm.components import follow_to_roots
from lodestream.llm.words import BLOCK, character_sums, mix
from lodestream.session import stage_table

LETTERS = "A-Za-zÀ-ÿ"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000

#: Keys of words have 62 bits, so that two of them can be added.
KEY_BITS = np.uint64((1 << 62) - 1)


def _count(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    word = re.compile(f"[{LETTERS}]{{{min_length},}}+")
    counts: Counter[str] = Counter()

    def out() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch["text"]:
            counts.update(word.findall(text.as_buffer().to_pybytes().translate(_LOWER).decode()))
            if len(counts) > COUNTED:
                yield out()
                counts.clear()
    yield out()


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in all texts, A-Z in lower case, and how often they occur.

    Shorter and rarer words are left out. Null and empty texts have no words.
    """
    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(lambda batches: _count(batches, min_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every character of every word as a state of the search.

    ``key`` names the word, ``node`` what precedes the character (in the first half of a
    word: what follows it), ``label`` the character at its place, ``rest`` the word
    without it, and ``shorter`` the word that is left when the gap is closed. Of equal
    characters in a row only the last has a ``shorter``, as all leave the same word.
    """
    for words in _blocks(batches):
        first, length, points = _characters(words)
        at = np.arange(len(points)) - first
        label, sums, back = character_sums(points, at)
        before = sums[:-1] - sums[first]
        after = sums[first + length] - sums[1:]
        late = 2 * at >= length
        place = mix((2 * at + late).astype(np.uint64) + (length.astype(np.uint64) << np.uint64(32)))
        last = at + 1 == length
        last[:-1] |= points[1:] != points[:-1]
        yield pa.record_batch(
            [
                pa.array(mix(np.where(late, before, after) + place).view(np.int64)),
                _numbers(before + label + after),
                _numbers(label),
                _numbers(before + after),
                _numbers(before + after * back, ~last),
            ],
            names=["node", "key", "label", "rest", "shorter"],
        )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the number that names it."""
    for words in _blocks(batches):
        first, _, points = _characters(words)
        _, sums, _ = character_sums(points, np.arange(len(points)) - first)
        ends = np.append(np.unique(first), len(points))
        yield pa.record_batch([words, _numbers(np.diff(sums[ends]))], names=["word", "key"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The words in parts of about a million characters; a longer word is a part of its own."""
    for batch in batches:
        block = np.cumsum(pc.utf8_length(batch["word"]).to_numpy()) // BLOCK
        cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
        yield from (batch["word"][a:b] for a, b in zip(cuts, cuts[1:]))


def _characters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of all words: where its word starts, the word's length, and the code point."""
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return np.repeat(np.cumsum(lengths) - lengths, lengths), np.repeat(lengths, lengths), points


def _numbers(values: np.ndarray, null: np.ndarray | None = None) -> pa.Array:
    return pa.array((values & KEY_BITS).view(np.int64), mask=null)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that differ by one inserted, deleted or replaced character, in both directions.

    ``words`` has each ``word`` once; empty and null words are near to none. A node has at
    most as many edges as there are different characters, however many words pass it.
    """
    steps = words.select("word").where("word <> ''").mapInArrow(_steps, "node long, key long, label long, rest long, shorter long")
    edges = steps.groupBy("node").agg(F.collect_set("label").alias("labels")).where(F.size("labels") > 1)
    # A replacement by a smaller label is the same pair seen from the other word, as is an inserted character.
    other = F.explode(F.filter("labels", lambda label: label > F.col("label")))
    replaced = steps.select("node", "key", "label", "rest").join(edges, "node").select("key", "rest", other.alias("other"))
    replaced = replaced.select("key", (F.col("rest") + F.col("other")).bitwiseAND(int(KEY_BITS)).alias("near_key"))
    removed = steps.where("shorter is not null").select("key", F.col("shorter").alias("near_key"))

    ends = words.select("word").where("word <> ''").mapInArrow(_keys, "word string, key long")
    pairs = replaced.unionByName(removed).join(ends.select(F.col("word").alias("near"), F.col("key").alias("near_key")), "near_key")
    pairs = pairs.join(ends, "key").where(F.levenshtein("word", "near", 1) == 1).select("word", "near")
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word the usual form that it is probably a misspelling of.

    ``counts`` has each ``word`` once, with how often it occurs (``n``). A word's
    ``form`` is its most frequent near word (of equals, the first in code-point
    order), if that occurs at least ``ratio`` times as often; else it is null.
    ``root`` is reached by going from form to form. ``n_near`` counts the near words,
    and ``form_n`` is the form's ``n``. An empty table gives an empty result.
    """
    counts = stage_table(counts.select("word", "n"), "word-counts")
    near = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= ratio * F.col("n")
    formed = counts.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n"),
    )
    formed = stage_table(formed, "word-forms")
    roots = follow_to_roots(formed.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent")))
    roots = roots.select(F.col("node").alias("word"), F.col("parent").alias("root"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
