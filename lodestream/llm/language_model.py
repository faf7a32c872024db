"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Pairs of neighbouring words are counted in Spark and stored as sorted arrays of
hashes with their counts in a folder that all machines share. Neighbouring shards
lie in one file, so the number of files has a bound that does not follow the texts.
Workers map the files into memory, so scoring reads only the pages it needs and
the model may be larger than any machine's memory.

Each task sorts and counts the pairs of its texts and sends one packed block to
every shard. Pairs are sharded by their first word, which puts what is needed
for its discount in one place; words so frequent that they would fill a shard
are found in a sample and spread over all shards by the second word as well.
"""

from __future__ import annotations

import os
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.llm.words import hashed_words, mix, text_buffer
from lodestream.session import scratch_path

#: Stands after the last word of a text, and before the first.
END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)

#: Per word: how often it occurs, after how many different words, how often
#: something follows it, and how many followers were seen once, twice, more.
WORD_COUNTS = ["count", "contexts", "followed", "once", "twice", "more"]


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of each text with END after them, and where each text starts."""
    words, first = hashed_words(*text_buffer(column))
    out = np.full(len(words) + len(first) - 1, END, np.uint64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out[np.arange(len(words)) + owner] = words
    return out, first + np.arange(len(first))


def contexts(token: np.ndarray) -> np.ndarray:
    """The token before each one; texts end with END, which is also the context of a first word."""
    return np.concatenate([[END], token[:-1]]).astype(np.uint64)


def _sum_by(keys: list[np.ndarray], columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Sort rows by ``keys`` and add up ``columns`` over equal ones."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return [k[at] for k in keys], [np.add.reduceat(c[order], at) if len(at) else c[:0] for c in columns]


def _pack(arrays: list[np.ndarray]) -> bytes:
    """Arrays as compressed bytes; equal bytes of neighbouring numbers are stored together."""
    planes = [(a.dtype.str, len(a), np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes()) for a in arrays]
    raw = pickle.dumps(planes)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return [
        np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(-1, n).T).view(kind).ravel() if n else np.zeros(0, kind)
        for kind, n, planes in pickle.loads(raw)
    ]


def _pack_pairs(before: np.ndarray, word: np.ndarray, count: np.ndarray) -> bytes:
    names, at = np.unique(np.concatenate([before, word]), return_inverse=True)
    at = at.astype(np.uint32)
    return _pack([names, at[: len(before)], at[len(before) :], count.astype(np.uint32)])


def _unpack_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, before, word, count = _unpack(data)
    return names[before], names[word], count.astype(np.int64)


def _blocks(shard: np.ndarray, pack, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One packed row per shard."""
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    rows = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
    return pa.record_batch(
        [pa.array([int(shard[r[0]]) for r in rows], pa.int32()), pa.array([pack(*(c[r] for c in columns)) for r in rows], pa.binary())],
        names=["shard", "block"],
    )


@dataclass(frozen=True)
class Layout:
    """Where pairs and words are stored."""

    folder: str
    shards: int
    per_file: int
    frequent: np.ndarray = field(repr=False)

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return (mix(words) % np.uint64(self.shards)).astype(np.int64)

    def of_pairs(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return self.of_words(np.where(np.isin(before, self.frequent), before ^ mix(word), before))

    def path(self, kind: str, shard: int) -> str:
        """The file that holds a shard."""
        return os.path.join(self.folder, f"{kind}-{shard // self.per_file}")


class _ShardFile:
    """The file of some neighbouring shards, written one shard after the other.

    Each shard has its sorted keys and then their counts, filled up to 8 bytes. Behind
    the last one stand each shard's first place, number of keys and bytes per count.
    The file gets its name when it is complete, so a repeated task does no harm.
    """

    def __init__(self, layout: Layout, path: str):
        self.path, self.part = path, f"{path}.{uuid.uuid4().hex}"
        self.file = open(self.part, "wb")
        self.index = np.zeros((layout.per_file, 3), np.int64)

    def add(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        self.index[shard % len(self.index)] = self.file.tell() // 8, len(keys), counts.nbytes // max(len(keys), 1)
        self.file.write(keys.tobytes())
        self.file.write(counts.tobytes() + bytes(-counts.nbytes % 8))

    def close(self) -> None:
        with self.file:
            self.file.write(self.index.tobytes())
        os.replace(self.part, self.path)


@lru_cache(maxsize=512)
def _mapped(path: str) -> np.ndarray | None:
    return np.memmap(path, np.int64, "r") if os.path.exists(path) else None


def _stored(layout: Layout, kind: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a shard and their ``width`` counts each."""
    whole = _mapped(layout.path(kind, shard))
    if whole is None:
        return np.zeros(0, np.uint64), np.zeros((0, width), np.int64)
    start, n, size = whole[len(whole) - 3 * layout.per_file :].reshape(-1, 3)[shard % layout.per_file].tolist()
    counts = whole[start + n :].view(np.uint8)[: n * size]
    return whole[start : start + n].view(np.uint64), counts.view(f"u{max(size // width, 1)}").reshape(n, width)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + word)


def _look_up(layout: Layout, kind: str, shard: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Stored counts of each key, zeros for unknown ones."""
    out = np.zeros((len(keys), width), np.int64)
    order = np.lexsort((keys, shard))
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        rows = order[a:b]
        stored, counts = _stored(layout, kind, int(shard[rows[0]]), width)
        if not len(stored):
            continue
        at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
        known = stored[at] == keys[rows]
        out[rows[known]] = counts[at[known]]
    return out


def _discounts(totals: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(totals.astype(float), 1e-9)
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *(np.clip(k - (k + 1) * y * b / a, 0.0, k) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def _send_pairs(layout: Layout, unit: int, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return _blocks(layout.of_pairs(before, word) // unit, _pack_pairs, [before, word, count])


def _send_words(layout: Layout, unit: int, names: np.ndarray, *sums: np.ndarray) -> pa.RecordBatch:
    return _blocks(layout.of_words(names) // unit, lambda *columns: _pack(list(columns)), [names, *sums])


#: For pairs and for words: how to read a block, how many of its columns are keys, and how to send it on.
_KINDS = {"pairs": (_unpack_pairs, 2, _send_pairs), "words": (_unpack, 1, _send_words)}


def _forward(batches: Iterator[pa.RecordBatch], kind: str, layout: Layout, unit: int, at_once: int) -> Iterator[pa.RecordBatch]:
    """Merge blocks meant for neighbouring shards and send them on, ``unit`` shards to a block."""
    unpack, keys, send = _KINDS[kind]
    held: list = []
    size = 0

    def flush() -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        names, sums = _sum_by(columns[:keys], columns[keys:])
        return send(layout, unit, *names, *sums)

    for batch in batches:
        for row in range(batch.num_rows):
            if batch["shard"][row].as_py() < 0:
                yield batch.slice(row, 1)
                continue
            held.append(unpack(batch["block"][row].as_py()))
            size += len(held[-1][0])
            if size >= at_once:
                yield flush()
                held.clear()
                size = 0
    if held:
        yield flush()


def _first_unit(shards: int, fan_out: int) -> int:
    unit = 1
    while unit * fan_out < shards:
        unit *= fan_out
    return unit


def _deliver(blocks: DataFrame, kind: str, layout: Layout, fan_out: int, at_once: int) -> DataFrame:
    """Bring blocks to their shards in steps.

    A task that sent its pairs to every shard at once would make ever smaller
    blocks as the number of shards grows. So it sends them to at most ``fan_out``
    ranges of shards, whose tasks merge what arrives and send it on in turn.
    """
    unit = _first_unit(layout.shards, fan_out)
    while unit > 1:
        unit //= fan_out

        def forward(batches: Iterator[pa.RecordBatch], unit: int = unit) -> Iterator[pa.RecordBatch]:
            return _forward(batches, kind, layout, unit, at_once)

        blocks = blocks.repartition("shard").mapInArrow(forward, blocks.schema)
    return blocks


@dataclass(frozen=True)
class Model:
    """Totals of the training texts; the counts themselves lie in ``layout.folder``."""

    layout: Layout
    tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_total: int
    word_left: float

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, add-one score and model score (both log10)."""
        token, first = tokens(column)
        before = contexts(token)
        names, at = np.unique(np.concatenate([[END], token]), return_inverse=True)
        word = _look_up(self.layout, "words", self.layout.of_words(names), names, len(WORD_COUNTS))
        count, seen_after, *_ = word[at[1:]].T
        _, _, followed, once, twice, more = word[at[:-1]].T
        pairs = _look_up(self.layout, "pairs", self.layout.of_pairs(before, token), _pair_keys(before, token), 1)[:, 0]

        share = (seen_after - self.word_discounts[np.minimum(seen_after, 3)]) / max(self.word_total, 1)
        chance = np.maximum(share, 0) + self.word_left / (self.vocabulary + 1)
        left = np.column_stack([once, twice, more]) @ self.pair_discounts[1:]
        direct = np.maximum(pairs - self.pair_discounts[np.minimum(pairs, 3)], 0)
        chance = np.where(followed > 0, (direct + left * chance) / np.maximum(followed, 1), chance)

        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        base = np.log10((count + 1) / (self.tokens + self.vocabulary + 1))
        n = len(first) - 1
        return {
            "n_tokens": np.diff(first),
            "n_known": np.bincount(owner[count > 0], minlength=n),
            "base_score": np.bincount(owner, base, n),
            "score": np.bincount(owner, np.log10(chance), n),
        }


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            yield batch["text"].slice(start, 512)


def _count_pairs(batches: Iterator[pa.RecordBatch], layout: Layout, unit: int, at_once: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        token = np.concatenate(held)
        (before, word), (count,) = _sum_by([contexts(token), token], [np.ones(len(token), np.int64)])
        return _send_pairs(layout, unit, before, word, count)

    for part in _parts(batches):
        held.append(tokens(part)[0])
        if sum(map(len, held)) >= at_once:
            yield flush()
            held.clear()
    if held:
        yield flush()


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The blocks of each shard, from rows sorted by shard; blocks of totals one by one."""
    rows = ((shard.as_py(), block.as_py()) for batch in batches for shard, block in zip(batch["shard"], batch["block"]))
    for shard, group in groupby(rows, key=itemgetter(0)):
        if shard < 0:
            yield from ((shard, [block]) for _, block in group)
        else:
            yield shard, [block for _, block in group]


def _store(batches: Iterator[pa.RecordBatch], layout: Layout, kind: str, merge) -> Iterator[pa.RecordBatch]:
    """Merge the blocks of one shard after the other, store them and pass on what ``merge`` says about them."""
    file = None
    for shard, blocks in _by_shard(batches):
        keys, counts, found = merge(shard, blocks)
        yield from found
        if shard < 0:
            continue
        path = layout.path(kind, shard)
        if file is not None and file.path != path:
            file.close()
            file = None
        file = file or _ShardFile(layout, path)
        file.add(shard, keys, counts)
    if file is not None:
        file.close()


def _merge_pairs(shard: int, blocks: list[bytes], layout: Layout, unit: int) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    """The pairs of a shard, and blocks with what they say about words."""
    parts = [_unpack_pairs(block) for block in blocks]
    (before, word), (count,) = _sum_by(
        [np.concatenate([p[k] for p in parts]) for k in (0, 1)], [np.concatenate([p[2] for p in parts])]
    )
    keys = _pair_keys(before, word)
    order = np.argsort(keys)
    small = np.uint8 if count.max() < 256 else np.uint32 if count.max() < 1 << 32 else np.uint64

    of = np.array([(count == k).sum() for k in (1, 2, 3, 4)])
    zero, one = np.zeros_like(count), np.ones_like(count)
    words, columns = _sum_by([word], [count, one])
    firsts, after = _sum_by([before], [count, count == 1, count == 2, count > 2])
    fill = [[*columns, *[zero[: len(words[0])]] * 4], [*[zero[: len(firsts[0])]] * 2, *(c.astype(np.int64) for c in after)]]
    (names,), sums = _sum_by([np.concatenate([words[0], firsts[0]])], [np.concatenate(c) for c in zip(*fill)])
    # Totals go under negative numbers, which spread them over tasks as well.
    totals = pa.record_batch([pa.array([-1 - shard], pa.int32()), pa.array([_pack([of])], pa.binary())], names=["shard", "block"])
    return keys[order], count[order].astype(small), [_send_words(layout, unit, names, *sums), totals]


def _merge_words(shard: int, blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]:
    """The counts of a shard of words, and their totals."""
    parts = [_unpack(block) for block in blocks]
    if shard < 0:
        of = np.sum([p[0] for p in parts], axis=0).tolist()
        return _NONE, _NONE, [pa.record_batch({"pairs": [of], "words": [[0] * 4], "sums": [[0] * 3]}, schema=_TOTALS)]
    (names,), sums = _sum_by(
        [np.concatenate([p[0] for p in parts])],
        [np.concatenate([p[k] for p in parts]).astype(np.int64) for k in range(1, len(WORD_COUNTS) + 1)],
    )
    of = [int((sums[1] == k).sum()) for k in (1, 2, 3, 4)]
    totals = {"pairs": [[0] * 4], "words": [of], "sums": [[int(sums[0].sum()), len(names), int(sums[1].sum())]]}
    return names, np.column_stack(sums), [pa.record_batch(totals, schema=_TOTALS)]


_NONE = np.zeros(0, np.uint64)
_TOTALS = pa.schema([(name, pa.list_(pa.int64())) for name in ("pairs", "words", "sums")])


def _frequent(docs: DataFrame, shards: int, share: float) -> np.ndarray:
    """Words that make up over a quarter of a shard in a sample of the texts (at most four times ``shards``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            names, counts = np.unique(tokens(part)[0], return_counts=True)
            yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(counts)], names=["word", "n"])

    words = docs.sample(share, seed=1).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    rows = words.where(F.col("n") * 4 * shards > total).select("word").collect()
    return np.array([*(r.word for r in rows), END.view(np.int64)], np.int64).view(np.uint64)


def _shared_folder(docs: DataFrame) -> str:
    path = scratch_path(docs.sparkSession, "language-model").removeprefix("file://").removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{path}: the model is mapped into memory, so its folder must be mounted on every machine")
    os.makedirs(path)
    return path


def train(
    docs: DataFrame,
    folder: str | None = None,
    shard_bytes: int = 16 << 20,
    sample: float = 0.01,
    pairs_at_once: int = 1_000_000,
    fan_out: int = 1024,
    max_files: int = 8192,
) -> Model:
    """Count the texts of ``docs`` and store the model in ``folder``.

    The folder must be mounted under the same path on all machines; without
    one, a new folder below ``spark.checkpoint.dir`` is used. ``shard_bytes`` is
    the text that feeds one shard, ``pairs_at_once`` what a task holds before it
    sends a block to each of up to ``fan_out`` ranges of shards. Pairs and words lie in
    up to ``max_files`` files each. ``sample`` only decides how frequent words are
    spread, not what is counted. Null texts count as empty: an END alone.
    """
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(4, size // shard_bytes)
    unit = _first_unit(shards, fan_out)
    layout = Layout(folder or _shared_folder(docs), shards, -(-shards // max_files), _frequent(texts, shards, sample))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_pairs(batches, layout, unit, pairs_at_once)

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _store(batches, layout, "pairs", partial(_merge_pairs, layout=layout, unit=unit))

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _store(batches, layout, "words", _merge_words)

    def by_file(sent: DataFrame) -> DataFrame:
        return sent.repartition(F.floor(F.col("shard") / layout.per_file)).sortWithinPartitions("shard")

    blocks = "shard int, block binary"
    pairs = _deliver(texts.mapInArrow(count_pairs, blocks), "pairs", layout, fan_out, pairs_at_once)
    words = _deliver(by_file(pairs).mapInArrow(store_pairs, blocks), "words", layout, fan_out, pairs_at_once)
    totals = (
        by_file(words)
        .mapInArrow(store_words, "pairs array<long>, words array<long>, sums array<long>")
        .select(*(F.sum(F.get(c, F.lit(i))).alias(f"{c}{i}") for c, n in (("pairs", 4), ("words", 4), ("sums", 3)) for i in range(n)))
        .first()
    )
    numbers = np.array([x or 0 for x in totals])
    word_discounts = _discounts(numbers[4:8])
    count, vocabulary, pairs = map(int, numbers[8:])
    once, twice = numbers[4:6]
    taken = float(word_discounts[1:] @ [once, twice, vocabulary - once - twice])
    left = taken / pairs if pairs else 1.0
    return Model(layout, count, vocabulary, _discounts(numbers[:4]), word_discounts, pairs, left)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the words and the END of a text; a text's
    perplexity is ``10 ** (-score / n_tokens)``. ``base_score`` uses single words
    with one added to each count. Null texts count as empty; repeated rows give
    repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = model.score(part["text"])
                yield pa.record_batch([part["doc_id"], *map(pa.array, found.values())], names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
