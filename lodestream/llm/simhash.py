"""Near-duplicate groups by SimHash fingerprints.

Fingerprints link when they differ in few bits. Candidates are found by
splitting the 64 bits into blocks: with ``d`` differing bits allowed and
``d + 2`` blocks, two linked fingerprints agree in at least two blocks, so each
distinct fingerprint goes into one bucket per pair of blocks. Inside a bucket
the Hamming distances to reference fingerprints are tabulated first. By the
triangle inequality two fingerprints are at least as far apart as their
distances to any reference differ, so most pairs fall out by the largest
difference in that table, and only the rest are compared bit by bit.

A bucket returns the groups it finds, never its pairs. Large buckets are split
into parts, and every two parts meet in one task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestream.llm.components import connected_components
from lodestream.session import stage_table

REFERENCES = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of one text (0 without words), XXH64 with seed 42."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends]
    hashes = [xxh64_intdigest(joined[a : b - 1], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            found = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle) for t in part["text"]], np.uint64)
            yield pa.record_batch(
                [part["doc_id"], part["text_key"], pa.array(found.view(np.int64))], names=["doc_id", "text_key", "fingerprint"]
            )


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (the 64 bits as a signed long) of every text."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fingerprints(batches, shingle)

    return texts.mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _block_keys(bits: int) -> list[Column]:
    """One bucket key per pair of the ``bits + 2`` blocks of a fingerprint."""
    edges = [round(i * 64 / (bits + 2)) for i in range(bits + 3)]
    blocks = [
        F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    pairs = combinations(range(len(blocks)), 2)
    return [F.struct(F.lit(n).alias("pair"), blocks[i].alias("low"), blocks[j].alias("high")) for n, (i, j) in enumerate(pairs)]


def group_bucket(members: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first member that it is linked to, directly or not.

    Groups grow from one member at a time; members already in a group are not
    looked at again, so a bucket full of near copies costs little more than a
    pass over it.
    """
    values = members.view(np.uint64)
    references = values[:: max(1, len(values) // REFERENCES)][:REFERENCES]
    table = np.bitwise_count(values[:, None] ^ references[None, :]).astype(np.int8)
    group = np.full(len(values), -1)
    left = np.arange(len(values))
    while len(left):
        root, left = left[0], left[1:]
        group[root] = root
        queue = [root]
        while queue and len(left):
            at = queue.pop()
            close = np.abs(table[left] - table[at]).max(axis=1) <= bits
            close[close] = np.bitwise_count(values[left[close]] ^ values[at]) <= bits
            found = left[close]
            group[found] = root
            queue.extend(found.tolist())
            left = left[~close]
    return group


def links(distinct: DataFrame, bits: int = 3, part_rows: int = 4096) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most ``bits`` bits apart.

    ``distinct`` has each ``fingerprint`` once. The edges lead from the first
    member of a group to the others; pairs linked through them are not listed.
    """

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def group(buckets: pd.Series) -> pd.Series:
        out = []
        for members in buckets:
            members = np.sort(np.asarray(members, np.int64))
            roots = group_bucket(members, bits)
            linked = np.flatnonzero(roots != np.arange(len(members)))
            out.append([{"a": int(members[roots[i]]), "b": int(members[i])} for i in linked])
        return pd.Series(out)

    keyed = distinct.select("fingerprint", F.explode(F.array(*_block_keys(bits))).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.ceil(F.count("*") / part_rows).alias("parts"), F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    cells = (
        keyed.join(sizes.where("n > 1"), "bucket")
        .withColumn("part", part)
        .withColumn("other", other)
        .groupBy("bucket", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("col"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return cells.select(F.explode(group("members")).alias("e")).select("e.a", "e.b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``fingerprint`` (long),
    ``component_id`` (the smallest ``doc_id`` of the group), ``group_rows`` and
    ``is_first``, true for the row that stands for its group: the one with the
    smallest ``doc_id``, null last. Null and empty texts have fingerprint 0 and
    are grouped by it. Repeated rows stay, each with its group; an empty table
    gives an empty result. Only ``doc_id`` and ``text`` of ``docs`` are read.
    """
    marked = stage_table(fingerprints(docs, shingle), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    distinct = marked.groupBy("fingerprint").agg(F.min(row).alias("first"), F.count("*").alias("n"))
    joined = connected_components(links(distinct.select("fingerprint"), bits))
    grouped = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    groups = grouped.groupBy("component").agg(F.min("first").alias("head"), F.sum("n").alias("group_rows"))
    named = grouped.join(groups, "component").select("fingerprint", "head", "group_rows")
    return marked.join(named, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        "group_rows",
        (row == F.col("head")).alias("is_first"),
    )


def drop_copies(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays. Rows are told apart by id and
    text, so a null id, or one id on different texts, loses no group; of rows that
    repeat both, one stays. Only texts that stand for a group are shuffled.
    """
    groups = near_duplicates(docs, shingle, bits).where("group_rows > 1")
    groups = stage_table(groups.groupBy("doc_id", "text_key").agg(F.first("is_first").alias("is_first")), "copies")
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    alone = keyed.join(groups, same, "left_anti")
    first = keyed.join(groups.where("is_first"), same, "left_semi").dropDuplicates(["id", "key"])
    return alone.unionByName(first).select("row.*")
