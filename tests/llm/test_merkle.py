"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lodestream.llm import merkle


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def top_and_proofs(nodes: list[str]) -> tuple[str, list[str]]:
    """The last node, and for each first one its siblings on the way there."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                others = "".join(nodes[j] for j in run if j != node)
                for owner in owners[node]:
                    proofs[owner] += others
        owners = [[o for j in run for o in owners[j]] for run in runs]
        nodes = [h("".join(nodes[j] for j in run)) for run in runs]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> dict:
    """Per row (group, id, digest): its subroot, the root and its siblings."""
    names = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        members = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[name] = (members, *top_and_proofs([r[2] for r in members]))
    root, upper = top_and_proofs([trees[name][1] for name in names])
    return {row: (top, root, proof + up) for (members, top, proofs), up in zip(trees.values(), upper) for row, proof in zip(members, proofs)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1, "": 9}, {"en": 600, "de": 65, "fr": 64, "é": 2, "z": 1}, {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(g, i * 3 % 601, h(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(*r, "old") for r in rows], "lang string, doc_id long, leaf string, tree string").repartition(5)
    found = merkle.manifest(df, "lang", ["doc_id"]).withColumn("siblings", merkle.siblings())
    found = found.withColumn("again", merkle.recomputed_root(F.col("leaf"))).withColumn("changed", merkle.recomputed_root(F.lit("x")))
    expected = plain(rows)
    out = found.collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.subroot, r.root, r.siblings) == expected[r.lang, r.doc_id, r.leaf]
        assert r.again == r.root and (r.changed != r.root) and r.tree == "old"


def test_repeated_rows_and_missing_ids(spark):
    rows = [("en", None, h("a"))] * 12 + [("en", 3, h("b"))] * 2 + [(None, None, h("a"))]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    found = merkle.manifest(df, "lang", ["doc_id"]).collect()
    expected = plain(rows)
    assert len(found) == len(rows) and {r.root for r in found} == {root for _, root, _ in expected.values()}


def test_leaf_tells_null_from_empty(spark):
    df = spark.createDataFrame([(None, "é"), (12, ""), (12, None)], "id int, text string").select(merkle.leaf(F.col("id"), F.col("text")).alias("leaf"))
    assert [r.leaf for r in df.collect()] == [h("-2:é"), h("2:120:"), h("2:12-")]


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string"), "lang", ["doc_id"]).collect() == []
