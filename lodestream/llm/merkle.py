"""Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. Leaves are numbered in order within their group, and each
level of a group's tree is made from the one below it by joins of the level with
itself: the first node of every run looks up its siblings by their computed
numbers and emits the hash of the run as the parent. The last nodes of all groups
are the leaves of one more tree, whose last node is the root.

A proof is the way from a leaf to the root: at each level the hashes before and
behind the node's own. It is handed down from the top, one run at a time, so that
the long lists are never sorted by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestream.session import stage_table

FANOUT = 8


def sha256(text: Column) -> Column:
    """Lower-case hex digest of a text's UTF-8 bytes."""
    return F.sha2(text, 256)


def leaf(*values: Column) -> Column:
    """Digest of one row: every value with its length in bytes before it, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, the place of each row in its ``tree`` from 0, and ``n``, the number of rows there.

    Rows are cut into ranges of about equal size wherever a tree ends, and each
    range is numbered by itself, so one large tree is shared by many tasks. Equal
    rows stand next to each other.
    """
    rows = stage_table(rows.withColumn("_row", F.monotonically_increasing_id()), "merkle-rows")
    order = [*order, "_row"]
    ranged = stage_table(rows.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()), "merkle-ranges")
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_count"))
    shifts = counts.select(
        "tree", "_range", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_shift"), F.sum("_count").over(Window.partitionBy("tree")).alias("n")
    )
    place = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    placed = ranged.withColumn("_place", place).join(shifts, ["tree", "_range"])
    return placed.withColumn("index", F.col("_shift") + F.col("_place")).drop("_row", "_range", "_place", "_shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """Runs of siblings: ``tree``, ``first`` (number of the first node), ``digests`` in order, and ``n``."""
    slot = F.col("index") % FANOUT
    runs = nodes.where(slot == 0).select("tree", F.col("index").alias("first"), "n", F.col("digest").alias("d0"))
    for i in range(1, FANOUT):
        siblings = nodes.where(slot == i).select("tree", (F.col("index") - i).alias("first"), F.col("digest").alias(f"d{i}"))
        runs = runs.join(siblings, ["tree", "first"], "left")
    return runs.select("tree", "first", "n", F.array_compact(F.array(*(f"d{i}" for i in range(FANOUT)))).alias("digests"))


@dataclass
class Tree:
    """``levels`` of runs from the leaves up, and ``tops``: the last ``digest`` of each ``tree``."""

    levels: list[DataFrame]
    tops: DataFrame


def build(nodes: DataFrame) -> Tree:
    """Trees over ``nodes`` (``tree``, ``index``, ``n``, ``digest``); a single node is its own top."""
    levels, tops = [], [nodes.where("n = 1")]
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        runs = stage_table(_runs(nodes.where("n > 1")), "merkle-runs")
        levels.append(runs)
        nodes = runs.select(
            "tree",
            (F.col("first") / FANOUT).cast("long").alias("index"),
            F.ceil(F.col("n") / FANOUT).alias("n"),
            sha256(F.array_join("digests", "")).alias("digest"),
        )
        tops.append(nodes.where("n = 1"))
        most = -(-most // FANOUT)
    return Tree(levels, reduce(DataFrame.unionByName, (t.select("tree", "digest") for t in tops)))


def _step(index: str) -> Column:
    """The digests before and behind node ``index`` in its run."""
    return F.expr(f"""named_struct('before', array_join(slice(digests, 1, cast({index} - first as int)), ''),
        'behind', array_join(slice(digests, cast({index} - first as int) + 2, {FANOUT}), ''))""")


def _with_proofs(nodes: DataFrame, tree: Tree, above: DataFrame) -> DataFrame:
    """``nodes`` (with ``tree``, ``index``, ``n``) with ``proof`` and the other columns of ``above``.

    ``above`` has a ``proof`` for each ``tree``: the way from its top on.
    """
    extra = [c for c in above.columns if c not in ("tree", "proof")]

    def joined(below: DataFrame, place: str, single: str, runs: DataFrame | None) -> DataFrame:
        """``below`` with the way up from its node ``place``; ``single``: that node is its tree's top."""
        alone = below.where(single).join(above, "tree")
        if runs is None:
            return alone
        runs = runs.select("tree", "first", "digests", F.col("proof").alias("_up"), *extra)
        found = below.where(f"not ({single})").withColumn("first", F.expr(f"{place} - {place} % {FANOUT}")).join(runs, ["tree", "first"])
        found = found.withColumn("proof", F.concat(F.array(_step(place)), "_up"))
        return alone.unionByName(found.select(*alone.columns))

    upper = None
    for runs in reversed(tree.levels):
        below = runs.select("tree", F.col("first").alias("_first"), "n", F.col("digests").alias("_digests"), F.expr(f"first div {FANOUT}").alias("_up_index"))
        upper = joined(below, "_up_index", f"n <= {FANOUT}", upper).select(
            "tree", F.col("_first").alias("first"), F.col("_digests").alias("digests"), "proof", *extra
        )
    return joined(nodes, "index", "n = 1", upper)


def manifest(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that carry their ``digest``.

    Rows with equal ``group`` form one tree, ordered by ``order`` (null first).
    While a tree has several nodes, every 8 consecutive ones are hashed to one;
    what remains is the group's ``subroot``. The subroots, ordered by group (null
    first, then by UTF-8 bytes), lead to ``root`` in the same way. ``proof`` lists
    the digests ``before`` and ``behind`` the row's own node, level by level.

    Repeated rows are leaves of their own. An empty table gives an empty result.
    All columns stay; one that already has the name of a result is replaced.
    """
    results = ("subroot", "root", "proof")
    kept = rows.drop(*results)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = numbered(
        kept.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(digest).alias("digest"), *(F.col(c).alias(f"order{i}") for i, c in enumerate(order))),
        [*(f"order{i}" for i in range(len(order))), "digest"],
    )
    leaves = stage_table(leaves.select("row", "tree", "index", "n", "digest"), "merkle-leaves")
    groups = build(leaves.select("tree", "index", "n", "digest"))
    tops = groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = stage_table(numbered(tops, ["name"]), "merkle-tops")
    whole = build(tops.select("tree", "index", "n", "digest"))
    step = "array<struct<before: string, behind: string>>"
    root = whole.tops.select("tree", F.col("digest").alias("root"), F.array().cast(step).alias("proof"))
    above = _with_proofs(tops, whole, root).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    proven = _with_proofs(leaves.select("row", "tree", "index", "n"), groups, stage_table(above, "merkle-subroots"))
    return proven.select("row.*", *results)


def siblings(proof: str = "proof") -> Column:
    """All digests of a proof, joined in order."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s.before, s.behind)), "")


def recomputed_root(digest: Column, proof: str = "proof") -> Column:
    """The root that follows from a row's digest and its proof; equals ``root`` unless the row was changed."""
    return F.aggregate(proof, digest, lambda own, s: sha256(F.concat(s.before, own, s.behind)))
