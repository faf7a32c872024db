"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestream.session import stage_table


def follow_to_roots(parents: DataFrame) -> DataFrame:
    """Replace each node's parent by the last node on its way up (doubling the steps each time)."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        stepped = stage_table(
            parents.join(up, "parent", "left").select(
                "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")
            ),
            "component-parents",
        )
        parents = stepped.select("node", "parent")
        if not stepped.where("moved").take(1):
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges``.

    ``edges`` has the long columns ``a`` and ``b``. Each round hangs every node
    below its smallest neighbour, follows those parents to their roots and
    keeps the edges between different roots, until none is left. Work tables
    lie in the shared checkpoint folder, so a lost executor costs one step.
    """
    edges = stage_table(edges.where("a <> b").select("a", "b"), "component-edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while edges.take(1):
        parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("parent"))
        roots = follow_to_roots(parents)
        moved = roots.select(F.col("node").alias("component"), "parent")
        labels = stage_table(
            labels.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component")),
            "component-labels",
        )
        left, right = (roots.select(F.col("node").alias(x), F.col("parent").alias(f"root_{x}")) for x in "ab")
        edges = stage_table(
            edges.join(left, "a", "left")
            .join(right, "b", "left")
            .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
            .where("a <> b")
            .distinct(),
            "component-edges",
        )
    return labels
