"""Shards of equal size that keep documents with equal texts together.

Groups of equal texts are dealt out whole, the largest first, each to the shard
with the least room that can hold it. A group that fits nowhere is cut into as
few parts as the room allows. Single documents are the smallest groups, so they
fill every shard up to its quota, and the numbers of documents differ by one at
most whatever the groups look like.

What goes where follows from the number of groups of each size alone. That is a
short list even for large inputs, so it is worked out on the driver. All other
steps are DataFrame operations over ids and hashes; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestream.session import stage_table


def numbered(
    rows: DataFrame,
    group: Column,
    out: str,
    by: tuple[str, ...] = ("doc_id", "text_key"),
    rows_per_bucket: int = 1_000_000,
    copies_per_range: int = 100_000,
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in an order set by the columns ``by``.

    Rows are numbered inside hash buckets of bounded size and shifted by a
    running count of the buckets, so no task sees a whole group. Fully repeated
    rows are numbered as one and written out again in ranges of bounded size.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, rows.count() // rows_per_bucket)
    cut = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    cut = cut.withColumn("_group", group).withColumn("_bucket", F.pmod(F.xxhash64(*by), F.lit(buckets)))

    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    counts = cut.groupBy("_group", "_bucket").agg(F.sum("_copies").alias("_n"))
    shift = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_group").orderBy("_bucket"))), F.lit(0))
    place = F.coalesce(F.sum("_copies").over(before(Window.partitionBy("_group", "_bucket").orderBy(*by))), F.lit(0))
    ranges = (
        cut.withColumn("_place", place)
        .join(counts.select("_group", "_bucket", shift.alias("_shift")), ["_group", "_bucket"])
        .withColumn("_from", F.explode(F.expr(f"sequence(0L, _copies - 1, {copies_per_range}L)")))
    )
    many = F.col("_copies") > copies_per_range
    spread = ranges.where(many).repartition(partitions, "_from", *by)
    each = F.explode(F.expr(f"sequence(_from, least(_from + {copies_per_range}L, _copies) - 1)"))
    numbers = ranges.where(~many).unionByName(spread).withColumn("_copy", each)
    return numbers.select(*rows.columns, (F.col("_shift") + F.col("_place") + F.col("_copy")).cast("long").alias(out))


def deal(groups: dict[int, int], quotas: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Deal out groups of rows (``groups``: size to number of groups) until all quotas are full.

    The first list has ``size``, ``ends``, ``goals``: of the groups of that size,
    those numbered below ``ends[0]`` go to shard ``goals[0]``, the next ones below
    ``ends[1]`` to ``goals[1]``, and so on. The second list has the groups that fit
    into no shard: ``size``, the group's number, and the same two lists for its rows.
    """
    room, whole, cut = list(quotas), [], []

    def fill(order: list[int], count: int, size: int) -> tuple[list[int], list[int]]:
        ends, goals, done = [], [], 0
        for shard in order:
            if take := min(room[shard] // size, count - done):
                room[shard] -= take * size
                done += take
                ends.append(done)
                goals.append(shard)
        return ends, goals

    for size in sorted(groups, reverse=True):
        ends, goals = fill(sorted(range(len(room)), key=room.__getitem__), groups[size], size)
        whole.append((size, ends, goals))
        for number in range(ends[-1] if ends else 0, groups[size]):
            cut.append((size, number, *fill(sorted(range(len(room)), key=room.__getitem__, reverse=True), size, 1)))
    return whole, cut


def _goal(ends: str, goals: str) -> Column:
    """The shard for number ``turn``; null behind the last end."""
    return F.get(goals, F.size(F.filter(ends, lambda end: end <= F.col("turn"))))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (its place in the shard, from 0 without gaps). Shards
    differ by one document at most. Null texts count as empty in ``size`` and
    ``text_crc32`` and form one group; repeated rows are placed one
    by one.
    """
    nodes = stage_table(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
            F.coalesce(F.md5("text"), F.lit("")).alias("text_key"),
        ),
        "shard-nodes",
    )
    total = nodes.count()
    quotas = [total // shards + (i < total % shards) for i in range(shards)]
    groups = stage_table(nodes.groupBy("text_key").agg(F.count("*").alias("n")), "shard-groups")
    whole, cut = deal({r.n: r.groups for r in groups.groupBy("n").agg(F.count("*").alias("groups")).collect()}, quotas)
    spark = docs.sparkSession
    whole = spark.createDataFrame(whole, "n long, ends array<long>, goals array<int>")
    cut = spark.createDataFrame(cut, "n long, turn long, row_ends array<long>, row_goals array<int>")
    dealt = (
        numbered(groups, F.col("n"), "turn", by=("text_key",))
        .join(F.broadcast(whole), "n")
        .join(F.broadcast(cut), ["n", "turn"], "left")
        .select("text_key", _goal("ends", "goals").alias("shard"), "row_ends", "row_goals")
    )
    rows = stage_table(nodes.join(dealt, "text_key"), "shard-goals")
    parts = numbered(rows.where("shard is null"), F.col("text_key"), "turn").withColumn("shard", _goal("row_ends", "row_goals"))
    columns = [*nodes.columns, "shard"]
    placed = rows.where("shard is not null").select(*columns).unionByName(parts.select(*columns))
    return numbered(stage_table(placed, "shards"), F.col("shard"), "slot").drop("text_key")
