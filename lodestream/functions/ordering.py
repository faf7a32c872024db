"""Arrival order across topics.

Two topics are merged by ``(timestamp, side, partition, offset)``: a tenant
change sorts before a customer record with the same timestamp, and records of
one topic keep log order within a partition. Jobs take these columns as
arguments rather than trusting the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side codes in the merge order: table changes come first on a timestamp tie.
SIDE_TABLE = 0
SIDE_STREAM = 1


def time_bucket(ts: Column, seconds: int) -> Column:
    """Integer bucket of a timestamp, monotone in time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def merge_position(ts: Column, side: int | Column, partition: Column, offset: Column) -> Column:
    """A struct whose natural ordering is the merge order."""
    side_col = side if isinstance(side, Column) else F.lit(side)
    return F.struct(
        F.unix_micros(ts).alias("ts"),
        side_col.cast("int").alias("side"),
        partition.cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
    )
