"""Operational reports over the enrichment: lag, replays and daily volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import SIDE_STREAM, SIDE_TABLE, merge_position
from ..functions.text import is_blank
from ..operators.asof import DEFAULT_BUCKET_SECONDS, carry_forward, with_time_bucket
from ..operators.cdc import versions
from ..schemas import DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from ..session import stage_table


def tenant_change_lag(
    images: DataFrame, customers: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """How long each kept tenant change waited until a customer record saw it.

    For each change, ``first_seen_at`` is the timestamp of the first customer
    record of that tenant after it in merge order and before the tenant's next
    change; null when no customer saw this version. ``lag_seconds`` is the
    difference. Both the next customer and the next change come from one
    backward fill over the union of both sides, split by (tenant, time bucket).
    """
    t = images.select(
        F.col("tenant_id").alias("_key"), "timestamp", "partition", "offset",
        F.lit(SIDE_TABLE).alias("_side"), F.col("timestamp").alias("_change_ts"),
    )
    c = customers.select(
        F.col("join_key").alias("_key"), "timestamp", "partition", "offset",
        F.lit(SIDE_STREAM).alias("_side"), F.col("timestamp").alias("_cust_ts"),
    )
    u = with_time_bucket(
        t.unionByName(c, allowMissingColumns=True), "_key", "timestamp", "_bucket", bucket_seconds
    )
    order = merge_position(F.col("timestamp"), F.col("_side"), F.col("partition"), F.col("offset"))
    # Next customer and next change after each change, in one backward pass.
    next_change = carry_forward(
        u, ["_key"], order, F.col("_bucket"),
        {"_next_cust": F.col("_cust_ts"), "_next_change": F.col("_change_ts")},
        target=F.col("_side") == SIDE_TABLE, strict=True, reverse=True,
    )
    # A customer at the same timestamp as the next change sorts after it.
    seen = F.col("_next_cust").isNotNull() & (
        F.col("_next_change").isNull() | (F.col("_next_cust") < F.col("_next_change"))
    )
    first_seen = F.when(seen, F.col("_next_cust"))
    return next_change.select(
        "partition",
        "offset",
        F.col("_key").alias("tenant_id"),
        F.col("timestamp").alias("changed_at"),
        first_seen.alias("first_seen_at"),
        ((F.unix_micros(first_seen) - F.unix_micros("timestamp")) / F.lit(1_000_000)).alias("lag_seconds"),
    )


def dead_letter_replay(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Dead letters checked against the final lookup: would they enrich now?"""
    final = lookup.select(F.col("tenant_id").alias("key_tenant_id"), F.col("name").alias("final_tenant_name"))
    dead = enriched.where(F.col("topic") == DEAD_LETTER_TOPIC)
    j = dead.join(final, "key_tenant_id", "left")
    return j.select(
        "source_partition",
        "source_offset",
        "key_tenant_id",
        "customer_id",
        "final_tenant_name",
        (F.col("final_tenant_name").isNotNull() & ~is_blank(F.col("final_tenant_name"))).alias("would_enrich"),
    )


def _utc_day(timestamp: str) -> Column:
    """The UTC calendar day, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def dead_letter_trend(dead_letters: DataFrame) -> DataFrame:
    """Per UTC day and reason: dead letters and the distinct tenants that they asked for."""
    return dead_letters.groupBy(_utc_day("timestamp").alias("day"), "reason").agg(
        F.count("*").alias("dead_letters"), F.countDistinct("key_tenant_id").alias("tenants")
    )


def daily_stats(enriched: DataFrame) -> DataFrame:
    """Per requested tenant and UTC day: enriched, dead-lettered, distinct customers."""
    return (
        enriched.groupBy(F.col("key_tenant_id").alias("tenant_id"), _utc_day("timestamp").alias("day"))
        .agg(
            F.count(F.when(F.col("topic") == ENRICHED_TOPIC, 1)).alias("enriched"),
            F.count(F.when(F.col("topic") == DEAD_LETTER_TOPIC, 1)).alias("dead_letters"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def tenant_name_history(images: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per tenant id: versions, renames, blank-name versions, longest blank period.

    Versions are the kept images in ``(timestamp, partition, offset)`` order.
    A rename is a version whose name differs from the previous version's
    (null counts as a value). ``longest_blank_seconds`` is the longest time a
    version with a null or blank name stayed current before the next version
    (null when no such version was ever replaced).
    """
    # The history feeds every branch of the next fill; it is small, so it is
    # written once rather than recomputed per branch.
    history = stage_table(versions(images, bucket_seconds), "tenant-versions")
    pos = F.struct(F.unix_micros("valid_from").alias("ts"), F.col("partition"), F.col("offset"))
    with_prev = carry_forward(
        with_time_bucket(history, "tenant_id", "valid_from", "_bucket", bucket_seconds), ["tenant_id"], pos,
        F.col("_bucket"),
        F.struct(F.col("name").alias("name")), "_prev", strict=True,
    )
    blank = is_blank(F.col("name"))
    renamed = F.col("_prev").isNotNull() & ~F.col("_prev.name").eqNullSafe(F.col("name"))
    blank_seconds = F.when(
        blank & F.col("valid_to").isNotNull(),
        (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(1_000_000),
    )
    return with_prev.groupBy("tenant_id").agg(
        F.count("*").alias("versions"),
        F.count(F.when(renamed, 1)).alias("renames"),
        F.count(F.when(blank, 1)).alias("blank_versions"),
        F.max(blank_seconds).alias("longest_blank_seconds"),
        F.min("valid_from").alias("first_seen"),
        F.max("valid_from").alias("last_seen"),
    )
