"""Resuming batch enrichment from saved tenant state.

A run that stops at a cut saves the tenant lookup (one image per tenant id,
as of the cut). The next run reads only records after the cut plus that
state: the saved images enter the as-of join as table rows positioned before
every later record, so each later customer sees exactly what a full replay
would have shown it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.asof import DEFAULT_BUCKET_SECONDS
from ..operators.cdc import kept_images
from . import enrich as E


def save_state(lookup: DataFrame, path: str) -> None:
    """Write the tenant lookup at the cut as a new table version."""
    lookup.write.mode("errorifexists").parquet(path)


def resume_join(
    state: DataFrame,
    cut: Column,
    later_images: DataFrame,
    later_decoded_customers: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """As-of joined customers for the records after ``cut``, starting from ``state``.

    ``later_images`` are the kept images of the tenant changes after the cut.

    Every later record has a timestamp after the cut, so the saved images,
    placed at the cut itself, precede all of them in merge order.
    """
    seeded = state.select(
        F.col("last_partition").alias("partition"),
        F.col("last_offset").alias("offset"),
        cut.cast("timestamp").alias("timestamp"),
        F.col("last_op").alias("op"),
        "tenant_id",
        "name",
        "created_at",
    )
    images = seeded.unionByName(later_images)
    return E.as_of_join(E.customers_keyed(later_decoded_customers), images, bucket_seconds)


def resume(
    state: DataFrame,
    cut: Column,
    later_changes: DataFrame,
    later_decoded_customers: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Enrichment rows for the records after ``cut`` (see ``resume_join``)."""
    return E.route(resume_join(state, cut, kept_images(later_changes), later_decoded_customers, bucket_seconds))
