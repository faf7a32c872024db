"""Enriched records for tenants that arrived late or were renamed.

The enrichment gives a customer the tenant name known when its record arrives, and
never returns to it. This job publishes the customer again under each new name
that its tenant takes while the customer belongs to it.

Comparing every new name of a tenant with every record of its customers would
cost their product. Instead the new names of a tenant are numbered, and two as-of
lookups per record tell which number was reached when it arrived and when the
customer's next record did. The numbers between them are the names to publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.protobuf import RegisteredSchema
from ..functions.text import is_blank
from ..operators.asof import ROWS_PER_BUCKET, asof_left_join, carry_forward, with_time_bucket
from ..schemas import ENRICHED_TOPIC, OUTPUT_KEY_SCOPE
from ..session import stage_table
from .runs import write_topics


def _position():
    return F.struct(F.unix_micros("timestamp").alias("ts"), F.col("partition"), F.col("offset"))


def new_names(images: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The tenant images that bring a name, neither blank nor that of the image before, numbered per tenant from 1."""
    rows = images.select("tenant_id", "name", "timestamp", "partition", "offset")
    rows = with_time_bucket(rows, "tenant_id", "timestamp", "bucket", rows_per_bucket=rows_per_bucket)
    followed = carry_forward(rows, ["tenant_id"], _position(), F.col("bucket"), F.struct("name"), "before", strict=True)
    # Without an image before, ``before.name`` is null, which no name kept here equals.
    new = followed.where(~is_blank(F.col("name")) & ~F.col("name").eqNullSafe(F.col("before.name"))).drop("before")
    # Tenants that are not split have no bucket: all their names count as one.
    new = stage_table(new.withColumn("bucket", F.coalesce("bucket", F.lit(0))), "new-names")
    earlier = Window.partitionBy("tenant_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = new.groupBy("tenant_id", "bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("tenant_id", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("tenant_id", "bucket").orderBy(_position()))
    numbered = new.withColumn("place", place).join(sizes, ["tenant_id", "bucket"])
    return numbered.withColumn("number", F.col("earlier") + F.col("place")).drop("bucket", "place", "earlier")


def refreshed_customers(customers: DataFrame, images: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per new tenant name and customer that belonged to the tenant when it came.

    ``customers`` are keyed customer records. From each record until its next one, a
    customer belongs to the tenant that the record's key names. The row holds the
    customer as last received, and the place and time of the tenant change.
    """
    names = stage_table(new_names(images, rows_per_bucket), "numbered-names")
    place = ["timestamp", "partition", "offset"]
    rows = customers.select("customer_id", "customer_name", "customer_payload", F.col("key_tenant_id").alias("tenant_id"), *place)
    rows = with_time_bucket(rows, "customer_id", "timestamp", "bucket", rows_per_bucket=rows_per_bucket)
    rows = carry_forward(
        rows, ["customer_id"], _position(), F.col("bucket"), F.struct(*place), "next", strict=True, reverse=True
    ).drop("bucket")

    # Each name also tells how many its tenant takes in all: records that arrive after the last one are done.
    all_names = names.groupBy("tenant_id").agg(F.max("number").alias("last"))
    counted = names.join(all_names, "tenant_id")

    def reached(records: DataFrame, out: str) -> DataFrame:
        seen = F.struct("number", "last")
        return asof_left_join(records, counted, "tenant_id", "tenant_id", seen, out, rows_per_bucket=rows_per_bucket)

    known = reached(rows, "seen").where("seen is null or seen.number < seen.last")
    known = stage_table(known.withColumn("first", F.expr("coalesce(seen.number, 0)")).drop("seen", *place), "customers-and-names")
    left = reached(known.where("next is not null").select("*", "next.*"), "seen").drop(*place)
    left = left.withColumn("last", F.expr("coalesce(seen.number, 0)")).drop("seen")
    stayed = known.where("next is null").join(all_names, "tenant_id")
    due = left.unionByName(stayed).where("last > first").withColumn("number", F.explode(F.sequence(F.expr("first + 1"), "last")))
    return due.join(names, ["tenant_id", "number"]).select(
        F.col("partition").alias("change_partition"),
        F.col("offset").alias("change_offset"),
        F.col("timestamp").alias("changed_at"),
        "customer_id",
        "customer_name",
        "tenant_id",
        F.col("name").alias("tenant_name"),
        "customer_payload",
    )


def publish_refreshed(refreshed: DataFrame, registry: dict[int, RegisteredSchema], out_root: str, run: int = 1) -> None:
    """Add ``refreshed_customers`` to the enriched topic under ``out_root``.

    Their source position is that of the tenant change. ``run`` must be a number that no
    other input of the topic has; started again under it, a stopped run writes only
    what is missing.
    """
    rows = refreshed.select(
        "*",
        F.lit(ENRICHED_TOPIC).alias("topic"),
        F.lit(OUTPUT_KEY_SCOPE).alias("key_scope"),
        F.col("customer_id").alias("key_entity_id"),
        F.col("tenant_id").alias("key_tenant_id"),
        F.col("change_partition").alias("source_partition"),
        F.col("change_offset").alias("source_offset"),
    )
    write_topics(rows, registry, out_root, run)
