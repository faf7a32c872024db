"""Reports over customers and tenants: directory, stays, deletions, churn and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.envelope import decode_envelopes, iso_timestamp
from ..operators import cdc
from ..operators.asof import asof_left_join, carry_forward, with_time_bucket
from ..schemas import ENRICHED_TOPIC
from .enrich import route
from .publish import DEFAULT_INCLUDE, captured_image, table_filter


def _position():
    return F.struct(F.unix_micros("timestamp").alias("ts"), F.col("partition"), F.col("offset"))


def customer_directory(customers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each customer's latest record, with its tenant as the lookup has it now.

    ``customers`` are keyed customer records. ``tenant_name`` and
    ``tenant_deleted`` are null when the lookup lacks the tenant.
    """
    last = customers.groupBy("customer_id").agg(
        F.max_by(F.struct("customer_name", F.col("key_tenant_id").alias("tenant_id"), "timestamp"), _position()).alias("r")
    )
    tenants = lookup.select("tenant_id", F.col("name").alias("tenant_name"), F.coalesce(F.col("last_op") == "d", F.lit(False)).alias("tenant_deleted"))
    rows = last.select("customer_id", "r.customer_name", "r.tenant_id", F.col("r.timestamp").alias("last_seen"))
    return rows.join(tenants, "tenant_id", "left").select(
        "customer_id", "customer_name", "tenant_id", "tenant_name", "tenant_deleted", "last_seen"
    )


def _periods(customers: DataFrame, same: list[str], number: str) -> DataFrame:
    """One row per unbroken run of a customer's records that agree in the columns ``same``.

    Two fills split by time bucket find where each run begins and to which one
    a record belongs, so a customer with very many records is spread over tasks.
    """
    rows = customers.select("customer_id", F.struct(*same).alias("_same"), "timestamp", "partition", "offset")
    rows = with_time_bucket(rows, "customer_id", "timestamp", "_bucket")
    before = carry_forward(rows, ["customer_id"], _position(), F.col("_bucket"), F.col("_same"), "_before", strict=True)
    start = F.when(~F.col("_before").eqNullSafe(F.col("_same")), _position())
    placed = carry_forward(before, ["customer_id"], _position(), F.col("_bucket"), start, "_start")
    periods = placed.groupBy("customer_id", "_start").agg(
        F.first("_same").alias("_same"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("records"),
    )
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("_start")).cast("long")
    return periods.select("customer_id", place.alias(number), "_same.*", "first_seen", "last_seen", "records")


def customer_stays(customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a customer's records with the same tenant."""
    return _periods(customers, ["key_tenant_id"], "stay").withColumnRenamed("key_tenant_id", "tenant_id")


def customer_name_history(customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a customer's records with the same name and tenant.

    A name that returns begins a new period.
    """
    return _periods(customers, ["customer_name", "key_tenant_id"], "period").withColumnRenamed("key_tenant_id", "tenant_id")


def deleted_tenant_audit(customers: DataFrame, images: DataFrame) -> DataFrame:
    """Tenants that enriched customer records with the row they had when they were deleted."""
    image = F.struct(F.col("tenant_id").alias("id"), "name", "created_at", "op")
    seen = route(asof_left_join(customers, images, "join_key", "tenant_id", image))
    return (
        seen.where((F.col("topic") == ENRICHED_TOPIC) & (F.col("image.op") == "d"))
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("records"),
            F.countDistinct("customer_id").alias("customers"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


def tenant_churn(changes: DataFrame) -> DataFrame:
    """Distinct tenants created, renamed and deleted per UTC day; an event sent again counts once."""
    events = changes.where("value is not null").groupBy("key", "value").agg(
        F.min("timestamp").alias("timestamp"), F.min("partition").alias("partition"), F.min("offset").alias("offset")
    )
    decoded = cdc.drop_empty(decode_envelopes(events))
    tenant = F.when(F.col("has_after"), F.col("after.id")).otherwise(F.col("before.id"))
    renamed = F.col("has_before") & F.col("has_after") & ~F.col("before.name").eqNullSafe(F.col("after.name"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    return (
        decoded.select("op", tenant.alias("tenant"), renamed.alias("renamed"), day.alias("day"))
        .groupBy("day")
        .agg(
            F.countDistinct(F.when(F.col("op") == "c", F.col("tenant"))).alias("created"),
            F.countDistinct(F.when((F.col("op") == "u") & F.col("renamed"), F.col("tenant"))).alias("renamed"),
            F.countDistinct(F.when(F.col("op") == "d", F.col("tenant"))).alias("deleted"),
        )
        .where("created + renamed + deleted > 0")
    )


def reconcile(table: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tenants on which the table and the state implied by its change topic disagree."""
    ours = table.select("id", F.col("name").alias("table_name"), F.col("created_at").alias("table_created_at"), F.lit(True).alias("_table"))
    theirs = lookup.where(~F.coalesce(F.col("last_op") == "d", F.lit(False))).select(
        F.col("tenant_id").alias("id"), F.col("name").alias("topic_name"), F.col("created_at").alias("topic_created_at"), F.lit(True).alias("_topic")
    )
    same = F.col("table_name").eqNullSafe(F.col("topic_name")) & F.col("table_created_at").eqNullSafe(F.col("topic_created_at"))
    difference = (
        F.when(F.col("_table").isNull(), "not_in_table").when(F.col("_topic").isNull(), "not_in_topic").when(~same, "changed")
    )
    return (
        ours.join(theirs, "id", "full")
        .select(F.col("id").alias("tenant_id"), difference.alias("difference"), "table_name", "topic_name", "table_created_at", "topic_created_at")
        .where("difference is not null")
    )


def capture_gaps(captured: DataFrame, include: Sequence[str] = DEFAULT_INCLUDE, lsns_per_bucket: int = 1 << 20) -> DataFrame:
    """Captured changes that do not start from the row which the tenant's previous change left.

    Each stands for changes that the capture lost: ``missing`` is ``delete`` when a row
    was left but the change found none, ``create`` when it found one that nobody
    left, else ``update``. Tables are followed apart. First changes and snapshot rows
    start afresh.
    """
    kept = table_filter(captured, include).where("op <> 't'").dropDuplicates(["lsn"])
    images = kept.select("lsn", "op", "schema_name", "table_name", *(captured_image(F.col(f"{side}_json")).alias(side) for side in ("before", "after")))
    for side in ("before", "after"):
        image = F.struct(f"{side}.id", f"{side}.name", iso_timestamp(F.col(f"{side}.created_at")).alias("created_at"))
        images = images.withColumn(side, F.when(F.col(side).isNotNull(), image))
    tenant = F.when(F.col("after").isNotNull(), F.col("after.id")).otherwise(F.col("before.id"))
    changes = images.withColumn("tenant_id", tenant).where("tenant_id is not null")
    followed = carry_forward(
        changes, ["schema_name", "table_name", "tenant_id"], F.col("lsn"), F.floor(F.col("lsn") / lsns_per_bucket),
        F.struct("lsn", "after"), "previous", strict=True,
    )
    left, found = F.col("previous.after"), F.col("before")
    missing = F.when(found.isNull(), "delete").when(left.isNull(), "create").otherwise("update")
    gaps = followed.where(F.col("previous").isNotNull() & (F.col("op") != "r") & ~left.eqNullSafe(found))
    return gaps.select(
        "lsn", F.col("previous.lsn").alias("previous_lsn"), "tenant_id", missing.alias("missing"),
        left["name"].alias("left_name"), F.col("before.name").alias("before_name"),
    )
