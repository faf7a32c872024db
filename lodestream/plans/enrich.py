"""The enrichment job: customers joined to their tenant as of arrival.

Batch replay of both topics::

    tenants topic (JSON) -> drop empty -> row image -> key by id ---------+
                                                                         as-of LEFT JOIN
    customers topic (framed Protobuf) -> decode -> key by tenant id -----+
        -> default tenant -> rebuilt key -> route on blank tenant name
        -> customers-enriched (CustomerEnriched) | customers-without-tenant (Customer)

Arrival order is ``(timestamp, tenant changes first, partition, offset)``. A
customer sees the last tenant image with its key that arrived before it; a
later rename does not change earlier customers, and a customer that arrives
before its tenant is dead-lettered for good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import protobuf as pb
from ..functions.protobuf import RegisteredSchema
from ..functions.text import is_blank
from ..operators.asof import DEFAULT_BUCKET_SECONDS, asof_left_join
from ..operators.cdc import kept_images
from ..operators.entities import decode_customers, rekey_by_tenant
from ..operators.routing import route_topic, tenant_or_default
from ..schemas import DEAD_LETTER_TOPIC, ENRICH_COLUMNS, ENRICHED_TOPIC, OUTPUT_KEY_SCOPE


def decode(customer_records: DataFrame, registry: dict[int, RegisteredSchema]) -> DataFrame:
    """The customers topic decoded into typed columns (see ``decode_customers``)."""
    return decode_customers(customer_records, registry)


def customers_keyed(decoded: DataFrame) -> DataFrame:
    """Decoded customer records with a value, keyed by tenant; fails on bad ones."""
    return rekey_by_tenant(decoded).select(
        "partition",
        "offset",
        "timestamp",
        "join_key",
        "key_tenant_id",
        "customer_id",
        "customer_name",
        "customer_payload",
    )


def tenant_images(tenant_changes: DataFrame) -> DataFrame:
    return kept_images(tenant_changes)


def as_of_join(
    customers: DataFrame, images: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each keyed customer with ``image``: the tenant image seen at arrival."""
    image = F.struct(
        F.col("tenant_id").alias("id"), F.col("name").alias("name"), F.col("created_at").alias("created_at")
    )
    return asof_left_join(
        customers, images, stream_key="join_key", table_key="tenant_id", image=image,
        bucket_seconds=bucket_seconds,
    )


def join_columns() -> list[Column]:
    """The flat output shape of the bare as-of join."""
    return [
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("join_key"),
        F.col("customer_id"),
        F.col("customer_name"),
        F.col("image.id").alias("tenant_id"),
        F.col("image.name").alias("tenant_name"),
        F.col("image.created_at").alias("tenant_created_at"),
    ]


def enrichment(
    tenant_changes: DataFrame,
    decoded_customers: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """All columns of the enrichment, before projection to an output shape.

    ``decoded_customers`` is the output of ``decode`` (ideally staged once).
    Columns: the flat output columns plus ``timestamp``, ``matched``,
    ``image`` and ``customer_payload`` (the re-serialized customer).
    """
    joined = as_of_join(customers_keyed(decoded_customers), tenant_images(tenant_changes), bucket_seconds)
    return route(joined)


def route(joined: DataFrame) -> DataFrame:
    """Default tenant, rebuilt key and output topic for as-of joined rows."""
    routed = route_topic(tenant_or_default(joined))
    return routed.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "topic",
        F.lit(OUTPUT_KEY_SCOPE).alias("key_scope"),
        F.col("customer_id").alias("key_entity_id"),
        "key_tenant_id",
        "customer_id",
        "customer_name",
        "tenant_id",
        "tenant_name",
        "timestamp",
        "matched",
        "image",
        "customer_payload",
    )


def flat(enriched: DataFrame) -> DataFrame:
    """The flat output shape of the enrichment job."""
    return enriched.select(*ENRICH_COLUMNS)


def with_encoded(enriched: DataFrame, registry: dict[int, RegisteredSchema]) -> DataFrame:
    """Add framed Protobuf ``key`` and ``value`` bytes to routed enrichment rows.

    Enriched records: EntityMessageKey under the ``customers-enriched-key``
    schema and CustomerEnriched (customer payload as received, Tenant always
    present) under ``customers-enriched-value``. Dead letters: the same key
    under ``customers-without-tenant-key`` and the bare customer under
    ``customers-without-tenant-value``. Encoding runs in the JVM; nested
    messages are built as their own columns first, so each length prefix
    refers to a column rather than repeating the message expression.
    """
    ek = pb.latest_id(registry, f"{ENRICHED_TOPIC}-key")
    ev = pb.latest_id(registry, f"{ENRICHED_TOPIC}-value")
    dk = pb.latest_id(registry, f"{DEAD_LETTER_TOPIC}-key")
    dv = pb.latest_id(registry, f"{DEAD_LETTER_TOPIC}-value")
    parts = enriched.select(
        "*",
        pb.entity_key_message(F.col("key_scope"), F.col("key_entity_id"), F.col("key_tenant_id")).alias("_key_msg"),
        pb.id_name_message(F.col("tenant_id"), F.col("tenant_name")).alias("_tenant_msg"),
    )
    payload = F.col("customer_payload")
    enriched_value = F.concat(
        pb.bytes_field(1, payload, keep_empty=True), pb.bytes_field(2, F.col("_tenant_msg"), keep_empty=True)
    )
    is_enriched = F.col("topic") == ENRICHED_TOPIC
    key = F.when(is_enriched, F.concat(pb.frame_header(ek), F.col("_key_msg"))).otherwise(
        F.concat(pb.frame_header(dk), F.col("_key_msg"))
    )
    value = F.when(is_enriched, F.concat(pb.frame_header(ev), enriched_value)).otherwise(
        F.concat(pb.frame_header(dv), payload)
    )
    return parts.select("*", key.alias("key"), value.alias("value")).drop("_key_msg", "_tenant_msg")


def encode_outputs(enriched: DataFrame, registry: dict[int, RegisteredSchema]) -> DataFrame:
    """Framed Protobuf key and value bytes for each routed record."""
    return with_encoded(enriched, registry).select("source_partition", "source_offset", "topic", "key", "value")


def with_reason(enriched: DataFrame, images: DataFrame) -> DataFrame:
    """The dead letters of ``enriched`` with the column ``reason``.

    ``blank_name``: a tenant was seen but its name is null or blank;
    ``tenant_not_yet``: none was seen, but an image with that id arrives
    later; ``no_tenant``: no image with that id exists in the topic at all.
    """
    known = images.select(F.col("tenant_id").alias("key_tenant_id")).distinct()
    dead = enriched.where(F.col("topic") == DEAD_LETTER_TOPIC)
    marked = dead.join(known.withColumn("_known", F.lit(True)), "key_tenant_id", "left")
    reason = (
        F.when(F.col("matched"), F.lit("blank_name"))
        .when(F.col("_known"), F.lit("tenant_not_yet"))
        .otherwise(F.lit("no_tenant"))
    )
    return marked.withColumn("reason", reason).drop("_known")


def dead_letter_reasons(enriched: DataFrame, images: DataFrame) -> DataFrame:
    """Why each dead letter was dead-lettered (see :func:`with_reason`)."""
    return with_reason(enriched, images).select(
        "source_partition", "source_offset", "key_tenant_id", "customer_id", "reason"
    )


def blank_tenant_audit(enriched: DataFrame, images: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tenants that ever had a null or blank name, with the dead letters they caused."""
    blank_images = (
        images.where(is_blank(F.col("name"))).groupBy("tenant_id").agg(F.count("*").alias("blank_images"))
    )
    dead = (
        enriched.where((F.col("topic") == DEAD_LETTER_TOPIC) & F.col("matched"))
        .groupBy(F.col("tenant_id"))
        .agg(F.count("*").alias("dead_letters"))
    )
    return (
        blank_images.join(dead, "tenant_id", "left")
        .join(lookup.select("tenant_id", F.col("name").alias("final_name")), "tenant_id", "left")
        .select("tenant_id", "blank_images", F.coalesce("dead_letters", F.lit(0)).alias("dead_letters"), "final_name")
    )


def enrichment_drift(enriched: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records whose tenant as of arrival differs from the final lookup row."""
    final = lookup.select(F.col("tenant_id").alias("key_tenant_id"), F.col("name").alias("name_final"), F.lit(True).alias("_final"))
    j = enriched.join(final, "key_tenant_id", "left")
    has_final = F.col("_final").isNotNull()
    differs = (
        (F.col("matched") & ~has_final)
        | (~F.col("matched") & has_final)
        | (F.col("matched") & has_final & ~F.col("tenant_name").eqNullSafe(F.col("name_final")))
    )
    return j.where(differs).select(
        "source_partition",
        "source_offset",
        "key_tenant_id",
        F.col("matched").alias("seen"),
        F.col("tenant_name").alias("name_seen"),
        "name_final",
    )
