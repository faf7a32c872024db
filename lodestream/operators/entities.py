"""Customer-topic operators: decode, validate and re-key entity records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.protobuf import RegisteredSchema, customer_decoder
from ..schemas import CUSTOMERS_TOPIC, OUTPUT_KEY_SCOPE

DECODED_FIELDS = [
    "key_error",
    "key_schema_id",
    "key_scope",
    "key_entity_id",
    "key_tenant_id",
    "value_error",
    "value_schema_id",
    "customer_id",
    "customer_name",
    "customer_payload",
]


def spread(records: DataFrame) -> DataFrame:
    """Spread a batch input over all cores before a Python step.

    Decoding is the costly per-record step. A large topic already arrives in
    many partitions; a small one may be a single file split, which would
    leave one task decoding everything, so it is dealt out round-robin.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    # Hash on the record position: balanced (positions are unique) and
    # deterministic on retry without the sort a round-robin split needs.
    return records.repartition(cores, "partition", "offset")


def decode_customers(records: DataFrame, registry: dict[int, RegisteredSchema], topic: str = CUSTOMERS_TOPIC) -> DataFrame:
    """Decode framed keys and values of an entity topic into typed columns.

    Keeps ``partition, offset, timestamp`` and adds the decoded fields with
    their error codes. Nothing is filtered here.
    """
    decode = customer_decoder(registry, topic)
    records = spread(records)
    return records.select(
        "partition", "offset", "timestamp", decode(F.col("key"), F.col("value")).alias("_d")
    ).select("partition", "offset", "timestamp", *[F.col(f"_d.{f}").alias(f) for f in DECODED_FIELDS])


def stage_decoded(decoded: DataFrame, path: str) -> DataFrame:
    """Write decoded records once as a typed Parquet table and read it back.

    Decoding is the one Python step of the customer side. Staging its output
    in the shared checkpoint folder means every later branch of a plan (the
    join, the carry-in keys, audits) is a pruned columnar scan instead of a
    second decode, and it cuts the lineage before the shuffle.
    """
    decoded.write.mode("errorifexists").parquet(path)
    return decoded.sparkSession.read.schema(decoded.schema).parquet(path)


def _unroutable() -> tuple[Column, Column]:
    """Why the enrichment cannot route a record (null when it can), and a message that says so."""
    key_reason = F.when(F.col("key_error") == "null", F.lit("null key")).otherwise(F.col("key_error"))
    reason = F.coalesce(key_reason, F.when(F.col("value_error") != "tombstone", F.col("value_error")))
    message = F.concat(
        F.lit("unroutable customer record ("),
        reason,
        F.lit(") at partition "),
        F.col("partition").cast("string"),
        F.lit(" offset "),
        F.col("offset").cast("string"),
    )
    return reason, message


def require_routable(decoded: DataFrame) -> DataFrame:
    """Fail the job on a record the enrichment cannot route.

    A null key, a bad frame, an unregistered schema or an unparsable message
    (on the key, or on a non-null value) stops the job, as an unhandled
    deserialization error stops a stream. The check is folded into the
    tenant id, so it runs on every record whose tenant is read.
    """
    reason, message = _unroutable()
    return decoded.withColumn(
        "key_tenant_id",
        F.when(reason.isNotNull(), F.raise_error(message).cast("long")).otherwise(F.col("key_tenant_id")),
    )


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """The first reason a record cannot be routed normally, or no row.

    Reasons, in order: ``null_key``, ``bad_frame``, ``unknown_schema``,
    ``bad_message`` and ``tombstone``; each is looked for in key and value
    before the next one.
    """
    found = F.array(F.when(F.col("key_error") == "null", F.lit("null_key")).otherwise(F.col("key_error")), F.col("value_error"))
    ordered = ("null_key", "bad_frame", "unknown_schema", "bad_message", "tombstone")
    reason = F.coalesce(*(F.when(F.array_contains(found, r), F.lit(r)) for r in ordered))
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rekey_by_tenant(decoded: DataFrame) -> DataFrame:
    """Records with a value, keyed by the tenant id in their message key.

    The filter itself stops the job on a record that cannot be routed, so no
    bad record is dropped along with the null values.
    """
    reason, message = _unroutable()
    has_value = F.when(reason.isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.col("value_error").isNull())
    return decoded.where(has_value).withColumn("join_key", F.col("key_tenant_id"))


def entity_key(df: DataFrame) -> DataFrame:
    """Add the rebuilt output key: constant scope, value's id, requested tenant."""
    return df.withColumn(
        "key",
        F.struct(
            F.lit(OUTPUT_KEY_SCOPE).alias("scope"),
            F.col("customer_id").alias("entity_id"),
            F.col("key_tenant_id").alias("tenant_id"),
        ),
    )
