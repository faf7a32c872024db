"""Streaming enrichment that runs the batch join on every micro-batch.

An alternative to the state-store job in ``streaming.enrich``: both topics are
unioned into one stream, and ``foreachBatch`` runs the batch as-of join on
each micro-batch, seeded with the tenant lookup saved after the previous
batch. Everything stays in the JVM except the Protobuf decoding, and the join
keeps the batch job's protection against hot keys (time buckets split per
key), so one tenant with a third of the records does not end up in one task.

State is the tenant lookup. Each batch writes the tenants that it changed under
``<checkpoint>/lookup/batch_id=<id>``; every ``COMPACT_EVERY`` batches the whole
lookup is written instead, so that a reader needs few folders. A batch replayed
after a failure reads the state written before it and skips any output or state
it had already committed, so replays neither lose nor repeat records.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.protobuf import RegisteredSchema
from ..operators.cdc import kept_images, latest_by_key, upsert_lookup
from ..operators.entities import decode_customers
from ..plans import incremental
from ..plans import enrich as batch_enrich
from ..schemas import DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from ..session import persist_unpacked, staged_for_now
from ..sources.versions import write_once
from .jobs import BATCH_DIR, SINK_SCHEMA, _start, ensure_folder, topic_writer

LOOKUP_SCHEMA = (
    "tenant_id bigint, name string, created_at timestamp, last_op string, last_partition int, last_offset bigint"
)
# Saved images are placed before every record of the next batch.
STATE_TIME = "0001-01-01 00:00:00"


# Decoded fields that the join does not read.
UNREAD = ("key_schema_id", "key_scope", "key_entity_id", "value_schema_id")

# A lookup folder whose batch number is divisible by this holds all tenants.
COMPACT_EVERY = 32


def _state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The lookup as the batches before ``batch_id`` left it (empty if none).

    Every batch writes its folder, so the ones to read follow from the number alone.
    """
    whole = max(batch_id - 1, 0) // COMPACT_EVERY * COMPACT_EVERY
    parts = [
        spark.read.schema(LOOKUP_SCHEMA).parquet(os.path.join(root, f"{BATCH_DIR}={n}")).withColumn("_batch", F.lit(n))
        for n in range(whole, batch_id)
    ]
    if not parts:
        return spark.createDataFrame([], LOOKUP_SCHEMA)
    columns = parts[0].columns[1:-1]
    rows = reduce(DataFrame.unionByName, parts).groupBy("tenant_id").agg(F.max_by(F.struct(*columns), "_batch").alias("r"))
    return rows.select("tenant_id", "r.*")


def _batch_job(registry: dict[int, RegisteredSchema], state_root: str, write_rows: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function: as-of join, ``write_rows`` on the joined customers, save the lookup."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The raw customer records are read once, for decoding, so only what is read again is kept.
        changes = batch.where(F.col("_side") == 0).drop("_side").persist()
        decoded = persist_unpacked(decode_customers(batch.where(F.col("_side") == 1).drop("_side"), registry).drop(*UNREAD))
        try:
            state = _state_before(spark, state_root, batch_id)
            # Parsing a change costs far more than reading its image, so it is done once, by all cores.
            with staged_for_now(kept_images(changes.repartition("partition", "offset")), "images") as images:
                write_rows(incremental.resume_join(state, F.to_timestamp(F.lit(STATE_TIME)), images, decoded), batch_id)
                updates = latest_by_key(images)
                saved = upsert_lookup(state, updates) if batch_id % COMPACT_EVERY == 0 else updates
                write_once(saved, os.path.join(state_root, f"{BATCH_DIR}={batch_id}"))
        finally:
            decoded.unpersist()
            changes.unpersist()

    return write


def _start_batched(tenant_stream: DataFrame, customer_stream: DataFrame, job, checkpoint: str, available_now: bool) -> StreamingQuery:
    both = tenant_stream.withColumn("_side", F.lit(0)).unionByName(customer_stream.withColumn("_side", F.lit(1)))
    return _start(both.writeStream.foreachBatch(job), checkpoint, available_now)


def start_join_batched(
    tenant_stream: DataFrame,
    customer_stream: DataFrame,
    registry: dict[int, RegisteredSchema],
    out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the bare as-of join per micro-batch; one ``batch_id=<n>`` folder each under ``out``."""

    def write_rows(joined: DataFrame, batch_id: int) -> None:
        write_once(joined.select(*batch_enrich.join_columns()), os.path.join(out, f"{BATCH_DIR}={batch_id}"))

    job = _batch_job(registry, os.path.join(checkpoint, "lookup"), write_rows)
    return _start_batched(tenant_stream, customer_stream, job, checkpoint, available_now)


def start_enrichment_batched(
    tenant_stream: DataFrame,
    customer_stream: DataFrame,
    registry: dict[int, RegisteredSchema],
    out_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the micro-batch enrichment; outputs as in ``jobs.start_enrichment``."""
    spark = tenant_stream.sparkSession
    ensure_folder(spark, os.path.join(out_root, DEAD_LETTER_TOPIC), SINK_SCHEMA)
    ensure_folder(spark, os.path.join(out_root, ENRICHED_TOPIC), SINK_SCHEMA)
    write_topics = topic_writer(out_root, registry)
    job = _batch_job(
        registry,
        os.path.join(checkpoint, "lookup"),
        lambda joined, batch_id: write_topics(batch_enrich.route(joined), batch_id),
    )
    return _start_batched(tenant_stream, customer_stream, job, checkpoint, available_now)
