"""Streaming jobs with checkpointed, restartable sinks.

Every job here is started with a checkpoint folder; stopping it and starting
it again with the same folder resumes after the last committed micro-batch,
neither skipping nor repeating input. Output is exactly once:

* file sinks commit each batch through their own metadata log;
* ``foreachBatch`` sinks write each batch to a folder named after the batch
  id; a batch replayed after a failure finds its committed folder (with its
  ``_SUCCESS`` marker) and writes nothing again. No output is ever deleted.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.protobuf import RegisteredSchema, to_hex
from ..operators.cdc import kept_images
from ..operators.tables import number_rows
from ..plans import enrich as batch_enrich
from ..plans import publish
from ..schemas import DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from ..sources import versions
from ..sources.versions import without_dictionary, write_once, write_split_once
from .enrich import as_of_join_stream, enrich_stream

BATCH_DIR = "batch_id"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ensure_folder(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet folder with ``schema`` when it does not exist."""
    if not versions.exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


SINK_SCHEMA = (
    "source_partition int, source_offset bigint, key binary, value binary, key_scope string, "
    "key_entity_id bigint, key_tenant_id bigint, customer_id bigint, customer_name string, "
    "tenant_id bigint, tenant_name string"
)


def topic_writer(out_root: str, registry: dict[int, RegisteredSchema]):
    """A ``foreachBatch`` function writing both output topics of a batch.

    Records are encoded to framed Protobuf in the JVM and written under
    ``<out_root>/customers-enriched`` and ``<out_root>/customers-without-tenant``,
    one ``batch_id=<n>`` folder per micro-batch (kept as it is on replay).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch_enrich.with_encoded(batch, registry).select(
            "topic", "source_partition", "source_offset", "key", "value", "key_scope", "key_entity_id",
            "key_tenant_id", "customer_id", "customer_name", "tenant_id", "tenant_name",
        )
        paths = {t: os.path.join(out_root, t, f"{BATCH_DIR}={batch_id}") for t in (ENRICHED_TOPIC, DEAD_LETTER_TOPIC)}
        unique = without_dictionary("source_offset", "key", "value", "key_entity_id", "customer_id", "customer_name")
        write_split_once(rows, "topic", paths, out_root, **unique)

    return write


def start_enrichment(
    tenant_stream: DataFrame,
    customer_stream: DataFrame,
    registry: dict[int, RegisteredSchema],
    out_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the live enrichment: both topics in, both output topics out."""
    spark = tenant_stream.sparkSession
    ensure_folder(spark, os.path.join(out_root, DEAD_LETTER_TOPIC), SINK_SCHEMA)
    ensure_folder(spark, os.path.join(out_root, ENRICHED_TOPIC), SINK_SCHEMA)
    rows = enrich_stream(tenant_stream, customer_stream, registry)
    writer = rows.writeStream.outputMode("append").foreachBatch(topic_writer(out_root, registry))
    return _start(writer, checkpoint, available_now)


def read_topic_output(spark: SparkSession, out_root: str, topic: str) -> DataFrame:
    """Read an output topic folder back, with key and value as hex."""
    df = spark.read.schema(SINK_SCHEMA + ", batch_id bigint").parquet(os.path.join(out_root, topic))
    return df.select("*", to_hex(F.col("key")).alias("key_hex"), to_hex(F.col("value")).alias("value_hex"))


def start_join(
    tenant_stream: DataFrame,
    customer_stream: DataFrame,
    registry: dict[int, RegisteredSchema],
    out: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the bare streaming as-of join into a Parquet folder (file sink)."""
    from ..operators.entities import decode_customers

    joined = as_of_join_stream(tenant_stream, decode_customers(customer_stream, registry)).select(*batch_enrich.join_columns())
    return _start(joined.writeStream.format("parquet").option("path", out), checkpoint, available_now)


def start_lookup(tenant_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Maintain the last image per tenant id; each batch appends updated keys.

    The aggregate is Spark's own stateful ``max_by`` in update mode: state
    holds one row per tenant id and never expires. Each batch's updated keys
    land in a ``batch_id=<n>`` folder, so the latest row per key across
    folders is the table.
    """
    images = kept_images(tenant_stream)
    pos = F.struct(F.unix_micros("timestamp").alias("ts"), F.col("partition"), F.col("offset"))
    agg = images.groupBy("tenant_id").agg(
        F.max_by(F.struct("name", "created_at"), pos).alias("img"), F.max(pos).alias("pos")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(
            batch.select("tenant_id", "img.name", "img.created_at", "pos"), os.path.join(out, f"{BATCH_DIR}={batch_id}")
        )

    writer = agg.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def read_lookup(spark: SparkSession, out: str) -> DataFrame:
    """The lookup table from the emitted updates: the latest row per key."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy("tenant_id").agg(
        F.max_by(F.struct("name", "created_at"), F.struct("batch_id", "pos")).alias("r")
    )
    return latest.select("tenant_id", "r.name", "r.created_at")


def start_raw_copy(records: DataFrame, out: str, checkpoint: str, decode_text: bool, available_now: bool = False) -> StreamingQuery:
    """Copy a topic stream into a Parquet folder, bytes shown as hex or text."""
    value = F.col("value").cast("string").alias("value_text") if decode_text else to_hex(F.col("value")).alias("value_hex")
    rows = records.select("partition", "offset", "timestamp", to_hex(F.col("key")).alias("key_hex"), value)
    return _start(rows.writeStream.format("parquet").option("path", out), checkpoint, available_now)


def start_change_publish(captured_stream: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish captured tenant-table changes continuously to a topic folder.

    The source position (how far the capture log has been read) lives in the
    checkpoint, so a restart resumes after the last published change.
    """
    records = publish.change_records(captured_stream)
    return _start(records.writeStream.format("parquet").option("path", out), checkpoint, available_now)


CAPTURE_STATE = "lsn bigint, next_offset bigint"


def capture_writer(topic_dir: str, state_root: str, include: Sequence[str] = publish.DEFAULT_INCLUDE):
    """A ``foreachBatch`` function that adds captured changes to a topic folder.

    Every batch saves the last published lsn and the next offset under its number;
    the next batch starts from there. So a replayed batch writes the same records
    again or finds them written, and rows that were captured twice are passed over.
    """

    def state_path(batch_id: int) -> str:
        return os.path.join(state_root, f"{BATCH_DIR}={batch_id}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(CAPTURE_STATE).parquet(state_path(batch_id - 1)).first() if batch_id else None
        lsn, offset = (before.lsn, before.next_offset) if before else (None, 0)
        new = batch if lsn is None else batch.where(F.col("lsn") > lsn)
        new = new.dropDuplicates(["lsn"])
        times = new.select("lsn", F.col("captured_at").alias("timestamp"))
        records = publish.change_records(new, include).join(times, "lsn").withColumn("_place", F.col("lsn") * 2 + F.col("sub"))
        topic = number_rows(records, "_place", offset - 1, out="offset").select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            "topic",
            F.lit(0).alias("partition"),
            "offset",
            "timestamp",
            "lsn",
            "sub",
            F.when(F.col("sub") == 0, F.col("op")).alias("op"),
        )
        path = os.path.join(topic_dir, f"{BATCH_DIR}={batch_id}")
        write_once(topic, path)
        last = spark.read.schema(topic.schema).parquet(path).agg(F.max("lsn").alias("lsn"), F.max("offset").alias("offset")).first()
        state = (lsn, offset) if last.lsn is None else (last.lsn, last.offset + 1)
        write_once(spark.createDataFrame([state], CAPTURE_STATE), state_path(batch_id))

    return write


def start_capture_topic(captured_stream: DataFrame, topic_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish captured tenant changes continuously as a tenants topic with one partition.

    The capture log must arrive in lsn order, however it is cut into batches.
    Offsets number the records from 0 without gaps. ``sources.topics.read_topic`` and
    ``read_topic_stream`` read the topic.
    """
    writer = captured_stream.writeStream.foreachBatch(capture_writer(topic_dir, os.path.join(checkpoint, "published")))
    return _start(writer, checkpoint, available_now)


def kafka_writer(registry: dict[int, RegisteredSchema], bootstrap_servers: str):
    """A ``foreachBatch`` function that produces both output topics to Kafka.

    Each routed row becomes one Kafka record with its topic, framed key and
    value; one write serves both topics. Needs Spark's Kafka package. Kafka
    delivery from ``foreachBatch`` is at least once: a replayed batch is
    produced again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch_enrich.with_encoded(batch, registry)
            .select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .save()
        )

    return write


def start_enrichment_kafka(
    tenant_stream: DataFrame,
    customer_stream: DataFrame,
    registry: dict[int, RegisteredSchema],
    bootstrap_servers: str,
    checkpoint: str,
) -> StreamingQuery:
    """Live enrichment from Kafka topics to Kafka topics."""
    rows = enrich_stream(tenant_stream, customer_stream, registry)
    writer = rows.writeStream.outputMode("append").foreachBatch(kafka_writer(registry, bootstrap_servers))
    return _start(writer, checkpoint, available_now=False)
