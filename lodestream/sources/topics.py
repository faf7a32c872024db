"""Topic and table readers.

A topic is read with the fixed record schema (``key, value, topic, partition,
offset, timestamp``), the shape a Kafka consumer sees. Offline, a topic is a
Parquet folder of such records; live, it is a Kafka topic read with Spark's
Kafka source when that package is on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .versions import exists
from ..schemas import CAPTURED_CHANGE, RECORD, TENANT_REQUEST, TENANT_ROW, TOPIC_SCHEMA

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tenant_changes": RECORD,
    "customer_records": RECORD,
    "tenant_rows": TENANT_ROW,
    "tenant_requests": TENANT_REQUEST,
    "captured_changes": CAPTURED_CHANGE,
    "topic_schemas": TOPIC_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a data folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named table with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch replay of a topic stored as Parquet records, in one folder or one per run."""
    return spark.read.schema(RECORD).parquet(path).select(*RECORD.fieldNames())


def next_offset(spark: SparkSession, path: str) -> int:
    """The first offset above all in a topic folder (0 for a new topic)."""
    if not exists(spark, path):
        return 0
    last = read_topic(spark, path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic folder read as a stream, from the earliest file.

    New files are picked up in arrival order; the query's checkpoint records
    which files were consumed, so a restart neither skips nor repeats any.
    """
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int = 10_000_000
) -> DataFrame:
    """A Kafka topic read as a stream from the earliest offset.

    ``max_offsets_per_trigger`` bounds a micro-batch, so that a first run works
    through a backlog in steps. Needs Spark's Kafka package on the classpath;
    returns the record columns.
    """
    return (
        spark.readStream.format("kafka")
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def read_stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any Parquet table folder read as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
