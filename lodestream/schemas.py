"""Declared schemas and fixed names shared by every job.

Schemas are never inferred: topics, tables and change envelopes all have the
explicit types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic read as a table or stream: what a Kafka consumer sees.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The keyed tenant table.
TENANT_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# One row image inside a change envelope; every field may be missing.
TENANT_IMAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# HTTP-style write and read requests against the tenant table.
TENANT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("tenant_id", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# Raw database change capture rows, all tables.
CAPTURED_CHANGE = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("tx_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("db_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("key_json", T.StringType()),
        T.StructField("before_json", T.StringType()),
        T.StructField("after_json", T.StringType()),
    ]
)

# Registered Protobuf schemas, as a schema registry lists them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("definition", T.StringType()),
    ]
)

CUSTOMER = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
TENANT = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
ENTITY_KEY = T.StructType(
    [
        T.StructField("scope", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("tenant_id", T.LongType()),
    ]
)

# Topic names of the enrichment pipeline.
TENANTS_TOPIC = "tenants"
CUSTOMERS_TOPIC = "customers"
ENRICHED_TOPIC = "customers-enriched"
DEAD_LETTER_TOPIC = "customers-without-tenant"

# Branch names of the routing split, in predicate order.
BRANCH_JOIN_OK = "customers-enriched-join-ok"
BRANCH_TENANT_NOT_FOUND = "customers-enriched-tenant-not-found"

# Scope written into every rebuilt output key.
OUTPUT_KEY_SCOPE = "customers"

# Flat output columns of the enrichment job.
ENRICH_COLUMNS = [
    "source_partition",
    "source_offset",
    "topic",
    "key_scope",
    "key_entity_id",
    "key_tenant_id",
    "customer_id",
    "customer_name",
    "tenant_id",
    "tenant_name",
]
