"""Requests flow through the change feed and the tenants topic to the lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestream.operators import cdc, tables
from lodestream.plans import publish


def test_requests_to_lookup(spark, sf001):
    base = spark.read.parquet(f"{sf001}/tenant_rows.parquet")
    reqs = spark.read.parquet(f"{sf001}/tenant_requests.parquet")
    applied = tables.apply_requests(base, reqs)
    snapshot = publish.snapshot_records(base).select(
        F.lit(0).cast("long").alias("request_id"), F.col("id").alias("sub"), "key", "value"
    )
    feed = publish.encode_feed(tables.flat_feed(applied.feed))
    # Topic records in apply order: the snapshot first, then each write.
    records = snapshot.unionByName(feed).select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("tenants").alias("topic"),
        F.lit(0).alias("partition"),
        (F.col("request_id") * 1_000_000 + F.col("sub")).alias("offset"),
        F.timestamp_micros(F.col("request_id") * 1_000_000 + F.col("sub")).alias("timestamp"),
    )
    lookup = {r.tenant_id: (r.name, r.last_op) for r in cdc.tenant_lookup(records).collect()}
    table = {r.id: r.name for r in applied.table.collect()}
    for tid, name in table.items():
        assert lookup[tid][0] == name
    deleted = set(lookup) - set(table)
    assert deleted and all(lookup[t][1] == "d" for t in deleted)
