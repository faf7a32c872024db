"""The enrichment job as a continuous Structured Streaming query.

Both topics are read as streams and unioned into one stream keyed by tenant
id. ``applyInPandasWithState`` keeps one tenant image per id in the state
store (RocksDB when configured) and never expires it. For each key and
micro-batch the rows are sorted in merge order; tenant changes update the
state and emit nothing, and each customer record is emitted at once with the
image current at its arrival -- a miss is never held back for a later tenant.
Keys mentioned only by customers keep no state.

Result equals the batch job whenever micro-batches respect the merge order
(timestamp, tenant first, partition, offset). Ids travel through the Python
step as strings so that values above 2^53 stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.ordering import SIDE_STREAM, SIDE_TABLE
from ..functions.protobuf import RegisteredSchema
from ..operators.cdc import kept_images
from ..operators.entities import decode_customers, rekey_by_tenant
from ..plans.enrich import route
from ..session import ship_package

UNION_SCHEMA = T.StructType(
    [
        T.StructField("k", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("side", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("t_id", T.StringType()),
        T.StructField("t_name", T.StringType()),
        T.StructField("t_created_us", T.StringType()),
        T.StructField("c_key_tenant_id", T.StringType()),
        T.StructField("c_id", T.StringType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_payload", T.BinaryType()),
    ]
)

JOINED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("key_tenant_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_payload", T.BinaryType()),
        T.StructField("matched", T.BooleanType()),
        T.StructField("t_id", T.StringType()),
        T.StructField("t_name", T.StringType()),
        T.StructField("t_created_us", T.StringType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("t_id", T.StringType()),
        T.StructField("t_name", T.StringType()),
        T.StructField("t_created_us", T.StringType()),
    ]
)

_OUT_COLS = [f.name for f in JOINED_SCHEMA.fields]


def _as_of_step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Replay one key's micro-batch rows in merge order against saved state."""
    batch = pd.concat(list(chunks), ignore_index=True)
    batch = batch.sort_values(["ts_us", "side", "partition", "offset"], kind="mergesort", ignore_index=True)
    n = len(batch)
    is_table = (batch["side"] == SIDE_TABLE).to_numpy()
    # Index of the latest table row at or before each row; -1 means "from state".
    idx = np.where(is_table, np.arange(n), -1)
    last = np.maximum.accumulate(idx) if n else idx
    prior = state.get if state.exists else None

    cust = ~is_table
    rows = batch.loc[cust]
    src = last[cust]
    from_batch = src >= 0
    t_cols = ["t_id", "t_name", "t_created_us"]
    picked = {c: np.empty(len(rows), dtype=object) for c in t_cols}
    for c in t_cols:
        vals = batch[c].to_numpy(dtype=object)
        picked[c][from_batch] = vals[src[from_batch]]
    matched = from_batch.copy()
    if prior is not None:
        for i, c in enumerate(t_cols):
            picked[c][~from_batch] = prior[i]
        matched[~from_batch] = True
    else:
        for c in t_cols:
            picked[c][~from_batch] = None

    if is_table.any():
        tail = int(np.flatnonzero(is_table)[-1])
        state.update(tuple(batch.at[tail, c] for c in t_cols))

    if len(rows):
        yield pd.DataFrame(
            {
                "partition": rows["partition"].to_numpy(),
                "offset": rows["offset"].to_numpy(),
                "ts_us": rows["ts_us"].to_numpy(),
                "key_tenant_id": rows["c_key_tenant_id"].to_numpy(dtype=object),
                "customer_id": rows["c_id"].to_numpy(dtype=object),
                "customer_name": rows["c_name"].to_numpy(dtype=object),
                "customer_payload": rows["c_payload"].to_numpy(dtype=object),
                "matched": matched,
                "t_id": picked["t_id"],
                "t_name": picked["t_name"],
                "t_created_us": picked["t_created_us"],
            }
        )[_OUT_COLS]


def union_sides(tenant_changes: DataFrame, decoded_customers: DataFrame) -> DataFrame:
    """Both topics as one stream of ``UNION_SCHEMA`` rows keyed by tenant id."""
    images = kept_images(tenant_changes)
    t = images.select(
        F.col("tenant_id").alias("k"),
        F.unix_micros("timestamp").alias("ts_us"),
        F.lit(SIDE_TABLE).alias("side"),
        "partition",
        "offset",
        F.col("tenant_id").cast("string").alias("t_id"),
        F.col("name").alias("t_name"),
        F.unix_micros("created_at").cast("string").alias("t_created_us"),
    )
    c = rekey_by_tenant(decoded_customers).select(
        F.col("join_key").alias("k"),
        F.unix_micros("timestamp").alias("ts_us"),
        F.lit(SIDE_STREAM).alias("side"),
        "partition",
        "offset",
        F.col("key_tenant_id").cast("string").alias("c_key_tenant_id"),
        F.col("customer_id").cast("string").alias("c_id"),
        F.col("customer_name").alias("c_name"),
        F.col("customer_payload").alias("c_payload"),
    )
    return t.unionByName(c, allowMissingColumns=True).select(*[f.name for f in UNION_SCHEMA.fields])


def as_of_join_stream(tenant_changes: DataFrame, decoded_customers: DataFrame) -> DataFrame:
    """The streaming as-of left join; one output row per customer record.

    Columns: ``partition, offset, timestamp, join_key, key_tenant_id,
    customer_id, customer_name, customer_payload, matched, image``.
    """
    ship_package(tenant_changes.sparkSession)
    u = union_sides(tenant_changes, decoded_customers)
    joined = u.groupBy("k").applyInPandasWithState(
        _as_of_step, JOINED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    image = F.struct(
        F.col("t_id").cast("long").alias("id"),
        F.col("t_name").alias("name"),
        F.timestamp_micros(F.col("t_created_us").cast("long")).alias("created_at"),
    )
    return joined.select(
        "partition",
        "offset",
        F.timestamp_micros("ts_us").alias("timestamp"),
        F.col("key_tenant_id").cast("long").alias("join_key"),
        F.col("key_tenant_id").cast("long").alias("key_tenant_id"),
        F.col("customer_id").cast("long").alias("customer_id"),
        "customer_name",
        "customer_payload",
        "matched",
        F.when(F.col("matched"), image).alias("image"),
    )


def enrich_stream(
    tenant_changes: DataFrame, customer_records: DataFrame, registry: dict[int, RegisteredSchema]
) -> DataFrame:
    """Routed enrichment rows from two streaming topic DataFrames."""
    joined = as_of_join_stream(tenant_changes, decode_customers(customer_records, registry))
    return route(joined.drop("matched"))
