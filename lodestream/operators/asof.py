"""As-of lookups: for each row, the last value seen earlier under the same key.

Spark has no as-of join. The direct composition -- union both sides, then
``last(value, ignorenulls)`` over a window partitioned by key -- moves every row
once. It serves all keys whose rows fit into one task. One hot key may hold a third of
all rows, though, so the window of such a key is partitioned by ``(key, bucket)``
too, where ``bucket`` is a coarse slice of the order (a time bucket). That resolves
every row whose value appeared earlier in its own bucket. The rest take the carry-in
of their bucket: the last value of the key in any earlier bucket. Carry-ins come from
a small table with one row per bucket of a hot key, computed with a second window
partitioned by key alone, whose groups are bounded by the number of buckets,
not by the number of rows.

The input is shuffled once, by ``(key, bucket)``. Keys that are not split have no
bucket (null) and no carry-ins. Several value columns can be filled in the same pass.

A sample estimates how many rows each key has (``with_time_bucket``). Buckets get
narrower with the rows of the key's busiest hour, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import SIDE_STREAM, SIDE_TABLE, merge_position
from ..session import stage_table

DEFAULT_BUCKET_SECONDS = 3600

# Rows that one (key, bucket) group may hold, and the share of rows sampled to estimate it.
ROWS_PER_BUCKET = 1_000_000
SAMPLED = 0.02


def with_time_bucket(
    df: DataFrame,
    key: str,
    ts: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    fraction: float = SAMPLED,
) -> DataFrame:
    """Add ``out``: a time bucket of ``ts`` for keys with many rows, null for the others.

    Keys with over ``rows_per_bucket`` rows are split. If their busiest bucket would hold
    ``m > rows_per_bucket`` rows, they get buckets ``m / rows_per_bucket`` times as
    narrow. Each split key stands for over ``rows_per_bucket`` rows, so their table
    is a millionth of the input at most, and is broadcast.
    """
    base = bucket_seconds * 1_000_000
    widths = (
        df.select(F.col(key).alias("_hot"), F.floor(F.unix_micros(ts) / base).alias("_slice"))
        .sample(fraction=fraction, seed=17)
        .groupBy("_hot", "_slice")
        .agg((F.count("*") / fraction).alias("_rows"))
        .groupBy("_hot")
        .agg(
            F.sum("_rows").alias("_all"),
            F.least(F.lit(base), F.greatest(F.lit(1), F.floor(float(base) * rows_per_bucket / F.max("_rows")))).cast("long").alias("_width"),
        )
        .where(F.col("_all") > rows_per_bucket)
        .select("_hot", "_width")
    )
    widths = stage_table(widths, "bucket-widths")
    if widths.isEmpty():
        return df.withColumn(out, F.lit(None).cast("long"))
    joined = df.join(F.broadcast(widths), F.col(key) == F.col("_hot"), "left")
    return joined.withColumn(out, F.floor(F.unix_micros(ts) / F.col("_width")).cast("long")).drop("_hot", "_width")


def carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    bucket: Column,
    value: Column | dict[str, Column],
    out: str | None = None,
    target: Column | None = None,
    strict: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row.

    ``order`` must be orderable and unique within a key; ``bucket`` must be a
    long that never decreases along ``order``, or null in all rows of a key that one
    task can hold. With ``strict`` the row's own
    value is excluded; with ``reverse`` the fill runs backwards (the next
    value instead of the previous one). Only rows where ``target`` holds are
    returned (all rows by default). ``value`` may also be a mapping of output
    names to columns: all of them are filled in the same pass, with one
    shuffle of the input.
    """
    values = dict(value) if isinstance(value, dict) else {out: value}
    keys = list(keys)
    vals = {name: f"_val{i}" for i, name in enumerate(values)}
    u = df.select(
        "*",
        order.alias("_o"),
        bucket.alias("_b"),
        *[col.alias(vals[name]) for name, col in values.items()],
        (target if target is not None else F.lit(True)).alias("_tgt"),
    )
    any_value = F.lit(False)
    for v in vals.values():
        any_value = any_value | F.col(v).isNotNull()
    o_sort = F.col("_o").desc() if reverse else F.col("_o").asc()
    end = -1 if strict else Window.currentRow
    w = Window.partitionBy(*keys, "_b").orderBy(o_sort).rowsBetween(Window.unboundedPreceding, end)
    filled = u.where(F.col("_tgt") | any_value).select(
        "*", *[F.last(v, ignorenulls=True).over(w).alias(f"_in{v}") for v in vals.values()]
    ).where(F.col("_tgt"))

    # Last value of each (key, bucket) per column, and from those the carry-ins.
    # Both combine map-side before their small shuffles.
    extreme = F.min if reverse else F.max
    summary = (
        u.where(F.col("_b").isNotNull() & (F.col("_tgt") | any_value))
        .groupBy(*keys, "_b")
        .agg(*[extreme(F.when(F.col(v).isNotNull(), F.struct(F.col("_o"), F.col(v)))).alias(f"_s{v}") for v in vals.values()])
    )
    b_sort = F.col("_b").desc() if reverse else F.col("_b").asc()
    earlier = Window.partitionBy(*keys).orderBy(b_sort).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, "_b", *[F.last(F.col(f"_s{v}")[v], ignorenulls=True).over(earlier).alias(f"_c{v}") for v in vals.values()]
    )
    result = filled.join(carry, on=[*keys, "_b"], how="left")
    result = result.select(
        "*", *[F.coalesce(F.col(f"_in{v}"), F.col(f"_c{v}")).alias(name) for name, v in vals.items()]
    )
    helpers = ["_o", "_b", "_tgt", *vals.values()]
    helpers += [f"_in{v}" for v in vals.values()] + [f"_c{v}" for v in vals.values()]
    return result.drop(*helpers)


def asof_left_join(
    stream: DataFrame,
    table_changes: DataFrame,
    stream_key: str,
    table_key: str,
    image: Column,
    out: str = "image",
    ts: str = "timestamp",
    partition: str = "partition",
    offset: str = "offset",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Left-join each stream row to the table image current at its arrival.

    Arrival order is ``(timestamp, side, partition, offset)`` with table
    changes first on a timestamp tie. Each stream row gets ``out``: the image
    of the last earlier change whose key equals its key, or null. Table rows
    emit nothing. Both inputs need the ``ts``/``partition``/``offset`` columns.
    Keys with many rows are split into time buckets of about
    ``rows_per_bucket`` rows.
    """
    s = stream.withColumn("_key", F.col(stream_key)).withColumn("_side", F.lit(SIDE_STREAM))
    t = table_changes.select(
        F.col(table_key).alias("_key"),
        F.col(ts),
        F.col(partition),
        F.col(offset),
        image.alias("_image"),
        F.lit(SIDE_TABLE).alias("_side"),
    ).where(F.col("_key").isNotNull())
    s = s.withColumn("_image", F.lit(None).cast(t.schema["_image"].dataType))
    u = with_time_bucket(
        s.unionByName(t, allowMissingColumns=True), "_key", ts, "_bucket", bucket_seconds, rows_per_bucket=rows_per_bucket
    )
    joined = carry_forward(
        u,
        keys=["_key"],
        order=merge_position(F.col(ts), F.col("_side"), F.col(partition), F.col(offset)),
        bucket=F.col("_bucket"),
        value=F.col("_image"),
        out=out,
        target=F.col("_side") == SIDE_STREAM,
    )
    return joined.drop("_key", "_side", "_image", "_bucket")
