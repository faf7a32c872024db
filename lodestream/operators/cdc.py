"""Change-stream operators over decoded envelopes.

The pipeline on the table side is: drop empty envelopes, unwrap each kept
envelope to one row image (``after`` when present, else ``before``), key it by
the image's id, and upsert into a lookup table where the last arrival wins.

A delete carries only ``before``, so it upserts the old row: deleted keys stay
in the lookup table. That mirrors a changelog table fed by change events whose
tombstones are filtered out first; the lookup is therefore not a replica of the
source table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.envelope import decode_envelopes
from .asof import DEFAULT_BUCKET_SECONDS, carry_forward, with_time_bucket


def drop_empty(decoded: DataFrame) -> DataFrame:
    """Keep records with a value whose envelope has a before or after object."""
    return decoded.where(F.col("has_before") | F.col("has_after"))


def row_image(kept: DataFrame) -> DataFrame:
    """Unwrap to one image: the whole ``after`` when present, else ``before``.

    Fields are never mixed between the two images.
    """
    image = F.when(F.col("has_after"), F.col("after")).otherwise(F.col("before"))
    rest = [c for c in kept.columns if c not in ("before", "after", "has_before", "has_after", "tombstone")]
    return kept.select(*rest, image.alias("image"))


def rekey(images: DataFrame, key: str = "tenant_id") -> DataFrame:
    """Key each change by its chosen image's id; drop images without an id."""
    return images.withColumn(key, F.col("image.id")).where(F.col(key).isNotNull())


def kept_images(changes: DataFrame) -> DataFrame:
    """Decode a change topic down to keyed row images.

    Columns: ``partition, offset, timestamp, op, tenant_id, name, created_at``.
    """
    decoded = decode_envelopes(changes.select("value", "partition", "offset", "timestamp"))
    keyed = rekey(row_image(drop_empty(decoded)))
    return keyed.select(
        "partition",
        "offset",
        "timestamp",
        "op",
        "tenant_id",
        F.col("image.name").alias("name"),
        F.col("image.created_at").alias("created_at"),
    )


def _position() -> Column:
    return F.struct(F.unix_micros("timestamp").alias("ts"), F.col("partition"), F.col("offset"))


def latest_by_key(images: DataFrame, key: str = "tenant_id", position: Column | None = None) -> DataFrame:
    """Upsert a keyed change stream into a table: the last arrival per key wins.

    Order is ``(timestamp, partition, offset)`` unless ``position`` gives another. ``max_by`` is a partial
    aggregate, so a hot key is combined map-side before the shuffle.
    """
    payload = F.struct(
        F.col("name"),
        F.col("created_at"),
        F.col("op").alias("last_op"),
        F.col("partition").alias("last_partition"),
        F.col("offset").alias("last_offset"),
    )
    last = images.groupBy(key).agg(F.max_by(payload, _position() if position is None else position).alias("_last"))
    return last.select(key, "_last.*")


def tenant_lookup(changes: DataFrame) -> DataFrame:
    """The lookup table built from a change topic, deleted tenants included.

    Columns: ``tenant_id, name, created_at, last_op, last_partition,
    last_offset``.
    """
    return latest_by_key(kept_images(changes))


def merge_lookup(previous: DataFrame, later_changes: DataFrame) -> DataFrame:
    """Upsert the kept images of later changes into a saved lookup table.

    A key's row is replaced by its latest later image, new keys are inserted
    and no row is removed. Re-applying the same later changes leaves the
    result unchanged.
    """
    return upsert_lookup(previous, tenant_lookup(later_changes))


def upsert_lookup(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """The lookup ``previous`` with the rows of ``updates`` in place of those with the same keys."""
    cols = ["tenant_id", "name", "created_at", "last_op", "last_partition", "last_offset"]
    kept = previous.select(*cols).join(updates.select("tenant_id"), "tenant_id", "left_anti")
    return kept.unionByName(updates.select(*cols))


def versions(images: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Versioned history: each kept image with the interval it was current.

    ``valid_from`` is the record's timestamp; ``valid_to`` the timestamp of the
    next kept record of the same key in ``(timestamp, partition, offset)``
    order, null for the last. The next record is found with the bucketed
    backward fill (hot keys get finer buckets), so a key with many versions
    is still split across tasks.
    """
    ordered = carry_forward(
        with_time_bucket(images, "tenant_id", "timestamp", "_bucket", bucket_seconds),
        keys=["tenant_id"],
        order=_position(),
        bucket=F.col("_bucket"),
        value=F.col("timestamp"),
        out="valid_to",
        strict=True,
        reverse=True,
    )
    return ordered.select(
        "partition",
        "offset",
        "tenant_id",
        "name",
        "created_at",
        "op",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
    )


def snapshot_events(table: DataFrame) -> DataFrame:
    """Initial snapshot: one read event (op 'r') per row, with no before."""
    return table.select(
        F.col("id").alias("key_id"),
        F.lit("r").alias("op"),
        F.lit(False).alias("before_present"),
        F.col("id").alias("after_id"),
        F.col("name").alias("after_name"),
        F.col("created_at").alias("after_created_at"),
    )


__all__ = [
    "drop_empty",
    "row_image",
    "rekey",
    "kept_images",
    "latest_by_key",
    "tenant_lookup",
    "merge_lookup",
    "upsert_lookup",
    "versions",
    "snapshot_events",
]
