"""Jobs that write their results: table versions, topics and side outputs.

Each function reads its inputs, runs one of the plans and commits the outputs
to folders (Parquet, or JSON for documents). Table outputs are versioned
(see ``sources.versions``); other outputs grow by one ``run=<n>`` folder a run.
Every job may be stopped at any point and started again without repeating a row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.protobuf import RegisteredSchema
from ..schemas import DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from ..operators import cdc, entities, tables
from ..session import stage_table
from ..sources import versions
from ..sources.topics import next_offset, read_topic
from . import enrich as E
from . import publish


@dataclass
class WriteRun:
    """What a run committed; ``feed`` is the typed change feed when it was published."""

    table_version: str
    rejects: str
    high_water: int
    feed: DataFrame | None = None


def apply_and_write(
    spark: SparkSession,
    table_root: str,
    requests: DataFrame,
    rejects_dir: str,
    state_root: str,
    tenants_topic_dir: str | None = None,
    base_table: DataFrame | None = None,
    methods: tuple[str, ...] = tables.WRITE_METHODS,
) -> WriteRun:
    """Apply the write requests that no earlier run applied, and commit the results.

    Writes the new table version, the rejected requests with their error codes
    and, when ``tenants_topic_dir`` is given, the change feed as records of that
    topic. ``base_table`` is the table before the first run.

    The last thing written is one record under ``state_root`` that names the
    table version, the id high-water mark and the last request. Later runs start
    from that record alone, so a run that stopped earlier counts as not done:
    the next one covers the same requests and repeats no id, reject or event.
    """
    done = versions.versions(spark, state_root)
    run = len(done) + 1
    state = spark.read.parquet(done[-1]).first() if done else None
    if state is None and base_table is None:
        raise ValueError(f"no earlier run under {state_root} and no base table")
    table = spark.read.parquet(state.table_version) if state else base_table
    if state:
        requests = requests.where(F.col("request_id") > state.last_request)
    newest = requests.agg(F.max("request_id")).first()[0]
    if newest is None:
        newest = state.last_request if state else -1
    first_offset = next_offset(spark, tenants_topic_dir) if tenants_topic_dir else 0
    plan = versions.planned(spark, state_root, run, last_request=newest, first_offset=first_offset)
    requests = requests.where(F.col("request_id") <= plan["last_request"])

    result = tables.apply_requests(table, requests, high_water=state.high_water if state else None, methods=methods)
    table_path = os.path.join(table_root, f"{versions.VERSION_PREFIX}{run:010d}")
    versions.write_once(result.table, table_path)
    versions.write_once(result.rejects, os.path.join(rejects_dir, f"run={run}"))
    feed = None
    if tenants_topic_dir is not None:
        feed = stage_table(tables.flat_feed(result.feed), "change-feed")
        received = requests.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
        records = publish.encode_feed(feed).join(received, "request_id")
        offset = F.col("request_id") * 2 + F.col("sub") + plan["first_offset"]
        versions.write_once(
            publish.as_topic(records, offset, F.col("received_at")), os.path.join(tenants_topic_dir, f"run={run}")
        )
    high = int(result.new_high_water.first().high_water)
    commit = spark.createDataFrame(
        [(table_path, high, plan["last_request"])], "table_version string, high_water bigint, last_request bigint"
    )
    versions.write_next(commit, state_root)
    return WriteRun(table_path, rejects_dir, high, feed)


def lookup_from_topic(spark: SparkSession, topic_dir: str, lookup_root: str) -> str:
    """Build the tenant lookup from a published topic, in publishing order, as a new version."""
    images = cdc.kept_images(read_topic(spark, topic_dir))
    return versions.write_next(cdc.latest_by_key(images, position=F.col("offset")), lookup_root)


def validate_and_split(spark: SparkSession, requests: DataFrame, accepted_dir: str, rejected_dir: str, state_root: str) -> None:
    """Validate the create and update requests that no earlier run did; write accepted and rejected apart.

    The last thing written is the id of the last request, under ``state_root``. A
    run that stopped before is finished by the next one.
    """
    done = versions.versions(spark, state_root)
    if done:
        requests = requests.where(F.col("request_id") > spark.read.parquet(done[-1]).first().last_request)
    newest = requests.agg(F.max("request_id")).first()[0]
    if newest is None:
        return
    run = len(done) + 1
    last = versions.planned(spark, state_root, run, last_request=newest)["last_request"]
    requests = requests.where((F.col("request_id") <= last) & F.col("method").isin(*tables.VALIDATED_METHODS))
    checked = tables.validate(tables.distinct_requests(requests)).select("request_id", "method", "tenant_id", "body", "name", "error")
    versions.write_once(checked.where(F.col("error").isNull()), os.path.join(accepted_dir, f"run={run}"))
    versions.write_once(checked.where(F.col("error").isNotNull()), os.path.join(rejected_dir, f"run={run}"))
    versions.write_next(spark.createDataFrame([(last,)], "last_request bigint"), state_root)


def build_lookup(changes: DataFrame, lookup_root: str) -> str:
    """Build the tenant lookup from a change topic and write it as a version."""
    return versions.write_next(cdc.tenant_lookup(changes), lookup_root)


def merge_lookup(spark: SparkSession, later_changes: DataFrame, lookup_root: str) -> str:
    """Upsert later changes into the latest lookup version; write the next one."""
    previous = versions.read_latest(spark, lookup_root)
    if previous is None:
        return build_lookup(later_changes, lookup_root)
    return versions.write_next(cdc.merge_lookup(previous, later_changes), lookup_root)


def write_documents(table: DataFrame, out_dir: str) -> None:
    """Export every row as one JSON document per line into ``out_dir``."""
    publish.table_documents(table).select(F.col("doc").alias("value")).write.mode("errorifexists").text(out_dir)


def quarantine(records: DataFrame, decoded: DataFrame, out_dir: str, run: int = 1) -> DataFrame:
    """Set aside customer records that cannot be routed, with raw bytes.

    ``decoded`` is the decoded form of ``records`` (see
    ``enrich.decode``; staged once). The failing records are written under
    ``out_dir`` with their first reason and raw key and value bytes; the
    decoded records that pass every check are returned for the enrichment.
    ``run`` numbers the input: the same input under the same number is written once.
    """
    reasons = entities.quarantine_reasons(decoded).select("partition", "offset", "reason")
    raw = records.select("partition", "offset", "timestamp", "key", "value")
    versions.write_once(raw.join(reasons, ["partition", "offset"]), os.path.join(out_dir, f"run={run}"))
    return decoded.join(reasons.select("partition", "offset"), ["partition", "offset"], "left_anti")


def write_topics(enriched: DataFrame, registry: dict[int, RegisteredSchema], out_root: str, run: int = 1) -> dict[str, str]:
    """Add routed enrichment rows as framed Protobuf to both topic folders.

    ``run`` numbers the input: started again under the same number, a stopped run
    writes only what is missing.
    """
    enc = E.with_encoded(enriched, registry).select(
        "topic", "source_partition", "source_offset", "key", "value"
    ).persist()
    paths = {}
    try:
        for topic in (ENRICHED_TOPIC, DEAD_LETTER_TOPIC):
            path = os.path.join(out_root, topic)
            versions.write_once(enc.where(F.col("topic") == topic).drop("topic"), os.path.join(path, f"run={run}"))
            paths[topic] = path
    finally:
        enc.unpersist()
    return paths


def purge_deleted_tenants(
    records: DataFrame,
    decoded: DataFrame,
    enriched: DataFrame,
    lookup: DataFrame,
    registry: dict[int, RegisteredSchema],
    customers_root: str,
    out_root: str,
) -> str:
    """Erase the customer data of deleted tenants; return the new version of the customers topic.

    A record goes when its key names a tenant whose last change in ``lookup`` is a
    delete, whenever it arrived and even if its value is null. The records that stay
    keep their place and bytes. Both output topics are written anew under
    ``out_root`` without those tenants. The old versions are left to whoever keeps
    the folders. A key that is null or cannot be decoded stops the job.
    """
    deleted = stage_table(lookup.where("last_op = 'd'").select(F.col("tenant_id").alias("key_tenant_id")), "deleted-tenants")
    place = ["partition", "offset"]
    removed = entities.require_routable(decoded).select(*place, "key_tenant_id").join(deleted, "key_tenant_id", "left_semi")
    kept = records.join(removed.select(*place), place, "left_anti").select(*records.columns)
    path = versions.write_next(kept, customers_root)
    write_topics(enriched.join(deleted, "key_tenant_id", "left_anti"), registry, out_root)
    return path
