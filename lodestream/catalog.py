"""Ready-to-run jobs over a data folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (``tenant_changes``, ``customer_records``, ``tenant_rows``,
``tenant_requests``, ``captured_changes``, ``topic_schemas``), and returns the
job's result as a DataFrame. Jobs that write outputs (new table versions,
topics, quarantine folders) have a ``write_*``/``publish_*``/``run_*``
counterpart in the plan modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import protobuf as pb
from .functions.envelope import decode_envelopes
from .functions.text import is_blank
from .operators import cdc, entities, routing, tables
from .plans import enrich as E
from .plans import audits, incremental, publish, refresh, reports, runs
from .schemas import CUSTOMERS_TOPIC, DEAD_LETTER_TOPIC, ENRICHED_TOPIC
from .session import scratch_path, stage_table
from .sources import versions
from .sources.topics import read_table, read_topic, table_path


def _registry(spark: SparkSession, folder: str) -> dict[int, pb.RegisteredSchema]:
    """The schemas registered for the customer topics and both outputs."""
    return pb.load_registry(
        read_table(spark, folder, "topic_schemas"), (CUSTOMERS_TOPIC, ENRICHED_TOPIC, DEAD_LETTER_TOPIC)
    )


_STAGED: dict[tuple, DataFrame] = {}


def decoded_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers topic of ``folder``, decoded once for as long as it does not change.

    The decoded records are written to the shared checkpoint folder and read
    back, so the Python decoding runs once however many jobs use them. New
    records or schemas are noticed on any file system that Spark reads.
    """
    sources = [table_path(folder, name) for name in ("customer_records", "topic_schemas")]
    memo = (spark.sparkContext.applicationId, *((s, *versions.stamp(spark, s)) for s in sources))
    if memo not in _STAGED:
        decoded = E.decode(read_table(spark, folder, "customer_records"), _registry(spark, folder))
        _STAGED[memo] = entities.stage_decoded(decoded, scratch_path(spark, "customers-decoded"))
    return _STAGED[memo]


def _enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return E.enrichment(read_table(spark, folder, "tenant_changes"), decoded_customers(spark, folder))


def _write_topics(spark: SparkSession, folder: str, enriched: DataFrame) -> DataFrame:
    """Write enrichment rows to both output topics in a new folder; return them flat."""
    rows = stage_table(enriched, "enriched")
    runs.write_topics(rows, _registry(spark, folder), scratch_path(spark, "output-topics"))
    return E.flat(rows)


# --- enrichment -------------------------------------------------------------


def enrich_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer record with a value, enriched or dead-lettered; writes both output topics."""
    return _write_topics(spark, folder, _enrichment(spark, folder))


def enriched_name_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Customers published again under the new name of a tenant that arrived late or was renamed."""
    images = E.tenant_images(read_table(spark, folder, "tenant_changes"))
    rows = stage_table(refresh.refreshed_customers(E.customers_keyed(decoded_customers(spark, folder)), images), "refreshed")
    refresh.publish_refreshed(rows, _registry(spark, folder), scratch_path(spark, "output-topics"))
    return rows.drop("customer_payload")


def stream_table_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records left-joined to the tenant image current at arrival."""
    customers = E.customers_keyed(decoded_customers(spark, folder))
    joined = E.as_of_join(customers, E.tenant_images(read_table(spark, folder, "tenant_changes")))
    return joined.select(*E.join_columns())


def tenant_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant each customer record saw, or the empty tenant (0, '')."""
    return _enrichment(spark, folder).select("source_partition", "source_offset", "matched", "tenant_id", "tenant_name")


def enriched_record(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and as-of tenant nested into one value per record."""
    rec = routing.enriched_record(_enrichment(spark, folder))
    return rec.select("source_partition", "source_offset", "value.customer", "value.tenant")


def branch_split(spark: SparkSession, folder: str) -> DataFrame:
    """The named branch each record is sent to."""
    return routing.branch_split(_enrichment(spark, folder)).select("source_partition", "source_offset", "branch")


def dead_letter_unwrap(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters reduced to the rebuilt key and the bare customer."""
    return routing.dead_letter_unwrap(_enrichment(spark, folder)).select(
        "source_partition", "source_offset", "key_scope", "key_entity_id", "key_tenant_id", "customer_id", "customer_name"
    )


def dead_letter_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each dead letter with its reason: blank name, tenant not yet, no tenant."""
    images = E.tenant_images(read_table(spark, folder, "tenant_changes"))
    return E.dead_letter_reasons(_enrichment(spark, folder), images)


def blank_tenant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants that ever had a blank name and the dead letters they caused."""
    changes = read_table(spark, folder, "tenant_changes")
    images = E.tenant_images(changes)
    return E.blank_tenant_audit(_enrichment(spark, folder), images, cdc.latest_by_key(images))


def enrichment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose as-of tenant differs from the final lookup table."""
    lookup = cdc.tenant_lookup(read_table(spark, folder, "tenant_changes"))
    return E.enrichment_drift(_enrichment(spark, folder), lookup)


def protobuf_topic_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Framed Protobuf key and value bytes (hex) for both output topics."""
    registry = _registry(spark, folder)
    enc = E.encode_outputs(_enrichment(spark, folder), registry)
    return enc.select(
        "source_partition", "source_offset", "topic", pb.to_hex(F.col("key")).alias("key_hex"),
        pb.to_hex(F.col("value")).alias("value_hex"),
    )


def enriched_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Output records decoded back into flat columns by their frame's schema."""
    registry = _registry(spark, folder)
    enc = E.encode_outputs(_enrichment(spark, folder), registry)
    decode = pb.output_decoder(registry)
    d = enc.select("source_partition", "source_offset", "topic", decode("key", "value").alias("d"))
    where = F.concat_ws(" ", F.lit("undecodable output record: source partition"), "source_partition", F.lit("offset"), "source_offset")
    return d.select(
        F.when(F.col("d.error").isNotNull(), F.raise_error(where).cast("int")).otherwise(F.col("source_partition")).alias("source_partition"),
        "source_offset",
        "topic",
        "d.key_scope",
        "d.key_entity_id",
        "d.key_tenant_id",
        "d.customer_id",
        "d.customer_name",
        "d.tenant_id",
        "d.tenant_name",
    )


# --- customer topic -----------------------------------------------------------


def protobuf_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The customers topic decoded into typed key and value columns.

    Stops on a null key, a bad frame, an unregistered schema or an unparsable
    message (``customer_topic_quarantine`` lists such records instead).
    """
    decoded = entities.require_routable(decoded_customers(spark, folder))
    return decoded.select(
        "partition", "offset", "key_schema_id", "key_scope", "key_entity_id", "key_tenant_id",
        "value_schema_id", "customer_id", "customer_name",
    )


def rekey_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records with a value, keyed by their key's tenant id."""
    return E.customers_keyed(decoded_customers(spark, folder)).select(
        "partition", "offset", "join_key", "customer_id", "customer_name"
    )


def entity_key(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt output key of every customer record with a value."""
    keyed = E.customers_keyed(decoded_customers(spark, folder))
    return entities.entity_key(keyed).select("partition", "offset", "key")


def customer_topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records that cannot be routed normally, with the first reason; sets aside their bytes."""
    decoded = decoded_customers(spark, folder)
    runs.quarantine(read_table(spark, folder, "customer_records"), decoded, scratch_path(spark, "quarantine"))
    return entities.quarantine_reasons(decoded).select("partition", "offset", "reason")


def deleted_tenant_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The customers topic without the records of deleted tenants; both output topics are written anew too."""
    root = scratch_path(spark, "tenant-purge")
    lookup = cdc.tenant_lookup(read_table(spark, folder, "tenant_changes"))
    kept = runs.purge_deleted_tenants(
        read_table(spark, folder, "customer_records"), decoded_customers(spark, folder), _enrichment(spark, folder), lookup,
        _registry(spark, folder), f"{root}/customers", f"{root}/topics",
    )
    hexed = [pb.to_hex(F.col(c)).alias(f"{c}_hex") for c in ("key", "value")]
    return read_topic(spark, kept).select("partition", "offset", "timestamp", *hexed)


# --- tenant change topic -------------------------------------------------------


def cdc_json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The tenants topic decoded into typed change-envelope columns."""
    d = decode_envelopes(read_table(spark, folder, "tenant_changes").select("partition", "offset", "value"))
    return d.select(
        "partition", "offset", "tombstone", "op",
        "has_before", F.col("before.id").alias("before_id"), F.col("before.name").alias("before_name"),
        F.col("before.created_at").alias("before_created_at"),
        "has_after", F.col("after.id").alias("after_id"), F.col("after.name").alias("after_name"),
        F.col("after.created_at").alias("after_created_at"),
    )


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded tenant changes that carry a before or after image."""
    d = decode_envelopes(read_table(spark, folder, "tenant_changes").select("partition", "offset", "timestamp", "value"))
    return cdc.drop_empty(d)


def cdc_drop_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Records kept after dropping tombstones and envelopes with no image."""
    return _kept(spark, folder).select("partition", "offset", "op")


def cdc_row_image(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept envelope unwrapped to its single row image."""
    return cdc.row_image(_kept(spark, folder)).select(
        "partition", "offset", F.col("image.id").alias("id"), F.col("image.name").alias("name"),
        F.col("image.created_at").alias("created_at"),
    )


def cdc_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Kept changes keyed by the id of their chosen image."""
    return cdc.rekey(cdc.row_image(_kept(spark, folder))).select("partition", "offset", "tenant_id")


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Last image per tenant id: the upserted lookup table."""
    return cdc.tenant_lookup(read_table(spark, folder, "tenant_changes")).select("tenant_id", "name", "created_at")


def tenant_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """The tenant lookup table with the position of each winning record, written as a version."""
    return spark.read.parquet(runs.build_lookup(read_table(spark, folder, "tenant_changes"), scratch_path(spark, "tenant-lookup")))


def tenant_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept tenant image with the interval during which it was current."""
    return cdc.versions(cdc.kept_images(read_table(spark, folder, "tenant_changes")))


def tenant_lookup_as_of(spark: SparkSession, folder: str, at: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """The tenant lookup table as it stood at time ``at``."""
    changes = read_table(spark, folder, "tenant_changes")
    return cdc.tenant_lookup(changes.where(F.col("timestamp") <= F.to_timestamp(F.lit(at))))


def tenant_lookup_merge(spark: SparkSession, folder: str, cut: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """The lookup built up to ``cut``, then upserted with the later changes.

    Runs as two jobs over a versioned lookup folder: the first writes the
    lookup of the changes up to the cut, the second reads that version, merges
    the later changes and writes the next version, which is returned.
    """
    changes = read_table(spark, folder, "tenant_changes")
    at = F.to_timestamp(F.lit(cut))
    root = scratch_path(spark, "tenant-lookup")
    runs.build_lookup(changes.where(F.col("timestamp") <= at), root)
    return spark.read.parquet(runs.merge_lookup(spark, changes.where(F.col("timestamp") > at), root))


# --- tenant table writes ---------------------------------------------------------


def _apply(spark: SparkSession, folder: str, methods=tables.WRITE_METHODS) -> tables.WriteResult:
    return tables.apply_requests(
        read_table(spark, folder, "tenant_rows"), read_table(spark, folder, "tenant_requests"), methods=methods
    )


def _commit(spark: SparkSession, folder: str, methods=tables.WRITE_METHODS, topic: bool = False) -> runs.WriteRun:
    """Apply the requests and write table version, rejects, high-water mark and, if asked, the topic."""
    root = scratch_path(spark, "tenant-writes")
    return runs.apply_and_write(
        spark, f"{root}/table", read_table(spark, folder, "tenant_requests"), f"{root}/rejects", f"{root}/state",
        f"{root}/tenants" if topic else None, read_table(spark, folder, "tenant_rows"), methods,
    )


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Create and update requests validated and written apart: cleaned name or first error code."""
    root = scratch_path(spark, "validated-requests")
    outputs = [f"{root}/{name}" for name in ("accepted", "rejected")]
    runs.validate_and_split(spark, read_table(spark, folder, "tenant_requests"), *outputs, f"{root}/state")
    accepted, rejected = (spark.read.parquet(path).select("request_id", "method", "tenant_id", "name", "error") for path in outputs)
    return accepted.unionByName(rejected)


def table_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The table after applying its create requests."""
    return spark.read.parquet(_commit(spark, folder, ("POST",)).table_version)


def table_update(spark: SparkSession, folder: str) -> DataFrame:
    """The table after applying its full and partial update requests."""
    return spark.read.parquet(_commit(spark, folder, ("PUT", "PATCH")).table_version)


def table_delete(spark: SparkSession, folder: str) -> DataFrame:
    """The table after applying its delete requests."""
    return spark.read.parquet(_commit(spark, folder, ("DELETE",)).table_version)


def tenant_table_apply_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The table after a day's mixed requests, applied in arrival order."""
    return spark.read.parquet(_commit(spark, folder).table_version)


def tenant_writes_to_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the applied writes, with tombstones after deletes; also published."""
    return _commit(spark, folder, topic=True).feed


def cdc_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed reduced to its keys, ops and names."""
    feed = tables.flat_feed(_apply(spark, folder).feed)
    return feed.select("request_id", "sub", "op", "key_id", "before_name", "after_name")


def request_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected write request with its error code and raw body."""
    return _apply(spark, folder).rejects


def table_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Get-by-id requests answered against the table."""
    return tables.lookup(read_table(spark, folder, "tenant_rows"), read_table(spark, folder, "tenant_requests"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole table as JSON documents, one per row; also written as a JSON folder."""
    runs.write_documents(read_table(spark, folder, "tenant_rows"), scratch_path(spark, "tenant-documents"))
    return publish.table_documents(read_table(spark, folder, "tenant_rows"))


def cdc_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read events for every row of the table (the initial snapshot)."""
    return cdc.snapshot_events(read_table(spark, folder, "tenant_rows"))


def tenant_snapshot_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot as JSON key and value records, appended to a tenants topic."""
    publish.publish_snapshot(read_table(spark, folder, "tenant_rows"), scratch_path(spark, "tenants-topic"))
    return publish.snapshot_records(read_table(spark, folder, "tenant_rows"))


def cdc_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed of the applied writes as JSON key and value records."""
    return publish.encode_feed(tables.flat_feed(_apply(spark, folder).feed))


# --- change capture ----------------------------------------------------------------


def cdc_table_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Captured changes of the included tables only."""
    return publish.table_filter(read_table(spark, folder, "captured_changes")).select(
        "lsn", "schema_name", "table_name", "op"
    )


def cdc_topic_route(spark: SparkSession, folder: str) -> DataFrame:
    """The raw and routed topic name of every captured change."""
    return publish.topic_route(read_table(spark, folder, "captured_changes")).select("lsn", "raw_topic", "topic")


def tenant_change_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Captured tenant-table changes as JSON records, appended to a tenants topic."""
    _publish(spark, folder)
    return publish.change_records(read_table(spark, folder, "captured_changes"))


def _publish(spark: SparkSession, folder: str) -> str:
    """Publish the captured changes to a new tenants topic and return its folder."""
    root = scratch_path(spark, "published-changes")
    publish.publish_changes(spark, read_table(spark, folder, "captured_changes"), f"{root}/tenants", f"{root}/progress")
    return f"{root}/tenants"


def enrich_from_capture(spark: SparkSession, folder: str) -> DataFrame:
    """From database capture to output topics: publish the changes, then enrich customers from that topic."""
    changes = read_topic(spark, _publish(spark, folder))
    return _write_topics(spark, folder, E.enrichment(changes, decoded_customers(spark, folder)))


def tenant_writes_to_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the table's snapshot and the changes of its write requests, and build the lookup from that topic."""
    root = scratch_path(spark, "tenant-flow")
    rows = read_table(spark, folder, "tenant_rows")
    publish.publish_snapshot(rows, f"{root}/tenants")
    runs.apply_and_write(
        spark, f"{root}/table", read_table(spark, folder, "tenant_requests"), f"{root}/rejects", f"{root}/state",
        f"{root}/tenants", rows,
    )
    lookup = spark.read.parquet(runs.lookup_from_topic(spark, f"{root}/tenants", f"{root}/lookup"))
    return lookup.select("tenant_id", "name", "created_at", "last_op")


def blank_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant row classified blank or not by the routing rule."""
    return read_table(spark, folder, "tenant_rows").select("id", is_blank(F.col("name")).alias("blank"))


def enrich_customers_incremental(spark: SparkSession, folder: str, cut: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Enrichment resumed after a stop at ``cut`` from the saved tenant state.

    The first run covers records up to the cut and saves the tenant lookup as
    of the cut; the resumed run reads only later records plus that state.
    Returns the resumed run's rows.
    """
    at = F.to_timestamp(F.lit(cut))
    changes = read_table(spark, folder, "tenant_changes")
    state_path = scratch_path(spark, "tenant-state")
    incremental.save_state(cdc.tenant_lookup(changes.where(F.col("timestamp") <= at)), state_path)
    # The resumed run decodes only the records after the cut.
    later_records = read_table(spark, folder, "customer_records").where(F.col("timestamp") > at)
    later_customers = entities.stage_decoded(
        E.decode(later_records, _registry(spark, folder)), scratch_path(spark, "customers-after-cut")
    )
    resumed = incremental.resume(
        spark.read.parquet(state_path), at, changes.where(F.col("timestamp") > at), later_customers
    )
    return E.flat(resumed)


# --- reports -------------------------------------------------------------------------


def tenant_change_lag(spark: SparkSession, folder: str) -> DataFrame:
    """For each tenant change, when a customer record first saw it."""
    images = E.tenant_images(read_table(spark, folder, "tenant_changes"))
    return audits.tenant_change_lag(images, E.customers_keyed(decoded_customers(spark, folder)))


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters checked against the final tenant lookup."""
    lookup = cdc.tenant_lookup(read_table(spark, folder, "tenant_changes"))
    return audits.dead_letter_replay(_enrichment(spark, folder), lookup)


def enrichment_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant and day: enriched records, dead letters, distinct customers."""
    return audits.daily_stats(_enrichment(spark, folder))


def dead_letter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and reason: dead letters and the tenants behind them."""
    images = E.tenant_images(read_table(spark, folder, "tenant_changes"))
    return audits.dead_letter_trend(E.with_reason(_enrichment(spark, folder), images))


def tenant_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: versions, renames, blank-name versions, longest blank period."""
    return audits.tenant_name_history(cdc.kept_images(read_table(spark, folder, "tenant_changes")))


def customer_directory_build(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest record with its tenant as it stands now, written as a version."""
    lookup = cdc.tenant_lookup(read_table(spark, folder, "tenant_changes"))
    directory = reports.customer_directory(E.customers_keyed(decoded_customers(spark, folder)), lookup)
    return spark.read.parquet(versions.write_next(directory, scratch_path(spark, "customer-directory")))


def customer_tenant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which tenant each customer belonged to, and when."""
    return reports.customer_stays(E.customers_keyed(decoded_customers(spark, folder)))


def customer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's names over time, with the tenant that the records named."""
    return reports.customer_name_history(E.customers_keyed(decoded_customers(spark, folder)))


def capture_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Captured changes that do not start from the row which the previous change left."""
    return reports.capture_gaps(read_table(spark, folder, "captured_changes"))


def deleted_tenant_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants that went on enriching customer records after their deletion."""
    images = E.tenant_images(read_table(spark, folder, "tenant_changes"))
    return reports.deleted_tenant_audit(E.customers_keyed(decoded_customers(spark, folder)), images)


def tenant_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, tenants created, renamed and deleted."""
    return reports.tenant_churn(read_table(spark, folder, "tenant_changes"))


def tenant_table_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Tenants on which the table and its change topic disagree."""
    lookup = cdc.tenant_lookup(read_table(spark, folder, "tenant_changes"))
    return reports.reconcile(read_table(spark, folder, "tenant_rows"), lookup)
