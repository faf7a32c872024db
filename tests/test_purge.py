"""Erasing the customer data of deleted tenants."""

from __future__ import annotations

import tempfile

from lodestream import catalog
from lodestream.operators import cdc
from lodestream.plans import runs
from lodestream.sources import versions
from lodestream.sources.topics import read_table, read_topic


def test_only_records_of_deleted_tenants_go(spark, sf0001):
    records = read_table(spark, sf0001, "customer_records")
    decoded = catalog.decoded_customers(spark, sf0001)
    lookup = cdc.tenant_lookup(read_table(spark, sf0001, "tenant_changes"))
    enriched = catalog._enrichment(spark, sf0001)
    deleted = {r.tenant_id for r in lookup.collect() if r.last_op == "d"}
    tenant = {(r.partition, r.offset): r.key_tenant_id for r in decoded.collect()}
    expected = sorted((tuple(r) for r in records.collect() if tenant[r.partition, r.offset] not in deleted), key=repr)
    assert 0 < len(expected) < len(tenant)

    root = tempfile.mkdtemp(prefix="lodestream-purge-")
    registry = catalog._registry(spark, sf0001)
    first = runs.purge_deleted_tenants(records, decoded, enriched, lookup, registry, f"{root}/customers", f"{root}/topics")
    assert sorted((tuple(r) for r in read_topic(spark, first).collect()), key=repr) == expected
    again = runs.purge_deleted_tenants(read_topic(spark, first), decoded, enriched, lookup, registry, f"{root}/customers", f"{root}/topics")
    assert sorted((tuple(r) for r in read_topic(spark, again).collect()), key=repr) == expected
    assert versions.versions(spark, f"{root}/customers") == [first, again]

    topics = [spark.read.parquet(f"{root}/topics/{t}") for t in ("customers-enriched", "customers-without-tenant")]
    places = {(r.source_partition, r.source_offset) for t in topics for r in t.collect()}
    assert places == {(r.source_partition, r.source_offset) for r in enriched.collect() if r.key_tenant_id not in deleted}
