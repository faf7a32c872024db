"""Customers published again under new tenant names, against a replay record by record."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from lodestream import catalog
from lodestream.plans import enrich, refresh
from tests import model


def replay(images, records):
    """``images``: (position, tenant, name); ``records``: (position, customer, name, tenant)."""
    names, customers, rows = {}, {}, []
    events = [((p[0], 0, *p[1:]), e) for p, *e in images] + [((p[0], 1, *p[1:]), e) for p, *e in records]
    for (_, side, partition, offset), event in sorted(events, key=lambda e: e[0]):
        if side:
            customers[event[0]] = event[1:]
            continue
        tenant, name = event
        if not model.is_blank(name) and name != names.get(tenant):
            rows += [(partition, offset, c, n, tenant, name) for c, (n, t) in customers.items() if t == tenant]
        names[tenant] = name
    return sorted(rows)


def found(rows):
    return sorted((r.change_partition, r.change_offset, r.customer_id, r.customer_name, r.tenant_id, r.tenant_name) for r in rows)


def test_rows_and_the_last_enriched_name(spark, sf0001):
    images = [((i["ts"], i["partition"], i["offset"]), i["id"], i["name"]) for i in model.tenant_images(sf0001)]
    records = []
    for r in pq.read_table(f"{sf0001}/customer_records.parquet").to_pylist():
        if r["value"] is not None:
            _, customer, name = model.decode_customer(r["value"])
            place = (model.micros(r["timestamp"]), r["partition"], r["offset"])
            records.append((place, customer, name, model.decode_key(r["key"])[3]))
    rows = catalog.enriched_name_refresh(spark, sf0001).collect()
    assert rows and found(rows) == replay(images, records)

    shown = {}
    for (ts, partition, offset), customer, _, _ in sorted(records):
        seen = model_rows(sf0001)[partition, offset]
        if seen["topic"] == "customers-enriched":
            shown[customer] = max(shown.get(customer, ((),)), ((ts, 1, partition, offset), seen["tenant_name"]))
    for r in rows:
        again = ((model.micros(r.changed_at), 0, r.change_partition, r.change_offset), r.tenant_name)
        shown[r.customer_id] = max(shown.get(r.customer_id, ((),)), again)
    last_tenant = {customer: tenant for _, customer, _, tenant in sorted(records)}
    final = {tenant: image["name"] for tenant, image in model.lookup(sf0001).items()}
    for customer, tenant in last_tenant.items():
        if not model.is_blank(final.get(tenant)):
            assert shown[customer][1] == final[tenant]


_ROWS = {}


def model_rows(folder):
    if folder not in _ROWS:
        _ROWS[folder] = model.enrich(folder)
    return _ROWS[folder]


def test_ties_returns_and_narrow_buckets(spark):
    """Tenants and customers made up for the test; many share a time."""
    start = datetime(2026, 1, 1)
    images = [(i // 4 * 7, 0, i, i % 3, [None, "a", "b", "a", " ", "b", "b"][i % 7]) for i in range(60)]
    records = [(i // 5 * 7, i % 2, i, i % 6, f"c{i % 4}", i * i % 5) for i in range(90)]
    at = [start + timedelta(minutes=m) for m in range(200)]
    tenants = spark.createDataFrame(
        [(at[m], p, o, t, n) for m, p, o, t, n in images], "timestamp timestamp, partition int, offset long, tenant_id long, name string"
    )
    customers = spark.createDataFrame(
        [(at[m], p, o, c, n, t, b"") for m, p, o, c, n, t in records],
        "timestamp timestamp, partition int, offset long, customer_id long, customer_name string, key_tenant_id long, customer_payload binary",
    )
    expected = replay([((m, p, o), t, n) for m, p, o, t, n in images], [((m, p, o), c, n, t) for m, p, o, c, n, t in records])
    assert expected
    for rows_per_bucket in (1_000_000, 3):
        assert found(refresh.refreshed_customers(customers, tenants, rows_per_bucket).collect()) == expected
    assert refresh.refreshed_customers(customers, tenants.where("false")).count() == 0
    assert refresh.refreshed_customers(customers.where("false"), tenants).count() == 0


def test_published_records_decode_to_the_rows(spark, sf0001):
    images = enrich.tenant_images(spark.read.parquet(f"{sf0001}/tenant_changes.parquet"))
    rows = refresh.refreshed_customers(enrich.customers_keyed(catalog.decoded_customers(spark, sf0001)), images)
    root = tempfile.mkdtemp(prefix="lodestream-refresh-")
    for _ in range(2):  # a run started again adds nothing
        refresh.publish_refreshed(rows, catalog._registry(spark, sf0001), root, run=2)
    got = []
    for r in spark.read.parquet(f"{root}/customers-enriched").collect():
        (key_schema, scope, entity, key_tenant), (value_schema, body) = model.decode_key(r.key), model.unframe(r.value)
        assert (key_schema, value_schema, scope) == (3, 4, "customers")
        customer, tenant = (model.parse_message(model.parse_message(body)[part]) for part in (1, 2))
        assert (entity, key_tenant) == (customer.get(1, 0), tenant.get(1, 0))
        got.append((r.source_partition, r.source_offset, entity, customer.get(2, b"").decode(), key_tenant, tenant[2].decode()))
    assert sorted(got) == found(rows.collect())


def test_records_after_the_last_name_are_dropped_early(spark, monkeypatch):
    """Tenant 1 is named once, before all but one of its 100 customers; made up for the test."""
    place = "timestamp_micros(id * 1000000) timestamp", "0 partition", "id offset"
    images = spark.range(1, 2).selectExpr("1L tenant_id", "'a' name", *place)
    customers = spark.range(100).selectExpr(
        "id customer_id", "'c' customer_name", "cast('c' as binary) customer_payload", "1L key_tenant_id", *place
    )
    kept, real = {}, refresh.stage_table

    def spy(df, name):
        kept[name] = real(df, name)
        return kept[name]

    monkeypatch.setattr(refresh, "stage_table", spy)
    assert [r.customer_id for r in refresh.refreshed_customers(customers, images).collect()] == [0]
    assert kept["customers-and-names"].count() == 1
