"""The basic cases of the pipeline on small made-up inputs."""

from __future__ import annotations

from datetime import datetime, timedelta

from lodestream.operators import tables
from lodestream.plans import enrich as E
from lodestream.plans import publish
from lodestream.schemas import RECORD

from .test_edge_cases import REGISTRY, customer, env, key

T0 = datetime(2026, 3, 1)
TABLE = "id long, name string, created_at timestamp"
REQUESTS = "request_id long, received_at timestamp, method string, tenant_id long, body string"


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, T0 + timedelta(minutes=i), m, t, b) for i, (m, t, b) in enumerate(rows)], REQUESTS
    )


def test_join_and_dead_letter(spark):
    # One tenant, then three customers; the third names a tenant that never exists.
    t = spark.createDataFrame(
        [(None, env("c", after={"id": 1, "name": "Dummy Tenant Name"}), "tenants", 0, 0, T0)], RECORD
    )
    c = spark.createDataFrame(
        [(key("customers", i, tid), customer(i, f"Customer {i}"), "customers", 0, i, T0 + timedelta(seconds=i))
         for i, tid in ((1, 1), (2, 1), (3, 99))],
        RECORD,
    )
    rows = E.flat(E.enrichment(t, E.decode(c, REGISTRY))).orderBy("source_offset").collect()
    assert [(r.topic, r.customer_id, r.tenant_id, r.tenant_name) for r in rows] == [
        ("customers-enriched", 1, 1, "Dummy Tenant Name"),
        ("customers-enriched", 2, 1, "Dummy Tenant Name"),
        ("customers-without-tenant", 3, 0, ""),
    ]
    dead = rows[2]
    assert (dead.key_scope, dead.key_entity_id, dead.key_tenant_id) == ("customers", 3, 99)


def test_insert_into_empty_table_then_scan(spark):
    empty = spark.createDataFrame([], TABLE)
    reqs = _requests(spark, [("POST", None, '{"name": "Tenant 1"}'), ("POST", None, '{"name": "Tenant 2"}')])
    out = tables.apply_requests(empty, reqs)
    rows = sorted(tuple(r)[:2] for r in out.table.collect())
    assert rows == [(1, "Tenant 1"), (2, "Tenant 2")]
    docs = publish.table_documents(out.table).collect()
    assert len(docs) == 2


def test_ids_are_not_reused_after_delete(spark):
    empty = spark.createDataFrame([], TABLE)
    reqs = _requests(
        spark,
        [("POST", None, '{"name": "A"}'), ("POST", None, '{"name": "B"}'), ("DELETE", 2, None),
         ("POST", None, '{"name": "C"}')],
    )
    rows = sorted(tuple(r)[:2] for r in tables.apply_requests(empty, reqs).table.collect())
    assert rows == [(1, "A"), (3, "C")]


def test_rename_and_delete_feed(spark):
    empty = spark.createDataFrame([], TABLE)
    reqs = _requests(spark, [("POST", None, '{"name": "A"}'), ("PUT", 1, '{"name": "B"}'), ("DELETE", 1, None)])
    feed = tables.flat_feed(tables.apply_requests(empty, reqs).feed).orderBy("request_id", "sub").collect()
    assert [(r.op, r.before_name, r.after_name) for r in feed] == [
        ("c", None, "A"), ("u", "A", "B"), ("d", "B", None), (None, None, None)
    ]


def test_unknown_ids(spark):
    table = spark.createDataFrame([(1, "A", T0)], TABLE)
    reqs = _requests(spark, [("PUT", 9, '{"name": "X"}'), ("DELETE", 9, None), ("PATCH", None, "{}"), ("GET", 9, None)])
    out = tables.apply_requests(table, reqs)
    assert {r.request_id: r.error for r in out.rejects.collect()} == {1: "not_found", 2: "not_found", 3: "not_found"}
    assert out.feed.count() == 0
    assert sorted(tuple(r)[:2] for r in out.table.collect()) == [(1, "A")]
    found = tables.lookup(table, reqs).collect()
    assert [(r.request_id, r.error) for r in found] == [(4, "Tenant not found")]
