"""The enrichment job against a record-at-a-time model of the same rules."""

from __future__ import annotations

import pytest

from lodestream import catalog

from . import model


@pytest.fixture(scope="module")
def expected(sf001):
    return model.enrich(sf001)


@pytest.fixture(scope="module")
def actual(spark, sf001):
    rows = catalog.enrich_customers(spark, sf001).collect()
    return {(r.source_partition, r.source_offset): r.asDict() for r in rows}


def test_one_row_per_customer_with_value(actual, expected):
    assert len(actual) == len(expected)
    assert set(actual) == set(expected)


def test_rows_match_model(actual, expected):
    cols = ["topic", "key_scope", "key_entity_id", "key_tenant_id", "customer_id", "customer_name", "tenant_id", "tenant_name"]
    bad = [k for k in expected if any(actual[k][c] != expected[k][c] for c in cols)]
    assert not bad, [(k, actual[k], expected[k]) for k in bad[:3]]


def test_both_topics_present(actual):
    topics = {r["topic"] for r in actual.values()}
    assert topics == {"customers-enriched", "customers-without-tenant"}


def test_stream_table_left_join_matches_model(spark, sf001, expected):
    rows = catalog.stream_table_left_join(spark, sf001).collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[(r.source_partition, r.source_offset)]
        if e["matched"]:
            created = e["tenant_created_at"]
            assert (r.tenant_id, r.tenant_name, r.tenant_created_at) == (
                e["tenant_id"], e["tenant_name"], created.replace(tzinfo=None) if created else None
            )
        else:
            assert r.tenant_id is None and r.tenant_name is None
        assert r.join_key == e["key_tenant_id"]


def test_tenant_change_lag_matches_model(spark, sf001):
    images = model.tenant_images(sf001)
    rows = model.enrich(sf001)
    import pyarrow.parquet as pq

    cust = []
    for r in pq.read_table(f"{sf001}/customer_records.parquet").to_pylist():
        if r["value"] is not None and (r["partition"], r["offset"]) in rows:
            cust.append(((model.micros(r["timestamp"]), 1, r["partition"], r["offset"]), rows[(r["partition"], r["offset"])]["key_tenant_id"]))
    events = [((im["ts"], 0, im["partition"], im["offset"]), im["id"], "t") for im in images]
    events += [(pos, k, "c") for pos, k in cust]
    events.sort(key=lambda e: e[0])
    current, seen = {}, {}
    for pos, k, kind in events:
        if kind == "t":
            current[k] = (pos[2], pos[3])
            seen[(pos[2], pos[3])] = None
        elif k in current and seen[current[k]] is None:
            seen[current[k]] = pos[0]
    got = {(r.partition, r.offset): r.first_seen_at for r in catalog.tenant_change_lag(spark, sf001).collect()}
    assert set(got) == set(seen)
    for k, v in seen.items():
        g = got[k]
        assert (None if g is None else model.micros(g)) == v, k


def test_daily_stats_totals(spark, sf001, expected):
    rows = catalog.enrichment_daily_stats(spark, sf001).collect()
    assert sum(r.enriched for r in rows) == sum(1 for e in expected.values() if e["topic"] == "customers-enriched")
    assert sum(r.dead_letters for r in rows) == sum(1 for e in expected.values() if e["topic"] != "customers-enriched")


def test_dead_letter_replay(spark, sf001, expected):
    final = model.lookup(sf001)
    for r in catalog.dead_letter_replay(spark, sf001).collect():
        im = final.get(r.key_tenant_id)
        assert r.final_tenant_name == (im["name"] if im else None)
        assert r.would_enrich == (im is not None and not model.is_blank(im["name"]))


def test_daily_stats_use_utc_days(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(tuple(r) for r in catalog.enrichment_daily_stats(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == sorted(tuple(r) for r in catalog.enrichment_daily_stats(spark, sf001).collect())


def test_tenant_name_history_matches_model(spark, sf001):
    by_tenant = {}
    for im in sorted(model.tenant_images(sf001), key=lambda im: (im["ts"], im["partition"], im["offset"])):
        by_tenant.setdefault(im["id"], []).append(im)
    got = {r.tenant_id: r for r in catalog.tenant_name_history(spark, sf001).collect()}
    assert set(got) == set(by_tenant)
    for tid, ims in by_tenant.items():
        r = got[tid]
        renames = sum(1 for a, b in zip(ims, ims[1:]) if a["name"] != b["name"])
        blanks = [im for im in ims if model.is_blank(im["name"])]
        spans = [(b["ts"] - a["ts"]) / 1e6 for a, b in zip(ims, ims[1:]) if model.is_blank(a["name"])]
        assert (r.versions, r.renames, r.blank_versions) == (len(ims), renames, len(blanks)), tid
        assert (r.longest_blank_seconds is None and not spans) or abs(r.longest_blank_seconds - max(spans)) < 1e-6
