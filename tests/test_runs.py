"""Jobs that commit outputs: versions, side outputs and resumable publishing."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest

from pyspark.sql import functions as F

from lodestream import catalog
from lodestream.plans import enrich as E
from lodestream.plans import publish, runs
from lodestream.sources import versions
from lodestream.sources.topics import read_topic


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="lodestream-run-")


def test_apply_and_write_in_two_runs_equals_one(spark, sf001):
    base = spark.read.parquet(f"{sf001}/tenant_rows.parquet")
    reqs = spark.read.parquet(f"{sf001}/tenant_requests.parquet")
    cut = reqs.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    root = _tmp()
    tbl, rej, st, topic = (os.path.join(root, n) for n in ("table", "rejects", "state", "tenants"))
    first = runs.apply_and_write(spark, tbl, reqs.where(F.col("request_id") <= cut), rej, st, topic, base_table=base)
    second = runs.apply_and_write(spark, tbl, reqs.where(F.col("request_id") > cut), rej, st, topic)
    assert len(versions.versions(spark, tbl)) == 2 and second.high_water >= first.high_water
    whole = catalog.tenant_table_apply_requests(spark, sf001)
    assert sorted(map(tuple, spark.read.parquet(second.table_version).collect())) == sorted(map(tuple, whole.collect()))
    assert spark.read.parquet(rej).count() == catalog.request_rejects(spark, sf001).count()
    published = read_topic(spark, topic).collect()
    assert len(published) == catalog.cdc_json_encode(spark, sf001).count()
    for r in published:
        assert "id" in json.loads(r.key)


@pytest.fixture
def stopped(monkeypatch):
    """``stopped(n)`` makes the n-th write fail, as when a job is killed; ``stopped(None)`` lets all pass."""
    real = versions.write_once

    def set_stop(stop):
        calls = []

        def write(df, path):
            calls.append(path)
            if len(calls) == stop:
                raise InterruptedError(path)
            real(df, path)

        monkeypatch.setattr(versions, "write_once", write)

    return set_stop


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_stopped_validation_repeats_nothing(spark, sf0001, stopped, stop):
    root = _tmp()
    requests = spark.read.parquet(f"{sf0001}/tenant_requests.parquet")
    cut = requests.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    outputs = [f"{root}/{name}" for name in ("ok", "bad", "state")]
    stopped(stop)
    with pytest.raises(InterruptedError):
        runs.validate_and_split(spark, requests.where(F.col("request_id") <= cut), *outputs)
    stopped(None)
    for _ in range(3):  # finish, take what has arrived since, and find nothing new
        runs.validate_and_split(spark, requests, *outputs)
    expected = catalog.validate_rows(spark, sf0001).select("request_id", "error").collect()
    for path, wanted in ((outputs[0], True), (outputs[1], False)):
        got = sorted(r.request_id for r in spark.read.parquet(path).collect())
        assert got == sorted(r.request_id for r in expected if (r.error is None) == wanted)


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_stopped_topic_and_quarantine_writes_repeat_nothing(spark, sf0001, stopped, stop):
    root = _tmp()
    records = spark.read.parquet(f"{sf0001}/customer_records.parquet")
    decoded = catalog.decoded_customers(spark, sf0001)
    enriched = catalog._enrichment(spark, sf0001)

    def write():
        runs.quarantine(records, decoded, f"{root}/quarantine")
        runs.write_topics(enriched, catalog._registry(spark, sf0001), f"{root}/topics")

    stopped(stop)
    with pytest.raises(InterruptedError):
        write()
    stopped(None)
    write()
    write()
    assert spark.read.parquet(f"{root}/quarantine").count() == catalog.customer_topic_quarantine(spark, sf0001).count()
    topics = [spark.read.parquet(f"{root}/topics/{t}") for t in ("customers-enriched", "customers-without-tenant")]
    assert sum(t.count() for t in topics) == enriched.count()


def test_lookup_build_then_merge_equals_full_build(spark, sf001):
    root = _tmp()
    changes = spark.read.parquet(f"{sf001}/tenant_changes.parquet")
    cut = F.to_timestamp(F.lit("2026-03-16T00:00:00Z"))
    runs.build_lookup(changes.where(F.col("timestamp") <= cut), root)
    merged = runs.merge_lookup(spark, changes.where(F.col("timestamp") > cut), root)
    again = runs.merge_lookup(spark, changes.where(F.col("timestamp") > cut), root)
    full = sorted(map(tuple, catalog.tenant_lookup_build(spark, sf001).collect()))
    assert sorted(map(tuple, spark.read.parquet(merged).collect())) == full
    assert sorted(map(tuple, spark.read.parquet(again).collect())) == full


def test_documents_round_trip(spark, sf001):
    out = os.path.join(_tmp(), "docs")
    table = spark.read.parquet(f"{sf001}/tenant_rows.parquet")
    runs.write_documents(table, out)
    docs = [json.loads(line.value) for line in spark.read.text(out).collect()]
    by_id = {d["id"]: d for d in docs}
    for r in table.collect():
        d = by_id[r.id]
        assert set(d) == {"id", "name", "created_at"} and d["name"] == r.name
        assert d["created_at"].endswith("Z") and len(d["created_at"]) == 27


def test_quarantine_and_topics(spark, sf001):
    root = _tmp()
    records = spark.read.parquet(f"{sf001}/customer_records.parquet")
    decoded = catalog.decoded_customers(spark, sf001)
    good = runs.quarantine(records, decoded, f"{root}/quarantine")
    q = spark.read.parquet(f"{root}/quarantine")
    assert q.count() == catalog.customer_topic_quarantine(spark, sf001).count()
    assert good.count() + q.count() == records.count()
    changes = spark.read.parquet(f"{sf001}/tenant_changes.parquet")
    registry = catalog._registry(spark, sf001)
    paths = runs.write_topics(E.enrichment(changes, decoded), registry, f"{root}/topics")
    total = sum(spark.read.parquet(p).count() for p in paths.values())
    assert total == catalog.enrich_customers(spark, sf001).count()


def test_publish_resumes_after_last_lsn(spark, sf001):
    root = _tmp()
    captured = spark.read.parquet(f"{sf001}/captured_changes.parquet")
    mid = captured.agg(F.percentile_approx("lsn", 0.5)).first()[0]
    publish.publish_changes(spark, captured.where(F.col("lsn") <= mid), f"{root}/topic", f"{root}/progress")
    publish.publish_changes(spark, captured, f"{root}/topic", f"{root}/progress")
    publish.publish_changes(spark, captured, f"{root}/topic", f"{root}/progress")
    got = Counter((bytes(r.key).decode(), r.value and bytes(r.value).decode()) for r in read_topic(spark, f"{root}/topic").collect())
    assert got == Counter((r.key, r.value) for r in catalog.tenant_change_publish(spark, sf001).collect())


def test_replayed_batch_writes_nothing_twice(spark, sf0001):
    from lodestream.streaming import jobs

    out = _tmp()
    enriched = catalog._enrichment(spark, sf0001)
    write = jobs.topic_writer(out, catalog._registry(spark, sf0001))
    write(enriched, 3)
    write(enriched, 3)  # the same batch again, as after a restart
    total = sum(spark.read.parquet(os.path.join(out, t)).count() for t in ("customers-enriched", "customers-without-tenant"))
    assert total == enriched.count()


@pytest.mark.parametrize("stop", range(1, 6))
def test_run_stopped_between_writes_repeats_nothing(spark, sf0001, monkeypatch, stop):
    base = spark.read.parquet(f"{sf0001}/tenant_rows.parquet")
    reqs = spark.read.parquet(f"{sf0001}/tenant_requests.parquet")
    cut = reqs.agg(F.percentile_approx("request_id", 0.6)).first()[0]
    root, real, calls = _tmp(), versions.write_once, []
    paths = [os.path.join(root, n) for n in ("rejects", "state", "tenants")]

    def failing(df, path):
        calls.append(path)
        if len(calls) == stop:
            raise InterruptedError(path)
        real(df, path)

    monkeypatch.setattr(versions, "write_once", failing)
    with pytest.raises(InterruptedError):
        runs.apply_and_write(spark, f"{root}/table", reqs.where(F.col("request_id") <= cut), *paths, base_table=base)
    monkeypatch.setattr(versions, "write_once", real)
    # More requests have arrived by the time the job is started again.
    runs.apply_and_write(spark, f"{root}/table", reqs, *paths, base_table=base)
    last = runs.apply_and_write(spark, f"{root}/table", reqs, *paths)
    whole = catalog._apply(spark, sf0001)
    assert sorted(map(tuple, spark.read.parquet(last.table_version).collect())) == sorted(map(tuple, whole.table.collect()))
    rejected = sorted(r.request_id for r in spark.read.parquet(paths[0]).collect())
    assert rejected == sorted(r.request_id for r in whole.rejects.collect())
    topic = [(r.partition, r.offset) for r in read_topic(spark, paths[2]).collect()]
    assert len(topic) == len(set(topic)) == whole.feed.count()


def test_half_written_folders_do_not_count(spark):
    root = _tmp()
    df = spark.range(10)
    df.write.parquet(f"{root}/v0000000001")
    os.remove(f"{root}/v0000000001/_SUCCESS")  # as a killed write leaves it
    assert versions.versions(spark, root) == []
    path = versions.write_next(df, root)
    assert spark.read.parquet(path).count() == 10 and len(versions.versions(spark, root)) == 1


def test_published_topic_feeds_the_enrichment(spark, sf0001):
    customers = catalog.decoded_customers(spark, sf0001)
    captured = spark.read.parquet(f"{sf0001}/captured_changes.parquet")
    root = _tmp()
    publish.publish_changes(spark, captured, f"{root}/topic", f"{root}/progress")
    first = {}
    for r in read_topic(spark, f"{root}/topic").collect():
        tenant = json.loads(bytes(r.key))["id"]
        first[tenant] = min(first.get(tenant, r.timestamp), r.timestamp)
    rows = E.enrichment(read_topic(spark, f"{root}/topic"), customers).collect()
    assert any(r.matched for r in rows)
    for r in rows:
        assert r.matched == (r.key_tenant_id in first and first[r.key_tenant_id] <= r.timestamp)
