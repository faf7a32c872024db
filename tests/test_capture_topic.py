"""The continuously published tenants topic, stopped and started at any point."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lodestream import catalog
from lodestream.plans import enrich
from lodestream.schemas import CAPTURED_CHANGE, ENRICH_COLUMNS
from lodestream.sources.topics import read_stream_table, read_topic
from lodestream.streaming import jobs


@pytest.fixture(scope="module")
def captured(spark, sf0001):
    return spark.read.schema(CAPTURED_CHANGE).parquet(f"{sf0001}/captured_changes.parquet")


def _records(spark, topic):
    return sorted((r.offset, r.lsn, r.sub, r.op, r.timestamp, bytes(r.key), r.value and bytes(r.value)) for r in spark.read.parquet(topic).collect())


def _publish(spark, captured, cuts, stop=None, monkeypatch=None):
    """Let the log arrive in parts up to each lsn of ``cuts``; with ``stop``, that write of each run fails at first."""
    root = tempfile.mkdtemp(prefix="lodestream-capture-")
    real = jobs.write_once
    for low, high in zip([-1, *cuts], [*cuts, 2**62]):
        # The last row of the part before is captured again, as after a restart.
        captured.where((F.col("lsn") >= low) & (F.col("lsn") <= high)).write.mode("append").parquet(f"{root}/in")
        calls = []

        def failing(df, path):
            calls.append(path)
            if len(calls) == stop:
                raise InterruptedError(path)
            real(df, path)

        for write in ([failing, real] if stop else [real]):
            if monkeypatch:
                monkeypatch.setattr(jobs, "write_once", write)
            query = jobs.start_capture_topic(read_stream_table(spark, f"{root}/in", CAPTURED_CHANGE), f"{root}/tenants", f"{root}/ckpt", True)
            try:
                query.awaitTermination()
            except Exception:
                assert write is failing
    return f"{root}/tenants"


def test_parts_and_stops_change_nothing(spark, captured, monkeypatch):
    cuts = captured.agg(F.percentile_approx("lsn", [0.3, 0.31, 0.8])).first()[0]
    whole = _records(spark, _publish(spark, captured, []))
    assert [r[0] for r in whole] == list(range(len(whole)))
    assert [r[1:3] for r in whole] == sorted(r[1:3] for r in whole)
    assert _records(spark, _publish(spark, captured, cuts)) == whole
    for stop in (1, 2):
        assert _records(spark, _publish(spark, captured, cuts, stop, monkeypatch)) == whole
    published = catalog.tenant_change_publish(spark, f"{captured.inputFiles()[0].removeprefix('file://').rsplit('/', 1)[0]}")
    assert {r[1:3] for r in whole} == {(r.lsn, r.sub) for r in published.collect()}


def test_topic_feeds_the_enrichment(spark, sf0001, captured):
    topic = read_topic(spark, _publish(spark, captured, []))
    rows = enrich.flat(enrich.enrichment(topic, catalog.decoded_customers(spark, sf0001)))
    expected = catalog.enrich_from_capture(spark, sf0001)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, expected.select(*ENRICH_COLUMNS).collect()))
    assert rows.where("tenant_name <> ''").count() > 0
