"""Streaming jobs over a landing folder, stopped and restarted between files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lodestream import catalog
from lodestream.schemas import RECORD
from lodestream.sources.topics import read_topic_stream
from lodestream.streaming import jobs


def test_lookup_stream_survives_restart(spark, sf0001):
    root = tempfile.mkdtemp(prefix="lodestream-stream-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    changes = spark.read.schema(RECORD).parquet(f"{sf0001}/tenant_changes.parquet")
    mid = changes.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    halves = [changes.where(F.unix_micros("timestamp") <= mid), changes.where(F.unix_micros("timestamp") > mid)]
    for half in halves:  # each half arrives, then the query runs from its checkpoint
        half.write.mode("append").parquet(landing)
        query = jobs.start_lookup(read_topic_stream(spark, landing), out, ckpt, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r) for r in jobs.read_lookup(spark, out).collect())
    assert got == sorted(tuple(r) for r in catalog.latest_by_key(spark, sf0001).collect())


def test_raw_copy_keeps_every_record_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="lodestream-stream-")
    landing, out, ckpt = (os.path.join(root, n) for n in ("in", "out", "ckpt"))
    records = spark.read.schema(RECORD).parquet(f"{sf0001}/customer_records.parquet")
    for part in (records.where("partition < 4"), records.where("partition >= 4")):
        part.write.mode("append").parquet(landing)
        query = jobs.start_raw_copy(read_topic_stream(spark, landing), out, ckpt, decode_text=False, available_now=True)
        query.awaitTermination()
    copied = spark.read.parquet(out)
    assert copied.count() == records.count() == copied.select("partition", "offset").distinct().count()


def _enrich_in_two_runs(spark, folder, start):
    from lodestream.functions.protobuf import load_registry
    from lodestream.schemas import DEAD_LETTER_TOPIC, ENRICH_COLUMNS, ENRICHED_TOPIC

    registry = load_registry(spark.read.parquet(f"{folder}/topic_schemas.parquet"))
    root = tempfile.mkdtemp(prefix="lodestream-stream-")
    ckpt, out = os.path.join(root, "ckpt"), os.path.join(root, "out")
    tables = {n: spark.read.schema(RECORD).parquet(f"{folder}/{n}.parquet") for n in ("tenant_changes", "customer_records")}
    both = tables["tenant_changes"].select("timestamp").unionByName(tables["customer_records"].select("timestamp"))
    mid = both.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    for upper in (True, False):  # time order is kept: the earlier half arrives first
        for name, df in tables.items():
            cond = F.unix_micros("timestamp") <= mid if upper else F.unix_micros("timestamp") > mid
            df.where(cond).write.mode("append").parquet(os.path.join(root, "in", name))
        streams = {n: read_topic_stream(spark, os.path.join(root, "in", n)) for n in tables}
        q = start(streams["tenant_changes"], streams["customer_records"], registry, out, ckpt, available_now=True)
        q.awaitTermination()
        assert q.exception() is None
    parts = [jobs.read_topic_output(spark, out, t).withColumn("topic", F.lit(t)) for t in (ENRICHED_TOPIC, DEAD_LETTER_TOPIC)]
    got = sorted(tuple(r) for r in parts[0].unionByName(parts[1]).select(*ENRICH_COLUMNS).collect())
    want = sorted(tuple(r) for r in catalog.enrich_customers(spark, folder).select(*ENRICH_COLUMNS).collect())
    return got, want


def test_state_store_enrichment_equals_batch(spark, sf0001):
    got, want = _enrich_in_two_runs(spark, sf0001, jobs.start_enrichment)
    assert got == want


def test_micro_batch_enrichment_equals_batch(spark, sf0001):
    from lodestream.streaming.microbatch import start_enrichment_batched

    got, want = _enrich_in_two_runs(spark, sf0001, start_enrichment_batched)
    assert got == want


def test_micro_batches_keep_no_raw_customer_records(spark, monkeypatch):
    """Only tenant changes and decoded customers are read again, so only they are kept."""
    from pyspark.sql.classic.dataframe import DataFrame

    from lodestream.streaming import microbatch

    kept, real = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *how: kept.append(df.columns) or real(df, *how))
    monkeypatch.setattr(microbatch, "decode_customers", lambda df, registry: df.select("offset"))
    monkeypatch.setattr(microbatch.incremental, "resume_join", lambda state, at, changes, decoded: decoded)
    monkeypatch.setattr(microbatch, "write_once", lambda df, path: None)
    seen = []
    job = microbatch._batch_job({}, "unused", lambda joined, batch_id: seen.append(joined.count()))
    job(spark.createDataFrame([], RECORD).withColumn("_side", F.lit(1)), 0)
    assert seen == [0] and kept == [RECORD.fieldNames(), ["offset"]]


def test_both_topics_are_written_in_one_pass(spark, tmp_path):
    """No record is kept or computed twice; a part without records is finished too, and a second write changes nothing."""
    from lodestream.sources.versions import committed, write_split_once

    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    rows = spark.createDataFrame(spark.sparkContext.parallelize([(i, "ab"[i % 2]) for i in range(100)], 4).map(count), "n long, topic string")
    paths = {t: str(tmp_path / t / "batch_id=0") for t in "abc"}
    write_split_once(rows, "topic", paths, str(tmp_path))
    write_split_once(rows, "topic", paths, str(tmp_path))
    assert computed.value == 100 and all(committed(spark, p) for p in paths.values())
    got = {t: sorted(r.n for r in spark.read.parquet(p).collect()) for t, p in paths.items()}
    assert got == {"a": list(range(0, 100, 2)), "b": list(range(1, 100, 2)), "c": []}
    assert sorted(p.name for p in tmp_path.iterdir()) == ["a", "b", "c"]


def test_micro_batches_parse_each_tenant_change_once(spark, tmp_path, monkeypatch):
    """The join, its estimate of busy keys and the saved lookup all read the same parsed images."""
    from lodestream.streaming import microbatch

    parsed, real = spark.sparkContext.accumulator(0), microbatch.kept_images

    @F.udf("binary")
    def count(value):
        parsed.add(1)
        return value

    monkeypatch.setattr(microbatch, "kept_images", lambda df: real(df.withColumn("value", count.asNondeterministic()("value"))))
    monkeypatch.setattr(microbatch, "decode_customers", lambda df, registry: df.select("partition", "offset", "timestamp"))
    monkeypatch.setattr(
        microbatch.incremental, "resume_join", lambda state, at, images, decoded: images.unionByName(images.sample(0.5, seed=1))
    )
    # Tenant changes made up for this test.
    value = F.format_string('{"before": null, "after": {"id": %d, "name": "t%d"}, "op": "c"}', F.col("id") % 7, "id")
    changes = spark.range(50).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("tenants").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_micros("id").alias("timestamp"), F.lit(0).alias("_side"),
    )
    seen = []
    job = microbatch._batch_job({}, str(tmp_path), lambda joined, batch_id: seen.append(joined.count()))
    job(changes, 0)
    saved = {r.tenant_id: r.name for r in spark.read.parquet(str(tmp_path / "batch_id=0")).collect()}
    assert seen[0] > 50 and parsed.value == 50
    assert saved == {i % 7: f"t{i}" for i in range(50)}
