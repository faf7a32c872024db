"""The skew-split as-of fill against a brute-force replay."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lodestream.operators.asof import carry_forward


def brute(rows, strict, reverse):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r[1], reverse=reverse)
        last = None
        for r in rs:
            if not strict and r[2] is not None:
                last = r[2]
            out[r[3]] = last
            if strict and r[2] is not None:
                last = r[2]
    return out


def test_carry_forward_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        k = 2 if rnd.random() < 0.4 else rnd.randint(0, 30)  # one hot key
        order = rnd.randint(0, 100_000)
        val = rnd.randint(0, 9) if rnd.random() < 0.1 else None
        rows.append((k, order * 10_000 + i, val, i))
    df = spark.createDataFrame(rows, "k long, o long, v long, id long")
    for strict in (False, True):
        for reverse in (False, True):
            res = carry_forward(
                df, ["k"], F.col("o"), F.floor(F.col("o") / 5_000_000).cast("long"), F.col("v"), "got",
                strict=strict, reverse=reverse,
            )
            got = {r.id: r.got for r in res.collect()}
            assert got == brute(rows, strict, reverse), (strict, reverse)


def test_busy_keys_get_finer_buckets(spark):
    from lodestream.operators.asof import with_time_bucket

    rows = [(2 if i % 3 == 0 else i, i) for i in range(30_000)]  # key 2 holds a third
    df = spark.createDataFrame(rows, "k long, i long").withColumn("ts", F.timestamp_micros(F.col("i") * 100_000))
    cut = with_time_bucket(df, "k", "ts", "b", 3600, rows_per_bucket=500, fraction=0.5)
    groups = {(r.k, r.b): r.n for r in cut.groupBy("k", "b").agg(F.count("*").alias("n")).collect()}
    assert cut.columns == ["k", "i", "ts", "b"] and sum(groups.values()) == 30_000
    assert 300 < max(groups.values()) < 700


def test_keys_with_many_changes_are_split_like_busy_streams(spark, monkeypatch):
    """Key 1 has 20,000 changes and one stream row: its changes are spread over many groups."""
    from lodestream.operators import asof

    place = "timestamp_micros(id * 100000) timestamp", "0 partition", "id offset"
    changes = spark.range(20_000).selectExpr("1L k", "id v", *place)
    stream = spark.range(19_000, 19_001).selectExpr("1L key", *place)
    seen, real = [], asof.carry_forward
    monkeypatch.setattr(asof, "carry_forward", lambda df, **how: seen.append(df) or real(df, **how))
    joined = asof.asof_left_join(stream, changes, "key", "k", F.col("v"), rows_per_bucket=1000)
    assert joined.first().image == 19_000
    assert seen[0].groupBy("_key", "_bucket").count().agg(F.max("count")).first()[0] < 2000


def test_asof_join_same_with_and_without_split(spark, sf001):
    from lodestream import catalog
    from lodestream.plans import enrich as E
    from lodestream.operators.asof import asof_left_join

    customers = E.customers_keyed(catalog.decoded_customers(spark, sf001))
    images = E.tenant_images(spark.read.parquet(f"{sf001}/tenant_changes.parquet"))
    image = F.struct(F.col("tenant_id").alias("id"), F.col("name").alias("name"))

    def run(rows, seconds):
        j = asof_left_join(customers, images, "join_key", "tenant_id", image, bucket_seconds=seconds, rows_per_bucket=rows)
        return sorted(tuple(r) for r in j.select("partition", "offset", "image.id", "image.name").collect())

    assert run(20, 3600) == run(10**9, 86400 * 365)


def test_carry_forward_many_values_in_one_pass(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        k = 2 if rnd.random() < 0.4 else rnd.randint(0, 20)
        a = rnd.randint(0, 9) if rnd.random() < 0.1 else None
        b = rnd.randint(0, 9) if rnd.random() < 0.05 else None
        rows.append((k, rnd.randint(0, 50_000) * 10_000 + i, a, b, i))
    df = spark.createDataFrame(rows, "k long, o long, a long, b long, id long")
    res = carry_forward(
        df, ["k"], F.col("o"), F.floor(F.col("o") / 3_000_000).cast("long"),
        {"fa": F.col("a"), "fb": F.col("b")}, strict=True, reverse=True,
    )
    got = {r.id: (r.fa, r.fb) for r in res.collect()}
    ea = brute([(k, o, a, i) for k, o, a, b, i in rows], True, True)
    eb = brute([(k, o, b, i) for k, o, a, b, i in rows], True, True)
    assert got == {i: (ea[i], eb[i]) for i in ea}


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_keys_that_fit_one_task_are_shuffled_once(spark):
    """Buckets and carry-ins are for keys with very many rows; others need neither."""
    from lodestream.operators.asof import asof_left_join

    place = "timestamp_micros(id * 100000000) timestamp", "0 partition", "id offset"
    changes = spark.range(500).selectExpr("id % 5 k", "id v", *place)
    stream = spark.range(2000).selectExpr("id % 7 key", *place)
    joined = asof_left_join(stream, changes, "key", "k", F.col("v"))
    assert _shuffles(joined) == 1
    seen = {r.offset: r.image for r in joined.collect()}
    assert len(seen) == 2000
    for offset, image in seen.items():
        earlier = [v for v in range(min(offset, 499) + 1) if v % 5 == offset % 7]
        assert image == (earlier[-1] if earlier else None)
