"""Table filter, topic router, snapshot and tenant history against cases worked out by hand or in plain Python."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lodestream import catalog
from lodestream.plans.publish import table_filter, topic_route


def captured(spark, *names: str):
    rows = [(lsn, *name.split("/")) for lsn, name in enumerate(names)]
    return spark.createDataFrame(rows, "lsn long, schema_name string, table_name string")


def test_filter_matches_whole_names_in_any_case(spark):
    names = ["app/orders", "APP/Orders", "app/orders_old", "my_app/orders", "app/order", "app/orders\n", "app/items", "app/orders"]
    kept = table_filter(captured(spark, *names), [r"app\.orders", r"app\.it.*"]).collect()
    assert sorted(r.lsn for r in kept) == [0, 1, 6, 7]


def test_alternatives_of_one_entry_stay_inside_it(spark):
    kept = table_filter(captured(spark, "a/x", "a/y", "a/yy", "b/x"), [r"a\.x|a\.y"]).collect()
    assert sorted(r.lsn for r in kept) == [0, 1]


def test_router_expands_groups_and_leaves_other_names(spark):
    rows = captured(spark, "app/orders", "app/orders.eu", "app/ORDERS", "other/orders")
    routed = topic_route(rows, "db", r"(\w+)\.app\.(orders)(\..*)?", "$2-of-$1").orderBy("lsn").collect()
    assert [r.raw_topic for r in routed] == ["db.app.orders", "db.app.orders.eu", "db.app.ORDERS", "db.other.orders"]
    assert [r.topic for r in routed] == ["orders-of-db", "orders-of-db", "db.app.ORDERS", "db.other.orders"]


def test_snapshot_reads_every_row_once(spark, sf001):
    rows = pq.read_table(f"{sf001}/tenant_rows.parquet").to_pylist()
    found = catalog.cdc_snapshot(spark, sf001).withColumn("micros", F.unix_micros(F.col("after_created_at").cast("timestamp"))).collect()

    def micros(moment: datetime | None) -> int | None:
        if moment is None:
            return None
        delta = (moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)) - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds

    want = [(r["id"], "r", False, r["id"], r["name"], micros(r["created_at"])) for r in rows]
    got = [(r.key_id, r.op, r.before_present, r.after_id, r.after_name, r.micros) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def images(folder: str) -> dict[int, list[tuple]]:
    """Per tenant its images in arrival order: time, partition, offset, name and operation."""
    out = defaultdict(list)
    for r in pq.read_table(f"{folder}/tenant_changes.parquet").to_pylist():
        change = json.loads(r["value"]) if r["value"] is not None else None
        if change and (image := change.get("after") or change.get("before")):
            out[image["id"]].append((r["timestamp"].replace(tzinfo=timezone.utc), r["partition"], r["offset"], image.get("name"), change.get("op")))
    return {tenant: sorted(rows, key=lambda row: row[:3]) for tenant, rows in out.items()}


def test_versions_end_where_the_next_one_begins(spark, sf001):
    want = {}
    for tenant, rows in images(sf001).items():
        for row, later in zip(rows, [*rows[1:], None]):
            want[row[1:3]] = (tenant, row[3], row[4], row[0].timestamp(), later and later[0].timestamp())
    found = catalog.tenant_versions(spark, sf001).select(
        "*", (F.unix_micros("valid_from") / 1e6).alias("start"), (F.unix_micros("valid_to") / 1e6).alias("stop")
    )
    assert {(r.partition, r.offset): (r.tenant_id, r.name, r.op, r.start, r.stop) for r in found.collect()} == want


def test_lookup_as_of_a_moment_holds_the_last_image_before_it(spark, sf001):
    moment = datetime(2026, 3, 10, 12, tzinfo=timezone.utc)
    before = {tenant: [r for r in rows if r[0] <= moment] for tenant, rows in images(sf001).items()}
    want = {tenant: rows[-1][1:] for tenant, rows in before.items() if rows}
    found = catalog.tenant_lookup_as_of(spark, sf001, at="2026-03-10T12:00:00Z").collect()
    assert want and {r.tenant_id: (r.last_partition, r.last_offset, r.name, r.last_op) for r in found} == want
