"""JSON records written by the publishers parse back to their source rows."""

from __future__ import annotations

import json
from datetime import datetime

from lodestream import catalog


def _ts(text):
    assert text.endswith("Z") and len(text) == 27, text
    return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")


def test_change_feed_json_round_trip(spark, sf001):
    feed = {(r.request_id, r.sub): r for r in catalog.tenant_writes_to_change_feed(spark, sf001).collect()}
    records = catalog.cdc_json_encode(spark, sf001).collect()
    assert len(records) == len(feed)
    for rec in records:
        row = feed[(rec.request_id, rec.sub)]
        assert json.loads(rec.key) == {"id": row.key_id}
        if row.op is None:
            assert rec.value is None
            continue
        value = json.loads(rec.value)
        assert set(value) == {"before", "after", "op"} and value["op"] == row.op
        for side in ("before", "after"):
            img = value[side]
            if getattr(row, f"{side}_id") is None:
                assert img is None
                continue
            assert img["id"] == getattr(row, f"{side}_id")
            assert img["name"] == getattr(row, f"{side}_name")
            assert _ts(img["created_at"]) == getattr(row, f"{side}_created_at")


def test_snapshot_json_round_trip(spark, sf001):
    rows = {r.id: r for r in spark.read.parquet(f"{sf001}/tenant_rows.parquet").collect()}
    for rec in catalog.tenant_snapshot_publish(spark, sf001).collect():
        value = json.loads(rec.value)
        src = rows[rec.id]
        assert json.loads(rec.key) == {"id": src.id}
        assert value["before"] is None and value["op"] == "r"
        assert value["after"]["name"] == src.name and value["after"]["id"] == src.id
        assert _ts(value["after"]["created_at"]) == src.created_at.replace(tzinfo=None)
