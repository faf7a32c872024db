"""A record-at-a-time model of the enrichment semantics, for tests.

It replays both topics in merge order with a plain dict as tenant state, using
its own JSON and Protobuf wire parsing, so it shares no code with the library.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pyarrow.parquet as pq

# Blank characters of the routing rule, as code points.
BLANK = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x1680]}
BLANK |= {chr(c) for c in [*range(0x2000, 0x2007), *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000]}


def is_blank(name):
    return name is None or all(ch in BLANK for ch in name)


def micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def parse_ts(text):
    if not isinstance(text, str):
        return None
    try:
        t = text.replace("Z", "+00:00")
        d = datetime.fromisoformat(t)
        if d.tzinfo is None:
            d = d.replace(tzinfo=timezone.utc)
        return d.astimezone(timezone.utc)
    except ValueError:
        return None


def image_id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v)
        except ValueError:
            return None
    return None


def decode_tenant_value(value: bytes | None):
    """(kind, op, before, after) where kind is tombstone/ok; raises on bad JSON."""
    if value is None:
        return "tombstone", None, None, None
    doc = json.loads(value.decode("utf-8"))
    if doc is None:
        return "ok", None, None, None
    if not isinstance(doc, dict):
        raise ValueError("not an object")
    out = []
    for side in ("before", "after"):
        img = doc.get(side)
        if img is not None and not isinstance(img, dict):
            raise ValueError("bad image")
        out.append(img)
    op = doc.get("op")
    return "ok", op if isinstance(op, str) else None, out[0], out[1]


def typed_image(img: dict):
    name = img.get("name")
    return {
        "id": image_id(img.get("id")),
        "name": name if isinstance(name, str) else None,
        "created_at": parse_ts(img.get("created_at")),
    }


def read_varint(buf: bytes, pos: int):
    result = 0
    shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    if result >= 1 << 63:
        result -= 1 << 64
    return result, pos


def parse_message(buf: bytes) -> dict[int, object]:
    """Last value per field number; varints as ints, length-delimited as bytes."""
    pos = 0
    fields: dict[int, object] = {}
    while pos < len(buf):
        tag, pos = read_varint(buf, pos)
        num, wt = tag >> 3, tag & 7
        if wt == 0:
            v, pos = read_varint(buf, pos)
        elif wt == 2:
            n, pos = read_varint(buf, pos)
            v = buf[pos : pos + n]
            pos += n
        elif wt == 1:
            v = buf[pos : pos + 8]
            pos += 8
        elif wt == 5:
            v = buf[pos : pos + 4]
            pos += 4
        else:
            raise ValueError("wire type")
        fields[num] = v
    return fields


def unframe(b: bytes):
    assert b is not None and len(b) >= 6 and b[0] == 0 and b[5] == 0
    return int.from_bytes(b[1:5], "big"), b[6:]


def decode_key(b: bytes):
    sid, payload = unframe(b)
    f = parse_message(payload)
    return sid, (f.get(1, b"") or b"").decode("utf-8"), int(f.get(2, 0)), int(f.get(3, 0))


def decode_customer(b: bytes):
    sid, payload = unframe(b)
    f = parse_message(payload)
    return sid, int(f.get(1, 0)), (f.get(2, b"") or b"").decode("utf-8")


def tenant_images(folder: str):
    """Kept images as dicts with partition/offset/ts and typed fields."""
    t = pq.read_table(f"{folder}/tenant_changes.parquet").to_pylist()
    out = []
    for r in t:
        kind, op, before, after = decode_tenant_value(r["value"])
        if kind == "tombstone" or (before is None and after is None):
            continue
        img = typed_image(after if after is not None else before)
        if img["id"] is None:
            continue
        out.append({**img, "op": op, "partition": r["partition"], "offset": r["offset"], "ts": micros(r["timestamp"])})
    return out


def enrich(folder: str):
    """Rows of the enrichment job keyed by (partition, offset)."""
    images = tenant_images(folder)
    events = [((im["ts"], 0, im["partition"], im["offset"]), "t", im) for im in images]
    for r in pq.read_table(f"{folder}/customer_records.parquet").to_pylist():
        if r["value"] is None:
            continue
        _, _, _, tenant = decode_key(r["key"])
        _, cid, cname = decode_customer(r["value"])
        rec = {"partition": r["partition"], "offset": r["offset"], "tenant": tenant, "id": cid, "name": cname}
        events.append(((micros(r["timestamp"]), 1, r["partition"], r["offset"]), "c", rec))
    events.sort(key=lambda e: e[0])
    state: dict[int, dict] = {}
    rows = {}
    for _, kind, ev in events:
        if kind == "t":
            state[ev["id"]] = ev
            continue
        seen = state.get(ev["tenant"])
        tname = seen["name"] if seen else ""
        rows[(ev["partition"], ev["offset"])] = {
            "topic": "customers-without-tenant" if is_blank(seen["name"] if seen else None) else "customers-enriched",
            "key_scope": "customers",
            "key_entity_id": ev["id"],
            "key_tenant_id": ev["tenant"],
            "customer_id": ev["id"],
            "customer_name": ev["name"],
            "tenant_id": seen["id"] if seen else 0,
            "tenant_name": tname,
            "matched": seen is not None,
            "tenant_created_at": seen["created_at"] if seen else None,
        }
    return rows


def lookup(folder: str, until_micros: int | None = None):
    """Last image per tenant id in (ts, partition, offset) order."""
    images = tenant_images(folder)
    images.sort(key=lambda im: (im["ts"], im["partition"], im["offset"]))
    state = {}
    for im in images:
        if until_micros is not None and im["ts"] > until_micros:
            continue
        state[im["id"]] = im
    return state
