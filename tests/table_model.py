"""A sequential model of applying tenant write requests, for tests."""

from __future__ import annotations

import json

import pyarrow.parquet as pq


def validate(method: str, body):
    """(name, error) following the request validation rules."""
    try:
        doc = json.loads(body if body is not None else "{}")
    except ValueError:
        return None, "parse_error"
    if not isinstance(doc, dict):
        return None, "invalid"
    if "name" not in doc:
        return (None, None) if method == "PATCH" else (None, "required")
    v = doc["name"]
    if v is None:
        return None, "null"
    if isinstance(v, (bool, list, dict)):
        return None, "invalid"
    text = str(v).strip()
    if text == "":
        return None, "blank"
    if len(text) > 255:
        return None, "max_length"
    if "\x00" in text:
        return None, "null_characters_not_allowed"
    return text, None


def apply(folder: str, methods=("POST", "PUT", "PATCH", "DELETE")):
    rows = pq.read_table(f"{folder}/tenant_rows.parquet").to_pylist()
    table = {r["id"]: (r["name"], r["created_at"]) for r in rows}
    high = max(table) if table else 0
    reqs = {}
    for r in pq.read_table(f"{folder}/tenant_requests.parquet").to_pylist():
        reqs[r["request_id"]] = r
    feed, rejects = [], {}
    for rid in sorted(reqs):
        r = reqs[rid]
        m = r["method"]
        if m not in methods:
            continue
        tid = r["tenant_id"]
        if m == "POST":
            name, err = validate(m, r["body"])
            if err:
                rejects[rid] = err
                continue
            high += 1
            table[high] = (name, r["received_at"])
            feed.append((rid, 0, "c", high, None, name))
        elif m in ("PUT", "PATCH"):
            if tid is None or tid not in table:
                rejects[rid] = "not_found"
                continue
            name, err = validate(m, r["body"])
            if err:
                rejects[rid] = err
                continue
            before = table[tid][0]
            after = name if name is not None else before
            table[tid] = (after, table[tid][1])
            feed.append((rid, 0, "u", tid, before, after))
        elif m == "DELETE":
            if tid is None or tid not in table:
                rejects[rid] = "not_found"
                continue
            before = table.pop(tid)[0]
            feed.append((rid, 0, "d", tid, before, None))
            feed.append((rid, 1, None, tid, None, None))
    return table, feed, rejects
