"""The streaming join's per-key state function, driven without Spark."""

from __future__ import annotations

import random

import pandas as pd

from lodestream.streaming.enrich import _OUT_COLS, UNION_SCHEMA, _as_of_step


class FakeState:
    """Stands in for the state handle: exists / get / update."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _frame(rows):
    cols = [f.name for f in UNION_SCHEMA.fields]
    return pd.DataFrame([{c: r.get(c) for c in cols} for r in rows], columns=cols)


# Tenant changes and customer records below are made up for the tests.
def tenant(ts, offset, tid, name):
    return {"k": tid, "ts_us": ts, "side": 0, "partition": 0, "offset": offset, "t_id": str(tid), "t_name": name,
            "t_created_us": None}


def cust(ts, offset, tid, cid):
    return {"k": tid, "ts_us": ts, "side": 1, "partition": 1, "offset": offset, "c_key_tenant_id": str(tid),
            "c_id": str(cid), "c_name": f"c{cid}", "c_payload": b"\x08\x01"}


def run(batches):
    state = FakeState()
    out = []
    for batch in batches:
        rnd = random.Random(len(batch))
        rows = list(batch)
        rnd.shuffle(rows)  # rows reach the function unsorted and in chunks
        chunks = [_frame(rows[i : i + 2]) for i in range(0, len(rows), 2)]
        for df in _as_of_step((1,), iter(chunks), state):
            assert list(df.columns) == _OUT_COLS
            out.extend(df.to_dict("records"))
    return sorted(out, key=lambda r: r["ts_us"]), state


def test_order_within_and_across_batches():
    big = 9007199254740993
    out, state = run(
        [
            [cust(1, 0, big, 1), tenant(2, 0, big, "A"), cust(3, 1, big, 2), tenant(3, 1, big, "B")],
            [cust(4, 2, big, 3), tenant(5, 2, big, None), cust(6, 3, big, 4)],
        ]
    )
    seen = [(r["customer_id"], r["matched"], r["t_name"]) for r in out]
    assert seen == [("1", False, None), ("2", True, "B"), ("3", True, "B"), ("4", True, None)]
    assert out[1]["t_id"] == str(big)
    assert state.get == (str(big), None, None)


def test_tenant_first_on_equal_timestamps():
    out, _ = run([[cust(5, 0, 1, 1), tenant(5, 9, 1, "A")]])
    assert out[0]["matched"] and out[0]["t_name"] == "A"


def test_customers_only_keep_no_state():
    out, state = run([[cust(1, 0, 7, 1), cust(2, 1, 7, 2)]])
    assert [r["matched"] for r in out] == [False, False] and not state.exists
