"""Edge cases of the enrichment rules on small inputs built here.

All records below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from lodestream.functions.protobuf import RegisteredSchema
from lodestream.plans import enrich as E
from lodestream.schemas import RECORD

REGISTRY = {
    1: RegisteredSchema(1, "customers-key", 1, "EntityMessageKey",
                        "message EntityMessageKey { string scope = 1; int64 entity_id = 2; int64 tenant_id = 3; }"),
    2: RegisteredSchema(2, "customers-value", 1, "Customer", "message Customer { int64 id = 1; string name = 2; }"),
    3: RegisteredSchema(3, "customers-enriched-key", 1, "EntityMessageKey",
                        "message EntityMessageKey { string scope = 1; int64 entity_id = 2; int64 tenant_id = 3; }"),
    4: RegisteredSchema(4, "customers-enriched-value", 1, "CustomerEnriched",
                        "message Customer { int64 id = 1; string name = 2; } message Tenant { int64 id = 1; "
                        "string name = 2; } message CustomerEnriched { Customer customer = 1; Tenant tenant = 2; }"),
    5: RegisteredSchema(5, "customers-without-tenant-key", 1, "EntityMessageKey",
                        "message EntityMessageKey { string scope = 1; int64 entity_id = 2; int64 tenant_id = 3; }"),
    6: RegisteredSchema(6, "customers-without-tenant-value", 1, "Customer",
                        "message Customer { int64 id = 1; string name = 2; }"),
}
T0 = datetime(2026, 3, 1)


def varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def field_varint(num, v):
    return b"" if v == 0 else bytes([num << 3]) + varint(v)


def field_str(num, s):
    b = s.encode()
    return b"" if not b else bytes([(num << 3) | 2]) + varint(len(b)) + b


def frame(schema_id, payload):
    return b"\x00" + schema_id.to_bytes(4, "big") + b"\x00" + payload


def key(scope, entity_id, tenant_id):
    return frame(1, field_str(1, scope) + field_varint(2, entity_id) + field_varint(3, tenant_id))


def customer(cid, name):
    return frame(2, field_varint(1, cid) + field_str(2, name))


def env(op, before=None, after=None, **extra):
    return json.dumps({"before": before, "after": after, "op": op, **extra}).encode()


class Log:
    """Builds both topics with increasing timestamps in the given order."""

    def __init__(self):
        self.tenants, self.customers, self.t = [], [], 0

    def _ts(self):
        self.t += 1
        return T0 + timedelta(seconds=self.t)

    def tenant(self, value, k=b'{"id": 1}'):
        self.tenants.append((k, value, "tenants", 0, len(self.tenants), self._ts()))

    def cust(self, tenant_id=1, cid=None, name="C", scope="customers", value=True, raw_key=None):
        cid = len(self.customers) + 100 if cid is None else cid
        k = raw_key if raw_key is not None else key(scope, cid, tenant_id)
        v = customer(cid, name) if value else None
        self.customers.append((k, v, "customers", 0, len(self.customers), self._ts()))

    def run(self, spark):
        t = spark.createDataFrame(self.tenants, RECORD)
        c = spark.createDataFrame(self.customers, RECORD)
        rows = E.enrichment(t, E.decode(c, REGISTRY)).orderBy("source_offset").collect()
        return [(r.topic, r.tenant_id, r.tenant_name, r.key_scope, r.key_entity_id, r.key_tenant_id) for r in rows]


A = {"id": 1, "name": "A"}
DEAD, OK = "customers-without-tenant", "customers-enriched"


def test_flat_record_is_dropped(spark):
    log = Log()
    log.tenant(json.dumps({"id": 1, "name": "A"}).encode(), k=None)
    log.cust()
    assert log.run(spark)[0][0] == DEAD


def test_customer_before_tenant_then_after(spark):
    log = Log()
    log.cust()
    log.tenant(env("c", after=A))
    log.cust()
    assert [r[:3] for r in log.run(spark)] == [(DEAD, 0, ""), (OK, 1, "A")]


def test_rename_affects_only_later_records(spark):
    log = Log()
    log.tenant(env("c", after=A))
    log.cust()
    log.tenant(env("u", before=A, after={"id": 1, "name": "B"}))
    log.cust()
    assert [r[2] for r in log.run(spark)] == ["A", "B"]


def test_delete_keeps_old_image(spark):
    log = Log()
    log.tenant(env("c", after=A))
    log.tenant(env("d", before=A))
    log.tenant(None)
    log.cust()
    log2 = Log()
    log2.tenant(env("d", before=A))
    log2.cust()
    assert log.run(spark)[0][:3] == (OK, 1, "A")
    assert log2.run(spark)[0][:3] == (OK, 1, "A")


@pytest.mark.parametrize(
    "name,topic",
    [("", DEAD), ("\t", DEAD), ("\u2003", DEAD), ("\u3000", DEAD), ("\u00a0", OK), ("\u0085", OK),
     ("\u202f", OK), (None, DEAD), ("  A ", OK)],
)
def test_blank_names(spark, name, topic):
    log = Log()
    log.tenant(env("c", after={"id": 1, "name": name}))
    log.cust()
    assert log.run(spark)[0][0] == topic


def test_tenant_zero_is_real(spark):
    log = Log()
    log.tenant(env("c", after={"id": 0, "name": "Z"}), k=b'{"id": 0}')
    log.cust(tenant_id=0)
    assert log.run(spark)[0][:3] == (OK, 0, "Z")


def test_output_key_is_rebuilt(spark):
    log = Log()
    log.customers.append((key("legacy", 7, 1), customer(8, "X"), "customers", 0, 0, T0))
    assert log.run(spark)[0] == (DEAD, 0, "", "customers", 8, 1)


def test_empty_after_hides_before(spark):
    log = Log()
    log.tenant(env("u", before=A, after={}))
    log.cust()
    assert log.run(spark)[0][0] == DEAD


def test_null_value_emits_nothing(spark):
    log = Log()
    log.tenant(env("c", after=A))
    log.cust(value=False)
    assert log.run(spark) == []


def test_null_key_fails(spark):
    log = Log()
    log.tenant(env("c", after=A))
    log.customers.append((None, customer(1, "C"), "customers", 0, 0, T0 + timedelta(hours=1)))
    with pytest.raises(Exception, match="unroutable"):
        log.run(spark)


def test_bad_json_fails(spark):
    for bad in (b"{bad", env("u", before=A, after="zzz")):
        log = Log()
        log.tenant(bad)
        log.cust()
        with pytest.raises(Exception, match="undecodable"):
            log.run(spark)


def test_extra_fields_and_string_ids(spark):
    log = Log()
    log.tenant(env("c", after={"id": "1", "name": "A", "created_at": "2026-01-01T00:00:00Z"}, source={"x": 1}, ts_ms=5))
    log.cust()
    assert log.run(spark)[0][:3] == (OK, 1, "A")


def test_ids_above_2_pow_53_are_exact(spark):
    big = 9007199254740993
    log = Log()
    log.tenant(env("c", after={"id": big, "name": "A"}))
    log.cust(tenant_id=big, cid=big)
    assert log.run(spark)[0] == (OK, big, "A", "customers", big, big)


def test_same_customer_twice_gives_two_rows(spark):
    log = Log()
    log.tenant(env("c", after=A))
    log.cust(cid=5)
    log.cust(cid=5)
    assert [r[0] for r in log.run(spark)] == [OK, OK]


def test_tie_puts_tenant_first(spark):
    t = spark.createDataFrame([(b'{"id": 1}', env("c", after=A), "tenants", 9, 9, T0)], RECORD)
    c = spark.createDataFrame([(key("customers", 1, 1), customer(1, "C"), "customers", 0, 0, T0)], RECORD)
    row = E.enrichment(t, E.decode(c, REGISTRY)).first()
    assert row.topic == OK


def test_encoded_bytes(spark):
    t = spark.createDataFrame([(b'{"id": 1}', env("c", after={"id": 1, "name": "Dummy Tenant Name"}), "tenants", 0, 0, T0)], RECORD)
    c = spark.createDataFrame(
        [(key("customers", 1, 1), customer(1, "Customer 1"), "customers", 0, 0, T0 + timedelta(seconds=1)),
         (key("customers", 3, 99), customer(3, "Customer 3"), "customers", 0, 1, T0 + timedelta(seconds=2))],
        RECORD,
    )
    enc = E.encode_outputs(E.enrichment(t, E.decode(c, REGISTRY)), REGISTRY).orderBy("source_offset").collect()
    assert enc[0].key.hex() == "000000000300" + "0a09637573746f6d65727310011801"
    assert enc[0].value.hex() == "000000000400" + (
        "0a0e0801120a437573746f6d6572203112150801121144756d6d792054656e616e74204e616d65"
    )
    assert enc[1].key.hex() == "000000000500" + "0a09637573746f6d65727310031863"
    assert enc[1].value.hex() == "000000000600" + "0803120a437573746f6d65722033"


def test_top_level_values(spark):
    for bad in (b"[1, 2]", b"5", b'"text"'):
        log = Log()
        log.tenant(bad)
        log.cust()
        with pytest.raises(Exception, match="undecodable"):
            log.run(spark)
    log = Log()
    log.tenant(b" null ")  # a JSON null carries no image and is skipped
    log.tenant(b'\n {"before": null, "after": {"id": 1, "name": "A"}, "op": "c"}')
    log.cust()
    assert log.run(spark)[0][:3] == (OK, 1, "A")
