"""Framed records decoded a batch at a time, against the ``protobuf`` runtime record by record."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from lodestream.functions import protobuf as pb

KEY = pb.RegisteredSchema(1, "customers-key", 1, "Key", "message Key { string scope = 1; int64 entity_id = 2; int64 tenant_id = 3; }")
FIRST = pb.RegisteredSchema(2, "customers-value", 1, "Customer", "message Customer { int64 id = 1; string name = 2; }")
SECOND = pb.RegisteredSchema(7, "customers-value", 2, "Customer", "message Customer { int64 id = 1; string name = 2; string email = 3; }")
KINDS = list(to_arrow_schema(pb.CUSTOMER_DECODED))


def framed(schema, **fields) -> bytes:
    return pb.frame_start(schema.schema_id) + pb.message_class(schema)(**fields).SerializeToString()


def values() -> list[bytes | None]:
    """Customers made up for the test."""
    ids = [0, 1, 127, 128, 2**31, 2**56 - 1, 2**56, 2**63 - 1, -1]
    names = ["", "Ann", "Zoë 名", "x" * 127, "y" * 300, "\0"]
    rows = [framed(FIRST, id=i, name=n) for i in ids for n in names]
    return rows + [framed(SECOND, id=i, name=n, email=e) for i in ids for n in names for e in ("", "a@example.org", "ö")]


def damaged(rows: list[bytes], seed: int) -> list[bytes | None]:
    """Records deliberately corrupted for the test: bytes changed, cut off, doubled or added."""
    rng = random.Random(seed)
    out = [None, b"", b"\0", b"\0\0\0\0\2"]
    for row in rows:
        i, j = rng.randrange(len(row)), rng.randrange(len(row))
        byte = bytes([rng.choice([0, 1, 8, 16, 18, 26, 127, 128, 255, rng.randrange(256)])])
        out += [row[:i] + byte + row[i + 1 :], row[:i], row + row[6:], row[:i] + byte + row[i:], row[: min(i, j)] + row[max(i, j) :]]
    return out


def one_by_one(rows, schemas, numbers, width, base=None):
    readers = {pb.frame_start(i): (i, *pb.reader(s, *numbers)) for i, s in schemas.items()}
    more = (pb.reader(base, *numbers)[0], base.schema_id) if base else ()
    found = [("tombstone",) if base and r is None else pb.decode_one(r, readers, *more) for r in rows]
    return [row + (None,) * (width - len(row)) for row in found]


@pytest.mark.parametrize("seed", range(5))
def test_batches_decode_as_single_records_do(seed):
    rows = values() + damaged(values(), seed)
    random.Random(seed).shuffle(rows)
    schemas = {2: FIRST, 7: SECOND}
    column = pa.array([b"before", *rows], pa.binary())[1:]
    got = pb.decode_framed(column, schemas, (1, 2), KINDS[5:], FIRST)
    assert list(zip(*(c.to_pylist() for c in got))) == one_by_one(rows, schemas, (1, 2), 5, FIRST)

    rows = [framed(KEY, scope=s, entity_id=e, tenant_id=t) for s in ("", "customers") for e in (0, 5, -5, 2**60) for t in (0, 300)]
    rows += damaged(rows, seed)
    got = pb.decode_framed(pa.array(rows, pa.binary()), {1: KEY}, (1, 2, 3), KINDS[:5])
    assert list(zip(*(c.to_pylist() for c in got))) == one_by_one(rows, {1: KEY}, (1, 2, 3), 5)


def test_ordinary_records_are_not_parsed_one_by_one(monkeypatch):
    monkeypatch.setattr(pb, "decode_one", lambda *_: pytest.fail("parsed by itself"))
    rows = [framed(FIRST, id=5, name="Zoë"), framed(SECOND, id=2**40, name="Ann", email="a@example.org"), framed(FIRST)]
    got = pb.decode_framed(pa.array(rows, pa.binary()), {2: FIRST, 7: SECOND}, (1, 2), KINDS[5:], FIRST)
    assert [c.to_pylist() for c in got[2:4]] == [[5, 2**40, 0], ["Zoë", "Ann", ""]]


def test_empty_batch():
    got = pb.decode_framed(pa.array([], pa.binary()), {2: FIRST}, (1, 2), KINDS[5:], FIRST)
    assert [len(c) for c in got] == [0] * 5
