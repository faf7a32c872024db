"""Schema-registry framed Protobuf: decoding and encoding of whole topics.

A framed record is ``0x00``, a 4-byte big-endian schema id, the message-index
byte ``0x00`` and then the Protobuf message.

Encoding runs in the JVM: varints, tags and length prefixes are plain column
expressions, so encoding stays inside whole-stage code generation.

Decoding needs a wire-format reader, which Spark only ships as an optional
package. Here it runs as a UDF over Arrow batches. It reads plainly written
messages of a batch together (``wire``) and hands the others to the ``protobuf``
runtime, with message classes built from the registered definitions. The registry itself is a handful of rows; it travels with the UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from . import wire

MAGIC_BYTE = 0
MESSAGE_INDEX_BYTE = 0
HEADER_LEN = 6


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    message: str
    definition: str


def load_registry(schemas: DataFrame, topics: Sequence[str] | None = None) -> dict[int, RegisteredSchema]:
    """The registered schemas by id; with ``topics``, only those of their keys and values."""
    if topics is not None:
        schemas = schemas.where(F.col("subject").isin([f"{topic}-{side}" for topic in topics for side in ("key", "value")]))
    rows = schemas.select("schema_id", "subject", "version", "message", "definition").collect()
    return {
        int(r.schema_id): RegisteredSchema(int(r.schema_id), r.subject, int(r.version), r.message, r.definition)
        for r in rows
    }


def subject_ids(registry: dict[int, RegisteredSchema], subject: str) -> list[int]:
    return sorted(s.schema_id for s in registry.values() if s.subject == subject)


def latest_id(registry: dict[int, RegisteredSchema], subject: str) -> int:
    found = [s for s in registry.values() if s.subject == subject]
    if not found:
        raise KeyError(f"no schema registered for subject {subject!r}")
    return max(found, key=lambda s: s.version).schema_id


def first_id(registry: dict[int, RegisteredSchema], subject: str) -> int:
    found = [s for s in registry.values() if s.subject == subject]
    if not found:
        raise KeyError(f"no schema registered for subject {subject!r}")
    return min(found, key=lambda s: s.version).schema_id


def _ship() -> None:
    from pyspark.sql import SparkSession

    from ..session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


# ---------------------------------------------------------------------------
# Message classes from registered definitions (runs in Python workers).

_MESSAGE_RE = re.compile(r"message\s+(\w+)\s*\{([^{}]*)\}")
_FIELD_RE = re.compile(r"(?:(repeated|optional)\s+)?([\w.]+)\s+(\w+)\s*=\s*(\d+)\s*;")
_CLASS_CACHE: dict[tuple[int, str, str], type] = {}


def message_class(schema: RegisteredSchema):
    """The generated message class of a registered schema (cached per worker)."""
    cache_key = (schema.schema_id, schema.message, schema.definition)
    cls = _CLASS_CACHE.get(cache_key)
    if cls is not None:
        return cls
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FieldDescriptorProto
    scalar_types = {
        "int64": fdp.TYPE_INT64,
        "int32": fdp.TYPE_INT32,
        "uint64": fdp.TYPE_UINT64,
        "uint32": fdp.TYPE_UINT32,
        "sint64": fdp.TYPE_SINT64,
        "sint32": fdp.TYPE_SINT32,
        "fixed64": fdp.TYPE_FIXED64,
        "fixed32": fdp.TYPE_FIXED32,
        "sfixed64": fdp.TYPE_SFIXED64,
        "sfixed32": fdp.TYPE_SFIXED32,
        "bool": fdp.TYPE_BOOL,
        "string": fdp.TYPE_STRING,
        "bytes": fdp.TYPE_BYTES,
        "double": fdp.TYPE_DOUBLE,
        "float": fdp.TYPE_FLOAT,
    }
    package = f"registry.s{schema.schema_id}"
    file_proto = descriptor_pb2.FileDescriptorProto(
        name=f"registry_{schema.schema_id}.proto", package=package, syntax="proto3"
    )
    for name, body in _MESSAGE_RE.findall(schema.definition):
        msg = file_proto.message_type.add(name=name)
        for label, ftype, fname, number in _FIELD_RE.findall(body):
            field = msg.field.add(name=fname, number=int(number))
            field.label = fdp.LABEL_REPEATED if label == "repeated" else fdp.LABEL_OPTIONAL
            if ftype in scalar_types:
                field.type = scalar_types[ftype]
            else:
                field.type = fdp.TYPE_MESSAGE
                field.type_name = f".{package}.{ftype}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    desc = pool.FindMessageTypeByName(f"{package}.{schema.message}")
    cls = message_factory.GetMessageClass(desc)
    _CLASS_CACHE[cache_key] = cls
    return cls


def _field_name(cls, number: int) -> str:
    return cls.DESCRIPTOR.fields_by_number[number].name


def reader(schema: RegisteredSchema, *numbers: int):
    """How to parse a message of ``schema``, and to get the fields of these numbers from it as a tuple."""
    cls = message_class(schema)

    def missing(message):
        raise KeyError(f"{schema.message} lacks one of the fields {numbers}")

    known = cls.DESCRIPTOR.fields_by_number
    return cls.FromString, attrgetter(*(known[n].name for n in numbers)) if all(n in known for n in numbers) else missing


def frame_start(schema_id: int) -> bytes:
    """The bytes before a message of this schema."""
    return bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big", signed=True) + bytes([MESSAGE_INDEX_BYTE])


def split_frame(data):
    """(schema_id, payload, error) for framed bytes; error is a reason code."""
    if data is None:
        return None, None, "null"
    if len(data) < HEADER_LEN or data[0] != MAGIC_BYTE or data[5] != MESSAGE_INDEX_BYTE:
        return None, None, "bad_frame"
    return int.from_bytes(data[1:5], "big", signed=True), bytes(data[HEADER_LEN:]), None


def plain_fields(schema: RegisteredSchema) -> list[tuple[int, bool]] | None:
    """Number and whether it is a string of each field; None unless ``wire`` can read them all."""
    from google.protobuf.descriptor import FieldDescriptor

    fields = sorted(message_class(schema).DESCRIPTOR.fields, key=attrgetter("number"))
    kinds = {FieldDescriptor.TYPE_INT64: False, FieldDescriptor.TYPE_STRING: True}
    if any(f.number > 15 or f.type not in kinds or f.is_repeated for f in fields):
        return None
    return [(f.number, kinds[f.type]) for f in fields]


def decode_one(data, readers: dict, parse_base=None, base_id: int | None = None) -> tuple:
    """Error code, schema id and fields of one framed record; with ``parse_base`` also the message written anew."""
    from google.protobuf.message import DecodeError

    found = readers.get(data[:HEADER_LEN]) if data else None
    if found is None:
        return (split_frame(data)[2] or "unknown_schema",)
    schema_id, parse, fields = found
    payload = data[HEADER_LEN:]
    try:
        message = parse(payload)
        row = (None, schema_id, *fields(message))
        if parse_base is None:
            return row
        base = message if schema_id == base_id else parse_base(payload)
        return (*row, base.SerializeToString())
    except (DecodeError, ValueError, KeyError):
        return ("bad_message",)


def decode_framed(
    records: pa.Array,
    schemas: dict[int, RegisteredSchema],
    numbers: Sequence[int],
    kinds: Sequence[pa.Field],
    base: RegisteredSchema | None = None,
) -> list[pa.Array]:
    """Columns of a batch of framed records: error code, schema id and the fields of these numbers.

    With ``base``, the last column is the message written anew under that schema, and
    a null record is a ``tombstone``. Plainly written messages are read together
    (see ``wire``), the others one by one.
    """
    data, start, end = wire.flat_bytes(records)
    n = len(start)
    body = start + HEADER_LEN
    framed = np.flatnonzero((body <= end) & records.is_valid().to_numpy(zero_copy_only=False))
    heads = data[start[framed, None] + np.arange(HEADER_LEN)]
    plain, ids = np.zeros(n, bool), np.zeros(n, np.int32)
    places, sizes = np.zeros((len(numbers), n), np.int64), np.zeros((len(numbers), n), np.int64)
    texts = [pa.types.is_string(k.type) or pa.types.is_large_string(k.type) for k in kinds[2 : 2 + len(numbers)]]
    known = plain_fields(base) if base else []
    for schema_id, schema in schemas.items():
        fields = plain_fields(schema)
        # What follows the fields of ``base`` is kept as it came.
        if fields is None or known is None or fields[: len(known)] != known or not set(zip(numbers, texts)) <= set(fields):
            continue
        rows = framed[(heads == np.frombuffer(frame_start(schema_id), np.uint8)).all(axis=1)]
        good, found = wire.read_plain(data, body[rows], end[rows], fields)
        plain[rows], ids[rows] = good, schema_id
        for i, number in enumerate(numbers):
            places[i, rows], sizes[i, rows] = found[fields.index((number, texts[i]))]
    sizes[:, ~plain] = 0
    columns = [pa.nulls(n, kinds[0].type), pa.array(ids)]
    columns += [wire.cut(data, places[i], sizes[i]) if text else pa.array(sizes[i]) for i, text in enumerate(texts)]
    if base:
        columns.append(wire.cut(data, body, np.where(plain, end - body, 0)))
    columns = [c.cast(k.type) for c, k in zip(columns, kinds)]
    if plain.all():
        return columns

    readers = {frame_start(i): (i, *reader(s, *numbers)) for i, s in schemas.items()}
    more = (reader(base, *numbers)[0], base.schema_id) if base else ()
    others = pa.array(~plain)
    rows = [
        ("tombstone",) if base and data is None else decode_one(data, readers, *more)
        for data in records.filter(others).to_pylist()
    ]
    rest = zip(*(row + (None,) * (len(kinds) - len(row)) for row in rows))
    return [pc.replace_with_mask(c, others, pa.array(r, k.type)) for c, r, k in zip(columns, rest, kinds)]


# ---------------------------------------------------------------------------
# Decoding the customers topic.

CUSTOMER_DECODED = T.StructType(
    [
        T.StructField("key_error", T.StringType()),
        T.StructField("key_schema_id", T.IntegerType()),
        T.StructField("key_scope", T.StringType()),
        T.StructField("key_entity_id", T.LongType()),
        T.StructField("key_tenant_id", T.LongType()),
        T.StructField("value_error", T.StringType()),
        T.StructField("value_schema_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_payload", T.BinaryType()),
    ]
)


def customer_decoder(registry: dict[int, RegisteredSchema], topic: str = "customers"):
    """An Arrow UDF ``(key, value) -> CUSTOMER_DECODED`` for one entity topic.

    Keys decode as EntityMessageKey (scope=1, entity_id=2, tenant_id=3) under a
    schema of subject ``<topic>-key``; values decode as Customer (id=1, name=2)
    under any version of ``<topic>-value``. Absent proto3 scalars read as 0 or
    ''. ``customer_payload`` is the value re-serialized as the first Customer
    version: fields 1 and 2, then unknown fields as received.

    Error codes: key ``null``/``bad_frame``/``unknown_schema``/``bad_message``;
    value ``tombstone`` (null value) or the same frame codes.
    """
    _ship()
    key_ids = subject_ids(registry, f"{topic}-key")
    value_ids = subject_ids(registry, f"{topic}-value")
    base_value_id = first_id(registry, f"{topic}-value")
    schemas = dict(registry)

    @F.arrow_udf(CUSTOMER_DECODED)
    def decode(keys: pa.Array, values: pa.Array) -> pa.Array:
        kinds = list(to_arrow_schema(CUSTOMER_DECODED))
        key_schemas = {i: schemas[i] for i in key_ids}
        value_schemas = {i: schemas[i] for i in value_ids}
        columns = decode_framed(keys, key_schemas, (1, 2, 3), kinds[:5])
        columns += decode_framed(values, value_schemas, (1, 2), kinds[5:], schemas[base_value_id])
        return pa.StructArray.from_arrays(columns, fields=kinds)

    # Marked nondeterministic so the optimizer never copies the call into a
    # pushed-down filter: each record is decoded exactly once.
    return decode.asNondeterministic()


# ---------------------------------------------------------------------------
# Decoding enrichment outputs (CustomerEnriched or bare Customer values).

OUTPUT_DECODED = T.StructType(
    [
        T.StructField("error", T.StringType()),
        T.StructField("key_schema_id", T.IntegerType()),
        T.StructField("key_scope", T.StringType()),
        T.StructField("key_entity_id", T.LongType()),
        T.StructField("key_tenant_id", T.LongType()),
        T.StructField("value_schema_id", T.IntegerType()),
        T.StructField("value_message", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("tenant_id", T.LongType()),
        T.StructField("tenant_name", T.StringType()),
    ]
)


def output_decoder(registry: dict[int, RegisteredSchema]):
    """A pandas UDF decoding output records by the schema id in their frame.

    CustomerEnriched values give customer (field 1) and tenant (field 2);
    bare Customer values give the customer and tenant 0 and ''.
    """
    _ship()
    schemas = dict(registry)

    @F.pandas_udf(OUTPUT_DECODED)
    def decode(keys: pd.Series, values: pd.Series) -> pd.DataFrame:
        from google.protobuf.message import DecodeError

        n = len(keys)
        cols = {f.name: [None] * n for f in OUTPUT_DECODED.fields}
        for i, (kb, vb) in enumerate(zip(keys, values)):
            try:
                sid, payload, err = split_frame(kb)
                if err is not None or sid not in schemas:
                    raise ValueError(err or "unknown_schema")
                cls = message_class(schemas[sid])
                msg = cls.FromString(payload)
                cols["key_schema_id"][i] = sid
                cols["key_scope"][i] = getattr(msg, _field_name(cls, 1))
                cols["key_entity_id"][i] = getattr(msg, _field_name(cls, 2))
                cols["key_tenant_id"][i] = getattr(msg, _field_name(cls, 3))
                sid, payload, err = split_frame(vb)
                if err is not None or sid not in schemas:
                    raise ValueError(err or "unknown_schema")
                cls = message_class(schemas[sid])
                msg = cls.FromString(payload)
                cols["value_schema_id"][i] = sid
                cols["value_message"][i] = schemas[sid].message
                fields = cls.DESCRIPTOR.fields_by_number
                if fields[1].message_type is not None:
                    customer = getattr(msg, fields[1].name)
                    tenant = getattr(msg, fields[2].name)
                    cols["customer_id"][i] = customer.id
                    cols["customer_name"][i] = customer.name
                    cols["tenant_id"][i] = tenant.id
                    cols["tenant_name"][i] = tenant.name
                else:
                    cols["customer_id"][i] = getattr(msg, fields[1].name)
                    cols["customer_name"][i] = getattr(msg, fields[2].name)
                    cols["tenant_id"][i] = 0
                    cols["tenant_name"][i] = ""
            except (DecodeError, ValueError, KeyError) as exc:
                cols["error"][i] = str(exc) or "bad_message"
        ints = {"key_schema_id": "Int32", "value_schema_id": "Int32"}
        longs = {"key_entity_id", "key_tenant_id", "customer_id", "tenant_id"}
        return pd.DataFrame(
            {
                name: pd.array(vals, dtype=ints[name])
                if name in ints
                else pd.array(vals, dtype="Int64")
                if name in longs
                else pd.Series(vals, dtype=object)
                for name, vals in cols.items()
            }
        )

    return decode.asNondeterministic()


# ---------------------------------------------------------------------------
# Encoding, in the JVM.


_ALL_BYTES = bytes(range(256))


def varint(v: Column) -> Column:
    """Base-128 varint bytes of a BIGINT (negatives take 10 bytes).

    Each byte is cut from a constant that holds all bytes, so that no text is built.
    """
    v = v.cast("long")

    def byte(i: int) -> Column:
        low = F.shiftrightunsigned(v, 7 * i).bitwiseAND(0x7F).cast("int")
        more = F.shiftrightunsigned(v, 7 * i + 7) != 0 if i < 9 else F.lit(False)
        return F.substring(F.lit(_ALL_BYTES), F.when(more, low + 0x81).otherwise(low + 1), F.lit(1))

    later = [F.when(F.shiftrightunsigned(v, 7 * i) != 0, byte(i)).otherwise(F.lit(b"")) for i in range(1, 10)]
    return F.concat(byte(0), *later)


def length_prefix(b: Column) -> Column:
    """The varint of the length of ``b``: one byte up to 127.

    Longer ones loop over their bytes. The loop also keeps Spark from fusing a whole
    message into one method, which would be too large for the JVM to compile.
    """
    n = F.octet_length(b)

    def hex_byte(i: Column) -> Column:
        group = F.call_function("shiftright", n, i * 7)
        return F.lpad(F.hex(F.when(group > 0x7F, group.bitwiseAND(0x7F).bitwiseOR(0x80)).otherwise(group)), 2, "0")

    places = F.sequence(F.lit(0), F.ceil(F.length(F.bin(n)) / F.lit(7)).cast("int") - 1)
    long = F.unhex(F.array_join(F.transform(places, hex_byte), ""))
    return F.when(n <= 0x7F, F.substring(F.lit(_ALL_BYTES), n + 1, F.lit(1))).otherwise(long)


def _tag(number: int, wire_type: int) -> Column:
    return F.unhex(F.lit(f"{(number << 3) | wire_type:02x}"))


def int64_field(number: int, v: Column) -> Column:
    """A proto3 int64 field; zero and null are omitted."""
    return F.when(v.isNull() | (v == 0), F.lit(b"")).otherwise(F.concat(_tag(number, 0), varint(v)))


def bytes_field(number: int, b: Column, keep_empty: bool = False) -> Column:
    """A length-delimited field. Empty values are omitted unless ``keep_empty``
    (sub-messages that must be present even with no fields)."""
    framed = F.concat(_tag(number, 2), length_prefix(b), b)
    if keep_empty:
        return F.when(b.isNull(), F.lit(b"")).otherwise(framed)
    return F.when(b.isNull() | (F.octet_length(b) == 0), F.lit(b"")).otherwise(framed)


def string_field(number: int, s: Column) -> Column:
    return bytes_field(number, s.cast("binary"))


def frame_header(schema_id: int) -> Column:
    return F.unhex(F.lit(f"{MAGIC_BYTE:02x}{schema_id:08x}{MESSAGE_INDEX_BYTE:02x}"))


def entity_key_message(scope: Column, entity_id: Column, tenant_id: Column) -> Column:
    """EntityMessageKey {scope=1, entity_id=2, tenant_id=3}."""
    return F.concat(string_field(1, scope), int64_field(2, entity_id), int64_field(3, tenant_id))


def id_name_message(id_: Column, name: Column) -> Column:
    """Customer or Tenant {id=1, name=2}."""
    return F.concat(int64_field(1, id_), string_field(2, name))


def to_hex(b: Column) -> Column:
    return F.lower(F.hex(b))
