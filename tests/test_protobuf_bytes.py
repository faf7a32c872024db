"""Varints and length prefixes built by column expressions, against a plain loop."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodestream.functions import protobuf as pb


def plain(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = b""
    while v > 0x7F:
        out += bytes([v & 0x7F | 0x80])
        v >>= 7
    return out + bytes([v])


def test_varints_of_all_sizes(spark):
    values = [0, -1, -(2**63), 2**63 - 1, *(2**k + d for k in range(1, 63) for d in (-1, 0))]
    numbers = spark.createDataFrame([(v,) for v in values], "v long").select("v", pb.varint(F.col("v")).alias("b"))
    assert all(bytes(r.b) == plain(r.v) for r in numbers.collect())
    assert "lambda" not in numbers._jdf.queryExecution().toString()  # a loop per value costs several times as much


def test_length_prefixes(spark):
    sizes = [0, 1, 127, 128, 300, 16383, 16384, 2097152]
    texts = spark.createDataFrame([(n,) for n in sizes], "n int").withColumn("t", F.expr("cast(repeat('a', n) as binary)"))
    assert all(bytes(r.b) == plain(r.n) for r in texts.select("n", pb.length_prefix(F.col("t")).alias("b")).collect())
