"""Tenant table write jobs against a sequential model of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestream import catalog
from lodestream.operators import tables

from . import table_model


@pytest.fixture(scope="module")
def model_all(sf001):
    return table_model.apply(sf001)


def _table(df):
    return {r.id: (r.name, r.created_at) for r in df.collect()}


def _naive(table):
    return {k: (n, c.replace(tzinfo=None)) for k, (n, c) in table.items()}


def test_apply_requests_final_table(spark, sf001, model_all):
    assert _table(catalog.tenant_table_apply_requests(spark, sf001)) == _naive(model_all[0])


def test_change_feed(spark, sf001, model_all):
    rows = catalog.cdc_change_feed(spark, sf001).collect()
    got = sorted((r.request_id, r.sub, r.op, r.key_id, r.before_name, r.after_name) for r in rows)
    assert got == sorted(model_all[1], key=lambda t: (t[0], t[1]))


def test_rejects(spark, sf001, model_all):
    rows = catalog.request_rejects(spark, sf001).collect()
    assert {r.request_id: r.error for r in rows} == model_all[2]


@pytest.mark.parametrize(
    "name,methods",
    [("table_insert", ("POST",)), ("table_update", ("PUT", "PATCH")), ("table_delete", ("DELETE",))],
)
def test_single_method_jobs(spark, sf001, name, methods):
    expected = table_model.apply(sf001, methods)[0]
    assert _table(getattr(catalog, name)(spark, sf001)) == _naive(expected)


def test_feed_is_split_invariant(spark, sf001):
    """Applying the requests in two batches gives the same feed as one batch."""
    base = spark.read.parquet(f"{sf001}/tenant_rows.parquet")
    reqs = spark.read.parquet(f"{sf001}/tenant_requests.parquet")
    cut = reqs.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    whole = tables.apply_requests(base, reqs)
    first = tables.apply_requests(base, reqs.where(F.col("request_id") <= cut))
    second = tables.apply_requests(
        first.table, reqs.where(F.col("request_id") > cut), high_water=first.new_high_water.first().high_water
    )
    cols = ["request_id", "sub", "op", "key_id", "before_name", "after_name"]

    def rows(df):
        return sorted(tuple(r) for r in tables.flat_feed(df).select(*cols).collect())

    assert rows(whole.feed) == sorted(rows(first.feed) + rows(second.feed))


# Made-up request bodies covering each validation rule.
CASES = [
    ("POST", '{"name": "  A  "}', "A", None),
    ("POST", '{"name": 5}', "5", None),
    ("POST", '{"name": "A", "id": 77}', "A", None),
    ("POST", "{}", None, "required"),
    ("PATCH", "{}", None, None),
    ("POST", '{"name": null}', None, "null"),
    ("POST", '{"name": "   "}', None, "blank"),
    ("POST", '{"name": true}', None, "invalid"),
    ("POST", '{"name": [1]}', None, "invalid"),
    ("POST", '{"name": "' + "x" * 255 + '"}', "x" * 255, None),
    ("POST", '{"name": "' + "x" * 256 + '"}', None, "max_length"),
    ("POST", '{"name": "a\\u0000b"}', None, "null_characters_not_allowed"),
    ("POST", '{"name": "bad', None, "parse_error"),
    ("POST", "[1, 2]", None, "invalid"),
    ("POST", None, None, "required"),
    ("PUT", '{"name": "\\u00a0B\\u2003"}', "B", None),
]


def test_validation_cases(spark):
    df = spark.createDataFrame(
        [(i, m, b) for i, (m, b, _, _) in enumerate(CASES)], "request_id long, method string, body string"
    )
    got = {r.request_id: (r.name, r.error) for r in tables.validate(df).collect()}
    for i, (_, _, name, error) in enumerate(CASES):
        assert got[i] == (name, error), CASES[i]


def test_number_rows_matches_global_rank(spark):
    import random

    rnd = random.Random(3)
    keys = rnd.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "rid long")
    got = {r.rid: r.n for r in tables.number_rows(df, "rid", 100, out="n", rows_per_range=700).collect()}
    assert got == {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}
