"""Jobs with expected-result SQL agree with DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from lodestream import catalog
from lodestream.plans import expected_sql

EXPECTED = {name.removesuffix("_SQL").lower(): sql for name, sql in vars(expected_sql).items() if name.endswith("_SQL") and name[0] != "_"}
TABLES = ["tenant_rows", "tenant_requests", "tenant_changes", "customer_records", "captured_changes", "topic_schemas"]


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_matches_expected_sql(spark, sf001, con, name):
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in getattr(catalog, name)(spark, sf001).collect())
    exp = sorted(repr(tuple(_norm(x) for x in r)) for r in con.execute(EXPECTED[name]).fetchall())
    assert got == exp
