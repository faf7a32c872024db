"""Name periods and capture gaps against plain loops over the same rows."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from lodestream import catalog
from lodestream.plans import enrich, reports
from lodestream.schemas import CAPTURED_CHANGE


def test_name_periods(spark, sf0001):
    records = enrich.customers_keyed(catalog.decoded_customers(spark, sf0001)).collect()
    records.sort(key=lambda r: (r.customer_id, r.timestamp, r.partition, r.offset))
    expected = []
    for customer, rows in groupby(records, key=lambda r: r.customer_id):
        runs = groupby(rows, key=lambda r: (r.customer_name, r.key_tenant_id))
        for number, ((name, tenant), run) in enumerate(runs, 1):
            times = [r.timestamp for r in run]
            expected.append((customer, number, name, tenant, min(times), max(times), len(times)))
    assert sorted(map(tuple, catalog.customer_name_history(spark, sf0001).collect())) == expected


def _change(lsn, op, before, after, table="tenants_tenant"):
    images = (None if i is None else json.dumps({"id": i[0], "name": i[1], "created_at": i[2]}) for i in (before, after))
    return (lsn, 1, datetime(2026, 1, 1), "db", "public", table, op, '{"id": 1}', *images)


def test_gaps_by_hand(spark):
    """A log made up for the test, in which some changes are missing."""
    a, b, c = (1, "a", "2026-01-01T00:00:00Z"), (1, "b", "2026-01-01T00:00:00+00:00"), (1, "c", None)
    log = [
        _change(1, "u", a, b),  # the first change
        _change(2, "u", (1, "b", "2026-01-01"), c),  # the same time, written in another way
        _change(3, "u", b, c),  # a change from c to b is missing
        _change(3, "u", b, c),
        _change(4, "c", None, a),  # a delete is missing
        _change(5, "d", a, None),
        _change(6, "u", a, b),  # a create is missing
        _change(7, "r", None, c),  # a snapshot starts afresh
        _change(8, "u", a, b, table="Tenants_Tenant"),  # another table
        _change(9, "c", None, (None, "x", None)),  # no id
        _change(10, "d", c, None),
        _change(11, "c", None, a),
    ]
    captured = spark.createDataFrame(log, CAPTURED_CHANGE).repartition(3)
    for size in (1 << 20, 2):
        rows = sorted(map(tuple, reports.capture_gaps(captured, lsns_per_bucket=size).collect()))
        assert rows == [(3, 2, 1, "update", "c", "b"), (4, 3, 1, "delete", "c", None), (6, 5, 1, "create", None, "a")]


def test_image_that_is_no_object_stops_the_audit(spark):
    row = list(_change(1, "c", None, (1, "a", None)))
    row[-1] = "[1]"
    with pytest.raises(PySparkException, match="no JSON object at lsn 1"):
        reports.capture_gaps(spark.createDataFrame([tuple(row)], CAPTURED_CHANGE)).collect()


def test_periods_need_one_shuffle(spark, sf0001):
    periods = catalog.customer_name_history(spark, sf0001)
    assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
