"""Bulk writes to a keyed table, expressed as joins and aggregates.

A DataFrame of write requests (create, full update, partial update, delete)
is applied in ``request_id`` order to a table ``(id, name, created_at)``. The
job returns the new table, every accepted write as a change event with full
before and after images (plus a tombstone after each delete), and every
rejected request with its error code.

Nothing here loops over requests. Because ids are never reused, the life of a
row is one interval: it exists from its creation (or from the start, for base
rows) until its first accepted delete. Each request is then classified by a
join against those intervals, the final name is a ``max_by`` per id, and the
image just before each write comes from the bucketed forward fill, so a hot id
with many writes is still split across tasks. Results reused by several
outputs are written once under the checkpoint folder and read back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.envelope import parse_document, parse_once
from ..functions.text import strip_space
from ..session import stage_table
from .asof import carry_forward

MAX_NAME_LENGTH = 255
NOT_FOUND = "not_found"
LOOKUP_NOT_FOUND = "Tenant not found"
WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")
VALIDATED_METHODS = ("POST", "PUT", "PATCH")
BEFORE_ALL = -(2**63)

# Requests per bucket of the ordered forward fill over request ids.
DEFAULT_REQUEST_BUCKET = 1 << 16


def _cut(df: DataFrame, name: str) -> DataFrame:
    """Cut the lineage of a result that several outputs reuse.

    The row lifetimes and the classified requests feed several outputs;
    writing them once keeps each output's plan small and makes all outputs
    agree on the same generated ids.
    """
    return stage_table(df, name)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests with exact repeats (same ``request_id``) counted once."""
    return requests.dropDuplicates(["request_id"])


def validate(requests: DataFrame) -> DataFrame:
    """Add ``name`` (cleaned) and ``error`` (first failing check) to requests.

    The body (null counts as ``{}``) must be a JSON object. Its ``name`` is
    required except for PATCH, must not be null, a boolean, an array or an
    object; a number becomes its JSON text. The text is stripped of
    whitespace at both ends and then must not be empty, longer than 255 code
    points, or contain U+0000. Other fields are ignored.
    """
    parsed = requests.withColumn("_v", parse_once(parse_document(F.coalesce(F.col("body"), F.lit("{}")))))
    v = F.col("_v")
    top = F.schema_of_variant(v)
    name_v = F.variant_get(v, "$.name", "variant")
    kind = F.schema_of_variant(name_v)
    numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    raw = F.when(kind == "STRING", F.variant_get(v, "$.name", "string")).when(numeric, F.from_json("body", "name string").getField("name"))
    cleaned = strip_space(raw)
    error = (
        F.when(v.isNull(), F.lit("parse_error"))
        .when(~top.startswith("OBJECT"), F.lit("invalid"))
        .when(name_v.isNull(), F.when(F.col("method") == "PATCH", F.lit(None)).otherwise(F.lit("required")))
        .when(kind == "VOID", F.lit("null"))
        .when(raw.isNull(), F.lit("invalid"))
        .when(cleaned == "", F.lit("blank"))
        .when(F.char_length(cleaned) > MAX_NAME_LENGTH, F.lit("max_length"))
        .when(F.instr(cleaned, "\u0000") > 0, F.lit("null_characters_not_allowed"))
    )
    return (
        parsed.withColumn("error", error)
        .withColumn("name", F.when(F.col("error").isNull() & name_v.isNotNull(), cleaned))
        .drop("_v")
    )


# Target rows per numbering range.
ROWS_PER_RANGE = 1_000_000


def number_rows(
    df: DataFrame, order: str, start: int, out: str = "row_number", rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` in ``order`` without a global sort.

    Spark cuts the rows into ranges of about equal size, wherever the values of
    ``order`` lie. Each range is numbered by its own window, and a running count
    of the ranges shifts it into place.
    """
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    cut = _cut(df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()), "numbering-ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut.groupBy("_range").agg(F.count("*").alias("_count"))
    offsets = counts.select("_range", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return (
        cut.withColumn("_place", place)
        .join(offsets, "_range")
        .withColumn(out, (F.lit(start) + F.col("_shift") + F.col("_place")).cast("long"))
        .drop("_range", "_place", "_shift")
    )


@dataclass
class WriteResult:
    """Outputs of one application of write requests.

    ``feed`` is built on first use: it reads the classified requests twice,
    so building it cuts their lineage first, which jobs that only need the
    table or the rejects do not pay for.
    """

    table: DataFrame
    rejects: DataFrame
    high_water: int
    new_high_water: DataFrame
    build_feed: Callable[[], DataFrame]
    _feed: DataFrame | None = None

    @property
    def feed(self) -> DataFrame:
        if self._feed is None:
            self._feed = self.build_feed()
        return self._feed


def _image(id_: Column, name: Column, created_at: Column) -> Column:
    return F.struct(id_.alias("id"), name.alias("name"), created_at.alias("created_at"))


def apply_requests(
    table: DataFrame,
    requests: DataFrame,
    high_water: int | None = None,
    methods: tuple[str, ...] = WRITE_METHODS,
    request_bucket: int = DEFAULT_REQUEST_BUCKET,
) -> WriteResult:
    """Apply write requests in ``request_id`` order.

    Creates (POST) that pass validation take ids ``high_water+1, +2, ...`` in
    request order (default high-water mark: the largest id in ``table``) and
    ``created_at = received_at``. Updates (PUT, PATCH) and deletes need the
    id to exist at that point (created earlier and not yet deleted), else they
    are rejected ``not_found``; for updates that check comes before
    validation. A PATCH without a name is accepted and changes nothing.
    GETs and methods outside ``methods`` are ignored.
    """
    reqs = distinct_requests(requests).where(F.col("method").isin(*methods))
    checked = validate(reqs)

    if high_water is None:
        row = table.agg(F.max("id").alias("m")).first()
        high_water = int(row.m) if row is not None and row.m is not None else 0

    creates = number_rows(
        checked.where((F.col("method") == "POST") & F.col("error").isNull()), "request_id", high_water, out="new_id"
    )
    created = creates.select(
        F.col("new_id").alias("id"),
        "name",
        F.col("received_at").alias("created_at"),
        F.col("request_id").alias("create_rid"),
    )
    universe = table.select("id", "name", "created_at", F.lit(BEFORE_ALL).cast("long").alias("create_rid")).unionByName(
        created
    )

    deletes = reqs.where((F.col("method") == "DELETE") & F.col("tenant_id").isNotNull())
    first_delete = (
        deletes.select("request_id", F.col("tenant_id").alias("id"))
        .join(universe.select("id", "create_rid"), "id")
        .where(F.col("request_id") > F.col("create_rid"))
        .groupBy("id")
        .agg(F.min("request_id").alias("delete_rid"))
    )
    life = _cut(universe.join(first_delete, "id", "left"), "table-lifetimes")
    universe = life.drop("delete_rid")
    created = universe.where(F.col("create_rid") != F.lit(BEFORE_ALL))

    targeted = checked.where(F.col("method") != "POST").join(
        life.select(F.col("id").alias("tenant_id"), "create_rid", "delete_rid"), "tenant_id", "left"
    )
    alive = (
        F.col("create_rid").isNotNull()
        & (F.col("request_id") > F.col("create_rid"))
        & (F.col("delete_rid").isNull() | (F.col("request_id") < F.col("delete_rid")))
    )
    is_delete = F.col("method") == "DELETE"
    targeted = targeted.withColumn(
        "error",
        F.when(is_delete, F.when(F.col("request_id") == F.col("delete_rid"), F.lit(None)).otherwise(F.lit(NOT_FOUND)))
        .when(~F.coalesce(alive, F.lit(False)), F.lit(NOT_FOUND))
        .otherwise(F.col("error")),
    ).withColumn("name", F.when(~is_delete, F.col("name"))).drop("create_rid", "delete_rid")

    posts = checked.where(F.col("method") == "POST")
    rejects = (
        posts.unionByName(targeted)
        .where(F.col("error").isNotNull())
        .select("request_id", "method", "tenant_id", "body", "error")
    )
    last_name = (
        targeted.where(~is_delete & F.col("error").isNull() & F.col("name").isNotNull())
        .groupBy(F.col("tenant_id").alias("id"))
        .agg(F.max_by("name", "request_id").alias("_new"))
    )
    new_table = (
        life.where(F.col("delete_rid").isNull())
        .join(last_name, "id", "left")
        .select("id", F.coalesce(F.col("_new"), F.col("name")).alias("name"), "created_at")
    )
    new_high_water = created.agg(
        (F.lit(high_water) + F.count("*")).cast("long").alias("high_water")
    )

    def build_feed() -> DataFrame:
        requests_ = _cut(targeted, "classified-requests")
        touched = requests_.where(F.col("error").isNull()).select(F.col("tenant_id").alias("id")).distinct()
        return _change_feed(requests_, universe.join(touched, "id", "left_semi"), created, request_bucket)

    return WriteResult(new_table, rejects, high_water, new_high_water, build_feed)


def _change_feed(targeted: DataFrame, universe: DataFrame, created: DataFrame, request_bucket: int) -> DataFrame:
    """Change events of the accepted writes, with before and after images."""
    is_delete = F.col("method") == "DELETE"
    updates = targeted.where(~is_delete & F.col("error").isNull())
    renames = updates.where(F.col("name").isNotNull())
    # Name history: the base or created name, then every accepted rename.
    name_events = universe.select(
        "id", F.col("create_rid").alias("rid"), "name", "created_at", F.lit("set").alias("_kind"), F.lit(None).cast("string").alias("method"),
    ).unionByName(
        renames.select(
            F.col("tenant_id").alias("id"), F.col("request_id").alias("rid"), "name",
            F.lit(None).cast("timestamp").alias("created_at"), F.lit("set").alias("_kind"), "method",
        )
    )
    write_rows = targeted.where(F.col("error").isNull()).select(
        F.col("tenant_id").alias("id"), F.col("request_id").alias("rid"), "name",
        F.lit(None).cast("timestamp").alias("created_at"), F.lit("write").alias("_kind"), "method",
    )
    # A rename is both a write and a name event; one row carries both roles.
    history = name_events.unionByName(
        write_rows.where(F.col("name").isNull())
    )
    history = history.withColumn(
        "_is_write", (F.col("_kind") == "write") | (F.col("method").isNotNull())
    )
    filled = carry_forward(
        history,
        keys=["id"],
        order=F.col("rid"),
        bucket=F.floor(F.col("rid") / F.lit(request_bucket)).cast("long"),
        value=F.when(F.col("_kind") == "set", F.struct("name")),
        out="_prev",
        target=F.col("_is_write"),
        strict=True,
    )
    born = universe.select(F.col("id"), F.col("created_at").alias("_born"))
    prior = filled.join(born, "id").select(
        "id", "rid", "method", F.col("name").alias("_own"), F.col("_prev.name").alias("_before_name"), "_born"
    )

    before = _image(F.col("id"), F.col("_before_name"), F.col("_born"))
    after_u = _image(F.col("id"), F.coalesce(F.col("_own"), F.col("_before_name")), F.col("_born"))
    null_image = F.lit(None).cast("struct<id:bigint,name:string,created_at:timestamp>")
    changed = prior.select(
        F.col("rid").alias("request_id"),
        F.lit(0).alias("sub"),
        F.when(F.col("method") == "DELETE", F.lit("d")).otherwise(F.lit("u")).alias("op"),
        F.col("id").alias("key_id"),
        before.alias("before"),
        F.when(F.col("method") == "DELETE", null_image).otherwise(after_u).alias("after"),
    )
    tombstones = prior.where(F.col("method") == "DELETE").select(
        F.col("rid").alias("request_id"),
        F.lit(1).alias("sub"),
        F.lit(None).cast("string").alias("op"),
        F.col("id").alias("key_id"),
        null_image.alias("before"),
        null_image.alias("after"),
    )
    inserted = created.select(
        F.col("create_rid").alias("request_id"),
        F.lit(0).alias("sub"),
        F.lit("c").alias("op"),
        F.col("id").alias("key_id"),
        null_image.alias("before"),
        _image(F.col("id"), F.col("name"), F.col("created_at")).alias("after"),
    )
    return inserted.unionByName(changed).unionByName(tombstones)


def flat_feed(feed: DataFrame) -> DataFrame:
    """Change feed with image fields as flat columns."""
    return feed.select(
        "request_id",
        "sub",
        "op",
        "key_id",
        F.col("before.id").alias("before_id"),
        F.col("before.name").alias("before_name"),
        F.col("before.created_at").alias("before_created_at"),
        F.col("after.id").alias("after_id"),
        F.col("after.name").alias("after_name"),
        F.col("after.created_at").alias("after_created_at"),
    )


def lookup(table: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer get-by-id requests; unknown ids give ``Tenant not found``."""
    gets = distinct_requests(requests).where((F.col("method") == "GET") & F.col("tenant_id").isNotNull())
    rows = table.select(F.col("id").alias("tenant_id"), "name", "created_at", F.lit(True).alias("_hit"))
    j = gets.select("request_id", "tenant_id").join(rows, "tenant_id", "left")
    return j.select(
        "request_id",
        "tenant_id",
        "name",
        "created_at",
        F.when(F.col("_hit").isNull(), F.lit(LOOKUP_NOT_FOUND)).alias("error"),
    )
