"""Publishing table changes as schemaless JSON records on the tenants topic.

Change capture is re-aimed as Spark jobs over the raw capture log: keep only
the listed tables, name each change's topic with a regex router, and write
each change as a ``{"id": ...}`` key and a ``{"before", "after", "op"}``
value, with a tombstone (null value) after every delete.

JSON is written by ``to_json`` with null fields kept (not omitted) and
timestamps in ISO-8601 UTC with all six fractional digits, so the records
carry the source images exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.envelope import parse_document
from ..schemas import TENANTS_TOPIC
from ..sources import versions
from ..sources.topics import next_offset

# Options that keep nulls and microseconds in JSON text.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

TOPIC_PARTITIONS = 16

DEFAULT_INCLUDE = ("public.tenants_tenant",)
DEFAULT_PREFIX = "pg_"
DEFAULT_ROUTER_PATTERN = ".*"
DEFAULT_ROUTER_REPLACEMENT = TENANTS_TOPIC

IMAGE_TEXT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)


def to_json_text(c: Column) -> Column:
    return F.to_json(c, JSON_OPTIONS)


def whole_match(pattern: str, ignore_case: bool = False) -> str:
    """A Java regex that must match the whole input."""
    flags = "(?i)" if ignore_case else ""
    return flags + r"\A(?:" + pattern + r")\z"


def table_filter(captured: DataFrame, include: Sequence[str] = DEFAULT_INCLUDE) -> DataFrame:
    """Keep captured changes whose ``schema.table`` fully matches an entry.

    Entries are regular expressions matched against the whole name, ignoring
    case; rows are otherwise unchanged and repeats stay repeated.
    """
    name = F.concat_ws(".", F.col("schema_name"), F.col("table_name"))
    pattern = whole_match("|".join(f"(?:{p})" for p in include), ignore_case=True)
    return captured.where(name.rlike(pattern))


def topic_route(
    captured: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    pattern: str = DEFAULT_ROUTER_PATTERN,
    replacement: str = DEFAULT_ROUTER_REPLACEMENT,
) -> DataFrame:
    """Add ``raw_topic`` (prefix.schema.table) and the routed ``topic``.

    The router replaces the topic only when its pattern matches the whole
    name; ``$1``-style group references in the replacement are expanded.
    """
    raw = F.concat_ws(".", F.lit(prefix), F.col("schema_name"), F.col("table_name"))
    anchored = whole_match(pattern)
    topic = F.when(raw.rlike(anchored), F.regexp_replace(raw, anchored, replacement)).otherwise(raw)
    return captured.withColumn("raw_topic", raw).withColumn("topic", topic)


def captured_image(text: Column) -> Column:
    """A captured row image; stops the job when it is neither null nor a JSON object."""
    document = F.try_variant_get(parse_document(text), "$", "map<string,variant>")
    wrong = text.isNotNull() & (F.trim(text) != "null") & document.isNull()
    where = F.concat(F.lit("captured image that is no JSON object at lsn "), F.col("lsn").cast("string"))
    return F.when(wrong, F.raise_error(where).cast(IMAGE_TEXT)).when(document.isNotNull(), F.from_json(text, IMAGE_TEXT))


def as_topic(records: DataFrame, offset: Column, timestamp: Column, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Published ``key`` and ``value`` texts as records that a topic reader understands.

    A key always goes to the same partition. ``offset`` must rise in publishing
    order; it may have gaps, as in a compacted topic.
    """
    key = F.col("key").cast("binary")
    return records.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(TENANTS_TOPIC).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        offset.cast("long").alias("offset"),
        timestamp.alias("timestamp"),
    )


def change_records(
    captured: DataFrame,
    include: Sequence[str] = DEFAULT_INCLUDE,
    prefix: str = DEFAULT_PREFIX,
    pattern: str = DEFAULT_ROUTER_PATTERN,
    replacement: str = DEFAULT_ROUTER_REPLACEMENT,
) -> DataFrame:
    """Topic records for the captured changes of the listed tables.

    One record (``sub = 0``) per kept non-truncate change and a tombstone
    (``sub = 1``, null value) after each delete. Columns: ``lsn, sub, topic,
    op, key, value``.
    """
    kept = topic_route(table_filter(captured, include), prefix, pattern, replacement).where(F.col("op") != "t")
    key_id = F.get_json_object(F.col("key_json"), "$.id").cast("long")
    source = F.struct(
        F.col("db_name").alias("db"),
        F.col("schema_name").alias("schema"),
        F.col("table_name").alias("table"),
        F.col("tx_id").alias("txId"),
        F.col("lsn").alias("lsn"),
        F.unix_millis(F.col("captured_at")).alias("ts_ms"),
    )
    envelope = F.struct(
        captured_image(F.col("before_json")).alias("before"),
        captured_image(F.col("after_json")).alias("after"),
        F.col("op").alias("op"),
        source.alias("source"),
        F.unix_millis(F.col("captured_at")).alias("ts_ms"),
    )
    base = kept.select(
        "lsn",
        "topic",
        "op",
        to_json_text(F.struct(key_id.alias("id"))).alias("key"),
        to_json_text(envelope).alias("value"),
    )
    subs = F.explode(
        F.when(F.col("op") == "d", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    )
    out = base.select("*", subs.alias("sub"))
    return out.select(
        "lsn",
        "sub",
        "topic",
        "op",
        "key",
        F.when(F.col("sub") == 1, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
    )


def encode_feed(feed: DataFrame) -> DataFrame:
    """Schemaless JSON key and value records for a flat change feed.

    ``key`` is ``{"id": key_id}``; a tombstone (null op) has a null value;
    otherwise the value holds ``before``, ``after`` (null or ``{id, name,
    created_at}``) and ``op``.
    """
    def img(prefix: str) -> Column:
        return F.when(
            F.col(f"{prefix}_id").isNotNull(),
            F.struct(
                F.col(f"{prefix}_id").alias("id"),
                F.col(f"{prefix}_name").alias("name"),
                F.col(f"{prefix}_created_at").alias("created_at"),
            ),
        )

    value = F.when(
        F.col("op").isNotNull(),
        to_json_text(F.struct(img("before").alias("before"), img("after").alias("after"), F.col("op").alias("op"))),
    )
    return feed.select(
        "request_id", "sub", to_json_text(F.struct(F.col("key_id").alias("id"))).alias("key"), value.alias("value")
    )


def snapshot_records(table: DataFrame) -> DataFrame:
    """Read events (op ``r``) for every row, as JSON key and value records."""
    after = F.struct(F.col("id").alias("id"), F.col("name").alias("name"), F.col("created_at").alias("created_at"))
    value = F.struct(
        F.lit(None).cast("struct<id:bigint,name:string,created_at:timestamp>").alias("before"),
        after.alias("after"),
        F.lit("r").alias("op"),
    )
    return table.select(
        "id", to_json_text(F.struct(F.col("id").alias("id"))).alias("key"), to_json_text(value).alias("value")
    )


def table_documents(table: DataFrame) -> DataFrame:
    """One JSON document per row with exactly ``id``, ``name``, ``created_at``."""
    return table.select("id", to_json_text(F.struct("id", "name", "created_at")).alias("doc"))


# --- jobs that write ------------------------------------------------------------


def publish_changes(
    spark: SparkSession,
    captured: DataFrame,
    topic_dir: str,
    progress_root: str,
    include: Sequence[str] = DEFAULT_INCLUDE,
) -> int | None:
    """Append the changes after the last published lsn to a topic; return the new mark.

    Records carry the time of capture. Each run writes one folder of the topic,
    then saves its mark as a new version under ``progress_root``. A run that
    stopped in between is finished by the next one, which repeats no record.
    """
    done = versions.versions(spark, progress_root)
    last = spark.read.parquet(done[-1]).first().lsn if done else None
    todo = captured if last is None else captured.where(F.col("lsn") > F.lit(last))
    newest = todo.agg(F.max("lsn")).first()[0]
    if newest is None:
        return last
    run = len(done) + 1
    mark = versions.planned(spark, progress_root, run, lsn=newest)["lsn"]
    todo = todo.where(F.col("lsn") <= mark)
    times = todo.groupBy("lsn").agg(F.min("captured_at").alias("captured_at"))
    records = change_records(todo, include).join(times, "lsn")
    versions.write_once(as_topic(records, F.col("lsn") * 2 + F.col("sub"), F.col("captured_at")), f"{topic_dir}/run={run}")
    versions.write_next(spark.createDataFrame([(mark,)], "lsn bigint"), progress_root)
    return mark


def publish_snapshot(table: DataFrame, topic_dir: str, at: Column | None = None) -> None:
    """Append read events for every row of a table to a topic, once per topic.

    ``at`` is the records' time; by default the time of publishing.
    """
    spark = table.sparkSession
    path = f"{topic_dir}/run=0"
    if not versions.committed(spark, path):
        offset = F.col("id") + next_offset(spark, topic_dir)
        versions.write_once(as_topic(snapshot_records(table), offset, F.current_timestamp() if at is None else at), path)
