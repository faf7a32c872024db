"""Typed columns from change envelopes written as JSON bytes.

An envelope is ``{"before": image|null, "after": image|null, "op": ...}``
with images ``{"id", "name", "created_at"}``. Decoding parses each value once
into a VARIANT and reads fields from it, all inside the JVM:

* unknown keys are ignored and missing keys give null;
* ``before``/``after`` count as present when they hold a JSON object, even an
  empty one;
* ids are read from JSON integers or integer strings and stay exact beyond
  2^53;
* ``created_at`` is ISO-8601 text turned into a timestamp, null when absent or
  unparsable;
* a value that is not JSON, a non-object value, or an image that is neither an
  object nor null stops the job with an error naming the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(parsed: Column) -> Column:
    """Keep a parsed value in its own projection, computed once per row.

    Filters on fields derived from a parsed document would otherwise be pushed
    below the projection, with the parse copied into the filter once per
    field. A (trivially true) nondeterministic guard keeps Catalyst from
    moving or duplicating the expression.
    """
    return F.when(F.spark_partition_id() >= 0, parsed)


def parse_document(text: Column) -> Column:
    """A text parsed as one JSON document; null when it is not valid JSON.

    The parser stops after the first document, so text behind it would pass.
    Therefore the text must parse both as the field of an object and as the item
    of an array: text behind a document can close one of them early, never both.
    """
    field = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(item.isNotNull(), F.variant_get(field, "$.d", "variant"))


# A date, and optionally a time with an offset, as ISO-8601 writes them.
ISO_TIMESTAMP = r"\A\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"


def iso_timestamp(text: Column) -> Column:
    """A full ISO-8601 date or date and time; null for anything else."""
    return F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(text))


def _path(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _is_object(v: Column, path: str) -> Column:
    return _path(v, path, "map<string,variant>").isNotNull()


def _image_id(v: Column, path: str) -> Column:
    """An integer id: a JSON integer or a string holding one."""
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    integral = (kind == "BIGINT") | (kind == "STRING") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.when(integral, _path(v, path, "bigint"))


def _image_text(v: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.when(kind == "STRING", _path(v, path, "string"))


def image_struct(v: Column, side: str) -> Column:
    """The typed image at ``$.<side>`` (null fields when absent)."""
    base = f"$.{side}"
    return F.struct(
        _image_id(v, f"{base}.id").alias("id"),
        _image_text(v, f"{base}.name").alias("name"),
        iso_timestamp(_image_text(v, f"{base}.created_at")).alias("created_at"),
    )


def decode_envelopes(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode JSON change envelopes of a topic.

    Returns the record columns other than ``key``/``value`` plus
    ``tombstone``, ``op``, ``has_before``, ``before``, ``has_after`` and
    ``after``. A tombstone (null value) has null op, false flags and null
    images. A flat object without ``before``/``after`` keys has no images.
    The value is parsed once; the shape checks are computed once, in their
    own projection, and the images read from the parsed value.
    """
    keep = [c for c in records.columns if c not in ("key", value_col)]
    parsed = records.select(
        *keep,
        F.col(value_col),
        F.col(value_col).isNull().alias("tombstone"),
        parse_once(parse_document(F.col(value_col).cast("string"))).alias("_v"),
    )
    v = F.col("_v")
    # The value parsed as JSON, so its first non-blank character tells an
    # object ("{") or a JSON null apart from other values, without walking
    # the whole document as a schema would.
    text = F.col(value_col).cast("string")
    top_ok = text.rlike(r"\A[ \t\r\n]*(\{|null[ \t\r\n]*\z)")
    before_v = F.variant_get(v, "$.before", "variant")
    after_v = F.variant_get(v, "$.after", "variant")

    def _bad_image(img: Column, is_obj: Column) -> Column:
        return img.isNotNull() & ~F.is_variant_null(img) & ~is_obj

    shaped = parsed.select(
        "*",
        _is_object(v, "$.before").alias("_b_obj"),
        _is_object(v, "$.after").alias("_a_obj"),
    )
    checked = shaped.select(
        "*",
        (
            ~F.col("tombstone")
            & (v.isNull() | ~top_ok | _bad_image(before_v, F.col("_b_obj")) | _bad_image(after_v, F.col("_a_obj")))
        ).alias("_bad"),
    )
    where = F.concat(
        F.lit("undecodable change record at partition "),
        F.col("partition").cast("string") if "partition" in keep else F.lit("?"),
        F.lit(" offset "),
        F.col("offset").cast("string") if "offset" in keep else F.lit("?"),
    )

    def _checked(flag: str) -> Column:
        return F.when(F.col("_bad"), F.raise_error(where).cast("boolean")).otherwise(F.coalesce(F.col(flag), F.lit(False)))

    return checked.select(
        *keep,
        "tombstone",
        _path(v, "$.op", "string").alias("op"),
        _checked("_b_obj").alias("has_before"),
        F.when(F.col("_b_obj"), image_struct(v, "before")).alias("before"),
        _checked("_a_obj").alias("has_after"),
        F.when(F.col("_a_obj"), image_struct(v, "after")).alias("after"),
    )
