"""Drop lines that an earlier document already holds.

Lines are compared by two 64-bit hashes of their trimmed text with A-Z in lower
case. The hashes are partitioned by range and sorted by hash, document and
position, so one pass over a partition meets the first document of every line
before all others. Lines behind it are marked in a bitmap per document; no text
is shuffled until a caller asks for the reduced texts.

Everything is built from DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestream.session import stage_table

#: Characters that do not count at the ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Documents are told apart by id and text; those without an id come last.
_DOCUMENT = ("unnamed", "doc_id", "text_key")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``high`` and ``low`` hash of every line with at least ``min_chars`` characters, and where it stands."""
    lines = _documents(docs).select(*_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.select(*_DOCUMENT, "position", lower_ascii(F.btrim("line", F.lit(BLANKS))).alias("key"))
    return keys.where(F.char_length("key") >= min_chars).select(
        *_DOCUMENT, "position", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low")
    )


def _repeated(lines: DataFrame, rows_per_line: int, sampled: float) -> DataFrame:
    """The lines whose text stands in an earlier document.

    Lines found over ``rows_per_line`` times would fill a task. A sample names
    them; their first documents come from a partial aggregate, and there are so
    few of them that they can be sent to all tasks.
    """
    document = F.struct(*_DOCUMENT)
    frequent = lines.sample(sampled, seed=11).groupBy("high", "low").agg(F.count("*").alias("n"))
    frequent = frequent.where(F.col("n") > rows_per_line * sampled).select("high", "low")
    firsts = lines.join(F.broadcast(frequent), ["high", "low"]).groupBy("high", "low").agg(F.min(document).alias("first"))
    marked = lines.join(F.broadcast(stage_table(firsts, "frequent-lines")), ["high", "low"], "left")

    in_order = Window.partitionBy("high", "low").orderBy(*_DOCUMENT, "position")
    ranged = marked.where("first is null").drop("first").repartitionByRange("high", "low")
    streamed = ranged.withColumn("first", F.first(document).over(in_order))
    both = streamed.unionByName(marked.where("first is not null"))
    return both.where(document != F.col("first")).select(*_DOCUMENT, "position")


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 10, rows_per_line: int = 1_000_000, sampled: float = 0.01
) -> DataFrame:
    """Which lines each document keeps, for the documents that lose any.

    A line of at least ``min_chars`` characters that stands in several documents
    stays only in the one with the smallest ``doc_id`` (null last, then by a hash
    of the text), there as often as it occurs. Returns ``unnamed`` (no id),
    ``doc_id``, ``text_key`` (a hash of the text) and ``keep``: a bitmap in words of
    64 lines, ``word`` and ``bits``, lowest bit first. Words that keep all lines are
    left out. Rows that repeat id and text count as one document.
    """
    lines = stage_table(hashed_lines(docs, min_chars), "hashed-lines")
    bit = F.expr("shiftleft(1L, position % 64)")
    words = (
        _repeated(lines, rows_per_line, sampled)
        .groupBy(*_DOCUMENT, F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    )
    return words.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


# The bitmap with its left-out words filled in, so that each word is found by its place.
_FILLED = """flatten(transform(keep, (w, i) -> concat(
    array_repeat(-1L, w.word - if(i = 0, -1, keep[i - 1].word) - 1), array(w.bits))))"""

# Lambda variables hold the lines and the filled bitmap, which are so worked out once a text.
_KEPT = f"""transform(array(struct(split(text, '\\n') as lines, {_FILLED} as bitmap)), t ->
    filter(t.lines, (line, i) -> coalesce(shiftright(get(t.bitmap, cast(i div 64 as int)), i % 64) & 1, 1) = 1))[0]"""


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every document without the lines that an earlier one holds (see ``keep_bitmaps``).

    Returns ``doc_id``, ``text`` (the kept lines), ``n_lines`` (before) and
    ``n_dropped``. Null and empty texts are one empty line. Repeated rows give
    repeated results; other columns are ignored.
    """
    keep = keep_bitmaps(docs, min_chars).select(*(F.col(c).alias(f"_{c}") for c in _DOCUMENT), "keep")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    joined = _documents(docs).join(keep, same, "left")
    lines = F.size(F.split("text", "\n"))
    kept = joined.select(
        "doc_id", "text", lines.cast("long").alias("n_lines"), F.when(F.col("keep").isNotNull(), F.expr(_KEPT)).alias("kept")
    )
    return kept.select(
        "doc_id",
        F.coalesce(F.array_join("kept", "\n"), "text").alias("text"),
        "n_lines",
        F.coalesce(F.col("n_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
