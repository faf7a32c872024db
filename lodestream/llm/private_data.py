"""Personal data in texts: fixed patterns, and identifiers found by their context.

Emails, IP addresses, card and phone numbers are matched by their form. They,
and long hexadecimal strings, are also seeds: where they stand behind a label
(``token = "..."``), the label becomes a pattern. Patterns and the values behind
them form a graph that is scored in rounds: a label is trusted by the share of
trusted values it introduces, a value by the best pattern that introduces it.
Labels with high confidence become patterns and mark values that no form
describes. These values can make further labels patterns in the next round.

Everything is built from DataFrame and SQL functions. Texts are scanned where
they stand; only spans and labelled values are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestream.session import stage_table

KINDS = ["email", "ip", "card", "phone", "secret"]

# Possessive and anchored forms of the plain patterns: they match the same
# strings, but take linear time on long runs of letters or digits.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that every text with a match passes.
_HINTS = {"email": "%@%", "ip": "%.%", "card": "%", "phone": "%+%"}
_VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> length(trim(leading '0' from p)) <= 3 and cast(p as double) <= 255)",
    "card": "length(translate(x.value, ' -', '')) between 13 and 19 and luhn_check(translate(x.value, ' -', ''))",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) between 9 and 15",
}

# A label, ':' or '=', an optional quote, and a value.
_LABELLED = r"""(?<![\p{L}_-])[\p{L}_-]++\x20*+[:=]\x20*+["']?+[\p{L}\p{N}_+/@-]++"""
_SEED = "^[0-9a-fA-F]{32,}$"


#: Matches whose places are added up together; longer lists are cut into blocks of this size.
_BLOCK = 256
#: Characters of the pieces that a text is cut into, so that a place in it is found at once.
_PIECE = 1024


def _let(name: str, value: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _running_sum(numbers: str) -> str:
    """SQL for the sum of all numbers before each one, in time that follows the length of the array.

    Appending to an array copies it, so sums are built in blocks and then shifted.
    """

    def sums(array: str, value: str) -> str:
        return f"aggregate({array}, array(0), (a, x) -> array_append(a, element_at(a, -1) + {value}))"

    blocks = f"transform(sequence(0, size({numbers}) div {_BLOCK}), b -> {sums(f'slice({numbers}, b * {_BLOCK} + 1, {_BLOCK})', 'x')})"
    shifted = "transform(slice(b, 1, size(b) - 1), x -> x + s)"
    return _let("blocks", blocks, f"flatten(zip_with(blocks, slice({sums('blocks', 'element_at(x, -1)')}, 1, size(blocks)), (b, s) -> {shifted}))")


def _spans(pattern: str, hint: str = "%") -> str:
    """SQL for all matches of ``pattern`` in ``text`` with their place in code points."""
    quoted = "r'" + pattern.replace("'", r"\x27") + "'"
    lengths = "zip_with(m.found, m.gaps, (v, g) -> length(g) + coalesce(length(v), 0))"
    placed = f"""transform(m.found, (v, i) -> named_struct(
        'start', before[i] + length(m.gaps[i]), 'end', before[i] + length(m.gaps[i]) + length(v), 'value', v))"""
    located = _let("before", _let("lengths", lengths, _running_sum("lengths")), placed)
    matches = f"struct(regexp_extract_all(text, {quoted}, 0) as found, split(text, {quoted}) as gaps)"
    none = "cast(array() as array<struct<start: int, end: int, value: string>>)"
    return f"if(text like '{hint}', {_let('m', matches, f'if(size(m.found) = 0, {none}, {located})')}, {none})"


def _of_form(kind: str) -> str:
    return (
        f"transform(filter({_spans(PATTERNS[kind], _HINTS[kind])}, x -> {_VALID[kind]}),"
        f" x -> named_struct('kind', {KINDS.index(kind)}, 'start', x.start, 'end', x.end))"
    )


def _marked(docs: DataFrame) -> DataFrame:
    """Per text: ``spans`` of fixed form, and ``labelled`` values with their label."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    forms = ", ".join(_of_form(kind) for kind in PATTERNS)
    labelled = f"""transform({_spans(_LABELLED)}, x -> named_struct(
        'label', lower(regexp_extract(x.value, r'^[^:=]*+[:=]\\x20*+["\\x27]?+', 0)),
        'value', regexp_extract(x.value, r'^[^:=]*+[:=]\\x20*+["\\x27]?+(.*)$', 1), 'end', x.end))"""
    return texts.selectExpr("doc_id", "text_key", f"concat({forms}) as spans", f"{labelled} as labelled")


def _like_an_identifier() -> Column:
    return (F.length("value") >= 6) & F.col("value").rlike("[0-9]")


def score_patterns(values: DataFrame, min_confidence: float = 0.8, min_seeds: int = 3) -> DataFrame:
    """Labels that introduce personal data, judged by the values that follow them.

    ``values`` has ``label``, ``value`` and ``kind`` (null unless the value is a
    seed). Returns ``label``, ``kind`` (the most frequent one of its trusted
    values), ``seeds`` (how many values were trusted) and ``confidence`` between 0
    and 1. Identifiers behind a pattern are trusted as much as the pattern, and
    count as seeds of other labels. A label is judged before its own values are
    trusted, so it never supports itself. Ends when a round finds no new pattern.
    """
    pairs = stage_table(values.groupBy("label", "value").agg(F.min("kind").alias("kind")), "pattern-values")
    scored = pairs.withColumn("trust", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
    patterns = None
    while True:
        labels = scored.groupBy("label").agg(
            F.mode("kind", True).alias("kind"), F.count("kind").alias("seeds"), (F.sum("trust") / F.count("*")).alias("confidence")
        )
        new = labels.where((F.col("confidence") >= min_confidence) & (F.col("seeds") >= min_seeds))
        if patterns is not None:
            new = new.join(patterns, "label", "left_anti")
        new = stage_table(new, "patterns")
        if not new.take(1):
            return new if patterns is None else patterns
        patterns = new if patterns is None else patterns.unionByName(new)
        found = (
            pairs.where(F.col("kind").isNull() & _like_an_identifier())
            .drop("kind")
            .join(patterns, "label")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        )
        scored = pairs.join(found, "value", "left").select(
            "label",
            F.coalesce("kind", "best.kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("trust"),
        )


def _discovered(marked: DataFrame, min_confidence: float, min_seeds: int) -> DataFrame:
    """Spans of labelled values behind trusted labels, one row per text."""
    document = ["doc_id", "text_key"]
    texts = marked.where("size(labelled) > 0").dropDuplicates(document)
    values = texts.select(*document, F.explode("labelled").alias("item")).selectExpr(
        *document, "item.label", "item.value", "item.end - length(item.value) as start", "item.end"
    )
    forms = texts.select(*document, F.explode("spans").alias("s")).selectExpr(*document, "s.start", "s.end", "s.kind as form")
    # Sorted by where values end and forms start, a form overlaps a value if one before it ends behind the value's start.
    both = values.unionByName(forms, allowMissingColumns=True)
    earlier = Window.partitionBy(*document).orderBy(F.when(F.col("form").isNull(), F.col("end")).otherwise(F.col("start")), F.col("form").isNotNull())
    ends = {kind: F.max(F.when(F.col("form") == kind, F.col("end"))).over(earlier) for kind in range(len(PATTERNS))}
    overlapped = F.coalesce(*(F.when(end > F.col("start"), kind) for kind, end in ends.items()))
    values = both.withColumn("overlapped", overlapped).where("form is null").drop("form").withColumnRenamed("overlapped", "form")
    secret = F.when(F.col("value").rlike(_SEED), KINDS.index("secret"))
    values = values.withColumn("kind", F.coalesce("form", secret))
    trusted = score_patterns(values.select("label", "value", "kind"), min_confidence, min_seeds)
    return (
        values.where(F.col("form").isNull() & _like_an_identifier())
        .drop("kind")
        .join(trusted.select("label", "kind"), "label")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )


def find(docs: DataFrame, min_confidence: float = 0.8, min_seeds: int = 3) -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``base`` (spans of
    fixed form) and ``spans`` (those and the discovered ones). A span has
    ``kind`` (its index in KINDS), ``start`` and ``end`` in code points; they are
    sorted. Discovered spans never overlap those of fixed form. Null and empty
    texts have none; repeated rows give repeated results.
    """
    marked = stage_table(_marked(docs), "private-data")
    found = _discovered(marked, min_confidence, min_seeds)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "more")
    joined = marked.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
    return joined.select("doc_id", "text_key", F.sort_array("spans").alias("base"), F.sort_array(spans).alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    All rows and columns stay. Overlapping spans are replaced as one, named for
    the one that starts first.
    """
    document = ["doc_id", "text_key"]
    found = find(docs.select("doc_id", "text")).where("size(spans) > 0").dropDuplicates(document)
    spans = found.select(*document, F.explode("spans").alias("s")).select(*document, "s.*")
    in_order = Window.partitionBy(*document).orderBy("start", F.desc("end"), "kind")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = spans.withColumn("first", F.when(F.col("start") < covered, 0).otherwise(1))
    parts = parts.withColumn("part", F.sum("first").over(in_order)).groupBy(*document, "part")
    merged = parts.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max(F.when(F.col("first") == 1, F.col("kind"))).alias("kind"))
    found = merged.groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("spans"))

    def between(start: str, end: str) -> str:
        pieces = f"array_join(slice(t.pieces, {start} div {_PIECE} + 1, {end} div {_PIECE} - {start} div {_PIECE} + 1), '')"
        return f"substring({pieces}, {start} % {_PIECE} + 1, {end} - {start})"

    names = ", ".join(f"'<{k}>'" for k in KINDS)
    end_before = "if(i = 0, 0, t.spans[i - 1].end)"
    replaced = f"transform(t.spans, (s, i) -> {between(end_before, 's.start')} || array({names})[s.kind])"
    text = f"struct(regexp_extract_all(docs.text, '(?s).{{1,{_PIECE}}}', 0) as pieces, length(docs.text) as length, found.spans as spans)"
    clean = F.expr(_let("t", text, f"array_join({replaced}, '') || {between('element_at(t.spans, -1).end', 't.length')}"))
    same = F.expr("docs.doc_id <=> found.doc_id and xxhash64(docs.text) = found.text_key")
    text = F.when(F.col("found.spans").isNull(), F.col("docs.text")).otherwise(clean).alias("text")
    joined = docs.alias("docs").join(found.alias("found"), same, "left")
    return joined.select(*(text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))
