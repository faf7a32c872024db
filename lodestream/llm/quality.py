"""Quality rules learned as an ordered decision list over text statistics.

Statistics of whole texts are computed on all documents. From a bounded sample
of labelled ones, sequential covering learns when to reject: it grows a
conjunction of thresholds that best separates low from high quality, prunes it
on rows it has not seen, sets the rows it covers aside, and goes on until no
precise rule is left. The list is applied as one Spark ``CASE`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestream.llm.words import BLOCK, SPACE, hashed_spans, mix, text_buffer, windows

STATISTICS = "n_words n_lines word_chars n_symbols n_capitals n_dup_lines n_repeat_words n_stutters".split()
REPEAT_WINDOW = 8

_LINE_FEED, _SYMBOL, _CAPITAL, _CONTINUED = np.zeros((4, 256), dtype=bool)
_LINE_FEED[10] = True
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True
_CONTINUED[0x80:0xC0] = True

#: What rules compare with thresholds.
FEATURES = {
    "words": "n_words",
    "word_length": "coalesce(try_divide(word_chars, n_words), 0d)",
    "symbol_share": "coalesce(try_divide(n_symbols, word_chars), 0d)",
    "capital_share": "coalesce(try_divide(n_capitals, word_chars), 0d)",
    "repeated_line_share": "coalesce(try_divide(n_dup_lines, n_lines), 0d)",
    "repeated_word_share": "coalesce(try_divide(n_repeat_words, n_words), 0d)",
    "stutter_share": "coalesce(try_divide(n_stutters, n_words), 0d)",
}

#: Texts that are rejected whatever the learned rules say.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def _per_text(marked: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``values`` of each text are marked in a table, counted block by block."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    for lo in range(0, len(values), BLOCK):
        running = np.concatenate([[0], np.cumsum(marked[values[lo : lo + BLOCK]])])
        a, b = np.searchsorted(offsets, lo, side="right") - 1, np.searchsorted(offsets, lo + len(running) - 1)
        counts[a:b] += np.diff(running[np.clip(offsets[a : b + 1] - lo, 0, len(running) - 1)])
    return counts


def _in_repeats(words: np.ndarray, own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words in runs of REPEAT_WINDOW words that stand twice or more in their text.

    ``own`` has a random number for each text. Runs are compared in parts of
    bounded size, chosen by their hash.
    """
    inside = np.zeros(len(words), bool)
    runs, at, run_first = windows(words, first, REPEAT_WINDOW)
    if len(first) > 2:
        runs = runs ^ np.repeat(own, np.diff(run_first))
    parts = np.uint64(len(runs) // (4 * BLOCK) + 1)
    for part in range(int(parts)):
        chosen = np.flatnonzero(runs % parts == part) if parts > 1 else slice(None)
        keys = runs[chosen]
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            starts = at[chosen][np.isin(keys, twice)]
            for k in range(REPEAT_WINDOW):
                inside[starts + k] = True
    return inside


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """The STATISTICS of each text in a string column (null: as empty).

    ``n_stutters`` counts the words that repeat the word right before them.
    """
    data, offsets = text_buffer(column)
    texts = np.arange(len(offsets) - 1)
    own = mix(texts.astype(np.uint64) + np.uint64(1))
    words, starts, _, first = hashed_spans(data, offsets, fold=False)
    lines, begin, end, line_first = hashed_spans(data, offsets, fold=False, gap=_LINE_FEED)

    filled = np.searchsorted(starts, begin) < np.searchsorted(starts, end)
    line_text = np.repeat(texts, np.diff(line_first))[filled]
    keys = lines[filled] ^ own[line_text]
    n_lines = np.bincount(line_text, minlength=len(texts))
    n_distinct = np.bincount(line_text[np.unique(keys, return_index=True)[1]], minlength=len(texts))

    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    stutters = np.searchsorted(first, again, side="right") - 1
    stutters = stutters[first[stutters] < again]
    return {
        "n_words": np.diff(first),
        "n_lines": n_lines,
        "word_chars": _per_text(~(SPACE | _CONTINUED), data, offsets),
        "n_symbols": _per_text(_SYMBOL, data, offsets),
        "n_capitals": _per_text(_CAPITAL, data, offsets),
        "n_dup_lines": n_lines - n_distinct,
        "n_repeat_words": _per_text(np.array([0, 1]), _in_repeats(words, own, first).view(np.uint8), first),
        "n_stutters": np.bincount(stutters, minlength=len(texts)),
    }


def _statistics_udf():
    kind = "struct<" + ", ".join(f"{name}: long" for name in STATISTICS) + ">"

    @F.arrow_udf(kind)
    def statistics(texts: pa.Array) -> pa.Array:
        parts = [text_statistics(texts.slice(i, 1024)) for i in range(0, max(len(texts), 1), 1024)]
        columns = [np.concatenate([p[name] for p in parts]).astype(np.int64) for name in STATISTICS]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], STATISTICS)

    # Marked so that a later filter on the result does not compute it twice.
    return statistics.asNondeterministic()


@dataclass(frozen=True)
class Condition:
    """``feature >= value`` or, for ``above`` false, ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] >= self.value if self.above else rows[self.feature] <= self.value

    def column(self) -> Column:
        feature = F.expr(FEATURES[self.feature])
        return feature >= self.value if self.above else feature <= self.value


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, bool)
    for condition in rule:
        inside &= condition.covers(rows)
    return inside


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain over the rows still covered."""
    base = np.log2(bad.mean())
    best, gain = None, 1e-9
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        ordered, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(ordered[1:] > ordered[:-1])
        for above in (False, True):
            p = hits[-1] - hits[cut] if above else hits[cut]
            n = len(ordered) - cut - 1 if above else cut + 1
            gains = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - base), 0)
            if len(gains) and gains.max() > gain:
                k = cut[int(gains.argmax())]
                best, gain = Condition(name, above, float((ordered[k] + ordered[k + 1]) / 2)), float(gains.max())
    return best


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        condition = _best_condition({k: v[inside] for k, v in rows.items()}, bad[inside])
        if condition is None:
            break
        rule += (condition,)
        inside &= condition.covers(rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.9, max_conditions: int = 4
) -> list[Rule]:
    """Ordered conjunctions that reject low-quality rows, by sequential covering.

    Every third row is kept for pruning: a rule is cut back to the length that
    does best on those, and the search ends when a rule does not reach
    ``min_precision`` there. Without both classes there are no rules.
    """
    held = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while bad[left & ~held].any() and not bad[left & ~held].all():
        grow, prune = left & ~held, left & held
        grown = _grow({k: v[grow] for k, v in rows.items()}, bad[grow], max_conditions)
        seen, truth = {k: v[prune] for k, v in rows.items()}, bad[prune]

        def worth(rule: Rule) -> float:
            inside = _covered(rule, seen, len(truth))
            return (2 * truth[inside].sum() - inside.sum()) / max(inside.sum(), 1)

        rule = max((grown[:k] for k in range(1, len(grown) + 1)), key=worth, default=())
        if not rule or (worth(rule) + 1) / 2 < min_precision or not _covered(rule, seen, len(truth)).any():
            break
        rules.append(rule)
        left &= ~_covered(rule, rows, len(bad))
    return rules


def accepted(rules: list[Rule]) -> Column:
    """The rules as one ordered condition over STATISTICS: false at the first rule that holds."""
    verdict = F
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        verdict = verdict.when(holds, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``text_statistics`` for each whole text."""
    return docs.withColumn("text_statistics", _statistics_udf()(F.col("text")))


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> list[Rule]:
    """Learn rules from at most ``max_labels`` labelled documents, picked by a hash of their id.

    Documents that fail the base checks are left out: the rules are only asked
    about the others.
    """
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    rows = (
        with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
        .select("doc_id", "quality", "text_statistics.*")
        .where(f"not ({BASE_FAILED})")
        .selectExpr("doc_id", "quality", *(f"cast({e} as double) {name}" for name, e in FEATURES.items()))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
        .toPandas()
    )
    return learn_rules({name: rows[name].to_numpy() for name in FEATURES}, (rows["quality"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with the struct column ``quality``: STATISTICS, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 20 words and those with over 30 % of their
    words in repeated 8-word runs; ``kept`` is false for them and for texts that
    a rule rejects. Null and empty texts have no words, so they fail. All rows
    and columns stay; a column already named ``quality`` is replaced.
    """
    statistics = with_statistics(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", F.col("_row.text").alias("text")))
    flat = statistics.select("_row", "text_statistics.*").withColumn("base_failed", F.expr(BASE_FAILED))
    flat = flat.withColumn("kept", ~F.col("base_failed") & accepted(rules))
    verdict = F.struct(*STATISTICS, "base_failed", "kept").alias("quality")
    return flat.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c != "quality"), verdict)
