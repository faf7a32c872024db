import random
import re

import numpy as np
from pyspark.sql import functions as F

from lodestream.llm import quality
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    return {
        "n_words": len(words),
        "n_lines": len(lines),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_capitals": sum("A" <= c <= "Z" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
    }


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", "\n \n", "a\na\n a\na\r", "é ü x\x1cy \x85  ", "w " * 50, "<b>#|$%&*</b>" * 3]
    texts += [" ".join(rng.choices(["ab", "C", "dé\n", "\n"], k=rng.randrange(90))) for _ in range(60)]
    rows = quality.judge(documents(spark, texts), []).select("doc_id", "quality.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_statistics(texts[r.doc_id])
        assert {k: r[k] for k in want} == want
        failed = r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words
        assert (r.base_failed, r.kept) == (failed, not failed)


def test_rules_separate_and_stay_general():
    rng = np.random.default_rng(0)
    rows = {name: rng.random(3000) for name in quality.FEATURES}
    bad = (rows["symbol_share"] > 0.8) | ((rows["capital_share"] > 0.7) & (rows["words"] < 0.5))
    rules = quality.learn_rules(rows, bad)
    caught = np.zeros(3000, bool)
    for rule in rules:
        caught |= quality._covered(rule, rows, 3000)
    assert (caught == bad).mean() > 0.97
    assert quality.learn_rules(rows, np.zeros(3000, bool)) == []
    assert quality.learn_rules(rows, rng.random(3000) < 0.5) == []


def test_learned_list_keeps_other_columns_and_rejects_marked_up_text(spark):
    rng = random.Random(3)
    plain = [" ".join(f"w{rng.randrange(999)}" for _ in range(60)) for _ in range(80)]
    marked = [t.replace(" ", "$$$ ") for t in plain[:40]]
    docs = documents(spark, plain + marked).withColumn("quality", F.lit("other"))
    labels = docs.select("doc_id", (F.col("doc_id") < 80).cast("int").alias("quality"))
    judged = quality.judge(docs, quality.fit_rules(docs, labels))
    assert judged.columns[:-1] == [c for c in docs.columns if c != "quality"]
    assert {r.doc_id for r in judged.where("quality.kept").collect()} == set(range(80))


def test_good_short_texts_do_not_keep_rules_from_being_learned(spark):
    rng = random.Random(4)
    plain = [" ".join(f"w{rng.randrange(999)}" for _ in range(60)) for _ in range(80)]
    marked = [t.replace(" ", "$$$ ") for t in plain[:20]]
    short = ["few words here"] * 60
    docs = documents(spark, plain + marked + short)
    labels = docs.select("doc_id", (~F.col("doc_id").between(80, 99) & (F.col("doc_id") < 130)).cast("int").alias("quality"))
    judged = quality.judge(docs, quality.fit_rules(docs, labels))
    assert {r.doc_id for r in judged.where("quality.kept").collect()} == set(range(80))


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, ["a b"])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_rules(docs, labels) == []
    assert quality.judge(docs.where("false"), []).count() == 0
