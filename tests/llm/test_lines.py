"""Line removal against a plain pass over the same texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from lodestream.llm.lines import BLANKS, drop_repeated_lines, keep_bitmaps
from tests.llm.helpers import documents


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def found(df) -> dict[int, tuple[str, int, int]]:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def odd_texts() -> list[str | None]:
    pick = random.Random(5)
    pool = ["A line that many texts share", " a LINE that many texts share\t", "short", "", "École fermée", "école fermée",
            "ÉCOLE FERMÉE", "exactly 10", "nine char", "\x0bpadded with feeds\x0c\r", "padded with feeds", " no blank at the ends "]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randrange(1, 9))) for _ in range(60)]
    return [*texts, None, "", "\n", "one of a kind, told once", pool[0] * 500]


def test_equals_a_plain_pass(spark):
    texts = odd_texts()
    assert found(drop_repeated_lines(documents(spark, texts))) == plain(dict(enumerate(texts)))


def test_long_text_loses_scattered_lines(spark):
    lines = [f"line number {i} of a long text" for i in range(50_000)]
    texts = ["\n".join(lines[7::1000]), "\n".join(lines), "\n".join(lines[-3:] * 2)]
    assert found(drop_repeated_lines(documents(spark, texts))) == plain(dict(enumerate(texts)))


def test_frequent_lines_take_the_other_way_with_the_same_result(spark):
    docs = documents(spark, odd_texts())
    usual = {r.doc_id: r.keep for r in keep_bitmaps(docs).collect()}
    assert usual == {r.doc_id: r.keep for r in keep_bitmaps(docs, rows_per_line=1, sampled=0.9).collect()}


def test_repeated_rows_and_missing_ids(spark):
    text = "a line with some words\nanother line with words"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (9, text), (None, "only here, no id")], "doc_id long, text string")
    rows = Counter((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect())
    assert rows == {(4, text): 2, (None, ""): 1, (9, ""): 1, (None, "only here, no id"): 1}


@pytest.mark.parametrize("schema", ["doc_id long, text string", "doc_id int, text string, keep int, position string"])
def test_empty_table(spark, schema):
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []
