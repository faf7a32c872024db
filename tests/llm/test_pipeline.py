"""The pipeline on small documents: every stage's decisions take effect."""

import random

import corpus_pipeline
from tests.llm.helpers import documents


def test_stages_drop_redact_and_encode(spark, tmp_path):
    rng = random.Random(21)

    def text(n: int = 80) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    clean = [text() for _ in range(60)]
    passage = text(30)
    texts = [" ".join(t) for t in clean]
    texts += [" ".join(t).upper() for t in clean[:5]]  # copies in other case
    texts += [" ".join([*text(), *passage, *text()]), "too short", None]
    texts += [" ".join(f"{w}$$$" for w in text()) for _ in range(40)]
    # A made-up address for the test.
    texts += [" ".join([*text(), "someone@mail.example.org"])]
    docs = documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int("$$$" not in t)) for i, t in enumerate(texts) if t and i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == columns, name
    rows = {r.doc_id: r.text for r in kept.collect()}
    assert set(rows) == {*range(60), len(texts) - 1}
    assert rows[len(texts) - 1].endswith(" <email>") and rows[3] == texts[3]
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert encoded.keys() == rows.keys() and min(encoded.values()) > 80


def test_leaks_go_whatever_their_id(spark, tmp_path):
    passage = " ".join(f"p{i}" for i in range(30))
    docs = spark.createDataFrame([(None, f"x {passage} y"), (1, passage), (1, "clean text"), (None, None)], "doc_id long, text string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(kept.collect(), key=str) == [(1, "clean text"), (None, None)]
