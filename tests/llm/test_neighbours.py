import random

import pyarrow as pa
from pyspark.sql import functions as F

from lodestream.llm import neighbours
from tests.llm.helpers import documents


def test_held_out_accuracy(spark):
    rng = random.Random(12)
    texts, labels = [None, ""], [1, 1]
    for i in range(300):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(60)]
        bad = i % 3
        text = {0: " ".join(words), 1: " ".join(w.upper() + "!!" for w in words), 2: " ".join(w for w in words[:8] for _ in range(9))}[bad]
        texts.append(text)
        labels.append(int(bad == 0))
    docs = documents(spark, texts)
    rows = spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")
    model = neighbours.fit(docs, rows.where("doc_id % 2 = 0"), neighbours=7)
    scored = docs.select("doc_id", neighbours.quality_score(model).alias("score")).where("doc_id % 2 = 1 and doc_id > 1").collect()
    assert sum((r.score >= 0.7) == (labels[r.doc_id] == 1) for r in scored) / len(scored) > 0.97
    edge = docs.where("doc_id < 2").select(neighbours.quality_score(model).alias("score")).collect()
    assert edge[0].score == edge[1].score and 0 <= edge[0].score <= 1


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, ["a b c"])
    model = neighbours.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(neighbours.quality_score(model).alias("s")).first().s == 0.5
    assert docs.where(F.lit(False)).select(neighbours.quality_score(model)).count() == 0


def test_votes_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eta"], k=rng.randrange(1, 30))) for _ in range(80)]
    docs = documents(spark, [*texts, texts[0], None, "", "é" * 40])
    labels = spark.createDataFrame([(i, i % 3 // 2) for i in range(40)], "doc_id long, quality int")
    model = neighbours.fit(docs, labels, dimensions=8, neighbours=5)

    def plain(text: str | None) -> float:
        [place] = model.embed(neighbours.term_counts(pa.array([text], pa.string()))).astype(float)
        cosines = [sum(a * b for a, b in zip(place, vector)) for vector in model.vectors.astype(float)]
        votes = sorted(zip(cosines, model.labels), reverse=True)[:5]
        weights = [max(cosine, 1e-6) ** 4 for cosine, _ in votes]
        return sum(w * label for w, (_, label) in zip(weights, votes)) / sum(weights)

    for row in docs.select("text", neighbours.quality_score(model).alias("score")).collect():
        if "a" in (row.text or ""):
            assert abs(row.score - plain(row.text)) < 1e-3
        else:  # near to no labelled text: all are equally far, and any of them may vote
            assert 0 <= row.score <= 1
