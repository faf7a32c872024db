"""Cleans a corpus and turns it into token ids, in five stages.

Each stage takes the documents that its predecessor kept. Between stages they
are written as Parquet to the shared checkpoint folder, so a stage that fails
can start again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm import bpe, decontaminate, private_data, quality, simhash
from lodestream.llm.tables import corpus_table
from lodestream.session import stage_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the learned quality rules accept."""
    rules = quality.fit_rules(docs, corpus_table(spark, sf_dir, "labels"))
    judged = quality.judge(docs.withColumn("_row", F.struct("*")), rules)
    return judged.where("quality.kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_copies(docs, shingle=3, bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages.

    They are named by a hash of their text, so null and repeated ids do no harm.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = decontaminate.contaminated(texts, corpus_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select("doc_id").distinct()
    return docs.alias("docs").join(leaks.alias("leaks"), F.expr("xxhash64(docs.text) = leaks.doc_id"), "left_anti")


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return private_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
