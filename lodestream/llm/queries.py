"""The corpus operations as jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream.llm import (
    bpe,
    decontaminate,
    language_model,
    lines,
    neighbours,
    private_data,
    quality,
    sharding,
    simhash,
    token_counts,
)
from lodestream.llm.tables import corpus_table


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    ranks = bpe.read_ranks(_rank_file())
    decoded = bpe.decode(bpe.encode(corpus_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = corpus_table(spark, folder, "documents")
    rules = quality.fit_rules(docs, corpus_table(spark, folder, "labels"))
    return quality.judge(docs, rules).select("doc_id", "quality.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(corpus_table(spark, folder, "documents"), shingle=3, bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage or an edited copy of one."""
    return decontaminate.contaminated(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards, phones and secrets in every document."""
    found = private_data.find(corpus_table(spark, folder, "documents"))
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = {i})) as long) n_{kind}")
        for i, kind in enumerate(private_data.KINDS[:4])
    ]
    return found.select(
        "doc_id", *counts, F.sha2(private_data.written("base"), 256).alias("base_sha256"), private_data.written("spans").alias("spans")
    )


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from its nearest labelled neighbours; a quarter of the labels is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = corpus_table(spark, folder, "documents")
    model = neighbours.fit(docs, corpus_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), neighbours.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-tokens and unigram tokens of every document, with piece probabilities learned from all of them."""
    docs, ranks = corpus_table(spark, folder, "documents"), bpe.read_ranks(_rank_file())
    return token_counts.count_tokens(docs, ranks, token_counts.learn_uses(docs, ranks))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it; shards hold equally many documents."""
    placed = sharding.assign_shards(corpus_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = corpus_table(spark, folder, "documents")
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, those that an earlier document holds, and a digest of the rest."""
    reduced = lines.drop_repeated_lines(corpus_table(spark, folder, "documents"), min_chars=10)
    return reduced.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
