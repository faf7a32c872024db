"""Reading the corpus tables and sending this package to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestream.session import ship_package


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, read by Spark wherever it lies."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
