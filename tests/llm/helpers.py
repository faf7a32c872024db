"""Small tables that the tests of the corpus operations build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None], start: int = 0) -> DataFrame:
    """Documents numbered from ``start``, in several partitions, with columns that may clash."""
    rows = [(start + i, t, None, "src", i, "x", 0, "y", 1, "z", 2) for i, t in enumerate(texts)]
    schema = (
        "doc_id long, text string, lang string, source string, n_chars long,"
        " fingerprint string, chunk int, spans string, text_key int, _row string, id int"
    )
    return spark.createDataFrame(rows, schema).repartition(3)
