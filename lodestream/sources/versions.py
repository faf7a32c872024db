"""Versioned table folders, and the folder checks jobs rely on.

A versioned table is a folder of immutable versions ``v0000000001``,
``v0000000002``, ...; a job reads the latest version and writes its result as
the next one. Writing never replaces data in place, so a failed job leaves the
previous version intact and a reader never sees a half-written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    """The Hadoop path and filesystem for ``path`` (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (on any Hadoop-compatible filesystem)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def children(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (empty when missing)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    names = [
        n
        for n in children(spark, root)
        if n.startswith(VERSION_PREFIX) and n[1:].isdigit() and committed(spark, os.path.join(root, n))
    ]
    return [os.path.join(root, n) for n in sorted(names)]


def latest(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return found[-1] if found else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    path = latest(spark, root)
    return spark.read.parquet(path) if path else None


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless that was done before.

    The files are written to a hidden folder beside it, which takes the name
    ``path`` when it is complete. A stopped write leaves ``path`` free for the
    next attempt; a half-written folder found under that name is set aside.
    """
    spark = df.sparkSession
    if committed(spark, path):
        return
    parent = os.path.dirname(path.rstrip("/"))
    part = os.path.join(parent, f"_writing-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(part)
    target, fs = _fs(spark, path)
    if fs.exists(target):
        fs.rename(target, _fs(spark, os.path.join(parent, f"_incomplete-{uuid.uuid4().hex}"))[0])
    if not fs.rename(_fs(spark, part)[0], target):
        raise OSError(f"could not name the finished write {path}")


def without_dictionary(*columns: str) -> dict[str, str]:
    """Parquet options for columns whose values hardly repeat: building a dictionary for them is wasted."""
    return {f"parquet.enable.dictionary#{c}": "false" for c in columns}


def write_split_once(df: DataFrame, column: str, paths: dict[str, str], root: str, **options: str) -> None:
    """Write the rows of each value of ``column`` to its path, unless that was done before.

    One pass writes all of them to a hidden folder under ``root``, so ``df`` is computed
    once and nothing is cached. As in ``write_once``, a finished part then takes its name.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    if all(committed(spark, path) for path in paths.values()):
        return
    part = os.path.join(root, f"_writing-{uuid.uuid4().hex}")
    # Rows are sorted by their part before they are written, which is fastest by a number.
    number = F.array_position(F.array(*map(F.lit, paths)), F.col(column)).cast("int")
    rows = df.withColumn("_part", number).drop(column)
    rows.write.mode("errorifexists").options(**options).partitionBy("_part").parquet(part)
    for i, path in enumerate(paths.values(), 1):
        done, fs = _fs(spark, os.path.join(part, f"_part={i}"))
        if committed(spark, path):
            continue
        if not fs.exists(done):
            write_once(spark.createDataFrame([], df.drop(column).schema), path)
            continue
        fs.create(_fs(spark, os.path.join(part, f"_part={i}", "_SUCCESS"))[0]).close()
        target = _fs(spark, path)[0]
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            fs.rename(target, _fs(spark, os.path.join(os.path.dirname(path), f"_incomplete-{uuid.uuid4().hex}"))[0])
        if not fs.rename(done, target):
            raise OSError(f"could not name the finished write {path}")
    own, fs = _fs(spark, part)
    fs.delete(own, True)


def planned(spark: SparkSession, root: str, run: int, **bounds: int) -> dict[str, int]:
    """The bounds of a run, as its first attempt saved them.

    A job that writes several outputs saves how far it will read before it
    writes any. Started again after a stop, it reads just as far and so makes
    the same outputs, of which ``write_once`` skips the finished ones.
    """
    path = os.path.join(root, "planned", f"run={run}")
    write_once(spark.createDataFrame([tuple(bounds.values())], ", ".join(f"{name} bigint" for name in bounds)), path)
    return spark.read.parquet(path).first().asDict()


def stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of a table: differs after an append."""
    p, fs = _fs(spark, path)
    content = fs.getContentSummary(p)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(p).getModificationTime()


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    spark = df.sparkSession
    found = versions(spark, root)
    number = int(os.path.basename(found[-1])[1:]) + 1 if found else 1
    path = os.path.join(root, f"{VERSION_PREFIX}{number:010d}")
    write_once(df, path)
    return path
