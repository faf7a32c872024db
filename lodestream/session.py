"""Session settings and the shared folder for checkpoints and saved state."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for timestamp text, adaptive
# execution for runtime re-planning (partition coalescing, skew splits and
# broadcast conversion behind a measured size), and Arrow for Python steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A repeated key in a JSON object keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "lodestream", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Saved state, stream checkpoints and lineage cuts live there so that any
    executor and a restarted driver can read them. When the session names no
    folder (a local test run), a fresh one is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        root = tempfile.mkdtemp(prefix="lodestream-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Python steps (Protobuf decoding, streaming state functions) run in worker
    processes that import ``lodestream``. On a cluster the package is
    installed on every node (or passed with ``--py-files``); in local mode it
    is zipped once and added with ``addPyFile`` so that workers started from
    any folder can import it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not _is_local(spark):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="lodestream-pkg-")
    zip_path = os.path.join(zip_dir, "lodestream.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


@contextmanager
def staged_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written once as by ``stage_table``; its folder is removed at the end of the block."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


def persist_unpacked(df: DataFrame) -> DataFrame:
    """Persist ``df`` without compressing its columns.

    For rows that are read only once or twice more, compressing takes longer than it saves.
    """
    conf, name = df.sparkSession.conf, "spark.sql.inMemoryColumnarStorage.compressed"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return df.persist()
    finally:
        conf.set(name, before)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and read it back.

    Cuts the lineage where a result feeds several later branches: it is
    computed once, and later readers prune its columns.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    # The schema is known, so reading back needs no inference pass.
    return df.sparkSession.read.schema(df.schema).parquet(path)
