"""Session and working-folder helpers shared by batch and streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "cadence", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Event times are UTC, adaptive execution is on so shuffle partition counts
    and skewed joins are re-planned at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               # Checkpoint files of materialized intermediates are removed by
               # Spark once nothing refers to them.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               # Streaming state (record de-duplication, per-user recommender
               # state, window counts) lives in RocksDB on local disk with
               # changelog checkpoints, so it is not bounded by executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs never fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/cadence/{job}/{uuid.uuid4().hex}"


def run_work_dir(spark: SparkSession, work_dir: str | None, job: str) -> str:
    """``work_dir`` when given, else a fresh folder for this run."""
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (like ``--py-files``).

    Needed only when the package is not installed on the executors. The
    package is zipped in memory, written once per session into the shared
    checkpoint folder and registered with ``addPyFile``, which Spark ships to
    every executor.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_cadence_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{checkpoint_root(spark)}/cadence/pyfiles/{uuid.uuid4().hex}/cadence.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._cadence_shipped = True


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back (``checkpoint()``).

    Used where one intermediate result feeds several branches of a plan: the
    branches read the written rows instead of re-running the lineage, and a
    lost executor does not force recomputation from the source.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/cadence/rdd")
    return df.checkpoint(eager=True)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (file listing only, no data read)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def size_shuffles(spark: SparkSession, paths: list[str], target_bytes: int = 256 << 20) -> int:
    """Start shuffles with enough partitions for ``paths`` at ``target_bytes`` each.

    Adaptive execution can only merge small shuffle partitions, never split
    large ones, so the initial count is set from the input size (at least the
    cluster's parallelism); partitions then coalesce towards
    ``target_bytes``. Returns the chosen count.
    """
    parallelism = spark.sparkContext.defaultParallelism
    n = max(parallelism, -(-input_bytes(spark, paths) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return n
