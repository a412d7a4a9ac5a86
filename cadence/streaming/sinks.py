"""A table written one micro-batch at a time, safe to retry and to read while running.

Each batch goes to its own folder ``<path>/batch_id=<n>`` (overwritten if a
failed attempt left files), and only after the write succeeds is ``n``
appended to ``<path>/_commits``. Readers take committed batches only, so they
see the table before or after a batch, never half of one. A batch already
committed is skipped on retry, which makes ``foreachBatch`` writers
idempotent. Readers:

* ``appended()`` – every committed row (append-mode outputs);
* ``latest_batch()`` – the rows of the last committed batch (complete mode);
* ``latest_per_key(keys)`` – the newest row per key across batches (update
  mode and upserts). A base snapshot can be written as batch ``-1``.

``compact(keys, batch_id)`` writes the newest row per key as a new base
batch; readers then skip every batch before the newest base, so reading the
store costs one snapshot plus the batches since, not the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.operators.metrics import latest_per_key


COMPACT_EVERY = 100  # micro-batches between two compactions of a keyed table


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # -------------------------------------------------------------- writing
    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def committed_ids(self) -> DataFrame:
        if not self._exists(self._commits_path()):
            return self.spark.createDataFrame([], "batch_id long")
        return self.spark.read.parquet(self._commits_path()).select("batch_id").distinct()

    def newest_id(self) -> int | None:
        """Id of the newest committed batch, if any."""
        return self.committed_ids().agg(F.max("batch_id")).first()[0]

    def is_committed(self, batch_id: int) -> bool:
        return self.committed_ids().where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.is_committed(batch_id):
            return
        if self.schema is None:
            self.schema = df.schema
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")
        (self.spark.createDataFrame([(int(batch_id),)], "batch_id long")
         .write.mode("append").parquet(self._commits_path()))

    def writer(self, views: dict[str, Callable[[BatchTable], DataFrame]] | None = None,
               keys: list[str] | None = None, compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing each micro-batch into this table.

        Every entry of ``views`` is a temporary view of the table's session
        from now on, with what its function reads from the table, and is
        renewed after every batch. With ``keys``, only the newest row per key
        counts: micro-batch ``b`` becomes batch ``2b``, and every
        ``compact_every`` micro-batches the table is compacted into ``2b + 1``.
        """
        def publish() -> None:
            for name, read in (views or {}).items():
                read(self).createOrReplaceTempView(name)

        def _write(df: DataFrame, batch_id: int) -> None:
            self.write(df, 2 * batch_id if keys else batch_id)
            if keys and batch_id % compact_every == compact_every - 1:
                self.compact(keys, 2 * batch_id + 1)
            publish()

        publish()
        return _write

    # -------------------------------------------------------------- reading
    def _bases_path(self) -> str:
        return f"{self.path}/_bases"

    def newest_base(self) -> int | None:
        """Batch id of the newest committed compaction, if any."""
        if not self._exists(self._bases_path()):
            return None
        bases = self.spark.read.parquet(self._bases_path())
        committed = bases.join(self.committed_ids(), "batch_id", "left_semi")
        row = committed.agg(F.max("batch_id")).first()
        return None if row is None or row[0] is None else int(row[0])

    def compact(self, keys: list[str], batch_id: int) -> None:
        """Write the newest row per key as base batch ``batch_id`` (after all earlier ones)."""
        snapshot = self.latest_per_key(keys)
        if not self.is_committed(batch_id):
            (self.spark.createDataFrame([(int(batch_id),)], "batch_id long")
             .write.mode("append").parquet(self._bases_path()))
        self.write(snapshot, batch_id)

    def appended(self) -> DataFrame:
        """All committed rows since the newest base, with their ``batch_id``."""
        ids = self.committed_ids()
        base = self.newest_base()
        if base is not None:
            ids = ids.where(F.col("batch_id") >= F.lit(base))
        # Only a table without any commit is empty; a failed read must surface.
        if self.schema is not None and not self._exists(self._commits_path()):
            return self.spark.createDataFrame([], self.schema).withColumn("batch_id", F.lit(0).cast("long"))
        data = self.spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
        data = data.withColumn("batch_id", F.col("batch_id").cast("long"))
        return data.join(F.broadcast(ids), "batch_id", "left_semi")

    def latest_batch(self) -> DataFrame:
        """Rows of the newest committed batch (the whole result in complete mode); reads only its folder."""
        last = self.newest_id()
        if last is None:
            return self.appended().drop("batch_id")
        return self.spark.read.parquet(f"{self.path}/batch_id={last}")

    def latest_per_key(self, keys: list[str]) -> DataFrame:
        """Newest committed row per key (later batches win)."""
        return latest_per_key(self.appended(), keys, ["batch_id"]).drop("batch_id")
