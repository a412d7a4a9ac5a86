"""Broker record logs: batch and streaming readers and record-level selections.

A log row carries the broker's columns ``key, value, topic, partition, offset,
timestamp``; ``(topic, partition, offset)`` names one record. Landing can write
a record twice as identical rows, so every reader here can reduce the log to
one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The broker's record columns, in order.
LOG_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]


def table_path(data_dir: str, table: str) -> str:
    """Path of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def log_paths(source: str, table: str | None = None) -> str:
    """Pattern of the files or folders of ``source`` that hold a log; ``table`` is their name or a glob.

    Braces make a plain name a pattern too: a stream then accepts a single file
    as well as a folder of files, and looks for new ones at every trigger.
    """
    return f"{source.rstrip('/')}/{{{table}}}" if table else source


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(data_dir, table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Batch read of a stored record log with the broker's columns."""
    return read_table(spark, data_dir, table).select(*LOG_COLUMNS)


def distinct_records(log: DataFrame, record_id: list[str] | None = None) -> DataFrame:
    """One row per record: copies landed twice share ``(topic, partition, offset)``.

    Implemented as a keyed aggregate, so duplicates are dropped map-side before
    the shuffle and, when the caller projects only a few columns afterwards,
    Catalyst prunes the rest before the exchange.
    """
    return log.dropDuplicates(record_id or RECORD_ID)


def read_log_stream(spark: SparkSession, source: str, table: str | None = None, *,
                    fmt: str = "parquet", starting: str = "earliest",
                    options: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a record log.

    ``fmt="kafka"``: ``source`` is the bootstrap endpoint and ``table`` the
    topic; ``options`` carries ``kafka.*`` security settings (for example SASL
    credentials). ``starting`` is ``earliest`` or ``latest``, and the stream
    fails when records were lost between runs (``failOnDataLoss``).

    Any file format: ``source`` is a folder of landed log files, ``table`` an
    optional name or glob of files or folders in it, such as
    ``listen_log.parquet``; of a folder all files are read. New files are
    picked up as they land and every record is read from the earliest one;
    for ``latest`` semantics apply :func:`after_positions` with positions saved
    by :func:`save_start_positions` on the first run.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", table)
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", "true"))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(*LOG_COLUMNS)
    reader = spark.readStream.format(fmt).schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(log_paths(source, table)).select(*LOG_COLUMNS)


def save_start_positions(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """End offset of every partition, saved once at ``path`` and reused later.

    The first run of a reader records where each partition ends; a restart
    reads the saved positions, so "start at the latest record" keeps meaning
    the moment the reader was first started. One row per topic partition.
    """
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        # No finished write yet: this is the reader's first run. A read that
        # fails later surfaces and leaves the saved positions as they are.
        (log.groupBy("topic", "partition").agg(F.max("offset").alias("start_offset"))
         .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path)


def after_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records that arrived after ``positions`` (new partitions count in full).

    ``positions`` has one row per topic partition, so it is broadcast; the
    stream itself is never shuffled by this filter.
    """
    joined = log.join(F.broadcast(positions), ["topic", "partition"], "left")
    return (joined.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset")))
            .select(*LOG_COLUMNS))


def offset_replay(log: DataFrame, partition: int, offset: int) -> DataFrame:
    """Records of one partition at or after ``offset``, unchanged.

    On a stored log the predicate is pushed to the scan; on a broker use
    ``assign`` with JSON ``startingOffsets`` instead.
    """
    return distinct_records(
        log.where((F.col("partition") == F.lit(partition)) & (F.col("offset") >= F.lit(offset))))


def kafka_replay_options(topic: str, partition: int, offset: int) -> dict[str, str]:
    """Options that make a broker reader start one partition at ``offset``."""
    import json
    return {"assign": json.dumps({topic: [partition]}),
            "startingOffsets": json.dumps({topic: {str(partition): offset}})}


def topic_preview(log: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct records of a log, for inspection (which ones is open).

    Reads only a prefix of the log: the first ``k`` rows are de-duplicated and
    ``k`` grows (x4) only while copies leave fewer than ``n`` distinct records,
    so a preview of a huge log scans a few rows instead of shuffling all. An
    unordered limit may pick other rows when it runs again, so the records
    found are returned as they are.
    """
    k = max(n, 1)
    while True:
        head = distinct_records(log.limit(k)).limit(n).toArrow()
        if head.num_rows >= n or log.limit(k + 1).count() <= k:
            return log.sparkSession.createDataFrame(head, log.schema)
        k *= 4


def keyed_json_records(df: DataFrame, key: Column, fields: list[str],
                       keep: list[str] | None = None) -> DataFrame:
    """Rows as broker records: ``key`` as UTF-8 bytes, value the JSON of ``fields``.

    Null fields are written out as JSON null, and field order is kept.
    ``keep`` columns are carried in front (for example the source position).
    """
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return df.select(*(keep or []), key.cast("string").cast("binary").alias("key"),
                     value.cast("binary").alias("value"))


def unkeyed_records(df: DataFrame, value: Column, keep: list[str] | None = None) -> DataFrame:
    """Rows as broker records with a binary ``value`` and no key (spread over partitions)."""
    return df.select(*(keep or []), F.lit(None).cast("binary").alias("key"),
                     value.cast("binary").alias("value"))


def ordered_by_key(records: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Records grouped by ``key`` into writer tasks and sorted within each key by ``order``.

    A producer task then sends each key's records in order; the broker puts
    one key in one topic partition, so consumers see them in that order.
    """
    n = partitions or int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return records.repartition(n, "key").sortWithinPartitions("key", *order)


def write_kafka(records: DataFrame, bootstrap: str, topic: str,
                options: dict[str, str] | None = None) -> None:
    """Publish ``key``/``value`` rows to a topic, acknowledged by all replicas.

    A record's partition is chosen by the broker from its key, so all records
    of one key land in one partition in the order given.
    """
    writer = (records.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("topic", topic)
              .option("kafka.acks", "all"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
