"""Tables written between the steps of a job, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cadence.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps read the written rows, so a lost executor costs only its own
    tasks, and every reader sees the same rows.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
