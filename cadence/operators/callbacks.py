"""User code called on each decoded record, without stopping on a bad one.

``apply_per_record`` runs a Python function on every record's decoded JSON
payload inside Arrow-batched ``mapInPandas`` tasks, so the work is spread over
the log's partitions. A record whose payload does not parse, or for which the
function raises, gives a row with ``error`` set instead of failing the job;
those rows can be routed to a quarantine table and replayed. The log may also
be a stream.
"""

from __future__ import annotations

import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.logs import distinct_records


def song_line(event: dict) -> str:
    """``<song> by <artist>`` of a listen event; fails unless both are text."""
    return event["song"] + " by " + event["artist"]


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def apply_per_record(log: DataFrame, fn: Callable[[dict], object], distinct: bool = True) -> DataFrame:
    """``partition, offset, result, error`` per record; ``result`` is ``fn``'s value as text."""
    from cadence.session import ship_package
    ship_package(log.sparkSession)
    recs = distinct_records(log) if distinct else log
    recs = recs.select("partition", "offset", F.col("value"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results, errors = [], []
            for value in pdf["value"].tolist():
                try:
                    payload = json.loads(bytes(value).decode("utf-8"), parse_constant=_refuse)
                    out = fn(payload)
                    text = None if out is None else str(out)
                    (text or "").encode()  # half of a surrogate pair cannot be stored
                    results.append(text)
                    errors.append(None)
                except Exception as exc:
                    results.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"partition": pdf["partition"], "offset": pdf["offset"],
                                "result": results, "error": errors})

    return recs.mapInPandas(run, "partition int, offset bigint, result string, error string")
