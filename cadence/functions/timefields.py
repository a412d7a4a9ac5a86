"""Event-time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}


def event_time(epoch: Column, unit: str = "s") -> Column:
    """Epoch number → UTC timestamp; ``unit`` is ``s`` (default), ``ms`` or ``us``."""
    try:
        return _UNITS[unit](epoch)
    except KeyError:
        raise ValueError(f"unknown epoch unit {unit!r}; use one of {sorted(_UNITS)}") from None


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 text in UTC with microseconds, e.g. 2025-03-03T01:02:03.000004+00:00."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
