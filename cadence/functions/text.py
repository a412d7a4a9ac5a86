"""Byte-to-text decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Bytes decoded as UTF-8; null when the bytes are null or not valid UTF-8.

    An empty byte string gives the empty text. Nothing is trimmed or normalised.
    """
    return F.try_validate_utf8(data.cast("string"))


def text_or_none(value: Column) -> Column:
    """Text for log messages: a null value is written as ``None``."""
    return F.coalesce(value.cast("string"), F.lit("None"))
