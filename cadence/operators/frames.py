"""Camera frames: decoding check and image size.

A frame decodes when it is a complete PNG image: the signature, a header,
chunks whose checksums match, an end chunk, and image data that inflates to
exactly the size the header announces with valid row filters. The check runs
in an Arrow-batched pandas UDF (one call per batch of frames); the work is
spread over the frames' partitions like any projection.
"""

from __future__ import annotations

import struct
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, StructField, StructType

from cadence.sources.logs import distinct_records

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type (grey, RGB, palette, grey+alpha, RGBA).
PNG_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
# Adam7 interlace passes as (x start, y start, x step, y step).
ADAM7 = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]

FRAME_INFO = StructType([
    StructField("decodable", BooleanType()),
    StructField("width", IntegerType()),
    StructField("height", IntegerType()),
    StructField("channels", IntegerType()),
])


def _row_bytes(width: int, channels: int, depth: int) -> int:
    return (width * channels * depth + 7) // 8


def png_info(data: bytes | None) -> tuple[bool, int | None, int | None, int | None]:
    """``(decodable, width, height, channels)`` of a PNG byte string."""
    bad = (False, None, None, None)
    if not data or not data.startswith(PNG_SIGNATURE):
        return bad
    pos, header, idat, ended = 8, None, [], False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            return bad
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(kind + body) != struct.unpack(">I", data[end - 4:end])[0]:
            return bad
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body[:13]) if length >= 13 else None
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if not ended or header is None or not idat:
        return bad
    width, height, depth, color, _comp, _filt, interlace = header
    channels = PNG_CHANNELS.get(color)
    if channels is None or width == 0 or height == 0:
        return bad
    passes = ([(width, height)] if interlace == 0 else
              [((width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy) for x0, y0, dx, dy in ADAM7])
    try:
        inflater = zlib.decompressobj()
        raw = inflater.decompress(b"".join(idat))
    except zlib.error:
        return bad
    if not inflater.eof:
        return bad
    pos = 0
    for w, h in passes:
        if w == 0 or h == 0:
            continue
        stride = 1 + _row_bytes(w, channels, depth)
        for _ in range(h):
            if pos >= len(raw) or raw[pos] > 4:
                return bad
            pos += stride
    if pos != len(raw):
        return bad
    return True, width, height, 1 if color == 0 else (3 if color == 3 else channels)


@F.pandas_udf(FRAME_INFO)
def frame_info(values: pd.Series) -> pd.DataFrame:
    rows = [png_info(None if v is None else bytes(v)) for v in values]
    return pd.DataFrame(rows, columns=["decodable", "width", "height", "channels"]).astype(
        {"decodable": bool, "width": "Int32", "height": "Int32", "channels": "Int32"})


def frame_decode(frames: DataFrame) -> DataFrame:
    """Per distinct frame record: whether it decodes, and its width, height and channels."""
    recs = distinct_records(frames).select("partition", "offset", frame_info(F.col("value")).alias("i"))
    return recs.select("partition", "offset", "i.decodable", "i.width", "i.height", "i.channels")


def undecodable_frames(frames: DataFrame) -> DataFrame:
    """Frame records set aside because they do not decode."""
    info = frame_decode(frames).where(~F.col("decodable")).select("partition", "offset")
    return distinct_records(frames).join(info, ["partition", "offset"], "left_semi")
