import struct
import zlib

import numpy as np

from cadence.operators import frames as fr
from cadence.sources.logs import LOG_SCHEMA


def _png(pixels: np.ndarray, color: int) -> bytes:
    """A minimal PNG built for the test (filter 0 on every row)."""
    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (fr.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_frame_decode(spark):
    rgb = np.zeros((72, 96, 3), np.uint8)
    rgb[:, :, 0] = 200
    grey = np.full((30, 40), 17, np.uint8)
    rgba = np.full((10, 12, 4), 99, np.uint8)
    good = _png(rgb, 2)
    values = [good, _png(grey, 0), _png(rgba, 6), good[: len(good) // 2], b"", None, b"not an image"]
    rows = [(None, v, "cam", 0, i, None) for i, v in enumerate(values)] + [(None, good, "cam", 0, 0, None)]
    got = {r["offset"]: (r["decodable"], r["width"], r["height"], r["channels"])
           for r in fr.frame_decode(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert got == {0: (True, 96, 72, 3), 1: (True, 40, 30, 1), 2: (True, 12, 10, 4),
                   3: (False, None, None, None), 4: (False, None, None, None),
                   5: (False, None, None, None), 6: (False, None, None, None)}
