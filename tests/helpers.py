"""Small builders for test inputs."""

from __future__ import annotations

import io
import os
import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retailflow.sources.tables import SCHEMAS


def frame(spark, name: str, rows: list[tuple]):
    """A DataFrame with the declared schema of raw table ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write made-up raw tables as ``<folder>/<name>.parquet`` and return folder."""
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def png_bytes(pixels: np.ndarray) -> bytes:
    """Encode a uint8 array (H, W), (H, W, 3) or (H, W, 4) as PNG with mixed row filters."""
    if pixels.ndim == 2:
        colour, channels = 0, 1
    else:
        channels = pixels.shape[2]
        colour = {3: 2, 4: 6}[channels]
    h, w = pixels.shape[:2]
    flat = pixels.reshape(h, w * channels).astype(np.uint8)
    raw = bytearray()
    prev = np.zeros(w * channels, dtype=np.int32)
    for y in range(h):
        line = flat[y].astype(np.int32)
        kind = y % 3  # rows alternate between no filter, Sub and Up filters
        if kind == 0:
            out = line
        elif kind == 1:
            left = np.concatenate([np.zeros(channels, dtype=np.int32), line[:-channels]])
            out = (line - left) & 0xFF
        else:
            out = (line - prev) & 0xFF
        raw.append(kind)
        raw += bytes(out.astype(np.uint8))
        prev = line

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


def basket_rows(item_sets):
    """Distinct ``basket, item`` rows of a table with an ``items`` array for each basket."""
    rows = item_sets.withColumn("basket", F.monotonically_increasing_id())
    return rows.select("basket", F.explode("items").alias("item")).distinct()


def listing_rows(files: dict[str, bytes]) -> list[tuple]:
    """Rows shaped like the binary file reader's output for ``{path: bytes}``."""
    import datetime

    stamp = datetime.datetime(2024, 1, 1)
    return [(path, stamp, len(data), data) for path, data in files.items()]


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()])


def buffer(data: bytes) -> io.BytesIO:
    return io.BytesIO(data)
