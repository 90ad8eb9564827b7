"""Cut files into parts by their content, to find what two file trees share.

A part ends where the last bytes leave a given remainder, so an insertion moves only the
cuts near it, and the parts behind are found again at their new places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_BYTES = 32
DIVISOR = 251
REMAINDER = 1


def part_ends(content: bytes) -> np.ndarray:
    """Where parts end: after each byte with which the last ``WINDOW_BYTES`` bytes, read as one
    big-endian number, leave ``REMAINDER`` when divided by ``DIVISOR``, and after the last."""
    rest, size, weight = np.frombuffer(content, dtype=np.uint8).astype(np.int32) % DIVISOR, 1, 256 % DIVISOR
    while size < WINDOW_BYTES:  # remainders of windows twice as long
        rest[size:] = (rest[size:] + weight * rest[:-size]) % DIVISOR
        size, weight = 2 * size, weight * weight % DIVISOR
    ends = np.flatnonzero(rest[WINDOW_BYTES - 1:] == REMAINDER) + WINDOW_BYTES
    return np.unique(np.append(ends, len(content))) if content else ends


def file_parts(files: DataFrame) -> DataFrame:
    """``(path, offset, length, digest)`` of every part of every file."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                ends = part_ends(content or b"")
                starts = np.append(0, ends[:-1]) if len(ends) else ends
                digests = [hashlib.sha256(content[a:b]).digest() for a, b in zip(starts.tolist(), ends.tolist())]
                if digests:
                    yield pd.DataFrame({"path": path, "offset": starts, "length": ends - starts, "digest": digests})

    return files.select("path", "content").mapInPandas(run, "path string, offset long, length long, digest binary")


def shared_parts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Every part of the ``later`` files with the first place of equal bytes in the
    ``earlier`` ones: ``path, offset, length, from_path, from_offset``; null if there is none."""
    first = F.min(F.struct("path", "offset")).alias("_first")
    known = file_parts(earlier).groupBy("length", "digest").agg(first)
    return file_parts(later).join(known, ["length", "digest"], "left").select(
        "path", "offset", "length", F.col("_first.path").alias("from_path"), F.col("_first.offset").alias("from_offset"))
