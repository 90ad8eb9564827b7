"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.session import scratch_path, shared_dir
from linemill.sources.fs import open_fs


#: A task keeps a row group in memory until it is written.
ROW_GROUP_BYTES = 32 * 1024 * 1024


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later jobs read the files, so a lost executor costs no recomputation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder; meant for small tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` only, a null text taken as empty; other columns cannot clash."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def slices(items: list, sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of ``items`` whose sizes add up to about ``limit``; one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(items):
        yield start, len(items)


def put_file(root: str, name: str, data: bytes) -> int:
    """Write one file under ``root`` under a temporary name and move it into place."""
    fs, base = open_fs(root)
    fs.create_dir(base, recursive=True)
    part = posixpath.join(base, f".{name}-{uuid.uuid4().hex}")
    with fs.open_output_stream(part) as out:
        out.write(data)
    fs.move(part, posixpath.join(base, name))
    return len(data)


def get_file(root: str, name: str) -> bytes:
    fs, base = open_fs(root)
    with fs.open_input_file(posixpath.join(base, name)) as f:
        return f.read()
