"""A stored file tree (``path, modified_at, content``): listings, sizes, duplicates
and text lines.

Paths are relative and ``/``-separated. Directories are the root ``''`` and every
prefix of a file path that ends just before a ``/``.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from linemill.operators.ordering import top_k


def file_length(files: DataFrame):
    """A file's size: the stored ``length`` column when the table has one (an ingested
    table), so the scan never reads the bytes; otherwise the content's length."""
    if "length" in files.columns:
        return F.col("length").cast("bigint")
    return F.octet_length("content").cast("bigint")


def file_inventory(files: DataFrame) -> DataFrame:
    """``(path, name, length)`` for every file, hidden and empty ones included."""
    return files.select(
        "path", F.substring_index("path", "/", -1).alias("name"), file_length(files).alias("length"),
    )


def _segments(path: str = "path"):
    return F.split(F.col(path), "/", -1)


def directory_listing(files: DataFrame) -> DataFrame:
    """``(parent, name, kind)``: the direct children of every directory.

    A child is ``file`` when parent/name is a file path and ``directory`` when it
    is a prefix of a longer path.
    """
    segs = _segments()
    n = F.size(segs)
    entries = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(
            F.array_join(F.slice(segs, 1, i - 1), "/").alias("parent"),
            F.element_at(segs, i).alias("name"),
            (i == n).alias("is_file"),
        ),
    )
    exploded = files.select(F.explode(entries).alias("e")).select("e.*")
    return exploded.groupBy("parent", "name").agg(F.max("is_file").alias("_file")).select(
        "parent", "name", F.when(F.col("_file"), F.lit("file")).otherwise(F.lit("directory")).alias("kind")
    )


def directory_sizes(files: DataFrame) -> DataFrame:
    """``(dir, files, bytes)``: files and bytes at any depth below each directory."""
    segs = _segments()
    n = F.size(segs)
    dirs = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.array_join(F.slice(segs, 1, i), "/"))
    exploded = files.select(F.explode(dirs).alias("dir"), file_length(files).alias("_len"))
    return exploded.groupBy("dir").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_len").cast("bigint").alias("bytes")
    )


def _digests(files: DataFrame) -> DataFrame:
    """``(path, length, _digest)``. Files with equal length and SHA-256 count as identical,
    so no file bytes are ever shuffled."""
    return files.select("path", F.octet_length("content").cast("bigint").alias("length"),
                        F.sha2("content", 256).alias("_digest"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Groups of two or more files with identical content:
    ``(first_path, length, copies, paths)``, paths sorted."""
    groups = _digests(files).groupBy("length", "_digest").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths")
    ).where(F.col("copies") >= 2)
    return groups.select(F.col("paths")[0].alias("first_path"), "length", "copies", "paths")


def duplicate_file_members(files: DataFrame) -> DataFrame:
    """``(first_path, path, length)``: one row per file that has an identical copy.

    The long form of ``duplicate_files``: no group is gathered into one row, so a
    group holding a large share of all files is spread over many tasks.
    """
    keyed, key = _digests(files), ["length", "_digest"]
    groups = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("path").alias("first_path"))
    return keyed.join(groups.where(F.col("_n") >= 2), key).select("first_path", "path", "length")


def file_tree_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``(path, change, old_length, new_length)`` of every path that was added, removed or
    changed. Contents are compared by length and SHA-256."""
    old, new = (_digests(f).select("path", F.col("length").alias(f"{n}_length"), F.col("_digest").alias(f"_{n}"))
                for f, n in ((earlier, "old"), (later, "new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    differs = ~F.struct("old_length", "_old").eqNullSafe(F.struct("new_length", "_new"))
    return old.join(new, "path", "full").where(differs).select("path", change.alias("change"), "old_length", "new_length")


def largest_files(files: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest files, ties by path: ``(position, path, length)``."""
    inv = file_inventory(files)
    ranked = top_k(inv, k, F.col("length").desc(), F.col("path").asc(), dtype="bigint")
    return ranked.select("position", "path", "length")


def is_data_file(path: str = "path"):
    """Files whose name starts with neither ``_`` nor ``.``."""
    name = F.substring_index(F.col(path), "/", -1)
    return ~(name.startswith("_") | name.startswith("."))


@pandas_udf(T.BinaryType())
def unzipped(path: pd.Series, content: pd.Series) -> pd.Series:
    """Gzip content decompressed; null and empty content stays as it is."""
    def unzip(name: str, data: bytes | None) -> bytes | None:
        try:
            return gzip.decompress(data) if data else data
        except (OSError, EOFError) as err:
            raise ValueError(f"{name}: not a readable gzip file ({err})") from err

    return pd.Series([unzip(*row) for row in zip(path, content)], dtype=object)


def file_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` for every line of the data files.

    ``.gz`` files are decompressed; lines end at LF, CR or CRLF; a final terminator
    does not start another line, and a file that is empty or has null content has no lines.
    Bytes that are no UTF-8 become U+FFFD. Only compressed content passes through Python.
    """
    packed = unzipped("path", F.when(F.col("path").endswith(".gz"), F.col("content")))
    data = files.where(is_data_file()).select(
        "path", F.make_valid_utf8(F.coalesce(packed, "content").cast("string")).alias("_text"))
    parts = F.split(F.col("_text"), "\r\n|\r|\n", -1)
    n = F.size(parts)
    last_empty = F.element_at(parts, -1) == F.lit("")
    kept = F.when(last_empty, F.slice(parts, 1, n - 1)).otherwise(parts)
    return data.select("path", F.posexplode(kept).alias("_pos", "line")).select(
        "path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


TEXT_SUFFIXES = (".txt", ".log", ".log.gz")


def text_file_lines(files: DataFrame, suffixes: tuple[str, ...] = TEXT_SUFFIXES) -> DataFrame:
    """Lines of the files whose path ends in one of ``suffixes``."""
    cond = None
    for s in suffixes:
        c = F.col("path").endswith(s)
        cond = c if cond is None else cond | c
    return file_lines(files.where(cond))
