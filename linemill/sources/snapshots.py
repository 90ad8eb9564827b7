"""Keyed tables kept as numbered Parquet snapshots: ``{table}/v=000001/`` and so on.

A snapshot counts once its ``_SUCCESS`` marker exists, so a job that dies half-way
leaves the previous snapshot current and a rerun simply writes the next one
again. Readers always take the newest committed snapshot.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from linemill.sources.fs import open_fs


def committed_versions(path: str) -> list[int]:
    """Committed snapshot numbers under ``path``, ascending."""
    from pyarrow import fs as pafs
    fs, base = open_fs(path)
    info = fs.get_file_info(base)
    if info.type != pafs.FileType.Directory:
        return []
    out = []
    for entry in fs.get_file_info(pafs.FileSelector(base)):
        name = posixpath.basename(entry.path)
        if entry.type == pafs.FileType.Directory and name.startswith("v="):
            marker = fs.get_file_info(posixpath.join(entry.path, "_SUCCESS"))
            if marker.type == pafs.FileType.File:
                out.append(int(name[2:]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version:06d}"


def read_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed snapshot, or an empty table of ``schema``."""
    versions = committed_versions(path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def read_upto(spark: SparkSession, path: str, schema: str, version: int) -> DataFrame:
    """Union of the committed parts numbered up to ``version`` (append-only logs)."""
    paths = [version_path(path, v) for v in committed_versions(path) if v <= version]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).drop("v")


def read_newest_parts(spark: SparkSession, path: str, schema: str, part: str) -> DataFrame:
    """For each value of ``part``, the rows of the newest committed snapshot with a folder of it.

    Snapshots partitioned by ``part`` so only have to hold the parts that changed.
    """
    from pyarrow import fs as pafs
    newest = {}
    for version in committed_versions(path):
        fs, folder = open_fs(version_path(path, version))
        for entry in fs.get_file_info(pafs.FileSelector(folder)):
            name = posixpath.basename(entry.path)
            if name.startswith(f"{part}="):
                newest[name] = f"{version_path(path, version)}/{name}"
    empty = spark.createDataFrame([], schema)
    if not newest:
        return empty
    return spark.read.schema(schema).option("basePath", path).parquet(*newest.values()).select(*empty.columns)


def write_next(df: DataFrame, path: str, version: int, partition_by: str | None = None) -> str:
    """Write ``df`` as snapshot ``version`` (replacing any uncommitted attempt)."""
    target = version_path(path, version)
    df.write.mode("overwrite").parquet(target, partitionBy=partition_by)
    return target
