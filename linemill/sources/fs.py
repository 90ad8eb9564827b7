"""Open a path with pyarrow's file systems: local or shared mounts, HDFS, S3."""

from __future__ import annotations


def open_fs(path: str):
    """``(filesystem, path inside it)`` for a local path, a ``file:`` URI or any URI pyarrow knows.

    A path without a scheme is taken as local (or a shared mount). Where Spark's
    default file system is HDFS or an object store, pass fully qualified URIs
    (``hdfs://...``, ``s3://...``) so Spark and these helpers see the same place.
    """
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(path)
    local = path[len("file://"):] if path.startswith("file://") else path
    local = local[len("file:"):] if local.startswith("file:") else local
    return pafs.LocalFileSystem(), local


def is_folder(path: str) -> bool:
    from pyarrow import fs as pafs

    fs, inner = open_fs(path)
    return fs.get_file_info(inner).type == pafs.FileType.Directory
