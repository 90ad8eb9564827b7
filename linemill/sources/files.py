"""File trees in and out of tables.

``ingest_files`` stores files byte for byte as ``(path, length, content)``.
``export_files`` writes each stored file back out under a root folder and
``read_file_tree`` loads a whole tree again, so the two are inverses.
``WrittenTree`` keeps a tree that it wrote equal to a table of files, and ``pack_files`` lays many small files end to end in a few large ones.
The root must be reachable from every executor (a shared mount, HDFS or an
object store that pyarrow can open).
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.joins import sized_join
from linemill.operators.ordering import with_running_total
from linemill.session import shared_dir
from linemill.sources.fs import open_fs


def ingest_files(files: DataFrame, dst: str) -> DataFrame:
    """Write ``(path, length, content)`` to ``dst`` as Parquet, replacing any earlier
    run, and return the written table."""
    table = files.select("path", F.octet_length("content").cast("bigint").alias("length"), "content")
    table.write.mode("overwrite").parquet(dst)
    return files.sparkSession.read.parquet(dst)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Direct children of each folder: ``(path, modified_at, is_dir)``."""
    from pyarrow import fs as pafs

    for batch in batches:
        for root, folder in zip(batch["root"], batch["path"]):
            fs, base = open_fs(root)
            found = fs.get_file_info(pafs.FileSelector(posixpath.join(base, folder)))
            if not found:
                continue
            yield pd.DataFrame({
                "root": root, "path": [posixpath.join(folder, posixpath.basename(f.path)) for f in found],
                "modified_at": pd.Series([f.mtime for f in found], dtype="datetime64[ns, UTC]"),
                "is_dir": pd.Series([f.type == pafs.FileType.Directory for f in found], dtype=bool)})


def _with_content(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for root, path, modified_at in zip(batch["root"], batch["path"], batch["modified_at"]):
            fs, base = open_fs(root)
            with fs.open_input_file(posixpath.join(base, path)) as f:
                yield pd.DataFrame({"path": [path], "modified_at": [modified_at], "content": [f.read()]})


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, empty and hidden ones included, as
    ``(path, modified_at, content)`` with paths relative to ``root``.

    Folders are listed level by level and files read, both in tasks.
    """
    shared_dir(spark)
    entry = "root string, path string, modified_at timestamp, is_dir boolean"
    folders = spark.createDataFrame([(root, "")], "root string, path string")
    levels = []
    while folders.take(1):
        level = folders.mapInPandas(_listed, entry).checkpoint(eager=True)
        levels.append(level.where(~F.col("is_dir")))
        folders = level.where("is_dir").select("root", "path").repartition("path")
    files = reduce(DataFrame.unionByName, levels)
    return files.drop("is_dir").repartition("path").mapInPandas(
        _with_content, "path string, modified_at timestamp, content binary")


def check_relative(path: str) -> str:
    """Reject paths that are absolute or step out of the root with ``..``."""
    if not path or path.startswith("/") or "\\" in path:
        raise ValueError(f"refusing path outside the output root: {path!r}")
    if any(seg == ".." for seg in path.split("/")):
        raise ValueError(f"refusing path outside the output root: {path!r}")
    return path


def _make_way(fs, target: str) -> None:
    """Remove the folders left where a file is to stand, unless any file is still in them."""
    from pyarrow import fs as pafs

    if fs.get_file_info(target).type == pafs.FileType.Directory:
        inside = fs.get_file_info(pafs.FileSelector(target, recursive=True))
        if any(f.type != pafs.FileType.Directory for f in inside):
            raise IsADirectoryError(target)
        fs.delete_dir(target)


def _writer(root: str, staging: str, replace_folders: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_fs(root)
        _, staged = open_fs(staging)
        for batch in batches:
            paths, lengths = [], []
            for rel, content in zip(batch["path"], batch["content"]):
                check_relative(rel)
                target, part = posixpath.join(base, rel), posixpath.join(staged, uuid.uuid4().hex)
                if replace_folders:
                    _make_way(fs, target)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                data = bytes(content) if content is not None else b""
                with fs.open_output_stream(part) as out:
                    out.write(data)
                fs.move(part, target)
                paths.append(rel)
                lengths.append(fs.get_file_info(target).size)
            yield pd.DataFrame({"path": paths, "length": pd.Series(lengths, dtype="int64")})
    return run


def export_files(files: DataFrame, root: str, replace_folders: bool = False) -> DataFrame:
    """Write every ``(path, content)`` row to ``root/path`` and return ``(path, length)``
    rows, one per written file, saved under the shared folder.

    Paths are checked before anything is written. Files are written in a staging folder
    beside ``root`` and moved into place, so a killed task leaves nothing in the tree; the
    staging folder is removed at the end. The listing is saved once, so reading the
    result never writes the files a second time. A folder without files that stands in a
    file's place is an error, or removed with ``replace_folders``.
    """
    bad = files.where(
        F.col("path").startswith("/") | F.col("path").rlike(r"(^|/)\.\.(/|$)") | (F.col("path") == "")
    ).select("path").limit(1).collect()
    if bad:
        raise ValueError(f"refusing path outside the output root: {bad[0]['path']!r}")
    shared_dir(files.sparkSession)
    staging = f"{root.rstrip('/')}.staging-{uuid.uuid4().hex}"
    fs, staged = open_fs(staging)
    fs.create_dir(staged, recursive=True)
    try:
        written = files.select("path", "content").mapInPandas(_writer(root, staging, replace_folders), "path string, length long")
        return written.checkpoint(eager=True)
    finally:
        fs.delete_dir(staged)


def _described(files: DataFrame) -> DataFrame:
    return files.select("path", F.octet_length("content").cast("bigint").alias("length"), F.sha2("content", 256).alias("digest"))


def _remover(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = open_fs(root)
        for batch in batches:
            for rel in batch["path"]:
                target = posixpath.join(base, check_relative(rel))
                if fs.get_file_info(target).type == pafs.FileType.File:
                    fs.delete_file(target)
            yield batch
    return run


class WrittenTree:
    """A file tree that this object writes below ``root``, which must not exist yet, and then
    keeps up to date.

    ``held`` lists what the tree holds as ``(path, length, digest, written)``, where
    ``written`` marks the files of the latest update. Only files listed there, so only its
    own, are ever removed or replaced; whatever else comes to stand below ``root`` is safe.
    """

    def __init__(self, files: DataFrame, root: str):
        from pyarrow import fs as pafs

        fs, base = open_fs(root)
        if fs.get_file_info(base).type != pafs.FileType.NotFound:
            raise FileExistsError(f"output exists: {root}")
        self.root = root
        export_files(files, root)
        self.held = _described(files).withColumn("written", F.lit(True)).checkpoint(eager=True)

    def update(self, files: DataFrame) -> DataFrame:
        """Make the tree equal to ``files`` and return ``held``. Equal bytes are left alone.

        Files that are gone are removed first, so that a folder can take a file's name and
        the other way round. Both steps can be repeated by a task that is run again: a
        removed file stays removed, and files are moved into place whole.
        """
        old = self.held.select("path", F.col("length").alias("_length"), F.col("digest").alias("_digest"))
        same = F.struct("length", "digest").eqNullSafe(F.struct("_length", "_digest"))
        new = _described(files).join(old, "path", "left").select("path", "length", "digest", (~same).alias("written"))
        new = new.checkpoint(eager=True)
        gone = self.held.select("path").join(new.select("path"), "path", "left_anti")
        gone.mapInPandas(_remover(self.root), "path string").count()
        changed = new.where("written").select("path")
        if changed.take(1):
            export_files(sized_join(files.select("path", "content"), changed, "path", "left_semi"), self.root, replace_folders=True)
        self.held = new
        return new


PACK_BYTES = 262_144


def _packer(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_fs(root)
        fs.create_dir(base, recursive=True)
        out = number = part = None

        def close() -> None:
            out.close()
            fs.move(part, posixpath.join(base, pack_name(number)))

        for batch in batches:
            for pack, content in zip(batch["pack"], batch["content"]):
                if pack != number:
                    if out:
                        close()
                    number, part = pack, posixpath.join(base, f".{uuid.uuid4().hex}")
                    out = fs.open_output_stream(part)
                out.write(content or b"")
            yield pd.DataFrame({"pack": batch["pack"].unique()})
        if out:
            close()
    return run


def pack_name(pack: int) -> str:
    return f"pack-{pack:09d}"


def pack_files(files: DataFrame, root: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Lay all files end to end in the order of their paths, in packs below ``root``, and
    return the index ``(path, pack, offset, length)``.

    A file belongs whole to the pack in whose range of ``pack_bytes`` it starts. Starts come
    from a distributed running total over paths and lengths alone; the contents are shuffled
    once, by pack, and streamed into their files, which are moved into place when complete.
    """
    lengths = files.select("path", F.octet_length("content").cast("bigint").alias("length"))
    placed = with_running_total(lengths, ["path"], "length").withColumn("pack", F.floor(F.col("start") / pack_bytes).cast("bigint"))
    firsts = placed.groupBy("pack").agg(F.min("start").alias("_first"))
    index = placed.join(firsts, "pack").select("path", "pack", (F.col("start") - F.col("_first")).alias("offset"), "length")
    index = index.checkpoint(eager=True)
    rows = sized_join(files.select("path", "content"), index.select("path", "pack"), "path")
    ordered = rows.repartition("pack").sortWithinPartitions("pack", "path").select("pack", "content")
    ordered.mapInPandas(_packer(root), "pack long").count()
    return index


def read_packed_files(index: DataFrame, root: str) -> DataFrame:
    """``(path, content)`` of the files in ``index``, each read from its own range of its pack."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = open_fs(root)
        for batch in batches:
            for pack, own in batch.groupby("pack"):
                with fs.open_input_file(posixpath.join(base, pack_name(pack))) as f:
                    for path, offset, length in zip(own["path"], own["offset"], own["length"]):
                        yield pd.DataFrame({"path": [path], "content": [f.read_at(length, offset)]})

    return index.select("path", "pack", "offset", "length").mapInPandas(run, "path string, content binary")
