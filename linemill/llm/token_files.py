"""Token ids on disk as directly addressable codes.

A file stores each id in byte-sized chunks spread over levels. Level 0 holds the lowest
byte of every id; a bitmap marks the ids that continue, and level k + 1 holds the next
byte of just those. A rank directory counts the marks before every block of 512 bits,
so the byte of any id on the next level is found by one lookup and one popcount: any
token or range of tokens is read without decoding what stands before it.

Layout, little-endian: magic, number of ids, documents and levels; document ids; the end
of each document in the file; then per level its size, bytes, bitmap and directory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.frames import checkpointed, get_file, put_file, slices, texts
from linemill.llm.tokens import END_ID, Encoder, tokenizer_json
from linemill.session import scratch_path
from linemill.sources.tables import read_table

MAGIC = b"DACS0001"
BLOCK = 512


def pack_ids(doc_ids: np.ndarray, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: documents in the given order, ``ends[i]`` ids up to the end of the i-th."""
    levels, rest = [], ids.astype("<u4", copy=False)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), dtype=np.uint8)])
        marks = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype="<i8")
        directory = (np.cumsum(marks) - marks).astype("<i8")
        levels.append(np.array([len(rest)], dtype="<i8").tobytes() + rest.astype(np.uint8).tobytes()
                      + bits.tobytes() + directory.tobytes())
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([len(ids), len(doc_ids), len(levels)], dtype="<i8")
    return b"".join([MAGIC, head.tobytes(), np.asarray(doc_ids, dtype="<i8").tobytes(),
                     np.asarray(ends, dtype="<i8").tobytes(), *levels])


class TokenFile:
    """Random access to the ids of a file written by ``pack_ids``."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.data, self.at = data, 8
        self.n_ids, n_docs, n_levels = self._take("<i8", 3).tolist()
        self.doc_ids, self.ends = self._take("<i8", n_docs), self._take("<i8", n_docs)
        self.levels = []
        for _ in range(n_levels):
            n = int(self._take("<i8", 1)[0])
            blocks = -(-n // BLOCK)
            self.levels.append((self._take("u1", n), self._take("u1", blocks * BLOCK // 8), self._take("<i8", blocks)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, dtype=kind, count=n, offset=self.at)
        self.at += out.nbytes
        return out

    def _rank(self, level: int, i: int) -> int:
        """Marks before place ``i`` of a level."""
        _, bits, directory = self.levels[level]
        if i // BLOCK >= len(directory):
            return int(directory[-1] + np.bitwise_count(bits[-BLOCK // 8:]).sum()) if len(directory) else 0
        first = i // BLOCK * (BLOCK // 8)
        whole = int(np.bitwise_count(bits[first:i // 8]).sum())
        part = int(bits[i // 8] & ((1 << i % 8) - 1)).bit_count() if i % 8 else 0
        return int(directory[i // BLOCK]) + whole + part

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at places ``start`` to ``end``, exclusive."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"{start}:{end} of {self.n_ids}")
        out = np.zeros(end - start, dtype="<u4")
        own = slice(None)
        for k, (chunks, bits, _) in enumerate(self.levels):
            if start == end:
                break
            out[own] |= chunks[start:end].astype("<u4") << (8 * k)
            marks = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start] != 0
            own = np.flatnonzero(marks) if k == 0 else own[marks]
            start, end = self._rank(k, start), self._rank(k, end)
        return out

    def document(self, i: int) -> np.ndarray:
        return self.read(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


def write_token_files(docs: DataFrame, root: str, model: str, end_id: int = END_ID,
                      file_ids: int = 4_000_000) -> DataFrame:
    """Encode every whole text and write token files under ``root``, in ascending order of
    doc_id over files read by name; return ``(file, n_ids, n_docs)``.

    Null texts count as empty and give just the end id; of repeated rows each is written;
    rows without a doc_id have no place in the order and are left out.
    A task holds about ``file_ids`` ids at a time and then starts another file. Names
    depend on the partition alone, so a repeated task replaces its own files.
    """
    from pyspark import TaskContext

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = Encoder(model), 0
        tail = np.array([end_id], dtype="<u4").tobytes()
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def flush() -> pd.DataFrame:
            name = f"tokens-{TaskContext.get().partitionId():06d}-{number:04d}.dac"
            ends = np.cumsum([len(x) // 4 for x in ids])
            put_file(root, name, pack_ids(np.array(doc_ids), ends, np.frombuffer(b"".join(ids), dtype="<u4")))
            return pd.DataFrame({"file": [name], "n_ids": [int(ends[-1])], "n_docs": [len(ids)]})

        for batch in batches:
            column = batch["text"].tolist()
            for a, b in slices(column, [len(x) for x in column], 2_000_000):
                ids += [x + tail for x in encoder.encode(column[a:b])]
                doc_ids += batch["doc_id"].iloc[a:b].tolist()
                if sum(map(len, ids)) > 4 * file_ids:
                    yield flush()
                    doc_ids, ids, number = [], [], number + 1
        if ids:
            yield flush()

    ordered = texts(docs.where("doc_id is not null")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return checkpointed(ordered.mapInPandas(run, "file string, n_ids long, n_docs long"))


def read_token_files(files: DataFrame, root: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the listed files; ``start`` counts the
    ids of all documents before it."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, base in zip(batch["file"], batch["base"]):
                file = TokenFile(get_file(root, name))
                for a in range(0, len(file.doc_ids), 1000):
                    docs = range(a, min(a + 1000, len(file.doc_ids)))
                    yield pd.DataFrame({
                        "doc_id": file.doc_ids[docs.start:docs.stop],
                        "start": [base + (int(file.ends[i - 1]) if i else 0) for i in docs],
                        "ids": [file.document(i).tobytes() for i in docs]})

    listed = files.select("file").join(F.broadcast(starts), "file")
    return listed.mapInPandas(run, "doc_id long, start long, ids binary")


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each document's ids."""
    root = scratch_path(spark, "token-files")
    files = write_token_files(read_table(spark, sf_dir, "documents"), root, tokenizer_json())
    return read_token_files(files, root).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
