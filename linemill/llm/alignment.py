"""Align the tokens of a byte-level tokenizer with those of a sentencepiece model.

Both split the same bytes: a space and the text. A token of each side is known by where it
ends, so the ends found in both dictionaries from end to index are the places where the
two agree; in order, they cut both id lists into groups. A group's last tokens end
together and are linked. Of two tokens that end together, one's bytes are the end of the
other's, so there are at most as many different linked pairs as the tokens of both
vocabularies have bytes, however large the corpus is: some hundred thousand. Their counts
can therefore be sent to every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.frames import saved, slices, texts
from linemill.llm.tokens import Encoder, tokenizer_file, tokenizer_json
from linemill.sources.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"


class PieceEncoder:
    """Texts to ids of a sentencepiece model that puts a space before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.bytes_of = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every offset where tokens of both sides end, how many tokens of each side stand
    before it. A dictionary keeps its keys in the order of the tokens, so the common ones
    come out sorted."""
    a_index = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1)))
    b_index = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    common = list(filter(b_index.__contains__, a_index))
    return tuple(np.array(list(map(index.__getitem__, common)), dtype=np.int64) for index in (a_index, b_index))


class GroupWriter:
    """Writes the groups of two id lists as ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, a_size: int, b_size: int):
        self.b_start = 2 * a_size
        self.parts = [f"{i}{sign}" for size, signs in ((a_size, ",|"), (b_size, ",;")) for i in range(size) for sign in signs]

    def write(self, a: np.ndarray, b: np.ndarray, p: np.ndarray, q: np.ndarray) -> str:
        """``p`` and ``q`` are the ends of each group in ``a`` and ``b``."""
        a_parts, b_parts = 2 * a, self.b_start + 2 * b
        a_parts[p - 1] += 1
        b_parts[q - 1] += 1
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, q[:-1]), np.diff(p, prepend=0))] = a_parts
        order[np.arange(len(b)) + np.repeat(p, np.diff(q, prepend=0))] = b_parts
        return "".join(map(self.parts.__getitem__, order.tolist()))[:-1]


def aligned(docs: DataFrame, model: str, pieces: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` of every whole text.

    ``groups`` is the SHA-256 of the groups' ids, written ``a1,a2|b1;a3|b2,b3``; ``links``
    holds ``a * size of the second vocabulary + b`` of each linked pair, as 64-bit integers.
    A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has
    no tokens, an empty ``groups`` and no links. Repeated rows are aligned one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Encoder(model, plain=True), PieceEncoder(pieces)
        n_ids, width = max(first.bytes_of) + 1, len(second.bytes_of)
        a_sizes = np.array([len(first.bytes_of.get(i, b"")) for i in range(n_ids)])
        b_sizes = np.array(list(map(len, second.bytes_of)))
        writer = GroupWriter(n_ids, width)

        def align(text: str) -> tuple:
            whole, b_list = b" " + text.encode(), second.ids(text) if text else []
            # Byte-level tokens always give the text back; pieces may not.
            if not text or b"".join(map(second.bytes_of.__getitem__, b_list)) != whole:
                return 0, 0, 0, "", b""
            a, b = first.ids(" " + text).astype(np.int64), np.array(b_list)
            p, q = common_ends(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
            digest = hashlib.sha256(writer.write(a, b, p, q).encode()).hexdigest()
            return len(a), len(b), len(p), digest, (a[p - 1] * width + b[q - 1]).astype("<i8", copy=False).tobytes()

        for batch in batches:
            column = batch.column("text").to_pylist()
            for i, j in slices(column, [len(x) for x in column], 1_000_000):
                found = zip(*map(align, column[i:j]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), *(pa.array(x, t) for x, t in zip(found, KINDS))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return texts(docs).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def pair_counts(links: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked pairs in order, how many links each has, and whether no other pair with
    the same second token has more. Tasks count their own links first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), dtype="<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = links.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values("pair")
    best = found["n"] == found.groupby(found["pair"] % width)["n"].transform("max")
    return found["pair"].to_numpy(), found["n"].to_numpy(), best.to_numpy()


def with_link_counts(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` of ``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` for ``links``:
    the links whose pair is the second token's most frequent one, and the sum of all links'
    pair counts over the corpus."""
    pairs, counts, best = pair_counts(rows, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links").to_pylist()
            at = np.searchsorted(pairs, np.frombuffer(b"".join(links), dtype="<i8"))
            ends = np.cumsum([len(x) // 8 for x in links])
            sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[np.append(0, ends)]) for x in (best, counts)]
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(np.append(0, ends))), *map(pa.array, sums)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"])

    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long")


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's alignment between the two tokenizers, as counts and a checksum."""
    with open(tokenizer_file(PIECES_FILE), "rb") as f:
        pieces = f.read()
    rows = saved(aligned(read_table(spark, sf_dir, "documents"), tokenizer_json(), pieces), "aligned")
    return with_link_counts(rows, len(PieceEncoder(pieces).bytes_of)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
