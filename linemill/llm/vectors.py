"""Vector searches: a stated set of queries, in blocks, against all rows of a table.

The queries are cut into blocks of a bounded size, which tasks prepare and write to the shared
folder. Each task that holds rows prepares them once, reads one block after the other and
keeps the best rows of each query; the best of all tasks are merged at the end. No vector
passes through the driver.
"""

from __future__ import annotations

import io
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.frames import get_file, put_file
from linemill.session import scratch_path

#: Queries in a block, and rows that are matched with a block at a time.
BLOCK_QUERIES = 8192
CHUNK_ROWS = 8192
#: Vectors that a task holds while it goes through all blocks.
HELD_BYTES = 64 * 1024 * 1024


class Pairs(NamedTuple):
    """Positions in the query block, ids of the rows and their scores."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class Method(Protocol):
    """How a search finds the rows that may count for its queries."""

    def queries(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """What is stored of a block of queries."""

    def rows(self, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        """What a task keeps of a chunk of rows."""

    def match(self, block: dict[str, np.ndarray], rows: tuple, floor: np.ndarray) -> Pairs:
        """Pairs with exact scores; a row has to reach the query's ``floor`` to count."""


def usable(vectors: DataFrame, id_col: str = "vec_id", col: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` of the rows with a vector whose components are all finite."""
    finite = F.forall(col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(col).isNotNull() & (F.size(col) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(col).cast("array<double>").alias("vector"))


def matrix(column: pd.Series, width: int = 0) -> np.ndarray:
    """Rows of a column of arrays; shorter ones are filled up with zeros."""
    rows = column.tolist()
    width = max([width, *map(len, rows)])
    return np.array([r if len(r) == width else np.pad(r, (0, width - len(r))) for r in rows], dtype=float).reshape(len(rows), width)


def best_pairs(pairs: Pairs, k: int) -> Pairs:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((pairs.vec_id, -pairs.score, pairs.query))
    query = pairs.query[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return Pairs(*(x[order[place < k]] for x in pairs))


def search(rows: DataFrame, queries: DataFrame, k: int, method: Method, width: int, score: str = "double") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best rows of each query but its own.

    Vectors shorter than ``width``, the length of the longest, are filled up with zeros. A query
    id that occurs twice is searched once.
    """
    queries = queries.dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    folder = scratch_path(rows.sparkSession, "query-blocks")
    written = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).applyInPandas(
        write_block(folder, method, width), "block long")
    numbers = sorted(r.block for r in written.collect())
    found = rows.mapInPandas(compare(folder, numbers, method, width, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast(score))


def write_block(folder: str, method: Method, width: int) -> Callable:
    def run(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("vec_id")
        ids = own["vec_id"].to_numpy()
        data = io.BytesIO()
        np.savez(data, ids=ids, **method.queries(ids, matrix(own["vector"], width)))
        put_file(folder, f"{key[0]}.npz", data.getvalue())
        return pd.DataFrame({"block": [key[0]]})

    return run


def held_rows(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of as many rows as a task may hold at a time."""
    held, n = [], 0
    for batch in batches:
        if n and (n + len(batch)) * width * 8 > HELD_BYTES:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held, n = [], 0
        held.append((batch["vec_id"].to_numpy(), matrix(batch["vector"], width)))
        n += len(batch)
    if n:
        yield tuple(np.concatenate(x) for x in zip(*held))


def compare(folder: str, numbers: list[int], method: Method, width: int, k: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["OMP_NUM_THREADS"] = "1"
        for ids, vectors in held_rows(batches, width):
            chunks = [method.rows(ids[a:a + CHUNK_ROWS], vectors[a:a + CHUNK_ROWS]) for a in range(0, len(ids), CHUNK_ROWS)]
            for number in numbers:
                block = dict(np.load(io.BytesIO(get_file(folder, f"{number}.npz"))))
                best = best_of_chunks(block, chunks, method, k)
                yield pd.DataFrame({"query_id": block["ids"][best.query], "vec_id": best.vec_id, "score": best.score})

    return run


def best_of_chunks(block: dict[str, np.ndarray], chunks: list[tuple], method: Method, k: int) -> Pairs:
    best = Pairs(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
    floor = np.full(len(block["ids"]), -np.inf)
    for rows in chunks:
        new = method.match(block, rows, floor)
        other = block["ids"][new.query] != new.vec_id
        best = best_pairs(Pairs(*(np.concatenate([a, b[other]]) for a, b in zip(best, new))), k)
        query, first, n = np.unique(best.query, return_index=True, return_counts=True)
        full = n == k
        floor[query[full]] = best.score[first[full] + k - 1]
    return best
