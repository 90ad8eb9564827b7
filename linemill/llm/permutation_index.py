"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Near vectors have the same pivots near, in much the same order. Each vector is
represented by its nearest pivots in order and posted in the file of each of them with
its place there. A query reads the files of its own pivots, sums up how far places differ
(the footrule distance), and the closest rows are ranked by their exact inner products.
Copies of a vector are compared once and all come back, so they take no other row's place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.vectors import Pairs, matrix, search, usable
from linemill.sources.tables import read_table

PIVOTS = 256
#: Pivots that represent a vector, and the share of rows whose exact score is taken.
PREFIX = 64
RERANKED = 0.15


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def posting_files(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """For each pivot the place that it has with every vector; 127 if it is too far."""
    files = np.full((len(pivots), len(vectors)), 127, dtype=np.int8)
    near = nearest_pivots(vectors, pivots, prefix)
    files[near, np.arange(len(vectors))[:, None]] = np.arange(prefix, dtype=np.int8)
    return files


def distinct(vec_ids: np.ndarray, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of one row of each different vector; then the positions of up to ``most``
    copies of each, smallest ids first, with where each vector's copies start and how many."""
    keys = np.ascontiguousarray(rows + 0.0).view(f"V{rows.itemsize * rows.shape[1]}").ravel()
    group = np.unique(keys, return_inverse=True)[1]
    order = np.lexsort((vec_ids, group))
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    n = np.diff(np.append(first, len(order)))
    copies = order[np.arange(len(order)) - np.repeat(first, n) < most]
    n = np.minimum(n, most)
    return order[first], copies, np.cumsum(n) - n, n


class PermutationIndex:
    """Posts rows in the files of their pivots and scores those with the least footrule distance.

    ``largest`` is the greatest norm. One more component brings all rows to it, so that the
    nearest rows are those with the largest inner product.
    """

    def __init__(self, pivots: np.ndarray, largest: float, prefix: int, reranked: float, k: int):
        self.pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
        self.largest, self.prefix, self.reranked, self.k = largest, min(prefix, len(pivots)), reranked, k

    def queries(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {"vectors": vectors, "order": nearest_pivots(np.pad(vectors, ((0, 0), (0, 1))), self.pivots, self.prefix)}

    def rows(self, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        # One more copy than asked for, as a query is no neighbour of itself.
        one, copies, start, n = distinct(ids, vectors, self.k + 1)
        take = min(len(one), max(25 * self.k, int(self.reranked * len(vectors))))
        vectors = vectors[one]
        rest = np.sqrt(np.maximum(self.largest ** 2 - (vectors * vectors).sum(axis=1), 0))
        return vectors, posting_files(np.column_stack([vectors, rest]), self.pivots, self.prefix), take, ids[copies], start, n

    def match(self, block: dict[str, np.ndarray], rows: tuple, floor: np.ndarray) -> Pairs:
        vectors, files, take, copies, start, n = rows
        places = np.arange(self.prefix, dtype=np.int8)[:, None]
        out = []
        for i, own in enumerate(block["order"]):
            shared = np.maximum(np.int8(self.prefix) - np.abs(files[own] - places), 0).sum(axis=0, dtype=np.int16)
            near = np.argpartition(-shared, take - 1)[:take]
            # Unlike a matrix product, this gives copies in other chunks the very same score.
            scores = np.einsum("ij,j->i", vectors[near], block["vectors"][i])
            good = scores >= floor[i]
            near, scores = near[good], scores[good]
            times = n[near]
            at = np.repeat(start[near] - np.cumsum(times) + times, times) + np.arange(times.sum())
            out.append((np.full(len(at), i), copies[at], np.repeat(scores, times)))
        return Pairs(*(np.concatenate(x) for x in zip(*out)))


def approximate_neighbours(vectors: DataFrame, k: int = 20, every: int = 20, pivots: int = PIVOTS,
                           prefix: int = PREFIX, reranked: float = RERANKED) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row whose id ``every`` divides, ``k`` rows
    with about the largest inner products, their scores exact.

    Pivots are a sample of ``pivots`` different vectors; every row is indexed. Vectors that are null,
    empty, zero or not finite take no part; ties go to the smaller id.
    """
    if not 0 < prefix <= 64:
        raise ValueError("places are kept in 7 bits: at most 64 pivots represent a vector")
    rows = usable(vectors).where(F.exists("vector", lambda x: x != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    largest, width = rows.agg(F.max(norm), F.max(F.size("vector"))).first()
    largest, width = largest or 0.0, width or 0
    drawn = F.xxhash64("vector")
    last = rows.select(drawn.alias("drawn")).distinct().orderBy("drawn").limit(pivots).agg(F.max("drawn")).first()[0]
    picked = rows.where(drawn <= F.lit(last)).select("vector").distinct().orderBy(drawn).toPandas()
    points = matrix(picked["vector"], width)
    rest = np.sqrt(np.maximum(largest ** 2 - (points * points).sum(axis=1), 0))
    return search(rows, rows.where(F.col("vec_id") % every == 0), k,
                  PermutationIndex(np.column_stack([points, rest]), largest, prefix, reranked, k), width)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    return approximate_neighbours(read_table(spark, sf_dir, "embeddings"))
