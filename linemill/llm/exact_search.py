"""Exact top-k by inner product, with bounds from segment means and deviations.

Cut into segments of length L, two vectors are at least
``sqrt(sum(L * ((mean - mean')**2 + (dev - dev')**2)))`` apart. With their norms this bounds
their inner product from above by ``sum(L * (mean * mean' + dev * dev'))``. Few long
segments are compared first and more, shorter ones for what is left; only rows that may
still reach a query's k-th best score get an exact one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.vectors import Pairs, search, usable
from linemill.sources.tables import read_table

SEGMENTS = (4, 16, 32)
SCALE = 1024
#: Queries of a block that give the others a first idea of a good score.
PROBES = 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, times the root of its length."""
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    size = np.diff(np.append(cuts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, cuts, axis=1) / size
    square = np.add.reduceat(vectors * vectors, cuts, axis=1) / size
    return np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))]) * np.tile(np.sqrt(size), 2)


class SegmentBounds:
    """Leaves out the rows whose bounds are too low, level by level, and scores the rest."""

    def __init__(self, k: int):
        self.k = k

    def queries(self, ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """The vectors, their segments and a score that ``k`` other queries reach."""
        first = np.full(len(ids), -np.inf)
        if min(len(ids), PROBES) > self.k:
            for a in range(0, len(ids), 1024):
                scores = vectors[a:a + 1024] @ vectors[:PROBES].T
                scores[ids[a:a + 1024, None] == ids[:PROBES]] = -np.inf
                first[a:a + 1024] = np.partition(scores, -self.k, axis=1)[:, -self.k]
        return {"vectors": vectors, "first": first} | {f"level{s}": segment_statistics(vectors, s) for s in SEGMENTS}

    def rows(self, ids: np.ndarray, vectors: np.ndarray) -> tuple:
        return ids, vectors, [segment_statistics(vectors, s) for s in SEGMENTS]

    def match(self, block: dict[str, np.ndarray], rows: tuple, floor: np.ndarray) -> Pairs:
        vec_ids, vectors, statistics = rows
        queries, need = block["vectors"], np.maximum(floor, block["first"])
        out = []
        for a in range(0, len(queries), 256):
            asked = slice(a, a + 256)
            least = need[asked, None] - 1e-9 * np.abs(need[asked, None]) - 1
            left = np.arange(len(vectors))
            open_pairs = np.ones((len(queries[asked]), len(vectors)), dtype=bool)
            for segments, theirs in zip(SEGMENTS, statistics):
                open_pairs &= block[f"level{segments}"][asked] @ theirs[left].T >= least
                some = open_pairs.any(axis=0)
                left, open_pairs = left[some], open_pairs[:, some]
            for i, line in enumerate(open_pairs):
                near = left[line]
                scores = vectors[near] @ queries[a + i]
                good = scores >= need[a + i]
                out.append((np.full(good.sum(), a + i), vec_ids[near[good]], scores[good]))
        return Pairs(*(np.concatenate(x) for x in zip(*out)))


def exact_neighbours(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row whose id ``every`` divides, the ``k``
    rows with the highest inner product of components in steps of 1/1024, rounded down.

    Vectors that are null, empty or not finite take no part; ties go to the smaller id.
    Sums stay exact below 2**53.
    """
    whole = usable(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    return search(whole, whole.where(F.col("vec_id") % every == 0), k, SegmentBounds(k), width, score="long")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest-scoring vectors of every hundredth vector."""
    return exact_neighbours(read_table(spark, sf_dir, "embeddings"))
