"""Exact search against brute force, and the recall of the permutation index."""

import numpy as np
import pytest

from linemill.llm import exact_search, permutation_index
from linemill.llm import vectors as vector_search


def table(spark, vectors):
    odd = [(90_000, None), (90_100, []), (90_200, [None, 1.0]), (90_300, [float("nan")] * 4), (90_400, [float("inf"), 1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS vector", "2 AS score").repartition(5)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 24))
    made = centres[rng.integers(0, 20, 3000)] + 0.7 * rng.standard_normal((3000, 24))
    made[500:900] = made[500]  # a vector that is very common
    return (made * rng.uniform(0.5, 1.5, (3000, 1)) / 8).astype(np.float32)


def brute(vectors, k, every):
    out = []
    for q in range(0, len(vectors), every):
        scores = vectors @ vectors[q]
        order = np.lexsort((np.arange(len(vectors)), -scores))
        out += [(q, n + 1, int(i), float(scores[i])) for n, i in enumerate(order[order != q][:k])]
    return out


def test_exact_search_is_exact(spark, vectors):
    got = sorted(tuple(r) for r in exact_search.exact_neighbours(table(spark, vectors)).collect())
    assert got == brute(np.floor(vectors.astype(float) * 1024), 10, 100)


def test_bounds_hold(vectors):
    rows = vectors.astype(float)
    for segments in (1, 5, 24, 40):
        near = exact_search.segment_statistics(rows, segments)
        assert (near[:50] @ near.T >= rows[:50] @ rows.T - 1e-9).all()


def test_permutation_index_recall(spark, vectors):
    got = permutation_index.approximate_neighbours(table(spark, vectors)).collect()
    expected = brute(vectors.astype(float), 20, 20)
    assert len(got) == len(expected)
    pairs = {(r.query_id, r.vec_id): r.score for r in got}
    assert sum((q, i) in pairs for q, _, i, _ in expected) >= 0.9 * len(expected)
    rows = vectors.astype(float)
    assert all(abs(rows[q] @ rows[i] - score) < 1e-9 for (q, i), score in pairs.items())


def test_permutation_index_with_many_copies(spark, vectors):
    """A third of the rows are the same vector; its copies come by ascending id."""
    made = vectors.copy()
    made[1::3] = made[1]
    got = permutation_index.approximate_neighbours(table(spark, made).coalesce(1)).collect()
    pairs = {(r.query_id, r.vec_id) for r in got}
    expected = brute(made.astype(float), 20, 20)
    assert len(got) == len(expected)
    assert sum((q, i) in pairs for q, _, i, _ in expected) >= 0.9 * len(expected)
    copies = sorted((r.rank, r.vec_id) for r in got if r.query_id == 40 and r.vec_id % 3 == 1)
    assert [i for _, i in copies] == [i for i in range(1, 3000, 3) if i != 40][:len(copies)]


def test_few_rows_and_none(spark, vectors):
    few = table(spark, vectors[:3])
    assert {(r.query_id, r.vec_id) for r in exact_search.exact_neighbours(few).collect()} == {(0, 1), (0, 2)}
    assert {(r.query_id, r.vec_id) for r in permutation_index.approximate_neighbours(few).collect()} == {(0, 1), (0, 2)}
    assert exact_search.exact_neighbours(few.limit(0)).count() == 0
    assert permutation_index.approximate_neighbours(few.limit(0)).count() == 0
    zeros = spark.createDataFrame([(0, [0.0, 0.0]), (20, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert permutation_index.approximate_neighbours(zeros).count() == 0


def test_many_blocks_and_small_tasks_change_nothing(spark, vectors, monkeypatch):
    """Queries in several blocks, rows held a few at a time, and vectors of unequal length."""
    made = vectors[:900].copy()
    made[::7, 20:] = 0
    rows = [(i, (v[:20] if i % 7 == 0 else v).tolist()) for i, v in enumerate(made)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    monkeypatch.setattr(vector_search, "HELD_BYTES", 1000 * 24 * 8)
    held = list(vector_search.held_rows(iter([table.toPandas().rename(columns={"embedding": "vector"})] * 3), 24))
    assert [v.shape for _, v in held] == [(900, 24)] * 3
    got = sorted(tuple(r) for r in exact_search.exact_neighbours(table, every=10).collect())
    assert got == brute(np.floor(made.astype(float) * 1024), 10, 10)
    found = {(r.query_id, r.vec_id) for r in permutation_index.approximate_neighbours(table, every=10).collect()}
    expected = brute(made.astype(float), 20, 10)
    assert sum((q, i) in found for q, _, i, _ in expected) >= 0.9 * len(expected)
