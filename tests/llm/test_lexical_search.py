"""Ranked search against a plain scoring of every document. Texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from linemill.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs if plain_terms(t) and i is not None]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(plain_terms(text)) if c[t])
            scored += [(-score, doc_id)] if score > 0 else []
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("segment_bytes", [300, 10**9])
def test_search_equals_plain_scoring(spark, documents, odd_rows, segment_bytes):
    draw = random.Random(3)
    words = ["the", "The", "a", "mill", "río", "漢字", "x1", "rare", "é", "İ", *[f"w{i}" for i in range(40)]]
    docs = [(i, draw.choice(" -,\n_").join(draw.choices(words, k=draw.choice([1, 3, 8, 8, 40])))) for i in range(20, 300)]
    docs += odd_rows + [(i, "the same copy of a rare text") for i in range(1000, 1100)] + [(None, "the mill")]
    items = [(1, "the rare mill"), (2, "w1 w2 w3 w1, W4"), (3, None), (4, "unknownword"), (5, "same copy"), (6, "漢字-x1 É é"), (7, "")]
    index = lexical_search.build_index(documents(docs), segment_bytes)
    queries = spark.createDataFrame([*items, (None, "the"), (1, "the rare mill")], "item_id long, text string")
    got = lexical_search.search(index, queries, 7, block_terms=6)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, 7)


def test_empty_tables_give_no_results(spark, documents):
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(documents([])), queries, 5).count() == 0
    index = lexical_search.build_index(documents([(1, "the mill")]))
    assert lexical_search.search(index, queries.limit(0), 5).count() == 0
