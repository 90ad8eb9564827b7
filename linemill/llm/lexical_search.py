"""Ranked lexical search over a length-stratified index.

The index is a table of segments, each built in one task from its own documents. A segment
sorts its documents by length; each term's postings follow that order and, among documents
of equal length, the term's frequency. All documents whose lengths give the same
normaliser ``m`` form a stratum, so a term's impact is computed once per stratum and
frequency. The highest impacts of a query's terms bound what a stratum can reach: strata
are visited from the highest bound on, until the bound falls below the query's k-th score.

Terms are runs of ASCII letters and digits and of all non-ASCII characters, A-Z taken as
a-z. Texts are indexed whole, and no document is left out but those without any term.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemill.llm.frames import saved
from linemill.sources.tables import read_table

TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of text after which a task closes a segment.
SEGMENT_BYTES = 16_000_000
#: Pairs of query and term searched at a time; the queries are cut into such blocks.
BLOCK_TERMS = 50_000
SEGMENT = "n_docs long, n_terms long, terms binary, starts binary, doc_ids binary, lengths binary, places binary, freqs binary"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def new_segment(doc_ids: list[int], documents: list[np.ndarray], terms: list[bytes]) -> pd.DataFrame:
    """Documents as arrays of term numbers, turned into postings by term, length and frequency."""
    sizes = np.array([len(d) for d in documents], dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    keys, freqs = np.unique(np.concatenate(documents) * len(documents) + np.repeat(place, sizes), return_counts=True)
    term, places = keys // len(documents), keys % len(documents)
    lengths = sizes[order]
    by = np.lexsort((freqs, lengths[places], term))
    return pd.DataFrame({
        "n_docs": [len(sizes)], "n_terms": [int(sizes.sum())], "terms": [b" ".join(terms)],
        "starts": [np.searchsorted(term, np.arange(len(terms) + 1)).astype("<i8").tobytes()],
        "doc_ids": [np.array(doc_ids, dtype="<i8")[order].tobytes()], "lengths": [lengths.astype("<i8").tobytes()],
        "places": [places[by].astype("<i4").tobytes()], "freqs": [freqs[by].astype("<i4").tobytes()]})


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """The saved segments of ``docs (doc_id, text)``. Rows without a doc_id have no name to
    be found by and are left out; repeated rows are documents of their own."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        doc_ids, documents, size = [], [], 0
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = np.array(list(map(numbers.__getitem__, terms_of(text))), dtype=np.int64)
                if len(own):
                    doc_ids.append(doc_id)
                    documents.append(own)
                    size += len(text)
                if size > segment_bytes:
                    yield new_segment(doc_ids, documents, list(numbers))
                    doc_ids, documents, size = [], [], 0
                    numbers.clear()
        if documents:
            yield new_segment(doc_ids, documents, list(numbers))

    return saved(docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(run, SEGMENT), "lexical-index")


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given half-open ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def column(row: dict, name: str, kind: str = "<i8") -> np.ndarray:
    return np.frombuffer(row[name], dtype=kind)


class Best:
    """A query's highest scores so far, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.score, self.doc_id = k, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def floor(self) -> int:
        """The score that a document has to reach to count."""
        return int(self.score[-1]) if len(self.score) == self.k else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        own = score >= self.floor()
        score, doc_id = np.append(self.score, score[own]), np.append(self.doc_id, doc_id[own])
        first = np.lexsort((doc_id, -score))[:self.k]
        self.score, self.doc_id = score[first], doc_id[first]


class Segment:
    """A segment's postings for the terms of a block of queries, with their impacts."""

    def __init__(self, row: dict, weights: dict[bytes, int], n_docs: int, n_terms: int):
        number = {term: i for i, term in enumerate(row["terms"].split()) if term in weights}
        self.slot = {term: i for i, term in enumerate(number)}
        starts, known = column(row, "starts"), np.array(list(number.values()), dtype=np.int64)
        own, self.doc_ids = ranges(starts[known], starts[known + 1]), column(row, "doc_ids")
        self.place, freq = column(row, "places", "<i4")[own], column(row, "freqs", "<i4")[own].astype(np.int64)
        norm = 50 + 50 * column(row, "lengths") * n_docs // n_terms
        stratum = np.cumsum(np.diff(norm, prepend=norm[0]) != 0)[self.place]
        term = np.repeat(np.arange(len(known)), starts[known + 1] - starts[known])
        self.n_strata = int(stratum.max(initial=-1)) + 1

        list_ends = np.diff(term * self.n_strata + stratum, prepend=-1) != 0
        runs = np.flatnonzero(list_ends | (np.diff(freq, prepend=0) != 0))
        weight = np.array([weights[t] for t in number], dtype=np.int64)[term[runs]]
        impact = weight * (1_000_000_000 * freq[runs] // (1000 * freq[runs] + 20 * norm[self.place[runs]]))
        self.impact = np.repeat(impact, np.diff(np.append(runs, len(own))))
        #: One list per term and stratum: where it starts and ends, and its highest impact.
        self.start = np.flatnonzero(list_ends)
        self.end = np.append(self.start[1:], len(own))
        self.stratum = stratum[self.start]
        self.top = np.maximum.reduceat(self.impact, self.start) if len(own) else self.impact
        self.lists = np.searchsorted(term[self.start], np.arange(len(known) + 1))

    def search(self, terms: list[bytes], best: Best) -> None:
        slots = np.array([self.slot[t] for t in terms if t in self.slot], dtype=np.int64)
        lists = ranges(self.lists[slots], self.lists[slots + 1])
        stratum, bound = self.stratum[lists], np.zeros(self.n_strata, dtype=np.int64)
        np.add.at(bound, stratum, self.top[lists])
        order, at, step = np.argsort(-bound, kind="stable"), 0, 16
        while at < len(order) and bound[order[at]] >= best.floor():
            visited = np.zeros(self.n_strata, dtype=bool)
            visited[order[at:at + step]] = True
            own = lists[visited[stratum]]
            postings = ranges(self.start[own], self.end[own])
            score = np.zeros(len(self.doc_ids), dtype=np.int64)
            np.add.at(score, self.place[postings], self.impact[postings])
            best.add(score, self.doc_ids)
            at, step = at + step, 4 * step


def query_terms(queries: DataFrame) -> DataFrame:
    """``(item_id, term)``, each once; rows of the same item are one query. Items without
    an id or without terms have none."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, t) for i, text in zip(batch["item_id"], batch["text"]) for t in set(terms_of(text))]
            yield pd.DataFrame(found, columns=["item_id", "term"])

    return queries.where("item_id is not null").select("item_id", "text").mapInPandas(run, "item_id long, term binary").distinct()


def document_frequencies(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given terms occurs; tasks add up their segments."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for row in batch.to_dict("records"):
                sizes = np.diff(column(row, "starts")).tolist()
                for term, n in zip(row["terms"].split(), sizes):
                    if term in terms:
                        found[term] += n
        yield pd.DataFrame({"term": list(found.keys()), "n": pd.Series(found.values(), dtype="int64")})

    rows = index.select("terms", "starts").mapInPandas(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in rows.collect()}


def search(index: DataFrame, queries: DataFrame, k: int, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each query.

    Queries are taken in blocks of about ``block_terms`` terms. A task goes through its
    segments with a block and keeps each query's best; the tasks' results are merged.
    """
    spark = index.sparkSession
    terms = saved(query_terms(queries), "query-terms")
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    found, blocks = [], -(-terms.count() // block_terms) if n_docs else 0
    for number in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toPandas()
        items = {item: list(map(bytes, part)) for item, part in own.groupby("item_id")["term"]}
        held = document_frequencies(index, set(map(bytes, own["term"])))
        weights = {t: int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1)))) for t, df in held.items()}
        found.append(saved(index.mapInPandas(task(items, weights, n_docs, n_terms, k), "item_id long, doc_id long, score long"), "ranked"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def task(items: dict[int, list[bytes]], weights: dict[bytes, int], n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: Best(k) for item in items}
        for batch in batches:
            for row in batch.to_dict("records"):
                segment = Segment(row, weights, n_docs, n_terms)
                for item, terms in items.items():
                    segment.search(terms, best[item])
        for item, held in best.items():
            yield pd.DataFrame({"item_id": item, "doc_id": held.doc_id, "score": held.score})

    return run


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(build_index(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "benchmark"), 50)
