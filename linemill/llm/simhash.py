"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Of two 64-bit fingerprints at most three bits apart, one 32-bit half differs in at most
one bit. Every distinct fingerprint is therefore posted under both halves and looks up
the halves one bit away; only upwards, as of two halves one bit apart either is the other
with one bit set. Whatever meets under a half is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.components import components
from linemill.llm.frames import checkpointed, saved, texts
from linemill.operators.joins import sized_join
from linemill.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Ids to leave out are sent to every task up to this measured size; beyond it the
#: documents are shuffled.
SPARE_BYTES = 64 * 1024 * 1024
HALF = 32


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs without white space, A-Z taken as a-z; a bit is set if over half of
    the shingles' XXH64 values have it. No words give 0.
    """
    from xxhash import xxh64_digest

    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    last = ends[min(words, len(parts)) - 1:]
    hashes = b"".join([xxh64_digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)])
    n = len(hashes) // 8
    table, counts = np.frombuffer(hashes, dtype=np.uint8).reshape(n, 8), np.zeros(64, dtype=np.int64)
    for i in range(0, n, 65536):
        counts += np.unpackbits(table[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every whole text; a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": [fingerprint(t, words) for t in batch["text"]]})

    return texts(docs).mapInPandas(run, "doc_id long, fp long")


def linked(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints of one posting list that hang together, as links from the first of
    each connected set to its others."""
    left = np.unique(fps)
    while len(left) > 1:
        root, wave, left = left[0], left[:1], left[1:]
        while len(wave) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for fp in wave:
                near |= np.bitwise_count(left ^ fp) <= max_bits
            wave, left = left[near], left[~near]
            if len(wave):
                yield np.full(len(wave), root), wave


def posting_links(max_bits: int):
    """Links within each key of a stream of ``(key, fp)`` ordered by key."""
    def links(keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(keys)]])
        pairs = starts[ends - starts == 2]
        a, b = fps[pairs], fps[pairs + 1]
        near = np.bitwise_count(a ^ b) <= max_bits
        found = [(a[near], b[near])]
        for i in np.flatnonzero(ends - starts > 2):
            found += linked(fps[starts[i]:ends[i]], max_bits)
        a, b = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key so far
        for batch in batches:
            keys, fps = batch["key"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])
            if held and (last or held[0][0][0] != keys[0]):
                held.append((keys[:last], fps[:last]))
                yield links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            elif last:
                yield links(keys[:last], fps[:last])
            held.append((keys[last:], fps[last:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)`` between distinct fingerprints, enough of them to connect all that are
    within ``max_bits`` (3 at most) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("halves one bit away find distances up to 3")
    bits = F.array(*[F.lit(1 << i) for i in range(HALF)])
    posted = None
    for half in (0, 1):
        value = F.shiftrightunsigned("fp", HALF * half).bitwiseAND(F.lit((1 << HALF) - 1))
        ball = F.transform(F.filter(bits, lambda b: F.col("_value").bitwiseAND(b) == 0), lambda b: F.col("_value").bitwiseOR(b))
        rows = fps.withColumn("_value", value).select(F.explode(F.concat(F.array("_value"), ball)).alias("key"), "fp")
        rows = rows.select((F.col("key") + F.lit(half << HALF)).alias("key"), "fp")
        posted = rows if posted is None else posted.union(rows)
    ordered = posted.repartition("key").sortWithinPartitions("key")
    return ordered.mapInPandas(posting_links(max_bits), "a long, b long")


def grouped(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, fp)`` of every row and ``(fp, component, component_id)`` of every fingerprint."""
    rows = saved(fingerprints(docs, words), "fingerprints")
    nodes = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    found = components(fingerprint_links(nodes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    joined = nodes.join(found, "fp")
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    reached = joined.join(smallest, "component").select("fp", "component", "smallest")
    return rows, checkpointed(nodes.join(reached, "fp", "left").select(
        "fp", F.coalesce("component", "fp").alias("component"), F.coalesce("smallest", "first").alias("component_id")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest doc_id reachable over links between
    fingerprints at most ``max_bits`` apart.

    Copies share a fingerprint and are one node of the graph. Texts without words all
    have fingerprint 0 and are linked like any others. An empty table gives no rows.
    """
    rows, owners = grouped(docs, words, max_bits)
    return rows.join(owners, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group, with its smallest doc_id.

    An id that occurs more than once, or is null, does not tell which row to keep. Such rows
    are judged by their fingerprints, so repeated rows leave one, and different texts that
    share an id each stay if they are the first of their group.
    """
    rows, owners = grouped(docs, words, max_bits)
    ids = rows.join(owners, "fp").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
    unclear = F.col("doc_id").isNull() | (F.col("n") > 1)
    others = checkpointed(ids.where(unclear | (F.col("doc_id") != F.col("first"))).select("doc_id", unclear.alias("unclear")))
    known = docs.where("doc_id IS NOT NULL")
    kept = sized_join(known, others.select("doc_id"), "doc_id", "left_anti", max_bytes=SPARE_BYTES)
    repeated = others.where("unclear").select("doc_id")
    if not repeated.take(1):
        return kept

    @F.pandas_udf("long")
    def own_fingerprint(column: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text or "", words) for text in column], dtype="int64")

    again = docs.where("doc_id IS NULL").unionByName(sized_join(known, repeated, "doc_id", "left_semi", max_bytes=SPARE_BYTES))
    judged = again.select(F.struct("*").alias("row")).withColumn("fp", own_fingerprint("row.text"))
    first = judged.join(owners, "fp").where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["component"])
    return kept.unionByName(first.select("row.*"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
