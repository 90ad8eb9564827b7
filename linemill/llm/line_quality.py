"""Document quality from a conditional random field over lines.

Every line is good or bad. Its features describe its characters and words and those of
the lines before and after it, and the field adds how good and bad lines follow each
other. Forward and backward sums give each line's probability of being bad; their mean,
weighted by line length, is mapped to the probability that the document is good.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.frames import slices, texts
from linemill.llm.labelled import Adam, in_fold, sample
from linemill.sources.tables import read_table

#: Labelled documents of each class that training reads at most.
TRAIN_DOCS = 1000
THRESHOLD = 0.3
CLASSES = ("L", "Lu", "N", "Z", ".,", "P", "S")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """A class number for each code point: letter, capital, digit, space, full stop or
    comma, other punctuation, symbol or anything else."""
    table = np.full(sys.maxunicode + 1, 6, dtype=np.uint8)
    for code in range(0x3000):
        kind = unicodedata.category(chr(code))
        table[code] = 1 if kind == "Lu" else {"L": 0, "M": 0, "N": 2, "Z": 3, "P": 5}.get(kind[0], 6)
    table[[9, 10, 13]] = 3
    table[[ord("."), ord(",")]] = 4
    table[0x3000:0xE000] = 0
    return table


def line_features(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, and the line
    count of each text; an empty text is one empty line."""
    split = [text.split("\n") for text in batch]
    counts = np.array([len(lines) for lines in split])
    lines = [line for own in split for line in own]
    codes = np.frombuffer(("\n".join(lines) + "\n").encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths + 1) - lengths - 1
    classes = character_classes()[codes]
    shares = np.stack([np.add.reduceat(classes == k, starts, dtype=np.int64) for k in range(len(CLASSES))], axis=1)
    shares[:, 3] -= 1  # the line's end
    shares = shares / np.maximum(lengths, 1)[:, None]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    fresh = np.array([len(set(w)) for w in words]) / np.maximum(n_words, 1)
    repeated = np.fromiter((seen for own in split for seen in earlier(own)), dtype=float, count=len(lines))
    own = np.column_stack([
        np.sqrt(shares), np.log1p(lengths) / 8, lengths == 0, np.minimum(lengths / np.maximum(n_words, 1), 30) / 10,
        fresh, (fresh < 0.5) & (n_words > 8), repeated])
    first = np.zeros(len(lines), dtype=bool)
    first[np.cumsum(counts) - counts] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last, np.ones(len(lines))]).astype(np.float32), lengths, counts


def earlier(lines: list[str]) -> Iterator[bool]:
    """For each line whether it stood in the text before."""
    seen: set[str] = set()
    for line in lines:
        yield len(line) > 0 and line in seen
        seen.add(line)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(x.take(0, axis), x.take(1, axis))


def marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being bad, and of each pair of states in a row, summed.

    ``scores`` speak for bad. Texts of similar length are run side by side.
    """
    bad, pairs = np.empty(len(scores)), np.zeros((2, 2))
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts, kind="stable")
    for a, b in slices(order, [int(counts[order[min(i + 999, len(order) - 1)]]) for i in range(len(order))], 1_000_000):
        docs = order[a:b]
        steps = int(counts[docs[-1]])
        inside = np.arange(steps)[:, None] < counts[docs]
        at = np.where(inside, starts[docs] + np.arange(steps)[:, None], 0)
        emit = np.stack([np.zeros_like(at, dtype=float), np.where(inside, scores[at], 0)], axis=2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, steps):
            ahead[t] = np.where(inside[t][:, None], emit[t] + log_sum(ahead[t - 1][:, :, None] + moves, 1), ahead[t - 1])
        for t in range(steps - 2, -1, -1):
            behind[t] = np.where(inside[t + 1][:, None], log_sum(moves + (emit[t + 1] + behind[t + 1])[:, None, :], 2), 0)
        total = log_sum(ahead[-1], 1)
        bad[at[inside]] = np.exp(ahead[..., 1] + behind[..., 1] - total)[inside]
        both = np.exp(ahead[:-1, :, :, None] + moves + (emit[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        pairs += both[inside[1:]].sum(axis=0)
    return bad, pairs


def bad_share(model: dict, batch: list[str]) -> np.ndarray:
    features, lengths, counts = line_features(batch)
    bad, _ = marginals(features @ model["line"], counts, model["moves"])
    first = np.cumsum(counts) - counts
    return np.add.reduceat(bad * (lengths + 1), first) / np.add.reduceat(lengths + 1, first)


def train(examples: pd.DataFrame, rounds: int = 80) -> dict[str, np.ndarray]:
    """Fit the field to ``(text, label)`` rows, label 1 for good documents.

    Lines start with their document's label. Half-way, lines of bad documents that the
    field takes for good are relabelled, as such documents hold ordinary lines too.
    Without rows of both classes the score is constant at their share of good ones.
    """
    labels = examples["label"].to_numpy(dtype=float)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    flat = {"line": np.zeros(line_features([""])[0].shape[1]), "moves": np.zeros((2, 2)),
            "map": np.array([np.log(share / (1 - share)), 0.0])}
    if len(set(labels.tolist())) < 2:
        return flat
    column = examples["text"].tolist()
    features, lengths, counts = line_features(column)
    owner = np.repeat(np.arange(len(column)), counts)
    gold = 1 - labels[owner]
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))[owner] * np.sqrt(lengths + 1)
    weight /= weight.sum()
    model = {"line": flat["line"].copy(), "moves": flat["moves"].copy()}
    adam = Adam(model, 0.1)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    for step in range(rounds):
        bad, pairs = marginals(features @ model["line"], counts, model["moves"])
        if step == rounds // 2:
            gold = np.where((gold == 1) & (bad < 0.2), 0, gold)
        seen = np.zeros((2, 2))
        np.add.at(seen, (gold[inner].astype(int), gold[inner + 1].astype(int)), 1)
        adam.step({"line": features.T @ ((bad - gold) * weight) + 1e-4 * model["line"],
                   "moves": (pairs - seen) / max(len(inner), 1)})
    x = np.column_stack([np.ones(len(column)), bad_share(model, column)])
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ fit))
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (labels - p) - 1e-3 * fit)
    return model | {"map": fit}


def text_scores(model: dict, batch: list[str]) -> np.ndarray:
    return 1 / (1 + np.exp(-(model["map"][0] + model["map"][1] * bad_share(model, batch))))


def scorer(model: dict):
    """A column function giving each whole text's quality, 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["OMP_NUM_THREADS"] = "1"
        for batch in batches:
            column = batch.fillna("").tolist()
            parts = [text_scores(model, column[a:b]) for a, b in slices(column, [len(x) for x in column], 2_000_000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score


def fitted(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_DOCS) -> dict[str, np.ndarray]:
    """A field fitted to the labelled documents outside the held-out fifth."""
    return train(sample(docs, labels, "quality", in_fold(5, 0), per_class))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality; the fold that training never saw is marked."""
    docs = read_table(spark, sf_dir, "documents")
    score = scorer(fitted(docs, read_table(spark, sf_dir, "labels")))
    scored = texts(docs).select("doc_id", in_fold(5, 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
