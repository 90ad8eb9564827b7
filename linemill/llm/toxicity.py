"""Toxicity scores from a bidirectional GRU with attention pooling.

Each word enters as the vector of the word itself and the summed vectors of its
character sequences, so inflected or unseen forms of an insult are still recognised.
The network reads windows that overlap, attention weighs their words, and a document is
as toxic as its worst window. Training runs in numpy on the driver over a bounded sample;
scoring runs in the tasks over all windows of every text.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.frames import slices, texts
from linemill.llm.labelled import Adam, in_fold, sample
from linemill.sources.tables import read_table

WINDOW, STRIDE = 48, 36
WORD_SLOTS, GRAM_SLOTS = 1 << 13, 1 << 15
WORD_DIM, GRAM_DIM, HIDDEN = 8, 12, 16
GRAMS = (4, 6, 8)
#: Longer runs without a space are read in parts of this many characters, which overlap by
#: the longest character sequence so that none is missed.
LONG_WORD = 64
#: Labelled documents of each class that training reads at most.
TRAIN_DOCS = 1500
THRESHOLD = 0.7


class Vocabulary(dict):
    """Numbers words in the order they come; 0 is the padding."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self) + 1
        return n


def windows(batch: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words (from number 1), the word numbers of every window, padded with 0, and
    the window count of each text. Every text has at least one window."""
    vocabulary, rows, counts = Vocabulary(), [], []
    for text in batch:
        words = text.lower().split()
        if max(map(len, words), default=0) > LONG_WORD:
            words = [word[i:i + LONG_WORD] for word in words for i in range(0, len(word), LONG_WORD - max(GRAMS))]
        n = max(1, -(-(len(words) - WINDOW) // STRIDE) + 1)
        ids = np.zeros((n - 1) * STRIDE + WINDOW, dtype=np.int32)
        ids[:len(words)] = np.fromiter(map(vocabulary.__getitem__, words), dtype=np.int32, count=len(words))
        rows.append(np.lib.stride_tricks.sliding_window_view(ids, WINDOW)[::STRIDE])
        counts.append(n)
    return list(vocabulary), np.concatenate(rows), np.array(counts)


def word_inputs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each word and of its character sequences: ``(word slot, gram slots, first
    gram of each word)``."""
    bare = [w.strip(string.punctuation) or w for w in words]
    marked = "".join([f"<{w}{'>' * max(GRAMS)}" for w in bare])
    chars = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(w) for w in bare])
    starts = np.cumsum(lengths + 1 + max(GRAMS)) - lengths - 1 - max(GRAMS)
    inside = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    slots = []
    for n in GRAMS:
        mixed = np.full(len(inside), n, dtype=np.uint64)
        for k in range(n):
            mixed = (mixed ^ chars[inside + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        slots.append((mixed % np.uint64(GRAM_SLOTS)).astype(np.int64))
    mixed = chars[inside] * (np.arange(len(inside), dtype=np.uint64) - np.repeat(np.cumsum(lengths) - lengths, lengths).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    first = np.cumsum(lengths) - lengths
    own = np.add.reduceat(mixed * np.uint64(0xD6E8FEB86659FD93), first) >> np.uint64(40)
    return (own % np.uint64(WORD_SLOTS)).astype(np.int64), np.stack(slots, axis=1), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    inputs = WORD_DIM + GRAM_DIM
    shapes = {"word": (WORD_SLOTS, WORD_DIM, 0.02), "gram": (GRAM_SLOTS, GRAM_DIM, 0.02),
              "in": (2, inputs, 3 * HIDDEN, inputs ** -0.5), "in_bias": (2, 1, 3 * HIDDEN, 0.0),
              "state": (2, HIDDEN, 3 * HIDDEN, HIDDEN ** -0.5), "attend": (2 * HIDDEN, 0.1),
              "out": (2 * HIDDEN, 0.3), "out_bias": (1, 0.0)}
    return {k: (rng.standard_normal(shape) * scale).astype(np.float32) for k, (*shape, scale) in shapes.items()}


def embed(weights: dict, words: list[str]) -> tuple[np.ndarray, tuple]:
    """Input vectors by word number, zeros for the padding, and for up to 20,000 words the
    slots they come from."""
    out = np.zeros((len(words) + 1, WORD_DIM + GRAM_DIM), dtype=np.float32)
    if not words:
        return out, ()
    if len(words) > 20_000:  # in parts, as every word has a vector for each of its sequences
        for i in range(0, len(words), 20_000):
            out[i + 1:i + 20_001] = embed(weights, words[i:i + 20_000])[0][1:]
        return out, ()
    own, grams, first = word_inputs(words)
    out[1:, :WORD_DIM] = weights["word"][own]
    out[1:, WORD_DIM:] = np.add.reduceat(weights["gram"][grams].sum(axis=1), first)
    return out, (own, grams, first)


def forward(weights: dict, inputs: np.ndarray, ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """A logit for each window; with ``keep``, also what ``backward`` needs."""
    n, steps = ids.shape
    table = inputs @ weights["in"] + weights["in_bias"]
    state = np.zeros((2, n, HIDDEN), dtype=np.float32)
    states = np.empty((steps, 2, n, HIDDEN), dtype=np.float32)
    kept = []
    for t in range(steps):
        x = np.stack([table[0][ids[:, t]], table[1][ids[:, steps - 1 - t]]])
        a = state @ weights["state"]
        gates = sigmoid(x[..., :2 * HIDDEN] + a[..., :2 * HIDDEN])
        z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(x[..., 2 * HIDDEN:] + r * a[..., 2 * HIDDEN:])
        if keep:
            kept.append((state, z, r, new, a[..., 2 * HIDDEN:]))
        state = new + z * (state - new)
        states[t] = state
    both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)  # step, window, unit
    score = both @ weights["attend"] + np.where(ids.T > 0, 0, -1e9).astype(np.float32)
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", share, both)
    return pooled @ weights["out"] + weights["out_bias"], {"steps": kept, "both": both, "share": share, "pooled": pooled}


def backward(weights: dict, inputs: np.ndarray, slots: tuple, ids: np.ndarray, kept: dict, d_logit: np.ndarray) -> dict:
    """Gradients of all weights from those of the logits."""
    both, share, pooled = kept["both"], kept["share"], kept["pooled"]
    grads = {k: np.zeros_like(v) for k, v in weights.items()}
    grads["out"], grads["out_bias"][0] = pooled.T @ d_logit, d_logit.sum()
    d_pooled = d_logit[:, None] * weights["out"]
    d_share = np.einsum("nh,tnh->tn", d_pooled, both)
    d_score = share * (d_share - (share * d_share).sum(axis=0))
    grads["attend"] = np.einsum("tn,tnh->h", d_score, both)
    d_both = share[..., None] * d_pooled + d_score[..., None] * weights["attend"]
    steps = len(both)
    d_xs = np.empty((2, steps, ids.shape[0], 3 * HIDDEN), dtype=np.float32)
    d_state = np.zeros((2, ids.shape[0], HIDDEN), dtype=np.float32)
    for t in reversed(range(steps)):
        state, z, r, new, a_new = kept["steps"][t]
        d_state = d_state + np.stack([d_both[t, :, :HIDDEN], d_both[steps - 1 - t, :, HIDDEN:]])
        d_new = d_state * (1 - z) * (1 - new * new)
        d_z, d_r = d_state * (state - new) * z * (1 - z), d_new * a_new * r * (1 - r)
        d_a = np.concatenate([d_z, d_r, d_new * r], axis=2)
        d_x = np.concatenate([d_z, d_r, d_new], axis=2)
        grads["state"] += state.transpose(0, 2, 1) @ d_a
        d_state = d_state * z + d_a @ weights["state"].transpose(0, 2, 1)
        d_xs[0, t], d_xs[1, steps - 1 - t] = d_x
    order = np.argsort(ids.T, axis=None, kind="stable")
    numbers, first_use = np.unique(ids.T.ravel()[order], return_index=True)
    d_table = np.zeros((2, len(inputs), 3 * HIDDEN), dtype=np.float32)
    d_table[:, numbers] = np.add.reduceat(d_xs.reshape(2, -1, 3 * HIDDEN)[:, order], first_use, axis=1)
    grads["in"] = inputs.T @ d_table
    grads["in_bias"] = d_table.sum(axis=1, keepdims=True)
    d_inputs = (d_table @ weights["in"].transpose(0, 2, 1)).sum(axis=0)[1:]
    own, grams, first = slots
    np.add.at(grads["word"], own, d_inputs[:, :WORD_DIM])
    spread = np.repeat(d_inputs[:, WORD_DIM:], np.diff(np.append(first, len(grams))), axis=0)
    for k in range(grams.shape[1]):
        np.add.at(grads["gram"], grams[:, k], spread)
    return grads


def gram_odds(words: list[str], ids: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How strongly each character sequence speaks for toxic documents: the logarithm of its
    odds, for sequences that several toxic documents have in common."""
    _, grams, first = word_inputs(words)
    last = np.append(first[1:], len(grams))
    seen = np.zeros((2, GRAM_SLOTS))
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    for doc, rows in zip(owner[cuts], np.split(ids, cuts[1:])):
        own = np.unique(rows)
        own = own[own > 0] - 1
        if len(own):
            seen[labels[doc], np.unique(grams[np.concatenate([np.arange(first[w], last[w]) for w in own])])] += 1
    totals = np.bincount(labels, minlength=2)
    odds = np.log((seen[1] + 0.1) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
    return np.where(seen[1] >= max(3, 0.01 * totals[1]), np.clip(odds, -2, 6), 0)


def train(examples: pd.DataFrame, rounds: int = 240, batch: int = 96, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to ``(text, label)`` rows.

    The first number of each character sequence starts from its odds. Only whole documents
    are labelled, so a toxic one is represented by its most suspicious window, first by
    these odds and later by the network's own scores.
    Without rows of both classes the network is constant at the rows' share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    weights = new_weights(rng)
    labels = examples["label"].to_numpy(dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        weights["out"][:] = 0
        weights["out_bias"][:] = np.log(share / (1 - share))
        return weights
    words, ids, counts = windows(examples["text"].tolist())
    owner = np.repeat(np.arange(len(labels)), counts)
    weights["gram"][:, 0] = gram_odds(words, ids, owner, labels) / 4
    marks = np.append(0, embed(weights, words)[0][1:, WORD_DIM])[ids].max(axis=1)
    clean = np.flatnonzero(labels[owner] == 0)
    adam = Adam(weights, 0.01)
    for step in range(rounds):
        if step % 100 == 0:
            if step:
                toxic = np.flatnonzero(labels[owner] == 1)
                inputs, _ = embed(weights, words)
                marks[toxic] = np.concatenate([forward(weights, inputs, ids[toxic[i:i + 2048]])[0] for i in range(0, len(toxic), 2048)])
                hard = np.concatenate([forward(weights, inputs, ids[clean[i:i + 2048]])[0] for i in range(0, len(clean), 2048)])
                hard = clean[np.argsort(-hard)[:max(batch, len(clean) // 20)]]
            order = np.lexsort((-marks, owner))
            worst = order[np.flatnonzero(np.diff(owner[order], prepend=-1))]
            worst = worst[labels[owner[worst]] == 1]
        half = batch // 2
        picked = np.concatenate([rng.choice(worst, half), rng.choice(clean, half // 2 if step >= 100 else half)]
                                + ([rng.choice(hard, half - half // 2)] if step >= 100 else []))
        used, local = np.unique(ids[picked], return_inverse=True)
        own_words = [words[i - 1] for i in used if i > 0]
        local = local.reshape(ids[picked].shape) + (0 if used[0] == 0 else 1)
        inputs, slots = embed(weights, own_words)
        logit, kept = forward(weights, inputs, local, keep=True)
        d_logit = ((sigmoid(logit) - labels[owner[picked]]) / len(picked)).astype(np.float32)
        adam.rate = 0.01 * (1 - 0.9 * step / rounds)
        adam.step(backward(weights, inputs, slots, local, kept, d_logit), slower=("word", "gram"))
    return weights


def text_scores(weights: dict, batch: list[str]) -> np.ndarray:
    """The highest probability of any window of each text."""
    words, ids, counts = windows(batch)
    inputs, _ = embed(weights, words)
    logits = np.concatenate([forward(weights, inputs, ids[i:i + 1024])[0] for i in range(0, len(ids), 1024)])
    return sigmoid(np.maximum.reduceat(logits, np.cumsum(counts) - counts)).astype(float)


def scorer(weights: dict):
    """A column function giving each whole text's toxicity, 0 to 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["OMP_NUM_THREADS"] = "1"
        for batch in batches:
            column = batch.fillna("").tolist()
            parts = [text_scores(weights, column[a:b]) for a, b in slices(column, [len(x) for x in column], 1_000_000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score


def fitted(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_DOCS) -> dict[str, np.ndarray]:
    """A network fitted to the labelled documents outside the held-out third."""
    return train(sample(docs, labels, "toxic", in_fold(3, 1), per_class))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    return docs.where(scorer(fitted(docs, labels))(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; the fold that training never saw is marked."""
    docs = read_table(spark, sf_dir, "documents")
    score = scorer(fitted(docs, read_table(spark, sf_dir, "labels")))
    scored = texts(docs).select("doc_id", in_fold(3, 1).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
