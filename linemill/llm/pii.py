"""Personal data in texts: exact patterns, and a character-level BiLSTM-CRF for other spellings.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. The
network reads overlapping windows of characters and labels each character; labels are
taken from the window where a character stands most central, so one sequence holds for
the whole text. Its spans are added if they don't touch a pattern's and their digits
pass the check of their kind.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.frames import texts
from linemill.llm.labelled import Adam
from linemill.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
HIDDEN, CHAR_DIM, CHARS = 16, 12, 129
#: Documents whose words surround the made-up training spans.
CARRIER_DOCS = 200

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses found from their @, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end, "email"
        at = text.find("@", end if match else at + 1)


def valid(kind: str, value: str) -> bool:
    """Whether the digits of a span make one of its kind."""
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts)
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else "@" in value


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by start and then kind."""
    found = list(emails(text))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def characters(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4"), CHARS - 1).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    tags = len(KINDS) + 1
    shapes = {"char": (CHARS, CHAR_DIM, 0.5), "in": (2, CHAR_DIM, 4 * HIDDEN, CHAR_DIM ** -0.5),
              "in_bias": (2, 1, 4 * HIDDEN, 0.1), "state": (2, HIDDEN, 4 * HIDDEN, HIDDEN ** -0.5),
              "out": (2 * HIDDEN, tags, 0.3), "out_bias": (tags, 0.0), "next": (tags, tags, 0.1)}
    return {k: (rng.standard_normal(shape) * scale).astype(np.float32) for k, (*shape, scale) in shapes.items()}


def tag_scores(weights: dict, ids: np.ndarray) -> tuple[np.ndarray, list, np.ndarray]:
    """Scores by step, window and tag; what ``backward`` needs comes with them."""
    n, steps = ids.shape
    table = weights["char"] @ weights["in"] + weights["in_bias"]
    h, c = (np.zeros((2, n, HIDDEN), dtype=np.float32) for _ in range(2))
    states, kept = np.empty((steps, 2, n, HIDDEN), dtype=np.float32), []
    for t in range(steps):
        a = np.stack([table[0][ids[:, t]], table[1][ids[:, steps - 1 - t]]]) + h @ weights["state"]
        i, f, o = np.split(sigmoid(a[..., :3 * HIDDEN]), 3, axis=2)
        g = np.tanh(a[..., 3 * HIDDEN:])
        new = f * c + i * g
        squashed = np.tanh(new)
        kept.append((h, c, i, f, o, g, squashed))
        h, c = o * squashed, new
        states[t] = h
    both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
    return both @ weights["out"] + weights["out_bias"], kept, both


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def crf_gradients(scores: np.ndarray, moves: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the negative log-likelihood of ``gold`` by forward and backward sums."""
    steps, n, tags = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = log_sum(ahead[-1], 1)
    d_scores = np.exp(ahead + behind - total[:, None])
    pair = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    d_moves = pair.sum(axis=(0, 1))
    np.add.at(d_moves, (gold[:-1], gold[1:]), -1)
    at = np.indices(gold.shape)
    d_scores[at[0], at[1], gold] -= 1
    return d_scores / n, d_moves / n


def backward(weights: dict, ids: np.ndarray, kept: list, both: np.ndarray, d_scores: np.ndarray) -> dict:
    steps, n = len(both), len(ids)
    grads = {"out": np.einsum("tnh,tnk->hk", both, d_scores), "out_bias": d_scores.sum(axis=(0, 1)),
             "state": np.zeros_like(weights["state"])}
    d_both = d_scores @ weights["out"].T
    d_table = np.zeros((2, CHARS, 4 * HIDDEN), dtype=np.float32)
    d_h, d_c = np.zeros((2, n, HIDDEN), dtype=np.float32), np.zeros((2, n, HIDDEN), dtype=np.float32)
    for t in reversed(range(steps)):
        h, c, i, f, o, g, squashed = kept[t]
        d_h = d_h + np.stack([d_both[t, :, :HIDDEN], d_both[steps - 1 - t, :, HIDDEN:]])
        d_c = d_c + d_h * o * (1 - squashed * squashed)
        d_a = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o),
                              d_c * i * (1 - g * g)], axis=2)
        grads["state"] += h.transpose(0, 2, 1) @ d_a
        d_h, d_c = d_a @ weights["state"].transpose(0, 2, 1), d_c * f
        np.add.at(d_table[0], ids[:, t], d_a[0])
        np.add.at(d_table[1], ids[:, steps - 1 - t], d_a[1])
    grads["in"] = weights["char"].T @ d_table
    grads["in_bias"] = d_table.sum(axis=1, keepdims=True)
    grads["char"] = (d_table @ weights["in"].transpose(0, 2, 1)).sum(axis=0)
    return grads


def made_up(kind: str, rng: np.random.Generator) -> str:
    """An invented value of a kind, in one of several spellings."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    name = lambda: "".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(3, 9)))
    if kind == "email":
        return f"{name()}{rng.choice(['', '.', '_'])}{digits(rng.integers(0, 3))}@{name()}.{rng.choice(['com', 'org', 'net'])}"
    if kind == "ip":
        return str(rng.choice([".", ".", "[.]", " . "])).join(str(x) for x in rng.integers(0, 256, 4))
    if kind == "card":
        value = digits(15)
        value += next(d for d in "0123456789" if luhn(value + d))
        return str(rng.choice(["", " ", "-", ".", "/"])).join(value[i:i + 4] for i in range(0, 16, 4))
    a, b, c = digits(3), digits(3), digits(4)
    return str(rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+49 {a} {b}{c}", f"0049 {a} {b}{c}"]))


def labelled_windows(carriers: list[str], n: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows of real words around invented values, and a tag for each character. Numbers
    and codes that are no personal data stand among them."""
    words = [w for text in carriers for w in text.split()] or ["the", "of", "and"]
    ids, tags = np.empty((n, WINDOW), dtype=np.int64), np.empty((n, WINDOW), dtype=np.int64)
    for row in range(n):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            pick = rng.random()
            if pick < 0.15:
                kind = int(rng.integers(0, 4))
                part, tag = made_up(KINDS[kind], rng), kind + 1
            elif pick < 0.3:
                number = int(rng.integers(0, 10 ** int(rng.integers(1, 13))))
                part, tag = str(rng.choice([f"{number}", f"{number:x}", f"{number / 100}", f"v{number % 9}.{number % 7}.0",
                                            f"20{number % 90 + 10}-0{number % 9 + 1}-1{number % 9}"])), 0
            else:
                part, tag = words[int(rng.integers(0, len(words)))], 0
            text += part + " "
            marks += [tag] * len(part) + [0]
        cut = int(rng.integers(0, WINDOW))
        ids[row], tags[row] = characters(text)[cut:cut + WINDOW], marks[cut:cut + WINDOW]
    return ids, tags


def train(carriers: list[str], rounds: int = 300, batch: int = 64, seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = new_weights(rng)
    ids, tags = labelled_windows(carriers, 4000, rng)
    adam = Adam(weights, 0.02)
    for step in range(rounds):
        picked = rng.integers(0, len(ids), batch)
        scores, kept, both = tag_scores(weights, ids[picked])
        d_scores, d_moves = crf_gradients(scores, weights["next"], tags[picked].T)
        adam.rate = 0.02 * (1 - 0.9 * step / rounds)
        adam.step(backward(weights, ids[picked], kept, both, d_scores) | {"next": d_moves})
    return weights


def decode(weights: dict, ids: np.ndarray) -> np.ndarray:
    """The best tag sequence of each window."""
    scores, _, _ = tag_scores(weights, ids)
    best, back = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + weights["next"]
        back.append(ways.argmax(axis=1))
        best = ways.max(axis=1) + scores[t]
    path = [best.argmax(axis=1)]
    for step in reversed(back):
        path.append(step[np.arange(len(ids)), path[-1]])
    return np.stack(path[::-1], axis=1)


def network_spans(weights: dict, batch: list[str]) -> list[list[Span]]:
    """Valid spans that the network marks in whole texts.

    Every kind needs an @ or at least four digits, so windows with less can hold no
    valid span and are not run.
    """
    where, rows = [], []
    for doc, text in enumerate(batch):
        marks = np.array([m.start() for m in re.finditer("[0-9@]", text)], dtype=np.int64)
        if not len(marks):
            continue
        near = np.unique(np.concatenate([marks // STRIDE, marks // STRIDE - 1]))
        near = near[near >= 0]
        held = np.searchsorted(marks, near * STRIDE + WINDOW) - np.searchsorted(marks, near * STRIDE)
        signs = np.array([i for i in marks if text[i] == "@"], dtype=np.int64)
        held += 4 * (np.searchsorted(signs, near * STRIDE + WINDOW) - np.searchsorted(signs, near * STRIDE))
        for k in near[held >= 4].tolist():
            ids = characters(text[k * STRIDE:k * STRIDE + WINDOW])
            rows.append(np.pad(ids, (0, WINDOW - len(ids)), constant_values=32))
            where.append((doc, k * STRIDE))
    found: list[list[Span]] = [[] for _ in batch]
    if not rows:
        return found
    tags = np.concatenate([decode(weights, np.array(rows[i:i + 2048])) for i in range(0, len(rows), 2048)])
    joined: dict[int, dict[int, tuple[int, int]]] = {}
    centrality = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).tolist()
    for (doc, start), line in zip(where, tags):
        own = joined.setdefault(doc, {})
        for i, tag in enumerate(line.tolist()):
            if centrality[i] > own.get(start + i, (-1, 0))[0]:
                own[start + i] = (centrality[i], tag)
    for doc, own in joined.items():
        text, start, last, kind = batch[doc], None, -2, 0
        for i in [*sorted(i for i, (_, tag) in own.items() if tag), len(text) + 2]:
            tag = own[i][1] if i in own else 0
            if start is not None and (i != last + 1 or tag != kind):
                value = text[start:last + 1]
                a, b = start + len(value) - len(value.lstrip()), start + len(value.rstrip())
                if b > a and valid(KINDS[kind - 1], value):
                    found[doc].append((a, b, KINDS[kind - 1]))
                start = None
            if start is None:
                start, kind = i, tag
            last = i
    return found


def all_spans(weights: dict, batch: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those together with what the network adds."""
    out = []
    for text, more in zip(batch, network_spans(weights, batch)):
        base = pattern_spans(text)
        new = [s for s in more if all(s[1] <= b[0] or b[1] <= s[0] for b in base)]
        out.append((base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))))
    return out


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def fitted(docs: DataFrame) -> dict[str, np.ndarray]:
    """A network trained on invented values among words of ``CARRIER_DOCS`` documents."""
    picked = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(CARRIER_DOCS)
    rows = texts(docs).join(F.broadcast(picked), "doc_id")
    return train([r["text"] for r in sorted(rows.collect(), key=lambda r: (r["doc_id"], r["text"]))])


def find_personal_data(docs: DataFrame, weights: dict) -> DataFrame:
    """``(doc_id, base, spans)`` of every whole text, each a list of spans with offsets in
    code points; a null text counts as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["OMP_NUM_THREADS"] = "1"
        for batch in batches:
            found = all_spans(weights, batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [listed(b) for b, _ in found], "spans": [listed(s) for _, s in found]})

    return texts(docs).mapInPandas(run, "doc_id long, base string, spans string")


def redacted(docs: DataFrame, weights: dict | None = None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; null
    texts stay null, and ``n_chars`` follows the new text where there is such a column."""
    weights = weights or fitted(docs)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            column = batch.fillna("").tolist()
            for text, given, (_, spans) in zip(column, batch.notna(), all_spans(weights, column)):
                parts, at = [], 0
                for start, end, kind in spans:
                    if start >= at:
                        parts += [text[at:start], f"<{kind}>"]
                    at = max(at, end)
                out.append("".join([*parts, text[at:]]) if given else None)
            yield pd.Series(out, dtype=object)

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and the places of all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_personal_data(docs, fitted(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
