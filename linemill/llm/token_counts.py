"""Count tokens with a tokenizer compiled to a finite-state transducer.

For tokenizers that merge byte pairs within words and mark a word's last byte. Merging a
longer text leaves all tokens but the last few as they are, so the tokens of a prefix
follow from a few facts: which tokens may still be under way, and which token stood before
each of them. These facts are a state. Reading a byte leads to the next state, and the
transition is annotated with how many tokens more the prefix has. States are compiled when
a text first needs them; their number is bounded by the vocabulary.

Texts are cut into chunks of equal size that run side by side. Each chunk maps the state it
is entered with to the one it is left with and to a count. All chunks first run from the
start of a word; a scan then hands every chunk the state its predecessor leaves, and a chunk
entered differently runs again until it falls in with its earlier run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.frames import slices, texts
from linemill.llm.tokens import byte_of_sign, tokenizer_file, tokenizer_json
from linemill.sources.tables import read_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
WORD_END = "</w>"
NEVER = 1 << 40
UNKNOWN, SPACE, LETTER, NUMBER, OTHER = range(5)
CHUNK = 128


class Merges:
    """Which tokens can stand next to each other in a merged word."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(m.split(" ") if isinstance(m, str) else m for m in merges):
            self.rank[vocabulary[left], vocabulary[right]] = rank
            self.parts.setdefault(vocabulary[left + right], (vocabulary[left], vocabulary[right], rank))
        self.edge, self.stable, self.whole = cache(self.edge), cache(self.stable), cache(self.whole)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts at one side of a token, each with the rank of the merge that ends it."""
        found = [(token, NEVER)]
        while token in self.parts:
            rank = self.parts[token][2]
            token = self.parts[token][side]
            found.append((token, rank))
        return found

    def stable(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge across the border of two tokens comes before those inside them.
        Of equal merges the leftmost comes first."""
        for x, x_ends in self.edge(left, 1):
            for y, y_ends in self.edge(right, 0):
                rank = self.rank.get((x, y), NEVER)
                if rank < until and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes merge to it."""
        if token not in self.parts:
            return True
        left, right, rank = self.parts[token]
        return self.whole(left) and self.whole(right) and self.stable(left, right, rank)


class Transducer:
    """States and transitions over the bytes of words, compiled as they are needed.

    A row of the table has 16 cells: a state's row leads by a byte's upper half to another
    row, and that one by the lower half to the next state. Row 0 stands for what is not
    compiled yet, row 1 for the start of a word.
    """

    def __init__(self, model: dict):
        self.merges, signs = Merges(model["vocab"], model["merges"]), byte_of_sign()
        self.child: dict[int, int] = {}
        self.inner, self.final, self.leaf = [-1], [-1], [False]  # tokens that end at a place of the tree
        for token, i in model["vocab"].items():
            node, last = 0, token.endswith(WORD_END)
            for sign in token.removesuffix(WORD_END):
                self.leaf[node] = False
                step = node << 8 | signs[sign]
                if step not in self.child:
                    self.child[step] = len(self.inner)
                    self.inner.append(-1)
                    self.final.append(-1)
                    self.leaf.append(True)
                node = self.child[step]
            (self.final if last else self.inner)[node] = i
        start = ((0, -1, 0),)
        self.rows, self.under_way = {start: 1}, {1: start}
        self.n_rows = 2
        self.next = np.zeros(16 * 4096, dtype=np.int32)
        self.gain = np.zeros((2, 16 * 4096), dtype=np.int16)  # within a word, and at its last byte

    def _new_row(self) -> int:
        if 16 * (self.n_rows + 1) > len(self.next):
            self.next = np.concatenate([self.next, np.zeros_like(self.next)])
            self.gain = np.concatenate([self.gain, np.zeros_like(self.gain)], axis=1)
        self.n_rows += 1
        return self.n_rows - 1

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition from ``state`` by ``byte``. What is under way is a place in the
        tree of tokens, the token before it, and how many tokens there were up to it."""
        going, last, gain, final_gain = [], -1, 0, 0
        for node, before, count in self.under_way[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            for token, final in ((self.inner[node], False), (self.final[node], True)):
                if token >= 0 and self.merges.whole(token) and (before < 0 or self.merges.stable(before, token)):
                    if final:
                        final_gain = count + 1
                    else:
                        last, gain = token, count + 1
            if not self.leaf[node]:
                going.append((node, before, count))
        facts = (*[(node, before, count - gain) for node, before, count in going], (0, last, 0))
        if facts not in self.rows:
            self.rows[facts] = self._new_row()
            self.under_way[self.rows[facts]] = facts
        upper = 16 * state + (byte >> 4)
        if not self.next[upper]:
            row = self._new_row()
            self.next[upper] = row
        cell = 16 * self.next[upper] + (byte & 15)
        self.next[cell], self.gain[0, cell], self.gain[1, cell] = self.rows[facts], gain, final_gain

    def _step(self, state: np.ndarray, byte: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell = 16 * self.next[16 * state + (byte >> 4)] + (byte & 15)
        after = self.next[cell]
        if not after.all():
            new = after == 0
            for pair in np.unique(state[new].astype(np.int64) << 8 | byte[new]).tolist():
                self._compile(pair >> 8, pair & 255)
            return self._step(state, byte, last)
        return np.where(last, 1, after), self.gain[last.astype(np.intp), cell]

    def gains(self, data: np.ndarray, last: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
        """For every byte of a row of words, how many tokens more there are with it; ``last``
        marks the last byte of each word."""
        n = -(-len(data) // chunk)
        filled = np.zeros(n * chunk, dtype=np.uint8)
        filled[:len(data)] = data
        ends = np.ones(n * chunk, dtype=bool)
        ends[:len(data)] = last
        filled, ends = np.ascontiguousarray(filled.reshape(n, chunk).T), np.ascontiguousarray(ends.reshape(n, chunk).T)
        states, gains = np.zeros((chunk, n), dtype=np.int32), np.zeros((chunk, n), dtype=np.int16)
        entered, own = np.ones(n, dtype=np.int32), np.arange(n)
        while len(own):
            state = entered[own]
            for i in range(chunk):
                state, gains[i, own] = self._step(state, filled[i, own], ends[i, own])
                other = states[i, own] != state
                own, state = own[other], state[other]
                if not len(own):
                    break
                states[i, own] = state
            left = np.append(np.int32(1), states[-1, :-1])
            own = np.flatnonzero(left != entered)
            entered = left
        return gains.T.reshape(-1)[:len(data)]


class TokenCounter:
    """Numbers of tokens of whole texts, equal to those of the tokenizers library.

    The library itself normalizes texts beyond ASCII and says, once for each character,
    whether it is a letter, a number, white space or something else.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        content = json.loads(model)
        self.tokenizer, self.transducer = Tokenizer.from_str(model), Transducer(content["model"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in content["added_tokens"]) or r"(?!)")
        self.kinds = np.zeros(0x110000, dtype=np.uint8)

    def _kind(self, sign: str) -> int:
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        pieces = len(cut(f"a{sign}a"))
        return LETTER if pieces == 1 else SPACE if pieces == 2 else NUMBER if len(cut(2 * sign)) == 2 else OTHER

    def _normal(self, text: str) -> str:
        return text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)

    def _word_starts(self, signs: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Words are runs of letters, single numbers, runs of other characters, and an
        apostrophe with the ending of a contraction."""
        starts = (kinds != SPACE) & ((kinds != np.append(SPACE, kinds[:-1])) | (kinds == NUMBER))
        for i in np.flatnonzero(starts[:-1] & (signs[:-1] == ord("'")) & (kinds[1:] == LETTER)):
            after = "".join(map(chr, signs[i + 1:i + 3].tolist()))
            size = 1 if after[0] in "stmd" else 2 if after in ("re", "ve", "ll") else 0
            if size:
                starts[i + 1] = False
                if i + 1 + size < len(signs) and kinds[i + 1 + size] == LETTER:
                    starts[i + 1 + size] = True
        return starts

    def count(self, batch: list[str]) -> np.ndarray:
        parts = [self.special.subn(" ", text) for text in batch]
        normal = [self._normal(text) + "\n" for text, _ in parts]
        joined = "".join(normal)
        signs = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        kinds = self.kinds[signs]
        if not kinds.all():
            for sign in np.unique(signs[kinds == UNKNOWN]).tolist():
                self.kinds[sign] = self._kind(chr(sign))
            kinds = self.kinds[signs]
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        first = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        starts = np.zeros(len(data), dtype=bool)
        starts[first] = self._word_starts(signs, kinds)
        kept = np.repeat(kinds != SPACE, np.diff(np.append(first, len(data))))
        gains = self.transducer.gains(data[kept], np.append(starts[kept][1:], True)) if kept.any() else np.zeros(0, dtype=np.int16)
        total = np.zeros(len(data) + 1, dtype=np.int64)
        total[1:][kept] = gains
        text_ends = np.append(first, len(data))[np.cumsum([len(text) for text in normal], dtype=np.int64)]
        return np.diff(np.cumsum(total)[np.append(0, text_ends)]) + np.array([n for _, n in parts], dtype=np.int64)


def with_token_counts(docs: DataFrame, model: str, limit: int = MAX_TOKENS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every whole text; null and empty texts
    have no tokens, repeated rows are counted one by one. ``model`` is the tokenizer's JSON."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            column = batch.column("text").to_pylist()
            for i, j in slices(column, [len(x) for x in column], 2_000_000):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), batch.column("n_bytes").slice(i, j - i), pa.array(counter.count(column[i:j]))],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = texts(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over the limit."""
    return with_token_counts(read_table(spark, sf_dir, "documents"), tokenizer_json(tokenizer_file(WORD_TOKENIZER_FILE)))
