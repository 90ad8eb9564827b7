"""Token ids of whole texts with a byte-level BPE tokenizer.

The tokenizer's JSON file holds the vocabulary and its merges; tiktoken merges by the same
order, gives the same ids as the tokenizers library and takes a third of its time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from linemill.llm.frames import slices, texts

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: How byte-level tokenizers cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content, to be shipped with the tasks."""
    with open(path or tokenizer_file(TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable sign: itself where it is
    printable Latin-1 text, else the next sign from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Texts to little-endian unsigned 32-bit ids, as bytes.

    Special tokens' strings in a text give their special ids, as the tokenizers library
    does by default; with ``plain`` they are ordinary text.
    """

    def __init__(self, model: str, plain: bool = False):
        import tiktoken

        content, signs = json.loads(model), byte_of_sign()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.model, self.plain, self.special = model, plain, set() if plain else set(special)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.tokenizer.encode_to_numpy(text, allowed_special=self.special, disallowed_special=())
        except ValueError:  # a run of white space so long that matching it needs too much memory
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.model)
            slow.encode_special_tokens = self.plain
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def encode(self, batch: list[str]) -> list[bytes]:
        return [self.ids(text).astype("<u4", copy=False).tobytes() for text in batch]


def encoded(docs: DataFrame, model: str, end_id: int | None = END_ID) -> DataFrame:
    """``(doc_id, ids)``: every whole text's ids as little-endian unsigned 32-bit
    integers, followed by ``end_id`` unless that is None. A null text counts as empty."""
    tail = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(model)
        for batch in batches:
            column = batch["text"].tolist()
            for a, b in slices(column, [len(x) for x in column], 2_000_000):
                ids = [x + tail for x in encoder.encode(column[a:b])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "ids": ids})

    return texts(docs).mapInPandas(run, "doc_id long, ids binary")
