"""Token counts against the tokenizers library. Texts are made up for the tests."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm import token_counts
from linemill.llm.tokens import tokenizer_file, tokenizer_json

FILE = token_counts.WORD_TOKENIZER_FILE


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(tokenizer_json(tokenizer_file(FILE)))


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


PARTS = st.sampled_from([*"abtheinsrl'.,!-1²é́漢😀İΣς \n\t\x1c　\x00", "<|endoftext|>", "<|startoftext|>", "'ll", "'re", "tion", "'street", "  "])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=60).map("".join), max_size=4))
def test_counts_equal_the_library(counter, plain, batch):
    assert counter.count(batch).tolist() == [plain(text) for text in batch]


def test_words_longer_than_a_chunk(counter, plain):
    draw = random.Random(5)
    batch = ["".join(draw.choices("etaoinshr", k=n)) for n in (127, 128, 129, 1000, 5000)] + ["x" * 3000, "ab" * 2000, "=" * 999]
    assert counter.count(batch).tolist() == [plain(text) for text in batch]


def test_documents_are_counted_whole(documents, odd_rows, plain):
    rows = token_counts.with_token_counts(documents([*odd_rows, (None, "no id")]), tokenizer_json(tokenizer_file(FILE)), 5000).collect()
    expected = [(i, len((t or "").encode()), plain(t or "")) for i, t in [*odd_rows, (None, "no id")]]
    assert sorted(map(str, [(r.doc_id, r.n_bytes, r.n_tokens) for r in rows])) == sorted(map(str, expected))
    assert all(r.over_limit == (r.n_tokens > 5000) for r in rows) and any(r.over_limit for r in rows)
    assert token_counts.with_token_counts(documents([]), tokenizer_json(tokenizer_file(FILE))).count() == 0
