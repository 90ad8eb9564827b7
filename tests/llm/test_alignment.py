"""Alignments against a plain comparison of all token pairs. Texts are made up for the tests."""

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from linemill.llm import alignment
from linemill.llm.tokens import TOKENIZER_FILE, tokenizer_file, tokenizer_json


@pytest.fixture(scope="module")
def pieces():
    with open(tokenizer_file(alignment.PIECES_FILE), "rb") as f:
        return f.read()


def plain_alignment(texts, pieces):
    """Token ends compared pair by pair, with the tokenizers library on one side."""
    a_side, b_side = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE)), alignment.PieceEncoder(pieces)
    a_side.encode_special_tokens = True
    signs = alignment.Encoder(tokenizer_json()).bytes_of
    found = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_side.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = b_side.ids(text) if text else []
        ends = [[sum(len(of[i]) for i in ids[:k + 1]) for k in range(len(ids))] for ids, of in ((a, signs), (b, b_side.bytes_of))]
        if b"".join(b_side.bytes_of[i] for i in b) != whole or not text:
            found.append(([], [], [], ""))
            continue
        links = [(i, j) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1]) if x == y]
        groups, p, q = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, a[p:i + 1])) + "|" + ",".join(map(str, b[q:j + 1])))
            p, q = i + 1, j + 1
        found.append((a, b, [(a[i], b[j]) for i, j in links], hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for _, _, links, _ in found for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    return [(len(a), len(b), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, links, digest in found]


def test_alignment_equals_the_plain_comparison(spark, documents, pieces):
    texts = ["the cat sat on the mat", None, "", " ", "a▁b", "naïve 漢字 😀 text", "it's 12345 <|endoftext|> </s>", "the cat",
             "  two  spaces\n\n\tand tabs ", "internationalization unbelievable", "x" * 500, "the cat sat on the mat"]
    rows = alignment.aligned(documents(list(enumerate(texts))), tokenizer_json(), pieces)
    got = alignment.with_link_counts(rows, len(alignment.PieceEncoder(pieces).bytes_of)).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in got] == plain_alignment(texts, pieces)
    assert all(r.n_groups == r.n_links for r in got)
    assert got[4].n_a == 0 and got[4].groups == ""


def test_an_empty_table_has_no_alignments(documents, pieces):
    assert alignment.with_link_counts(alignment.aligned(documents([]), tokenizer_json(), pieces), 32_000).count() == 0
