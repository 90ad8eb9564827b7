"""Token ids against plain encoding, files against their input, and packed sequences."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm import packing, token_files
from linemill.llm.tokens import END_ID, TOKENIZER_FILE, Encoder, tokenizer_json


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


ENCODER = []


PARTS = st.sampled_from([*"ab 's\n\t.,1é漢　\x1c", "<|endoftext|>", "<|endo", "I'll", "  "])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=30).map("".join), max_size=4))
def test_ids_equal_those_of_the_tokenizers_library(plain, batch):
    ENCODER or ENCODER.append(Encoder(tokenizer_json()))
    assert ENCODER[0].encode(batch) == [plain(text).tobytes() for text in batch]


def test_special_strings_can_be_plain_text(plain):
    assert plain("a<|endoftext|>").tolist()[-1] == 50256
    ids = Encoder(tokenizer_json(), plain=True).ids("a<|endoftext|>")
    assert len(ids) > 4 and ids.max() < 50256


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700), max_size=5), st.data())
def test_any_range_of_a_file_reads_back(documents_ids, data):
    ids = np.array([i for d in documents_ids for i in d], dtype="<u4")
    ends = np.cumsum([len(d) for d in documents_ids], dtype=int)
    file = token_files.TokenFile(token_files.pack_ids(np.arange(len(documents_ids)), ends, ids))
    assert [file.document(i).tolist() for i in range(len(documents_ids))] == documents_ids
    a = data.draw(st.integers(0, len(ids)))
    b = data.draw(st.integers(a, len(ids)))
    assert file.read(a, b).tolist() == ids[a:b].tolist()


def test_files_hold_all_documents_in_order(spark, documents, odd_rows, plain, tmp_dir):
    files = token_files.write_token_files(documents(odd_rows), tmp_dir, tokenizer_json(), file_ids=50_000)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, dtype="<u4").tolist()) for r in token_files.read_token_files(files, tmp_dir).collect()]
    expected, start = [], 0
    for doc_id, text in sorted(odd_rows, key=lambda r: r[0]):
        ids = [*plain(text or "").tolist(), END_ID]
        expected.append((doc_id, start, ids))
        start += len(ids)
    assert sorted(got) == expected
    assert sum(r.n_docs for r in files.collect()) == len(odd_rows)
    none = token_files.write_token_files(documents([]), tmp_dir + "/none", tokenizer_json())
    assert token_files.read_token_files(none, tmp_dir).count() == 0


def check_sequences(rows, capacity):
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values(), default=0) <= capacity
    return len(at)


def test_packed_documents_hold_every_token_once(documents, odd_rows, plain):
    rows = packing.packed_documents(documents(odd_rows), tokenizer_json()).collect()
    check_sequences(rows, packing.CAPACITY)
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, set()).add((r.piece, r.start, r.length, bytes(r.ids)))
    for doc_id, text in odd_rows:
        ids = np.append(plain(text or ""), np.uint32(END_ID)).astype("<u4")
        pieces = sorted(by_doc[doc_id])
        assert b"".join(p[3] for p in pieces) == ids.tobytes()
        assert all(p[2] == packing.CAPACITY for p in pieces[1:])
        assert zlib.crc32(pieces[0][3]) == zlib.crc32(ids[:pieces[0][2]].tobytes())
    assert packing.packed_documents(documents([]), tokenizer_json()).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 500), max_size=40))
def test_plans_place_every_piece_once(counts):
    steps = packing.plan(counts, capacity=64, groups=6, small=12)
    room, seen = {}, {length: [] for length in counts}
    for length, first, n, sequence, offset in steps.tolist():
        seen[length] += range(first, first + n)
        for k in range(n):
            room.setdefault(sequence + k, []).append((offset, length))
    assert all(sorted(seen[length]) == list(range(n)) for length, n in counts.items())
    for held in room.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(length * n for length, n in counts.items())
    assert len(room) <= 1.5 * total / 64 + sum(n for length, n in counts.items() if length > 32) + 1


def test_plans_come_near_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    lengths, n = np.unique(rng.integers(1, 1025, 20_000), return_counts=True)
    steps = packing.plan(dict(zip(lengths.tolist(), n.tolist())))
    assert (steps[:, 3] + steps[:, 2]).max() <= 1.01 * (lengths * n).sum() / 1024


def fewest_sequences(lengths, capacity):
    """By trying every sequence that has room for the next piece, longest first."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left.remove(room)
            place(i + 1, [*left, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_small_plans_are_near_the_best_of_all(lengths):
    counts = {x: lengths.count(x) for x in lengths}
    steps = packing.plan(counts, capacity=20, groups=4, small=5)
    assert (steps[:, 3] + steps[:, 2]).max() <= fewest_sequences(lengths, 20) + 1
