"""Near-duplicate groups against comparing all pairs of fingerprints."""

import re

import numpy as np
import pytest
import xxhash

from linemill.llm import simhash
from linemill.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits=3):
    group = dict(fps)
    ids = sorted(fps)
    values = np.array([fps[i] for i in ids], dtype=np.uint64)
    label = np.arange(len(ids))
    while True:
        new = np.array([label[np.bitwise_count(values ^ v) <= max_bits].min() for v in values])
        if (new == label).all():
            return {i: ids[k] for i, k in zip(ids, label)} if group else {}
        label = new


def test_groups_match_all_pairs(documents, odd_rows):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(400)]
    rows = list(odd_rows)
    for n in range(30):
        base = rng.choice(words, 200).tolist()
        for k in range(12):
            copy = list(base)
            for at in rng.integers(0, 200, k // 2):
                copy[at] = str(rng.choice(words))
            rows.append((100 + 12 * n + k, " ".join(copy).upper() if k == 3 else "  ".join(copy)))
    fps = {i: plain_fingerprint(t) for i, t in rows}
    got = simhash.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.fp % 2**64 for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == plain_groups(fps)
    kept = simhash.without_near_duplicates(documents(rows))
    assert kept.columns == documents([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_groups(fps).values()))


def test_repeated_and_missing_ids_leave_one_row_a_group(documents):
    rows = [(1, "one two three four"), (1, "one two three four"), (1, "quite another text of its own"), (2, "One two three four"),
            (3, "quite another text of its own"), (None, "a text without an id"), (None, "a text without an id"),
            (None, "one two three four"), (4, "a text that occurs only once here")]
    kept = simhash.without_near_duplicates(documents(rows))
    found = sorted((r.doc_id or 0, r.text) for r in kept.collect())
    assert found == [(0, rows[5][1]), (1, rows[0][1]), (1, rows[2][1]), (4, rows[8][1])]


def test_links_connect_dense_neighbourhoods(spark):
    """Hundreds of fingerprints within a few bits of each other, and pairs on the limit."""
    rng = np.random.default_rng(5)
    values = {0, 0b111, 0b111 << 40 | 0b111}
    for centre in rng.integers(0, 2**63, 5).tolist():
        values |= {centre ^ sum(1 << int(b) for b in rng.integers(0, 64, 2)) for _ in range(300)}
    for centre in rng.integers(0, 2**63, 300).tolist():
        values |= {centre, centre ^ sum(1 << int(b) for b in rng.choice(64, int(rng.integers(3, 5)), replace=False))}
    fps = {v: v for v in values}
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "fp long")
    found = {r.node % 2**64: r.component for r in components(simhash.fingerprint_links(rows)).collect()}
    expected = {}
    for v, root in plain_groups(fps).items():
        expected.setdefault(root, set()).add(v)
    got = {}
    for v in values:
        got.setdefault(found.get(v, ("alone", v)), set()).add(v)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, expected.values()))


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.without_near_duplicates(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1050)] + [(7, 7)]
    groups = {}
    for r in components(spark.createDataFrame(edges, "a long, b long")).collect():
        groups.setdefault(r.component, set()).add(r.node)
    assert all(component in nodes for component, nodes in groups.items())
    assert sorted(groups.values(), key=min) == [set(range(201)), set(range(1000, 1050))]


def test_limits(spark):
    with pytest.raises(ValueError):
        simhash.fingerprint_links(spark.createDataFrame([(1,)], "fp long"), max_bits=4)
