"""File tree: export and ingest round trip, listings, and text decoding.

The files here are made up for the tests, including the corrupted bytes.
"""

import gzip
import os
import random

import pytest

from linemill.operators import filetree
from linemill.sources import files as file_io

FILES = [
    ("a/b/c.txt", b"one\r\ntwo\rthree\nfour\n"),
    ("a/b/.hidden.crc", b"\x00\x01"),
    ("a/_SUCCESS", b""),
    ("a/empty.log", b""),
    ("top.log.gz", gzip.compress("gz line 1\ngz line 2".encode())),
    ("dup1.txt", b"same"),
    ("x/dup2.txt", b"same"),
    ("bom.txt", b"\xef\xbb\xbfbom first\nbad \xff\xfe bytes \xe2\x82 end"),
    ("name with space/%20 文.txt", b"cjk\n"),
]


@pytest.fixture()
def store(spark):
    from datetime import datetime
    rows = [(p, datetime(2026, 3, 1), bytearray(c)) for p, c in FILES]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")


def test_export_then_read_back_bytes(spark, store, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    written = {r.path: r.length for r in file_io.export_files(store, root).collect()}
    assert written == {p: len(c) for p, c in FILES}
    for path, content in FILES:
        with open(os.path.join(root, path), "rb") as fh:
            assert fh.read() == content
    assert os.listdir(tmp_dir) == ["tree"]
    back = file_io.read_file_tree(spark, root)
    assert {r.path: bytes(r.content) for r in back.collect()} == dict(FILES)


def test_a_failed_export_leaves_no_partial_files(spark, store, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    os.makedirs(os.path.join(root, "bom.txt"))  # a folder stands where a file should go
    with open(os.path.join(root, "bom.txt", "x"), "w"):
        pass
    with pytest.raises(Exception):
        file_io.export_files(store, root)
    assert os.listdir(tmp_dir) == ["tree"]
    written = {os.path.relpath(os.path.join(d, n), root) for d, _, names in os.walk(root) for n in names}
    assert written <= {p for p, _ in FILES} | {"bom.txt/x"}


def test_export_rerun_is_idempotent(spark, store, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    file_io.export_files(store, root)
    file_io.export_files(store, root)
    count = sum(len(names) for _, _, names in os.walk(root))
    assert count == len(FILES)


@pytest.mark.parametrize("bad", ["../escape.txt", "/abs.txt", "a/../../b.txt"])
def test_export_rejects_escaping_paths(spark, tmp_dir, bad):
    from datetime import datetime
    df = spark.createDataFrame([(bad, datetime(2026, 3, 1), bytearray(b"x"))],
                               "path string, modified_at timestamp, content binary")
    with pytest.raises(ValueError):
        file_io.export_files(df, os.path.join(tmp_dir, "tree"))


def test_ingest_replaces_on_rerun(spark, store, tmp_dir):
    dst = os.path.join(tmp_dir, "table")
    file_io.ingest_files(store, dst)
    table = file_io.ingest_files(store, dst)
    assert table.count() == len(FILES)
    assert {r.path: bytes(r.content) for r in table.collect()} == dict(FILES)


def test_file_lines_terminators_gzip_and_decoding(spark, store):
    got = sorted((r.path, r.line_no, r.line) for r in filetree.file_lines(store).collect())
    expected = []
    for path, content in FILES:
        if os.path.basename(path).startswith(("_", ".")):
            continue
        raw = gzip.decompress(content) if path.endswith(".gz") else content
        text = raw.decode("utf-8", errors="replace")
        parts = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if parts[-1] == "":
            parts = parts[:-1]
        expected += [(path, i + 1, line) for i, line in enumerate(parts)]
    assert got == sorted(expected)
    assert ("a/b/c.txt", 4, "four") in got
    assert ("bom.txt", 1, "﻿bom first") in got
    assert not any(p == "a/empty.log" for p, _, _ in got)


def test_listing_and_sizes(spark, store):
    listing = {(r.parent, r.name): r.kind for r in filetree.directory_listing(store).collect()}
    assert listing[("", "a")] == "directory"
    assert listing[("a", "_SUCCESS")] == "file"
    assert listing[("a/b", ".hidden.crc")] == "file"
    sizes = {r.dir: (r.files, r.bytes) for r in filetree.directory_sizes(store).collect()}
    assert sizes[""] == (len(FILES), sum(len(c) for _, c in FILES))
    assert sizes["a"][0] == 4
    direct = {r.path for r in filetree.file_inventory(store).collect()}
    assert direct == {p for p, _ in FILES}


def test_duplicates_are_exact(spark, store):
    groups = filetree.duplicate_files(store).collect()
    found = sorted((g.first_path, g.copies, tuple(g.paths)) for g in groups)
    assert found == [("a/_SUCCESS", 2, ("a/_SUCCESS", "a/empty.log")), ("dup1.txt", 2, ("dup1.txt", "x/dup2.txt"))]


def test_largest_files_order(spark, store):
    top = filetree.largest_files(store, 3).orderBy("position").collect()
    ordered = sorted(FILES, key=lambda f: (-len(f[1]), f[0]))[:3]
    assert [(r.path, r.length) for r in top] == [(p, len(c)) for p, c in ordered]
    assert [r.position for r in top] == [1, 2, 3]


def test_corrupt_gzip_names_the_file(spark):
    from datetime import datetime
    # made-up corrupt bytes for the test
    df = spark.createDataFrame([("logs/broken.log.gz", datetime(2026, 3, 1), bytearray(b"not gzip"))],
                               "path string, modified_at timestamp, content binary")
    with pytest.raises(Exception, match="broken.log.gz"):
        filetree.file_lines(df).collect()


def test_size_queries_skip_content_of_ingested_tables(spark, store, tmp_dir, capsys):
    table = file_io.ingest_files(store, os.path.join(tmp_dir, "table"))
    sizes = filetree.directory_sizes(table)
    sizes.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "content" not in plan.split("ReadSchema:")[1].splitlines()[0]
    assert sorted(tuple(r) for r in sizes.collect()) == sorted(tuple(r) for r in filetree.directory_sizes(store).collect())


def _tree(spark, files):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")


def _on_disk(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), "rb") as f:
                found[os.path.relpath(os.path.join(folder, name), root)] = f.read()
    return found


def test_a_written_tree_follows_later_snapshots(spark, tmp_path):
    """Files and folders swap names, others grow, move, change case or go; contents are made up."""
    first = {"a": b"1", "d/x": b"2", "d/e/y": b"3", "same": b"4", "Name": b"5", ".hidden": b"", "grow": b"ab", "byte": b"abc"}
    later = {"a/b/c": b"1", "d": b"2", "same": b"4", "name": b"5", ".hidden": b"", "grow": b"abc", "byte": b"abd", "_EMPTY": b""}
    root = str(tmp_path / "tree")
    tree = file_io.WrittenTree(_tree(spark, first), root)
    (tmp_path / "tree" / "other.txt").write_text("not written by this job")
    held = tree.update(_tree(spark, later))
    assert _on_disk(root) == later | {"other.txt": b"not written by this job"}
    assert {r.path for r in held.where("written").collect()} == set(later) - {"same", ".hidden"}
    assert tree.update(_tree(spark, later)).where("written").count() == 0
    (tmp_path / "tree" / "empty" / "folder").mkdir(parents=True)
    assert {r.path: bytes(r.content) for r in file_io.read_file_tree(spark, root).collect()} == _on_disk(root)
    with pytest.raises(FileExistsError):
        file_io.WrittenTree(_tree(spark, first), root)
    with pytest.raises(ValueError):
        tree.update(_tree(spark, {"../out": b"x"}))


def test_packed_files_read_back_from_their_ranges(spark, tmp_path):
    stored = {f"n/{i:03d}": bytes([i % 251]) * (i * 37 % 90) for i in range(300)} | {"big": b"z" * 5000, "n/000 ": b"", "é": b"e"}
    index = file_io.pack_files(_tree(spark, stored), str(tmp_path / "packs"), pack_bytes=1000)
    at, expected = 0, {}
    for path in sorted(stored, key=str.encode):
        expected[path] = (at // 1000, at)
        at += len(stored[path])
    firsts = {pack: min(s for p, s in expected.values() if p == pack) for pack, _ in expected.values()}
    assert {r.path: (r.pack, r.offset) for r in index.collect()} == {k: (p, s - firsts[p]) for k, (p, s) in expected.items()}
    assert {r.path: bytes(r.content) for r in file_io.read_packed_files(index, str(tmp_path / "packs")).collect()} == stored
    assert sum(map(len, _on_disk(tmp_path / "packs").values())) == at
    assert file_io.pack_files(_tree(spark, {"a": b"1"}).limit(0), str(tmp_path / "none")).count() == 0


def test_ill_formed_bytes_decode_as_python_does(spark):
    """Random bytes made up for the test; null content has no lines."""
    rng = random.Random(3)
    pieces = [b"a", b"\x80", b"\xc3", b"\xa9", b"\xe2\x82", b"\xac", b"\xf0\x9f", b"\x98", b"\xed\xa0", b"\xf4\x90", b"\xc0", b"\xff", b"\xe0\x80"]
    made = {f"/d/{n}.txt": b"".join(rng.choices(pieces, k=12)) for n in range(400)}
    files = spark.createDataFrame([*made.items(), ("/d/none.txt", None), ("/d/none.gz", None)], "path string, content binary")
    got = {r.path: r.line for r in filetree.file_lines(files).collect()}
    assert got == {path: content.decode("utf-8", errors="replace") for path, content in made.items()}
