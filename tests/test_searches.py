"""As-of prices, concurrent sessions, exact quantiles, prefixes, phrases and file parts against
brute force. All rows are made up for the tests."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from linemill.operators import concurrency, fileparts, orders, phrases, prefixes, quantiles, traffic


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_prices_as_of_a_busy_product(spark):
    draw = random.Random(1)
    files = ["base.txt", *[f"cat_202603{d:02d}.txt" for d in range(1, 20, 3)], "fix_20260304.txt"]
    products = [(f, n, draw.choice(["P1", "P2", "P3"]), f"n{f}{n}", n, 1.5) for f in files for n in range(3)]
    bought = [("o", n, n, f"202603{draw.randint(0, 21):02d}", "P1" if n % 3 else draw.choice(["P2", "P3", "P9"]), 2) for n in range(400)]
    got = orders.order_prices_as_of(
        spark.createDataFrame(bought, "file_name string, line_no int, order_id int, date_string string, p_id string, amount int"),
        spark.createDataFrame(products, "file_name string, line_no int, p_id string, pname string, category_id int, price float"))
    expected = []
    for row in bought:
        valid = [(f[-12:-4] if f[-12:-4].isdigit() else "", f, n, v) for f, n, p, *v in products if p == row[4]]
        last = max((v for v in valid if v[0] <= row[3]), default=None)
        expected.append((*row, *(last[3] if last else (None, None, None)), last[0] if last else None))
    assert _rows(got) == sorted(expected, key=repr)


def test_concurrent_sessions_equal_a_count_at_every_start(spark):
    draw, zero = random.Random(2), datetime(2026, 3, 2, tzinfo=timezone.utc)
    runs = []
    for i in range(300):
        start = draw.choice([0, 86_400_000, draw.randint(0, 4 * 86_400_000)])
        runs.append((draw.choice(["136", "137"]) + str(i), start, start + draw.choice([0, 600_000, 86_400_000, draw.randint(0, 90_000_000)])))
    sessions = spark.createDataFrame(runs, "phone string, a long, b long").select(
        "phone", F.timestamp_millis(F.col("a") + int(zero.timestamp() * 1000)).alias("session_start"),
        F.timestamp_millis(F.col("b") + int(zero.timestamp() * 1000)).alias("session_end"))
    expected = []
    for province in (0, 1):
        own = [(a, b) for phone, a, b in runs if phone.startswith(f"13{6 + province}")]
        for day in range(7):
            first, last = day * 86_400_000, (day + 1) * 86_400_000 - 1
            today = [(a, b) for a, b in own if a <= last and b >= first]
            if today:
                peak, at = max((sum(a <= t <= b for a, b in today), -t) for t in {max(a, first) for a, _ in today})
                expected.append((province, str((zero + timedelta(days=day)).date()), len(today), peak, -at))
    got = concurrency.province_concurrent_sessions(sessions).collect()
    base = int(zero.timestamp() * 1000)
    assert sorted((r.province_id, str(r.day), r.sessions, r.peak, round(r.peak_at.timestamp() * 1000) - base) for r in got) == expected


def test_exact_quantiles_of_skewed_and_negative_values(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice([7, 7, -1, 2**62, -2**63, 65_536, draw.randint(-10**9, 10**12)])) for k in (0, 0, 0, 1) for _ in range(333)]
    rows += [(2, 5)]
    wanted = {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}
    expected = []
    for key in (0, 1, 2):
        own = sorted(v for k, v in rows if k == key)
        expected.append((key, len(own), *[own[-(-part * len(own) // whole) - 1] for part, whole in wanted.values()]))
    assert _rows(quantiles.exact_quantiles(spark.createDataFrame(rows, "k int, v long"), "k", "v", wanted)) == expected


def test_longest_of_thousands_of_nested_prefixes(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("12", k=draw.randint(0, 14))) for _ in range(2000)] + ["+86", "é1"]
    plan = {t[:draw.randint(0, len(t))]: i for i, t in enumerate(texts) if i % 2 and t} | {"é": 1}
    plan.pop("", None)
    got = prefixes.longest_prefix(spark.createDataFrame([(t,) for t in texts], "t string"),
                                  spark.createDataFrame(list(plan.items()), "prefix string, v int"), "t", ["v"])
    expected = []
    for text in set(texts):
        best = max((text[:n] for n in range(len(text) + 1) if text[:n] in plan), key=len, default=None)
        expected.append((text, best, plan.get(best)))
    assert _rows(got) == sorted(expected, key=repr)


def test_phrases_are_found_from_the_index_alone(spark, tmp_path):
    draw = random.Random(5)
    lines = [(f"f{i % 7}", i, " ".join(draw.choices(["a", "b", "c", "", "A"], k=draw.randint(1, 9))) + "x") for i in range(200)]
    asked = [["a", "b"], ["a", "a", "a"], ["", "a"], ["b", "", "c", "a"], ["missing", "a"], ["a"], ["a", "b"]]
    index = phrases.write_position_index(spark.createDataFrame(lines, "file_name string, line_no int, line string"), str(tmp_path / "index"))
    hits, first = Counter(), {}
    for words in {tuple(w) for w in asked}:
        for name, line_no, line in lines:
            tokens = line.split(" ")
            for i in range(len(tokens)):
                if tuple(tokens[i:i + len(words)]) == words:
                    hits[" ".join(words), name] += 1
                    first.setdefault((" ".join(words), name), (line_no, i + 1))
    found = phrases.find_phrases(index, spark.createDataFrame([(w,) for w in asked], "words array<string>"))
    assert _rows(found) == sorted(((*key, n, *first[key]) for key, n in hits.items()), key=repr)


def test_places_meet_only_phrases_that_stand_there(spark, tmp_path, capsys):
    """A common word in many phrases must not multiply its places by those phrases."""
    lines = [("f", i, f"the w{i} the w{i + 1}") for i in range(3000)]
    index = phrases.write_position_index(spark.createDataFrame(lines, "file_name string, line_no int, line string"), str(tmp_path / "index"))
    found = phrases.find_phrases(index, spark.createDataFrame([(["the", f"w{i}"],) for i in range(3000)], "words array<string>"))
    found.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert re.findall(r"Join Inner, \(+(\w+)#", plan) == ["words"]
    assert {r.phrase: (r.hits, r.line_no, r.position) for r in found.collect()} == {
        f"the w{i}": (2, i - 1, 3) if i else (1, 0, 1) for i in range(3000)}


def test_parts_are_found_again_after_an_insertion(spark):
    draw = random.Random(6)
    content = draw.randbytes(20_000)
    files = {"a": content, "b": b"", "c": b"short", "d": content[:9000] + b"inserted" + content[9000:]}
    for data in files.values():
        ends = [i for i in range(32, len(data)) if int.from_bytes(data[i - 32:i], "big") % 251 == 1] + [len(data)] * bool(data)
        assert fileparts.part_ends(data).tolist() == ends
    table = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    got = fileparts.shared_parts(table.where("path != 'd'"), table).collect()
    for path, data in files.items():
        own = sorted((r.offset, r.length) for r in got if r.path == path)
        assert [a for a, _ in own] == [0, *[a + n for a, n in own]][:len(own)] and sum(n for _, n in own) == len(data)
    assert all(r.from_path in files and files[r.from_path][r.from_offset:r.from_offset + r.length] == files[r.path][r.offset:r.offset + r.length]
               for r in got if r.from_path)
    assert 1 <= sum(r.from_path is None for r in got) <= 3


def test_late_sessions_extend_and_join_stored_ones(spark):
    schema = "phone string, session_start timestamp, session_end timestamp, lines long, sum_flow long"

    def sessions(*spans):
        at = datetime(2026, 3, 2)
        return spark.createDataFrame([(p, at + timedelta(minutes=a), at + timedelta(minutes=b), 1, 10) for p, a, b in spans], schema)

    old = sessions(("x", 0, 10), ("x", 60, 70), ("x", 200, 210), ("y", 0, 5))
    got = traffic.merge_sessions(old, sessions(("x", 40, 40), ("x", 190, 195), ("z", 1, 1)))
    minutes = [(r.phone, r.session_start.hour * 60 + r.session_start.minute, r.replaced, r.lines) for r in got.collect()]
    assert sorted(minutes) == [("x", 0, False, 3), ("x", 60, True, None), ("x", 190, False, 2), ("x", 200, True, None), ("z", 1, False, 1)]


@pytest.mark.parametrize("gap, split", [(30, 10), (30, 30), (7, 10)])
def test_sessions_need_one_pass_over_the_lines(spark, capsys, gap, split):
    """Lines are summed by slice where they are read, and never joined to anything."""
    draw = random.Random(8)
    lines = [(draw.choice("xyz"), draw.randint(-900, 900), draw.randint(0, 9), 1) for _ in range(300)]
    found = traffic.phone_sessions(spark.createDataFrame(lines, "phone string, event_ms long, up_flow long, down_flow long"), gap, split)
    expected, last = [], {}
    for phone, at, up, down in sorted(lines):
        if phone not in last or at - last[phone][2] > gap:
            last[phone] = [phone, at, at, 0, 0]
            expected.append(last[phone])
        last[phone][2:] = [at, last[phone][3] + 1, last[phone][4] + up + down]
    got = found.select("phone", F.unix_millis("session_start"), F.unix_millis("session_end"), "lines", "sum_flow")
    assert sorted(map(list, got.collect())) == sorted(expected)
    found.explain()
    assert "Join" not in capsys.readouterr().out
