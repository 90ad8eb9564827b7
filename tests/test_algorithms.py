"""Distributed algorithms checked against plain Python on small made-up inputs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from linemill.operators import graph, ordering, sketches, traffic


def _sessions_brute(rows, gap):
    by_phone = {}
    for phone, ts, flow in rows:
        by_phone.setdefault(phone, []).append((ts, flow))
    out = set()
    for phone, events in by_phone.items():
        events.sort()
        start, last, n, total = None, None, 0, 0
        for ts, flow in events:
            if start is None or ts - last > gap:
                if start is not None:
                    out.add((phone, start, last, n, total))
                start, n, total = ts, 0, 0
            last, n, total = ts, n + 1, total + flow
        out.add((phone, start, last, n, total))
    return out


def test_phone_sessions_match_brute_force(spark):
    rng = random.Random(5)
    gap = 30 * 60 * 1000
    rows = []
    for phone in ["p1", "p2", "hot"]:
        t = 1_772_000_000_000
        for _ in range(400 if phone == "hot" else 60):
            t += rng.choice([0, 1000, gap, gap + 1, 5 * gap, rng.randint(0, 3 * gap)])
            rows.append((phone, t, rng.randint(0, 50)))
    rows += rows[:20]
    df = spark.createDataFrame([(p, t, f, 0) for p, t, f in rows], "phone string, event_ms long, up_flow long, down_flow long")
    for split in [10 * 60 * 1000, 3_600_000, 86_400_000]:
        got = traffic.phone_sessions(df, gap_ms=gap, split_ms=split).select(
            "phone", F.unix_millis("session_start"), F.unix_millis("session_end"), "lines", "sum_flow").collect()
        assert {tuple(r) for r in got} == _sessions_brute(rows, gap)
        assert sum(r.lines for r in got) == len(rows)


def test_heavy_hitters_bounds(spark):
    """More items than counters, so counts are really estimated."""
    rng = random.Random(11)
    items = ["hot"] * 30_000 + ["warm"] * 1200 + ["edge"] * 890 + [f"x{rng.randint(0, 60_000)}" for _ in range(67_910)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "phone string").repartition(7)
    n, exact = len(items), Counter(items)
    got = {r.phone: r.lines for r in sketches.heavy_hitters(df, "phone").collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(exact[item] - estimate) <= 0.001 * n for item, estimate in got.items())


def test_components_match_union_find(spark):
    rng = random.Random(3)
    memberships = set()
    for order in range(200):
        for _ in range(rng.randint(1, 4)):
            memberships.add((order, f"P{rng.randint(0, 300):03d}"))
    memberships.add((999, "P999"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_order = {}
    for o, p in memberships:
        by_order.setdefault(o, []).append(p)
    for ps in by_order.values():
        for p in ps:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in {p for _, p in memberships}:
        groups.setdefault(find(p), []).append(p)
    expected = {p: min(members) for members in groups.values() for p in members}
    df = spark.createDataFrame(sorted(memberships), "order_id int, p_id string")
    got = {r.p_id: r.component for r in graph.connected_components(df).collect()}
    assert got == expected


def test_co_order_pairs_brute_force(spark):
    memberships = [(1, "a"), (1, "b"), (1, "c"), (2, "a"), (2, "b"), (3, "c")]
    got = {(r.p_id_a, r.p_id_b): r.orders for r in graph.co_order_pairs(
        spark.createDataFrame(memberships, "order_id int, p_id string")).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_with_position_is_gapless(spark):
    rng = random.Random(1)
    rows = [(f"k{i}", rng.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(9)
    ranked = ordering.with_position(df, F.col("v").asc(), F.col("k").asc()).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [(r.k, r.v) for r in sorted(ranked, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in ranked) == list(range(1, 501))


def test_with_position_over_several_partitions(spark):
    """Many rows with ties, left in several partitions by the sort."""
    n = 300_000
    df = spark.range(n).select(F.concat(F.lit("p"), F.col("id")).alias("phone"),
                               (F.xxhash64("id") % 50_000).alias("sum_flow"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for rows, count in ((df, n), (ordering.distinct_totals(df, carried=()), df.select("sum_flow").distinct().count())):
            ranked = ordering.with_position(rows, F.col("sum_flow").asc(), F.col("phone").asc())
            assert ranked.rdd.getNumPartitions() > 1
            got = ranked.toPandas()
            assert got["position"].tolist() == list(range(1, count + 1))
            expected = rows.toPandas().sort_values(["sum_flow", "phone"])
            assert got["phone"].tolist() == expected["phone"].tolist()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_components_of_a_long_chain(spark):
    df = spark.createDataFrame([(i, f"P{i + k:03d}") for i in range(60) for k in (0, 1)], "order_id int, p_id string")
    assert {r.component for r in graph.connected_components(df).collect()} == {"P000"}
