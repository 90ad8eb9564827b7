"""Upserts and streams: reruns, batches, stops and restarts change nothing.

The log, feed and prose lines here are made up for the tests.
"""

import os
import re
from datetime import datetime

from pyspark.sql import functions as F

from linemill.operators import orders, traffic, words
from linemill.plans import upserts

BASE_MS = 1_772_409_600_000


def _log_rows(n=60):
    rows = []
    for i in range(n):
        phone = ["13600000001", "13700000002", "+8613900000003"][i % 3]
        line = f"{BASE_MS + i * 3_000_000}\t{phone}\tcell\t{i}\t{2 * i}\t200"
        rows.append((f"gw/{i // 20}.dat", i % 20 + 1, datetime(2026, 3, 2, i % 24), line))
    rows.append(("gw/bad.dat", 1, datetime(2026, 3, 2), "only\ttwo"))
    return rows


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalog_upsert_later_lines_win(spark, tmp_dir):
    schema = "file_name string, line_no int, line string"
    first = spark.createDataFrame([("catalog_1.txt", 1, "P1\told\t1\t2.5"), ("catalog_1.txt", 2, "P2\tx\t2\t3")], schema)
    second = spark.createDataFrame([("catalog_2.txt", 1, "P1\tnew\t1\t9"), ("catalog_2.txt", 2, "P3\tbad\t\tN/A")], schema)
    table = os.path.join(tmp_dir, "catalog")
    upserts.run_catalog_upsert(second, table)
    upserts.run_catalog_upsert(first, table)
    result = upserts.run_catalog_upsert(second, table)
    got = {r.p_id: (r.pname, r.file_name) for r in result.collect()}
    assert got == {"P1": ("new", "catalog_2.txt"), "P2": ("x", "catalog_1.txt")}


def _land(df, landing, i):
    df.coalesce(1).write.parquet(os.path.join(landing, f"chunk={i:04d}"))


def _versions(rows):
    """Versions of ``(file_name, line_no, p_id, pname, category_id, price)`` in one pass."""
    found, last = {}, {}
    for file_name, line_no, p_id, *values in sorted(set(rows)):
        if last.get(p_id) != values:
            found.setdefault(p_id, []).append((*values, file_name, line_no))
            last[p_id] = values
    return sorted((p, i, *v, i == len(all_)) for p, all_ in found.items() for i, v in enumerate(all_, 1))


def test_product_history_in_any_batches(spark, tmp_dir):
    """Files arrive out of order and again; product P1 is on most lines of many slices."""
    rows = [(f"f{i % 4}.txt", i, "P1" if i % 5 else f"P{i % 7}", f"n{i // 9 % 3}", i // 31 % 2, 2.5) for i in range(1, 400)]
    lines = [(f, n, f"{p}\t{name}\t{c}\t{price}") for f, n, p, name, c, price in rows] + [("f1.txt", 900, "P1\tx\tno\t1")]
    feed = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    table, quarantine = os.path.join(tmp_dir, "history"), os.path.join(tmp_dir, "bad")
    upserts.run_product_history(feed.where("file_name = 'f2.txt'"), table, quarantine)
    upserts.run_product_history(feed.where("file_name != 'f3.txt'"), table, quarantine)
    once = _sorted(upserts.run_product_history(feed, table, quarantine))
    assert once == _versions(rows)
    assert _sorted(upserts.run_product_history(feed, table, quarantine)) == once
    assert upserts.read_quarantine(spark, quarantine).count() == 1


def test_product_versions_across_slices(spark, monkeypatch):
    monkeypatch.setattr(orders, "VERSION_LINES", 10)
    rows = [(f"f{i // 150}.txt", i, "P1", f"n{i // 7 % 2}", 1, 2.5) for i in range(300)]
    feed = spark.createDataFrame(rows, "file_name string, line_no int, p_id string, pname string, category_id int, price float")
    assert _sorted(orders.product_versions(feed)) == _versions(rows)


def test_completeness_uses_utc_days_in_any_time_zone(spark):
    """One event day whose lines arrive on two UTC days; worked out by hand."""
    day = 1_772_409_600_000  # 2026-03-02, midnight
    rows = [("a", 1, day + 82_800_000, 10), ("a", 2, day + 88_200_000, 30), ("a", 2, day + 200_000_000, 30)]
    log = spark.createDataFrame([(f, n, at, f"{day}\t136\tc\t{flow}\t0\t200") for f, n, at, flow in rows],
                                "source_file string, line_no int, at long, line string")
    log = log.withColumn("received_at", F.timestamp_millis("at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = sorted((str(r.day), str(r.received_day), r.lines, r.sum_flow, r.known_flow, r.completeness)
                         for r in traffic.flow_day_completeness(log).collect())
            assert got == [("2026-03-02", "2026-03-02", 1, 10, 10, 0.25), ("2026-03-02", "2026-03-03", 1, 30, 40, 1.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
