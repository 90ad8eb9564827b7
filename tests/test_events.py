"""Typed log events, hosts and cell moves on small logs made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from linemill.operators import graph, traffic
from linemill.plans import upserts

START = 1_772_409_600_000  # 2026-03-02, midnight UTC
SCHEMA = "source_file string, line_no int, line string"


def _line(at, phone, cell, host="h", status="200"):
    named = f"\t{host}\tnews" if host is not None else ""
    return f"{START + at}\t{phone}\t{cell}\t10.0.0.1{named}\t3\t4\t5\t6\t{status}"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_event_load_takes_any_batches(spark, tmp_dir):
    """Late lines go to the folder of their event day; loading again writes no file."""
    day = traffic.DAY_MS
    rows = [(f"f{n % 4}", n, _line(n % 5 * day - n, "136", "c", host=None if n % 3 else "h")) for n in range(80)] + [("f0", 99, "bad")]
    whole = upserts.run_event_load(spark.createDataFrame(rows, SCHEMA), os.path.join(tmp_dir, "a"))
    table = os.path.join(tmp_dir, "b")
    for part in (rows[50:], rows[:60], rows[::-1]):
        got = upserts.run_event_load(spark.createDataFrame(part, SCHEMA), table, os.path.join(tmp_dir, "bad"))
    assert _rows(got.fillna("")) == _rows(whole.fillna("")) and got.count() == 80
    assert got.where(F.col("day") != F.to_date("event_time")).count() == 0
    assert sum(name.startswith("day=") for name in os.listdir(table)) == got.select("day").distinct().count()
    files = sorted(f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet"))
    upserts.run_event_load(spark.createDataFrame(rows, SCHEMA), table)
    assert files == sorted(f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet"))
    assert [r.line for r in upserts.read_quarantine(spark, os.path.join(tmp_dir, "bad")).collect()] == ["bad"]


def test_related_items_by_hand(spark):
    orders = {"1": "abc", "2": "ab", "3": "ad", "4": "e"}
    rows = [(order, item) for order, items in orders.items() for item in items]
    got = graph.related_items(spark.createDataFrame(rows, "order_id string, p_id string"), k=2)
    assert _rows(got) == [("a", 1, "b", 2, 2 / 3), ("a", 2, "c", 1, 1 / 3), ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 0.5),
                          ("c", 1, "b", 1, 0.5), ("c", 2, "a", 1, 1 / 3), ("d", 1, "a", 1, 1 / 3)]
