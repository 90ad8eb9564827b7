"""Estimates stay within their stated distance of the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from linemill.plans import text, traffic


@pytest.fixture()
def root(data_root):
    return os.path.join(data_root, "sf0.1")


def test_distinct_words(spark, root):
    exact = text.word_count(spark, root).count()
    assert abs(text.approx_distinct_words(spark, root).first()[0] / exact - 1) <= 0.02


def test_distinct_phones(spark, root):
    exact = {r.province_id: r.phones for r in traffic.province_summary(spark, root).collect()}
    found = {r.province_id: r.phones for r in traffic.approx_distinct_phones(spark, root).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[p] / n - 1) <= 0.02 for p, n in exact.items())


def test_flow_quantiles(spark, root):
    totals = traffic.flow_totals_by_province(spark, root).select("province_id", "sum_flow").toPandas()
    for row in traffic.approx_flow_quantiles(spark, root).collect():
        own = totals.loc[totals["province_id"] == row.province_id, "sum_flow"].sort_values()
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = own.searchsorted(value, "left") + 1, own.searchsorted(value, "right")
            assert last >= first
            assert first - 0.01 * len(own) <= -(-q * len(own) // 1) <= last + 0.01 * len(own)


def test_heavy_hitters(spark, root):
    lines = traffic.parse_flow(spark, root).groupBy("phone").agg(F.count(F.lit(1)).alias("n")).toPandas().set_index("phone")["n"]
    found = {r.phone: r.lines for r in traffic.heavy_hitter_phones(spark, root).collect()}
    assert set(lines[lines >= 0.01 * lines.sum()].index) <= set(found)
    assert all(abs(lines[p] - n) <= 0.001 * lines.sum() and lines[p] >= 0.009 * lines.sum() for p, n in found.items())
