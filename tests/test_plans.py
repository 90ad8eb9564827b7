"""Physical plans: partial aggregation, broadcast lookup, range sort, pruned scans,
and no Python in the core jobs."""

import os
import re

import pytest

from linemill.operators import ordering
from linemill.operators.joins import broadcast_limit, fits_broadcast
from linemill.plans import filetree, lookup, orders, text, traffic
from pyspark.sql import functions as F

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture()
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_aggregates_before_shuffle(spark, root, capsys):
    plan = _plan(text.word_count(spark, root), capsys)
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")


def test_lookup_join_broadcasts_small_lookup(spark, root, capsys):
    plan = _plan(lookup.lookup_join(spark, root), capsys)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_sorted_output_uses_range_exchange(spark, root, capsys):
    totals = traffic.flow_totals(spark, root)
    plan = _plan(ordering.sort_by_total(totals), capsys)
    assert "rangepartitioning" in plan


@pytest.mark.parametrize("query", [
    text.word_count, traffic.flow_totals, traffic.flow_totals_by_province, traffic.phone_sessions,
    orders.join_orders_products, orders.latest_product, lookup.lookup_join, filetree.directory_sizes,
])
def test_core_queries_stay_in_the_jvm(spark, root, capsys, query):
    plan = _plan(query(spark, root), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, root, capsys):
    plan = _plan(filetree.directory_listing(spark, root), capsys)
    assert "ReadSchema: struct<path:string>" in plan
    plan = _plan(traffic.flow_totals(spark, root), capsys)
    assert "ReadSchema: struct<line:string>" in plan


def test_filters_reach_the_scan(spark, root, capsys):
    plan = _plan(orders.parse_orders(spark, root).where(F.col("file_name") == "order_x.txt"), capsys)
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,order_x.txt)]" in plan


@pytest.mark.parametrize("query", [filetree.duplicate_files, filetree.duplicate_file_members, filetree.file_tree_changes])
def test_comparing_files_never_shuffles_their_bytes(spark, root, capsys, query):
    plan = _plan(query(spark, root), capsys)
    exchanges = [block for block in plan.split("\n\n") if re.match(r"\(\d+\) (Broadcast)?Exchange", block)]
    assert exchanges
    assert not any("content" in block for block in exchanges)


def test_the_session_limits_broadcasts(spark):
    small = spark.range(1000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        assert broadcast_limit(spark) == 1024
        assert not fits_broadcast(small)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert fits_broadcast(small)
