"""Laws that hold for any input: totals add up, splits partition, joins keep rows,
and results do not depend on how the input is partitioned."""

import os

import pytest
from pyspark.sql import functions as F

from linemill.operators import lookup, orders, ordering, traffic, words
from linemill.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_sum_to_tokens(spark, root):
    lines = read_table(spark, root, "text_lines")
    counts = words.word_count(words.words(lines))
    assert counts.agg(F.sum("cnt")).first()[0] == words.tokenize(lines).count()
    merged = words.merge_counts(words.word_count_per_file(lines))
    assert _rows(merged) == _rows(counts)


def test_results_do_not_depend_on_partitioning(spark, root):
    log = read_table(spark, root, "traffic_log")
    a = traffic.flow_totals(traffic.parse_flow(log, keep=[]))
    b = traffic.flow_totals(traffic.parse_flow(log.repartition(13, "line_no"), keep=[]))
    assert _rows(a) == _rows(b)
    s1 = traffic.phone_sessions(traffic.timed_flow(log))
    s2 = traffic.phone_sessions(traffic.timed_flow(log.repartition(7)), split_ms=600_000)
    assert _rows(s1) == _rows(s2)


def test_provinces_partition_the_totals(spark, root):
    log = read_table(spark, root, "traffic_log")
    flow = traffic.parse_flow(log, keep=[])
    by_province = traffic.flow_totals_by_province(flow)
    assert by_province.groupBy("phone").count().where("count > 1").count() == 0
    assert _rows(by_province.drop("province_id")) == _rows(traffic.flow_totals(flow))
    summary = traffic.province_summary(flow).agg(F.sum("lines"), F.sum("sum_flow")).first()
    assert summary[0] == flow.count()
    assert summary[1] == traffic.flow_totals(flow).agg(F.sum("sum_flow")).first()[0]


def test_line_check_and_parse_cover_every_row(spark, root):
    log = read_table(spark, root, "traffic_log")
    assert traffic.parse_flow(log).count() + traffic.flow_line_check(log).count() == log.count()


def test_split_by_flag_partitions_the_union(spark, root):
    tagged = orders.tagged_union(orders.parse_orders(read_table(spark, root, "order_feed")),
                                 orders.parse_products(read_table(spark, root, "product_feed")))
    sides = orders.split_by_flag(tagged)
    assert sides.where("side = 'order'").count() + sides.where("side = 'product'").count() == tagged.count()


def test_last_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 1, "q")],
                               "k string, pos int, v string")
    assert _rows(ordering.last_per_key(df, "k", "pos")) == [("a", 3, "z"), ("b", 1, "q")]


def test_dedup_by_identity_equals_full_row_dedup(spark, root):
    log = read_table(spark, root, "traffic_log")
    assert _rows(traffic.flow_totals_dedup(log)) == _rows(traffic.flow_totals_dedup(log, line_key=None))


def test_quarantine_summary_agrees_with_line_checks(spark, root):
    from linemill.plans import orders as order_plans
    from linemill.plans import quality, traffic as traffic_plans
    summary = {r.feed: r.n for r in quality.quarantine_summary(spark, root).groupBy("feed").agg(
        F.sum("lines").alias("n")).collect()}
    assert summary.get("traffic_log", 0) == traffic_plans.flow_line_check(spark, root).count()
    assert summary.get("order_feed", 0) == order_plans.order_line_check(spark, root).count()
    assert summary.get("product_feed", 0) == order_plans.product_line_check(spark, root).count()
