"""Learned models: held-out forecast accuracy and cluster coverage."""

import os

from pyspark.sql import functions as F

from linemill.operators import models, traffic
from linemill.sources.tables import read_table

DAY = 86_400_000


def _hourly(spark, data_root, scale):
    log = read_table(spark, os.path.join(data_root, scale), "traffic_log")
    return models.hourly_province_traffic(traffic.assign_province(traffic.timed_flow(log)))


def test_forecast_of_a_held_out_day(spark, data_root):
    hourly = _hourly(spark, data_root, "sf0.1")
    last = hourly.agg(F.max(F.floor(F.col("hour_ms") / DAY))).first()[0]
    train = hourly.where(F.floor(F.col("hour_ms") / DAY) < last)
    actual = {r.province_id: r.s for r in hourly.where(F.floor(F.col("hour_ms") / DAY) == last)
              .groupBy("province_id").agg(F.sum("sum_flow").alias("s")).collect()}
    forecast = models.next_day_forecast(train).collect()
    assert {r.province_id for r in forecast} == set(actual)
    errors = [abs(r.forecast_sum_flow / actual[r.province_id] - 1) for r in forecast]
    assert sum(errors) / len(errors) < 0.15
    days = {r.forecast_day.toordinal() for r in forecast}
    assert len(days) == 1


def test_clusters_cover_every_phone(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "traffic_log")
    totals = traffic.flow_totals(traffic.parse_flow(log, keep=[]))
    clusters = models.usage_clusters(totals, k=4)
    rows = clusters.collect()
    assert len(rows) == totals.count()
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    again = {r.phone: r.cluster for r in models.usage_clusters(totals, k=4).collect()}
    assert again == {r.phone: r.cluster for r in rows}
    means = {c: sum(r.sum_flow for r in rows if r.cluster == c) / sum(1 for r in rows if r.cluster == c)
             for c in range(4)}
    assert means[0] < means[3]
