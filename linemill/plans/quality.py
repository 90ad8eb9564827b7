"""Feed quality and traffic profiles: how many lines of each file fail to parse and why,
per-province hourly traffic, and each phone's traffic by hour of day.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import lookup, orders, traffic
from linemill.plans import traffic as traffic_sql
from linemill.sources.tables import read_table


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invalid lines per feed, file and reason, across the log, order, product and entry feeds."""
    log = traffic.classify_flow(read_table(spark, root, "traffic_log"), ["source_file"]).select(
        F.lit("traffic_log").alias("feed"), F.col("source_file").alias("file_name"), "reason")
    order_rows = orders.classify_orders(read_table(spark, root, "order_feed"), ["file_name"]).select(
        F.lit("order_feed").alias("feed"), "file_name", "reason")
    product_rows = orders.classify_products(read_table(spark, root, "product_feed"), ["file_name"]).select(
        F.lit("product_feed").alias("feed"), "file_name", "reason")
    entry_rows = lookup.classify_entries(read_table(spark, root, "order_entries"), keep=["file_name"]).select(
        F.lit("order_entries").alias("feed"), "file_name", "reason")
    bad = log.unionByName(order_rows).unionByName(product_rows).unionByName(entry_rows).where(
        F.col("reason").isNotNull())
    return bad.groupBy("feed", "file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def province_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per province and event hour over every timed valid line, late ones included."""
    timed = traffic.assign_province(traffic.timed_flow(read_table(spark, root, "traffic_log")))
    agg = timed.groupBy("province_id", traffic.event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
    return traffic.with_total(agg)


# Tab fields with trailing empty ones dropped, per feed, then each feed's validity rule.
def phone_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per phone and UTC hour of day: lines, traffic and mean traffic per active day."""
    return traffic.phone_hour_profile(traffic.timed_flow(read_table(spark, root, "traffic_log")))


PHONE_HOUR_PROFILE_SQL = traffic_sql.FLOW_SQL + """
, rows AS (
  SELECT phone, up_flow + down_flow AS flow, CAST(floor((event_ms % 86400000) / 3600000.0) AS INTEGER) AS hour_of_day,
         CAST(epoch_ms(event_ms) AS DATE) AS day
  FROM timed
), days AS (SELECT phone, count(DISTINCT day) AS active_days FROM rows GROUP BY phone)
SELECT r.phone, r.hour_of_day, CAST(count(*) AS BIGINT) AS lines, CAST(sum(r.flow) AS BIGINT) AS sum_flow,
       CAST(any_value(d.active_days) AS BIGINT) AS active_days, sum(r.flow) / any_value(d.active_days) AS mean_sum_flow
FROM rows r JOIN days d USING (phone) GROUP BY r.phone, r.hour_of_day
"""


QUARANTINE_SUMMARY_SQL = """
WITH split AS (
  SELECT feed, file_name,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM (SELECT 'traffic_log' AS feed, source_file AS file_name, line FROM traffic_log
        UNION ALL SELECT 'order_feed', file_name, line FROM order_feed
        UNION ALL SELECT 'product_feed', file_name, line FROM product_feed
        UNION ALL SELECT 'order_entries', file_name, line FROM order_entries)
), checked AS (
  SELECT feed, file_name, len(f) AS n,
         regexp_full_match(coalesce(f[-3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[-3] AS BIGINT) IS NOT NULL AS up_ok,
         regexp_full_match(coalesce(f[-2], ''), '[+-]?[0-9]+') AND TRY_CAST(f[-2] AS BIGINT) IS NOT NULL AS down_ok,
         regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AS id_ok,
         regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AS amount_ok,
         regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AS category_ok,
         regexp_full_match(coalesce(f[4], ''), '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
           AND TRY_CAST(trim(f[4]) AS FLOAT) IS NOT NULL AS price_ok
  FROM split
), reasons AS (
  SELECT feed, file_name, CASE
    WHEN feed = 'traffic_log' THEN CASE WHEN n < 3 THEN 'too_few_fields' WHEN NOT up_ok THEN 'bad_up_flow'
                                        WHEN NOT down_ok THEN 'bad_down_flow' END
    WHEN feed = 'order_feed' THEN CASE WHEN n < 4 THEN 'too_few_fields' WHEN NOT id_ok THEN 'bad_order_id'
                                       WHEN NOT amount_ok THEN 'bad_amount' END
    WHEN feed = 'product_feed' THEN CASE WHEN n < 4 THEN 'too_few_fields' WHEN NOT category_ok THEN 'bad_category_id'
                                         WHEN NOT price_ok THEN 'bad_price' END
    ELSE CASE WHEN n < 2 THEN 'too_few_fields' END END AS reason
  FROM checked
)
SELECT feed, file_name, reason, CAST(count(*) AS BIGINT) AS lines FROM reasons WHERE reason IS NOT NULL
GROUP BY feed, file_name, reason
"""

PROVINCE_HOURLY_TOTALS_SQL = traffic_sql.FLOW_SQL + """
SELECT CAST(province_id AS INTEGER) AS province_id,
       epoch_ms(CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000) AS hour,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM timed GROUP BY ALL
"""
