"""Gateway traffic queries over ``traffic_log`` (source_file, line_no, received_at, line).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import concurrency, events, models, ordering, quantiles, sketches, traffic
from linemill.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "traffic_log")


def parse_flow(spark: SparkSession, root: str) -> DataFrame:
    """Every valid log line as phone, upload and download."""
    return traffic.parse_flow(_log(spark, root))


def flow_line_check(spark: SparkSession, root: str) -> DataFrame:
    """Every log line that cannot be parsed, with the reason."""
    return traffic.flow_line_check(_log(spark, root))


def flow_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upload, download and total traffic per phone."""
    return traffic.flow_totals(traffic.parse_flow(_log(spark, root), keep=[]))


def flow_totals_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals with the province bucket of the phone prefix."""
    return traffic.flow_totals_by_province(traffic.parse_flow(_log(spark, root), keep=[]))


def province_summary(spark: SparkSession, root: str) -> DataFrame:
    """Phones, lines and traffic per province bucket."""
    return traffic.province_summary(traffic.parse_flow(_log(spark, root), keep=[]))


def top_phones_by_total(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` phones with the most total traffic."""
    totals = flow_totals(spark, root)
    top = ordering.top_k(totals, k, F.col("sum_flow").desc(), F.col("phone").asc())
    return top.select("position", "phone", "up_flow", "down_flow", "sum_flow")


def flow_totals_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals with redelivered rows counted once."""
    return traffic.flow_totals_dedup(_log(spark, root))


def flow_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Traffic per phone per event hour."""
    return traffic.flow_hourly_totals(traffic.timed_flow(_log(spark, root)))


def phone_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per phone, split at gaps over thirty minutes."""
    return traffic.phone_sessions(traffic.timed_flow(_log(spark, root)))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, phones, lines and traffic per session duration band."""
    return traffic.session_length_distribution(phone_sessions(spark, root))


def cell_busy_hour(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hour of every network cell."""
    return traffic.cell_busy_hour(_log(spark, root))


def cell_moves(spark: SparkSession, root: str) -> DataFrame:
    """How often phones move from each network cell to each other one."""
    return events.cell_moves(_log(spark, root))


def host_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, phones and failed requests of every web host."""
    return events.host_traffic(_log(spark, root))


def phone_retention(spark: SparkSession, root: str) -> DataFrame:
    """Phones first seen on a day that are active on each later day."""
    return traffic.phone_retention(traffic.timed_flow(_log(spark, root)))


def flow_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """How complete each event day was by the end of each arrival day."""
    return traffic.flow_day_completeness(_log(spark, root))


def traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and distinct phones in total, per province, per cell and per hour."""
    return traffic.traffic_rollup(_log(spark, root))


def province_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions running at once in each province on each day."""
    return concurrency.province_concurrent_sessions(phone_sessions(spark, root))


def exact_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of the traffic of single lines per province."""
    rows = traffic.assign_province(traffic.with_total(traffic.parse_flow(_log(spark, root), keep=[])))
    return quantiles.exact_quantiles(rows, "province_id", "sum_flow", {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)})


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines, timed lines, lines over an hour late and the largest delay."""
    return traffic.late_line_report(traffic.classify_flow(_log(spark, root), ["source_file", "received_at"]))


def flow_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Phone-days more than three standard deviations above the day's mean."""
    return traffic.flow_anomaly_days(traffic.timed_flow(_log(spark, root)))


def approx_distinct_phones(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct phones per province bucket."""
    return traffic.approx_distinct_phones(traffic.parse_flow(_log(spark, root), keep=[]))


def approx_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-phone totals per province."""
    return traffic.approx_flow_quantiles(flow_totals_by_province(spark, root))


def heavy_hitter_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phones with at least one percent of the valid lines, from one bounded-memory pass."""
    flow = traffic.parse_flow(_log(spark, root), keep=[])
    return sketches.heavy_hitters(flow, "phone", min_share=0.01)


def phone_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Phones segmented by k-means clusters of their upload and download totals."""
    return models.usage_clusters(flow_totals(spark, root))


def traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day total traffic per province from a model of the hourly history."""
    timed = traffic.assign_province(traffic.timed_flow(_log(spark, root)))
    return models.next_day_forecast(models.hourly_province_traffic(timed))


# Valid log lines: tab fields with trailing empty ones dropped; phone is field 2,
# upload and download the third and second fields from the end.
FLOW_SQL = """
WITH fields AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM traffic_log
), classified AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[-3], '[+-]?[0-9]+') THEN TRY_CAST(f[-3] AS BIGINT) END AS up,
    CASE WHEN regexp_full_match(f[-2], '[+-]?[0-9]+') THEN TRY_CAST(f[-2] AS BIGINT) END AS down,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ev
  FROM fields
), flow AS (
  SELECT source_file, line_no, received_at, f[2] AS phone, up AS up_flow, down AS down_flow, ev AS event_ms,
         CASE substr(f[2], 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
              WHEN '139' THEN 3 ELSE 4 END AS province_id
  FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL
), timed AS (
  SELECT * FROM flow WHERE event_ms IS NOT NULL
), totals AS (
  SELECT phone, CAST(sum(up_flow) AS BIGINT) AS up_flow, CAST(sum(down_flow) AS BIGINT) AS down_flow,
         CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
  FROM flow GROUP BY phone
)
"""

PARSE_FLOW_SQL = FLOW_SQL + "SELECT source_file, line_no, phone, up_flow, down_flow FROM flow"

FLOW_LINE_CHECK_SQL = FLOW_SQL + """
SELECT source_file, line_no, line,
       CASE WHEN n < 3 THEN 'too_few_fields' WHEN up IS NULL THEN 'bad_up_flow' ELSE 'bad_down_flow' END AS reason
FROM classified WHERE n < 3 OR up IS NULL OR down IS NULL
"""

FLOW_TOTALS_SQL = FLOW_SQL + "SELECT * FROM totals"

FLOW_TOTALS_BY_PROVINCE_SQL = FLOW_SQL + """
SELECT *, CAST(CASE substr(phone, 1, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2
                    WHEN '139' THEN 3 ELSE 4 END AS INTEGER) AS province_id
FROM totals
"""

PROVINCE_SUMMARY_SQL = FLOW_SQL + """
SELECT CAST(province_id AS INTEGER) AS province_id, CAST(count(DISTINCT phone) AS BIGINT) AS phones,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM flow GROUP BY province_id
"""

TOP_PHONES_BY_TOTAL_SQL = FLOW_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sum_flow DESC, phone) AS INTEGER) AS position,
       phone, up_flow, down_flow, sum_flow
FROM totals ORDER BY sum_flow DESC, phone LIMIT 20
"""

FLOW_TOTALS_DEDUP_SQL = FLOW_SQL.replace("FROM traffic_log", "FROM (SELECT DISTINCT * FROM traffic_log)") + \
    "SELECT * FROM totals"

FLOW_HOURLY_TOTALS_SQL = FLOW_SQL + """
SELECT phone, epoch_ms(CAST(floor(event_ms / 3600000.0) AS BIGINT) * 3600000) AS hour,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM timed GROUP BY ALL
"""

PHONE_SESSIONS_SQL = FLOW_SQL + """
, gaps AS (
  SELECT phone, event_ms, up_flow + down_flow AS flow,
         CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000
              THEN 1 ELSE 0 END AS new_session
  FROM timed WINDOW w AS (PARTITION BY phone ORDER BY event_ms)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY phone ORDER BY event_ms, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT phone, epoch_ms(min(event_ms)) AS session_start, epoch_ms(max(event_ms)) AS session_end,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(flow) AS BIGINT) AS sum_flow
FROM numbered GROUP BY phone, session
"""

SESSION_LENGTH_DISTRIBUTION_SQL = FLOW_SQL + """
, gaps AS (
  SELECT phone, event_ms, up_flow + down_flow AS flow,
         CASE WHEN lag(event_ms) OVER w IS NULL OR event_ms - lag(event_ms) OVER w > 1800000
              THEN 1 ELSE 0 END AS new_session
  FROM timed WINDOW w AS (PARTITION BY phone ORDER BY event_ms)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY phone ORDER BY event_ms, new_session DESC
                                   ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
), sessions AS (
  SELECT phone, (max(event_ms) - min(event_ms)) / 60000.0 AS minutes, count(*) AS lines, sum(flow) AS sum_flow
  FROM numbered GROUP BY phone, session
), banded AS (
  SELECT *, CASE WHEN minutes >= 240 THEN 5 WHEN minutes >= 60 THEN 4 WHEN minutes >= 15 THEN 3
                 WHEN minutes >= 5 THEN 2 WHEN minutes >= 1 THEN 1 ELSE 0 END AS band_order
  FROM sessions
)
SELECT ['under 1 min', '1-5 min', '5-15 min', '15-60 min', '1-4 h', '4 h and over'][band_order + 1] AS band,
       CAST(band_order AS INTEGER) AS band_order, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(sum_flow) AS BIGINT) AS sum_flow
FROM banded GROUP BY band_order
"""

LATE_LINE_REPORT_SQL = FLOW_SQL + """
, per_line AS (
  SELECT c.source_file,
         (c.n >= 3 AND c.up IS NOT NULL AND c.down IS NOT NULL AND c.ev IS NOT NULL) AS timed,
         CASE WHEN c.n >= 3 AND c.up IS NOT NULL AND c.down IS NOT NULL AND c.ev IS NOT NULL
              THEN epoch_us(c.received_at) - c.ev * 1000 END AS delay_us
  FROM classified c
)
SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE timed) AS BIGINT) AS timed_lines,
       CAST(count(*) FILTER (WHERE delay_us > 3600000000) AS BIGINT) AS late_lines,
       CAST(floor(max(delay_us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM per_line GROUP BY source_file
"""

FLOW_ANOMALY_DAYS_SQL = FLOW_SQL + """
, daily AS (
  SELECT phone, CAST(epoch_ms(event_ms) AS DATE) AS day, CAST(sum(up_flow + down_flow) AS BIGINT) AS sum_flow
  FROM timed GROUP BY ALL
), stats AS (
  SELECT day, avg(sum_flow) AS mean, stddev_pop(sum_flow) AS sd FROM daily GROUP BY day
)
SELECT phone, day, sum_flow, (sum_flow - mean) / sd AS z
FROM daily JOIN stats USING (day) WHERE sd > 0 AND (sum_flow - mean) / sd > 3
"""

CELL_BUSY_HOUR_SQL = FLOW_SQL + """
, cells AS (
  SELECT f[3] AS cell, epoch_ms(CAST(floor(ev / 3600000.0) AS BIGINT) * 3600000) AS hour, f[2] AS phone, up + down AS flow
  FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL AND ev IS NOT NULL
), hourly AS (
  SELECT cell, hour, count(DISTINCT phone) AS phones, count(*) AS lines, CAST(sum(flow) AS BIGINT) AS sum_flow
  FROM cells GROUP BY ALL
)
SELECT cell, hour AS busy_hour, phones, lines, sum_flow,
       CAST(sum(sum_flow) OVER (PARTITION BY cell) AS BIGINT) AS total_flow
FROM hourly QUALIFY row_number() OVER (PARTITION BY cell ORDER BY sum_flow DESC, hour) = 1
"""

CELL_MOVES_SQL = FLOW_SQL + """
, steps AS (
  SELECT f[2] AS phone, f[3] AS to_cell, lag(f[3]) OVER (PARTITION BY f[2] ORDER BY ev, source_file, line_no) AS from_cell
  FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL AND ev IS NOT NULL
)
SELECT from_cell, to_cell, count(*) AS moves, count(DISTINCT phone) AS phones
FROM steps WHERE from_cell <> to_cell GROUP BY ALL
"""

HOST_TRAFFIC_SQL = FLOW_SQL + """
, once AS (
  SELECT DISTINCT ON (source_file, line_no) CASE WHEN n >= 10 THEN f[5] ELSE '' END AS host, f[2] AS phone, up + down AS flow,
         regexp_full_match(string_split(line, chr(9))[-1], '[45][0-9][0-9]') AS failed
  FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL
)
SELECT host, count(*) AS lines, count(DISTINCT phone) AS phones, CAST(sum(flow) AS BIGINT) AS sum_flow,
       count(*) FILTER (failed) AS failed
FROM once GROUP BY host
"""

PHONE_RETENTION_SQL = FLOW_SQL + """
, active AS (
  SELECT DISTINCT phone, CAST(epoch_ms(event_ms) AS DATE) AS day FROM timed
), seen AS (
  SELECT *, min(day) OVER (PARTITION BY phone) AS first_day FROM active
), sizes AS (
  SELECT first_day, count(DISTINCT phone) AS group_size FROM seen GROUP BY first_day
)
SELECT first_day, day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS phones, any_value(group_size) AS group_size,
       count(*) / any_value(group_size) AS retention
FROM seen JOIN sizes USING (first_day) GROUP BY first_day, day
"""

FLOW_DAY_COMPLETENESS_SQL = FLOW_SQL + """
, once AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM timed ORDER BY source_file, line_no, received_at
), sums AS (
  SELECT CAST(epoch_ms(event_ms) AS DATE) AS day, CAST(received_at AS DATE) AS received_day,
         count(*) AS lines, CAST(sum(up_flow + down_flow) AS BIGINT) AS sum_flow
  FROM once GROUP BY ALL
)
SELECT *, CAST(sum(sum_flow) OVER (PARTITION BY day ORDER BY received_day) AS BIGINT) AS known_flow,
       sum(sum_flow) OVER (PARTITION BY day ORDER BY received_day)
         / nullif(sum(sum_flow) OVER (PARTITION BY day), 0) AS completeness
FROM sums
"""

TRAFFIC_ROLLUP_SQL = FLOW_SQL + """
, cells AS (
  SELECT CASE left(f[2], 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS province_id,
         f[3] AS cell, epoch_ms(CAST(floor(ev / 3600000.0) AS BIGINT) * 3600000) AS hour, f[2] AS phone, up, down
  FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL AND ev IS NOT NULL
)
SELECT CASE grouping(province_id, cell, hour) WHEN 7 THEN 'all' WHEN 3 THEN 'province' WHEN 1 THEN 'cell' ELSE 'hour' END AS level,
       province_id, cell, hour, count(DISTINCT phone) AS phones, count(*) AS lines, CAST(sum(up) AS BIGINT) AS up_flow,
       CAST(sum(down) AS BIGINT) AS down_flow, CAST(sum(up) + sum(down) AS BIGINT) AS sum_flow
FROM cells GROUP BY ROLLUP (province_id, cell, hour)
"""

EXACT_FLOW_QUANTILES_SQL = FLOW_SQL + """
, lines AS (
  SELECT province_id, up_flow + down_flow AS flow FROM flow
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY flow) AS r, count(*) OVER (PARTITION BY province_id) AS n FROM lines
)
SELECT province_id, any_value(n) AS lines, max(flow) FILTER (WHERE r = (n + 1) // 2) AS p50,
       max(flow) FILTER (WHERE r = (9 * n + 9) // 10) AS p90, max(flow) FILTER (WHERE r = (99 * n + 99) // 100) AS p99
FROM ranked GROUP BY province_id
"""

PROVINCE_CONCURRENT_SESSIONS_SQL = "WITH sessions AS (" + PHONE_SESSIONS_SQL + """
), runs AS (
  SELECT CASE left(phone, 3) WHEN '136' THEN 0 WHEN '137' THEN 1 WHEN '138' THEN 2 WHEN '139' THEN 3 ELSE 4 END AS province_id,
         session_start AS a, session_end AS b
  FROM sessions
), days AS (
  SELECT province_id, CAST(d AS DATE) AS day, a, b
  FROM runs, LATERAL (SELECT unnest(range(date_trunc('day', a), b + INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d)
), instants AS (
  SELECT DISTINCT province_id, day, greatest(a, CAST(day AS TIMESTAMP)) AS moment FROM days
), running AS (
  SELECT i.province_id, i.day, i.moment, count(*) AS n
  FROM instants i JOIN days d ON i.province_id = d.province_id AND i.day = d.day AND d.a <= i.moment AND d.b >= i.moment
  GROUP BY ALL
)
SELECT province_id, day, (SELECT count(*) FROM days d WHERE d.province_id = r.province_id AND d.day = r.day) AS sessions,
       n AS peak, moment AS peak_at
FROM running r QUALIFY row_number() OVER (PARTITION BY province_id, day ORDER BY n DESC, moment) = 1
"""
