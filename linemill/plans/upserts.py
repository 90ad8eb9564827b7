"""Idempotent merges into keyed tables.

``run_catalog_upsert`` keeps one row per product id: files apply in byte order of
their name and lines in line order, so the winning row of a p_id is its valid line
with the greatest (file_name, line_no). Merging the same files again yields the
same rows.

``run_daily_upsert`` keeps traffic per (phone, day). Every merged line identity
(source_file, line_no) is appended to a ledger in the same snapshot, and a line
already in the ledger never counts again, so reruns, restarts and redelivered
copies change nothing. A merge reads and writes the days of its new lines only.

``run_product_history`` keeps every version of each product. The lines behind the versions
are stored too, so a file that arrives late takes its place among the others, and only
the products on new lines are worked out again.

These tables are numbered snapshots (see ``linemill.sources.snapshots``).

``run_event_load`` appends typed log lines to one folder per event day. A line is left out if
its day's folder has it, which also lets a load that died half-way simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import events, orders, traffic
from linemill.plans import traffic as _traffic_sql
from linemill.session import scratch_path, shared_dir
from linemill.sources import snapshots
from linemill.sources.fs import is_folder
from linemill.sources.tables import read_table

CATALOG_SCHEMA = "p_id string, pname string, category_id int, price float, file_name string, line_no int"
HISTORY_SCHEMA = ("p_id string, version int, pname string, category_id int, price float, file_name string, line_no int, "
                  "current boolean")
DAILY_SCHEMA = "phone string, day date, up_flow bigint, down_flow bigint, sum_flow bigint"
EVENT_SCHEMA = ("source_file string, line_no int, event_time timestamp, phone string, cell string, client_ip string, "
                "host string, site_type string, up_flow bigint, down_flow bigint, day date")
LEDGER_SCHEMA = "source_file string, line_no int, file_day string"


def _file_day():
    """The day folder in a log file's path (``yyyyMMdd``), ``none`` without one. The ledger
    is partitioned by it, so a merge reads the ledger of its own files' days only."""
    day = F.regexp_extract("source_file", r"(?:^|/)([0-9]{8})(?:/|$)", 1)
    return F.when(day == "", "none").otherwise(F.coalesce(day, F.lit("none")))


def _add_quarantined(bad: DataFrame, path: str, key: list[str]) -> None:
    """Append invalid lines that the quarantine does not hold yet; repeated ones once."""
    spark = bad.sparkSession
    version = max(snapshots.committed_versions(path), default=0)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in bad.schema.fields)
    known = snapshots.read_upto(spark, path, schema, version).select(*key)
    snapshots.write_next(bad.dropDuplicates(key).join(known, key, "left_anti").select(*bad.columns), path, version + 1)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """All invalid lines that upserts have put into the quarantine at ``path``."""
    versions = snapshots.committed_versions(path)
    return spark.read.parquet(*[snapshots.version_path(path, v) for v in versions])


def run_catalog_upsert(product_lines: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Merge product feed lines into the catalog at ``table``; returns the new catalog."""
    spark = product_lines.sparkSession
    versions = snapshots.committed_versions(table)
    current = snapshots.read_latest(spark, table, CATALOG_SCHEMA)
    if quarantine:
        cols = ["file_name", "line_no", "line"]
        bad = orders.invalid_lines(orders.classify_products(product_lines, cols)).select(*cols, "reason")
        _add_quarantined(bad, quarantine, ["file_name", "line_no"])
    incoming = orders.parse_products(product_lines, keep=["file_name", "line_no"]).select(
        "p_id", "pname", "category_id", "price", "file_name", "line_no")
    rows = current.unionByName(incoming)
    cols = ["pname", "category_id", "price", "file_name", "line_no"]
    winner = rows.groupBy("p_id").agg(
        F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("_w"))
    merged = winner.select("p_id", *[F.col(f"_w.{c}").alias(c) for c in cols])
    snapshots.write_next(merged, table, (versions[-1] if versions else 0) + 1)
    return snapshots.read_latest(spark, table, CATALOG_SCHEMA)


def run_product_history(product_lines: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Add product feed lines to the version history at ``table``; returns the new history."""
    spark = product_lines.sparkSession
    shared_dir(spark)
    lines_path, history_path = f"{table}/lines", f"{table}/versions"
    version = max(snapshots.committed_versions(history_path), default=0)
    known = snapshots.read_upto(spark, lines_path, CATALOG_SCHEMA, version)
    history = snapshots.read_latest(spark, history_path, HISTORY_SCHEMA)
    if quarantine:
        cols = ["file_name", "line_no", "line"]
        bad = orders.invalid_lines(orders.classify_products(product_lines, cols)).select(*cols, "reason")
        _add_quarantined(bad, quarantine, ["file_name", "line_no"])
    place = ["file_name", "line_no"]
    new = orders.parse_products(product_lines).dropDuplicates(place).join(known.select(*place), place, "left_anti")
    new = new.select(*known.columns).checkpoint(eager=True)
    if version and not new.take(1):
        return history
    touched = new.select("p_id").distinct()
    again = orders.product_versions(known.join(touched, "p_id", "left_semi").unionByName(new))
    snapshots.write_next(new, lines_path, version + 1)
    snapshots.write_next(history.join(touched, "p_id", "left_anti").unionByName(again), history_path, version + 1)
    return snapshots.read_latest(spark, history_path, HISTORY_SCHEMA)


def run_daily_upsert(log: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Merge gateway log lines into the per-(phone, day) table at ``table``; returns the new table."""
    spark = log.sparkSession
    shared_dir(spark)
    daily_path, ledger_path = f"{table}/daily", f"{table}/ledger"
    versions = snapshots.committed_versions(daily_path)
    version = versions[-1] if versions else 0
    current = snapshots.read_newest_parts(spark, daily_path, DAILY_SCHEMA, "day")
    days = [r[0] for r in log.select(_file_day().alias("d")).distinct().collect()]
    ledger = snapshots.read_upto(spark, ledger_path, LEDGER_SCHEMA, version).where(F.col("file_day").isin(days))

    if quarantine:
        _add_quarantined(traffic.untimed_lines(log), quarantine, ["source_file", "line_no"])
    timed = traffic.timed_flow(log, keep=["source_file", "line_no"])
    fresh = timed.dropDuplicates(["source_file", "line_no"]).join(
        ledger.drop("file_day"), ["source_file", "line_no"], "left_anti").select(
        "source_file", "line_no", "phone", "up_flow", "down_flow", "event_ms")
    fresh = fresh.checkpoint(eager=True)

    merged = traffic.flow_daily(fresh)
    if version:
        touched = [r[0] for r in fresh.select(F.unix_date(traffic.event_day())).distinct().collect()]
        if not touched:
            return current
        stored = current.where(F.unix_date("day").isin(touched))
        merged = traffic.flow_totals(stored.unionByName(merged).drop("sum_flow"), keys=("phone", "day"))
    nxt = version + 1
    snapshots.write_next(fresh.select("source_file", "line_no", _file_day().alias("file_day")), ledger_path, nxt,
                         partition_by="file_day")
    snapshots.write_next(merged.hint("rebalance", F.col("day")), daily_path, nxt, partition_by="day")
    return snapshots.read_newest_parts(spark, daily_path, DAILY_SCHEMA, "day")


def run_event_load(log: DataFrame, table: str, quarantine: str | None = None) -> DataFrame:
    """Add gateway log lines to the event table at ``table``; returns the new table.

    Only the days that the new lines belong to are read. Days with many lines are written by
    many tasks and small ones share a task. One load may write to a table at a time.
    """
    spark = log.sparkSession
    if quarantine:
        _add_quarantined(traffic.untimed_lines(log), quarantine, list(events.LINE))
    new = events.flow_events(log)
    if is_folder(table):
        stored = spark.read.schema(EVENT_SCHEMA).parquet(table)
        timed = traffic.timed_flow(log)
        days = [r[0] for r in timed.select(F.unix_date(traffic.event_day())).distinct().collect()]
        known = stored.where(F.unix_date("day").isin(days)).select(*events.LINE)
        new = new.join(known, list(events.LINE), "left_anti")
    new.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(table)
    return spark.read.schema(EVENT_SCHEMA).parquet(table).select(*new.columns)


def flow_event_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The gateway log as a fresh table of typed events by day."""
    base = scratch_path(spark, "flow_event_table_job")
    return run_event_load(read_table(spark, root, "traffic_log"), f"{base}/events", f"{base}/quarantine")


def product_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The product feed merged into a fresh catalog table."""
    base = scratch_path(spark, "product_catalog_upsert")
    return run_catalog_upsert(read_table(spark, root, "product_feed"), f"{base}/catalog", f"{base}/quarantine")


def product_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product, from the product feed loaded into a fresh history."""
    base = scratch_path(spark, "product_history_job")
    return run_product_history(read_table(spark, root, "product_feed"), f"{base}/history", f"{base}/quarantine")


def flow_daily_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The gateway log merged into a fresh per-(phone, day) table."""
    base = scratch_path(spark, "flow_daily_upsert")
    return run_daily_upsert(read_table(spark, root, "traffic_log"), f"{base}/table", f"{base}/quarantine")


PRODUCTS_SQL = """
WITH pf AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM product_feed
), products AS (
  SELECT file_name, line_no, f[1] AS p_id, f[2] AS pname,
         CAST(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS INTEGER) AS category_id,
         CASE WHEN regexp_full_match(f[4], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(f[4]) AS FLOAT) END AS price,
         len(f) AS n
  FROM pf
), valid AS (
  SELECT * FROM products WHERE n >= 4 AND category_id IS NOT NULL AND price IS NOT NULL
)
"""

PRODUCT_CATALOG_UPSERT_SQL = PRODUCTS_SQL + """
SELECT p_id, pname, category_id, price, file_name, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY file_name DESC, line_no DESC) AS r FROM valid)
WHERE r = 1
"""

PRODUCT_HISTORY_JOB_SQL = PRODUCTS_SQL + """
, once AS (
  SELECT DISTINCT ON (file_name, line_no) p_id, {'n': pname, 'c': category_id, 'p': price} AS v, file_name, line_no FROM valid
), compared AS (
  SELECT *, lag(v) OVER (PARTITION BY p_id ORDER BY file_name, line_no) IS NOT DISTINCT FROM v AS same FROM once
)
SELECT p_id, CAST(row_number() OVER w AS INTEGER) AS version, v.n AS pname, v.c AS category_id, v.p AS price,
       file_name, line_no, lead(p_id) OVER w IS NULL AS current
FROM compared WHERE NOT same WINDOW w AS (PARTITION BY p_id ORDER BY file_name, line_no)
"""

FLOW_EVENT_TABLE_JOB_SQL = _traffic_sql.FLOW_SQL + """
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, epoch_ms(ev) AS event_time, CAST(epoch_ms(ev) AS DATE) AS day,
       f[2] AS phone, f[3] AS cell, f[4] AS client_ip, CASE WHEN n >= 10 THEN f[5] END AS host,
       CASE WHEN n >= 10 THEN f[6] END AS site_type, up AS up_flow, down AS down_flow
FROM classified WHERE n >= 3 AND up IS NOT NULL AND down IS NOT NULL AND ev IS NOT NULL
"""

FLOW_DAILY_UPSERT_SQL = _traffic_sql.FLOW_SQL + """
SELECT phone, CAST(epoch_ms(event_ms) AS DATE) AS day, CAST(sum(up_flow) AS BIGINT) AS up_flow,
       CAST(sum(down_flow) AS BIGINT) AS down_flow, CAST(sum(up_flow) + sum(down_flow) AS BIGINT) AS sum_flow
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM timed) GROUP BY ALL
"""
