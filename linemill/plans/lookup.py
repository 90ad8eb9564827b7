"""Lookup-join queries over ``order_entries`` (file_name, line_no, line) and the
comma-separated ``lookup_feed`` (line_no, line).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import lookup
from linemill.sources.tables import read_table
from linemill.sources.text import lookup_from_lines


def lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """The lookup file as one row per key, later lines winning."""
    return lookup_from_lines(read_table(spark, root, "lookup_feed"))


def _keyed_entries(spark: SparkSession, root: str) -> DataFrame:
    return lookup.with_key(read_table(spark, root, "order_entries"))


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Every valid entry line with the lookup name of its product, or NULL."""
    return lookup.lookup_join(_keyed_entries(spark, root), lookup_load(spark, root))


def lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Entry product ids the lookup does not know, with their line counts."""
    return lookup.lookup_misses(_keyed_entries(spark, root), lookup_load(spark, root))


# The lookup: lines before the first empty one, split at commas, last line per key wins.
LOOKUP_SQL = """
WITH cut AS (
  SELECT coalesce(min(line_no), 2147483647) AS stop FROM lookup_feed WHERE line = ''
), lf AS (
  SELECT line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM lookup_feed, cut WHERE line_no < cut.stop
), lookup AS (
  SELECT f[1] AS p_id, arg_max(f[2], line_no) AS pname FROM lf WHERE len(f) >= 2 GROUP BY f[1]
), entries AS (
  SELECT line AS value,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM order_entries
), keyed AS (
  SELECT value, f[2] AS p_id FROM entries WHERE len(f) >= 2
)
"""

LOOKUP_LOAD_SQL = LOOKUP_SQL + "SELECT p_id, pname FROM lookup"

LOOKUP_JOIN_SQL = LOOKUP_SQL + "SELECT k.value, k.p_id, l.pname FROM keyed k LEFT JOIN lookup l USING (p_id)"

LOOKUP_MISSES_SQL = LOOKUP_SQL + """
SELECT p_id, CAST(count(*) AS BIGINT) AS lines FROM keyed WHERE p_id NOT IN (SELECT p_id FROM lookup) GROUP BY p_id
"""
