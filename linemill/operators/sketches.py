"""Frequent items in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, item: str, min_share: float = 0.01, tracked: int = 10_000,
                  count_name: str = "lines") -> DataFrame:
    """Items holding at least ``min_share`` of the rows, with estimated counts.

    Spark's frequent-items sketch keeps at most ``tracked`` counters for each task and
    misses a count by at most about ``3.5 / tracked`` of the rows. An item is reported
    from that much below ``min_share``, so none that reaches it is missed.
    """
    margin = 3.5 / tracked
    most = int(1 / max(min_share - 2 * margin, 1 / tracked)) + 1
    found = df.select(F.col(item).cast("string").alias("item")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    rows = found.select("n", F.inline("top"))
    return rows.where(F.col("count") >= (min_share - margin) * F.col("n")).select(
        F.col("item").alias(item), F.col("count").alias(count_name))
