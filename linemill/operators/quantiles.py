"""Exact quantiles per key without sorting the values.

Each pass counts the values by their next 16 bits and keeps, for every quantile, the range
that holds its rank. After four passes a range is one value. A pass sends at most 65,536
counts per key and quantile through the shuffle, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import shared_dir

BITS = 16


def exact_quantiles(rows: DataFrame, key: str, value: str, quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """``key``, ``lines`` (its number of rows) and one column per quantile, each given as a
    fraction ``(part, whole)``: the value at rank ceil(part * lines / whole), from 1."""
    shared_dir(rows.sparkSession)
    values = rows.select(F.col(key), F.col(value).cast("bigint").alias("_v")).checkpoint(eager=True)
    totals = values.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    ranks = [F.struct(F.lit(name).alias("_name"), F.expr(f"(lines * {part}L + {whole - 1}L) div {whole}L").alias("_rank"))
             for name, (part, whole) in quantiles.items()]
    ranges = totals.select(key, F.inline(F.array(*ranks)), F.lit(0).cast("bigint").alias("_range")).checkpoint(eager=True)
    for shift in range(64 - BITS, -1, -BITS):
        held = F.lit(0).cast("bigint") if shift + BITS == 64 else F.shiftright("_v", shift + BITS)
        wanted = ranges.select(key, "_range").distinct()
        inside = values.withColumn("_range", held).join(wanted, [key, "_range"])
        counts = inside.groupBy(key, "_range", F.shiftright("_v", shift).alias("_next")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(key, "_range").orderBy("_next"))
        found = ranges.join(counts.withColumn("_upto", upto), [key, "_range"]).where(
            (F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
        ranges = found.select(key, "_name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"),
                              F.col("_next").alias("_range")).checkpoint(eager=True)
    columns = [F.max(F.when(F.col("_name") == name, F.col("_range"))).alias(name) for name in quantiles]
    return totals.join(ranges.groupBy(key).agg(*columns), key)
