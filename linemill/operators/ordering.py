"""Sorts, tie collapsing and top-k reports.

Global sorts use Spark's range exchange and external sort; top-k uses a per-task
heap (``TakeOrderedAndProject``) so only k rows per task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import shared_dir


def sort_by_total(totals: DataFrame, total: str = "sum_flow", key: str = "phone") -> DataFrame:
    """Ascending by total, ties by key."""
    return totals.orderBy(F.col(total).asc(), F.col(key).asc())


def distinct_totals(totals: DataFrame, total: str = "sum_flow", key: str = "phone",
                    carried: tuple[str, ...] = ("up_flow", "down_flow")) -> DataFrame:
    """One row per distinct total: the row of the smallest key holding it."""
    best = F.min(F.struct(F.col(key), *[F.col(c) for c in carried])).alias("_best")
    return totals.groupBy(total).agg(best).select(
        F.col(f"_best.{key}").alias(key), *[F.col(f"_best.{c}").alias(c) for c in carried], total
    )


def with_position(df: DataFrame, *order: Column, dtype: str = "bigint", name: str = "position") -> DataFrame:
    """Attach the 1-based place of each row in a global order.

    After the range-partitioned sort, each row's generated id holds its partition
    number and its index inside the partition. Per-partition row counts (one small
    row per partition) give each partition its offset, so no step holds all rows.
    The sorted rows are saved with their ids before they are counted and numbered:
    sorting them twice could cut them into partitions at different places. The
    result keeps the order.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_local") + 1).cast(dtype))
    return out.drop("_mid", "_part", "_local", "_off")


def top_k(df: DataFrame, k: int, *order: Column, dtype: str = "int", name: str = "position") -> DataFrame:
    """The first ``k`` rows of an order, numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))


def last_per_key(df: DataFrame, key: str | list[str], order: str | list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value (a later row
    replaces an earlier one). Partial maxima are taken before the shuffle."""
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in orders])).alias("_last")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])


def with_previous(df: DataFrame, key: list[str], slices: list[str], order: list[str], value: Column,
                  name: str = "previous") -> DataFrame:
    """Attach ``value`` of the key's row just before, null for its first one.

    ``slices`` cut a key's rows into ranges of ``order`` and sort like it. Rows are compared
    within their slice; only one row per slice carries the last value over to the next, so
    no task holds all rows of a busy key. ``value`` must not be null.
    """
    rows = df.withColumn("_value", value)
    in_slice = Window.partitionBy(*key, *slices).orderBy(*order)
    rows = rows.withColumn("_before", F.lag("_value").over(in_slice))
    last = rows.groupBy(*key, *slices).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    carried = last.withColumn("_carried", F.lag("_last").over(Window.partitionBy(*key).orderBy(*slices))).drop("_last")
    joined = rows.join(carried, [*key, *slices])
    return joined.withColumn(name, F.coalesce("_before", "_carried")).select(*df.columns, name)


def with_running_total(df: DataFrame, order: list[str], amount: str, name: str = "start") -> DataFrame:
    """Attach the sum of ``amount`` over all rows before a row in a global order.

    Rows are cut into ranges of the order and saved; sums within a range follow from its own
    rows and those of earlier ranges from one total per range.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before.orderBy("_range")), F.lit(0)).alias("_offset"))
    own = F.coalesce(F.sum(amount).over(before.partitionBy("_range").orderBy(*order)), F.lit(0))
    return ranged.withColumn("_own", own).join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_offset") + F.col("_own")).select(*df.columns, name)
