"""How many sessions run at the same time.

A sweep over starts and ends, cut into time slices: a slice's sum of starts and ends is
carried to the slices after it, so each is swept on its own. A slice holds at most one row
per millisecond, however many sessions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.traffic import DAY_MS, assign_province
from linemill.session import shared_dir


def province_concurrent_sessions(sessions: DataFrame, slice_ms: int = 600_000) -> DataFrame:
    """Per province and UTC day on which any session runs: ``sessions``, the number running at
    any time of the day; ``peak``, the most at one instant; ``peak_at``, the first such one.

    Both ends of a session belong to it. One that runs past midnight counts on every day it
    touches.
    """
    shared_dir(sessions.sparkSession)
    runs = assign_province(sessions).select(
        "province_id", F.unix_millis("session_start").alias("_from"), F.unix_millis("session_end").alias("_to"))
    runs = runs.checkpoint(eager=True)
    day_no = F.explode(F.sequence(F.floor(F.col("_from") / DAY_MS), F.floor(F.col("_to") / DAY_MS)))
    days = runs.select("province_id", day_no.alias("_day")).groupBy("province_id", "_day").agg(F.count(F.lit(1)).alias("sessions"))

    moves = runs.select("province_id", F.inline(F.array(
        F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_step")), F.struct((F.col("_to") + 1).alias("_at"), F.lit(-1).alias("_step")))))
    midnights = days.select("province_id", (F.col("_day") * DAY_MS).alias("_at"), F.lit(0).alias("_step"))
    instants = moves.union(midnights).groupBy("province_id", "_at").agg(F.sum("_step").alias("_step"))
    instants = instants.withColumn("_slice", F.floor(F.col("_at") / slice_ms)).checkpoint(eager=True)

    before = Window.partitionBy("province_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("province_id", "_slice").agg(F.sum("_step").alias("_sum")).select(
        "province_id", "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    in_slice = Window.partitionBy("province_id", "_slice").orderBy("_at")
    running = instants.withColumn("_own", F.sum("_step").over(in_slice)).join(carried, ["province_id", "_slice"]).select(
        "province_id", F.floor(F.col("_at") / DAY_MS).alias("_day"), "_at", (F.col("_carried") + F.col("_own")).alias("_n"))
    peaks = running.groupBy("province_id", "_day").agg(
        F.max("_n").alias("peak"), F.max_by("_at", F.struct("_n", -F.col("_at"))).alias("_peak_at"))
    return days.join(peaks, ["province_id", "_day"]).select(
        "province_id", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "sessions", "peak",
        F.timestamp_millis("_peak_at").alias("peak_at"))
