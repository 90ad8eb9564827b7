"""Gateway traffic logs: parsing, validation and per-phone totals.

A log line is split at tabs with trailing empty fields dropped. With n fields the
phone is field 2, upload the third field from the end and download the second from
the end, so the line width may vary. A line is valid when n >= 3 and both numbers
are an optional sign and ASCII digits within signed 64-bit range. Field 1, when it
is such an integer, is the event time in epoch milliseconds (UTC).

Per-phone sums aggregate on the map side first, so a phone holding a large share of
the log sends one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions import evaluate_once, field_at, parse_integer, province_of, split_fields
from linemill.operators.ordering import last_per_key
from linemill.session import shared_dir

TAB = "\t"
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Largest epoch-millisecond magnitude whose hour and day still fit 64 bits of microseconds.
MAX_EVENT_MS = (2**63 - 1) // 1000 - DAY_MS


def classify_flow(log: DataFrame, keep: list[str] | None = None, line: str = "line",
                  named: dict[str, Column] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) plus ``phone, up_flow, down_flow,
    event_ms`` and ``reason`` (NULL when valid).

    ``reason`` is ``too_few_fields`` (fewer than three fields), else ``bad_up_flow``,
    else ``bad_down_flow``. Each line is split and parsed once, and only the kept
    columns are read. ``named`` adds columns made from the line's fields, the array ``_f``.
    """
    keep = list(log.columns) if keep is None else list(keep)
    named = named or {}
    df = evaluate_once(log, split_fields(F.col(line), TAB).alias("_f"), carry=keep)
    df = evaluate_once(
        df,
        F.size("_f").alias("_n"),
        field_at("_f", 2).alias("_phone"),
        parse_integer(field_at("_f", -3)).alias("_up"),
        parse_integer(field_at("_f", -2)).alias("_down"),
        parse_integer(field_at("_f", 1)).alias("_event"),
        *[value.alias(name) for name, value in named.items()],
    )
    n, up, down, event = F.col("_n"), F.col("_up"), F.col("_down"), F.col("_event")
    reason = (
        F.when(n < 3, F.lit("too_few_fields"))
        .when(up.isNull(), F.lit("bad_up_flow"))
        .when(down.isNull(), F.lit("bad_down_flow"))
    )
    valid = n >= 3
    return df.select(
        *keep, *named,
        F.when(valid, F.col("_phone")).alias("phone"),
        F.when(valid, up).alias("up_flow"),
        F.when(valid, down).alias("down_flow"),
        F.when(valid, event).alias("event_ms"),
        reason.alias("reason"),
    )


def parse_flow(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines only: the ``keep`` columns, then ``phone, up_flow, down_flow``."""
    keep = ["source_file", "line_no"] if keep is None else keep
    return classify_flow(log, keep).where(F.col("reason").isNull()).select(
        *keep, "phone", "up_flow", "down_flow"
    )


def flow_line_check(log: DataFrame) -> DataFrame:
    """Invalid lines: ``source_file, line_no, line, reason``."""
    return classify_flow(log, ["source_file", "line_no", "line"]).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def timed_flow(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines with an event time: the ``keep`` columns (default: none) and
    ``phone, up_flow, down_flow, event_ms``.

    Event times beyond what a timestamp can hold have no hour or day; their lines are
    listed by ``untimed_lines`` instead.
    """
    keep = [] if keep is None else keep
    return classify_flow(log, keep).where(F.col("reason").isNull() & fits_timestamp()).select(
        *keep, "phone", "up_flow", "down_flow", "event_ms")


def fits_timestamp(ms: str = "event_ms"):
    """Whether an epoch-millisecond time is there and fits a timestamp."""
    return F.col(ms).isNotNull() & F.col(ms).between(-MAX_EVENT_MS, MAX_EVENT_MS)


def untimed_lines(log: DataFrame) -> DataFrame:
    """Every line that ``timed_flow`` leaves out: ``source_file, line_no, line, reason``.

    Besides the reasons of ``flow_line_check`` these are ``no_event_time`` and
    ``event_time_out_of_range``.
    """
    reason = F.coalesce(
        F.col("reason"), F.when(F.col("event_ms").isNull(), F.lit("no_event_time")),
        F.when(~fits_timestamp(), F.lit("event_time_out_of_range")))
    rows = classify_flow(log, ["source_file", "line_no", "line"])
    return rows.select("source_file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def with_total(df: DataFrame) -> DataFrame:
    """Adds ``sum_flow = up_flow + down_flow`` (overflow raises)."""
    return df.withColumn("sum_flow", F.col("up_flow") + F.col("down_flow"))


def flow_totals(flow: DataFrame, keys: tuple[str, ...] = ("phone",)) -> DataFrame:
    """``phone, up_flow, down_flow, sum_flow`` summed per phone."""
    agg = flow.groupBy(*keys).agg(F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"))
    return with_total(agg)


def assign_province(df: DataFrame, mapping: dict | None = None, width: int = 3) -> DataFrame:
    """Adds ``province_id`` from the phone prefix."""
    return df.withColumn("province_id", province_of("phone", mapping, width))


def flow_totals_by_province(flow: DataFrame) -> DataFrame:
    """Per-phone totals with their province bucket; still one row per phone."""
    return assign_province(flow_totals(flow))


def province_summary(flow: DataFrame) -> DataFrame:
    """Per province: distinct phones, valid lines and the three traffic sums.

    Aggregating per phone first makes the distinct count exact without a
    separate distinct aggregation.
    """
    per_phone = flow.groupBy("phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    per_phone = assign_province(per_phone)
    agg = per_phone.groupBy("province_id").agg(
        F.count(F.lit(1)).alias("phones"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("up_flow").alias("up_flow"), F.sum("down_flow").alias("down_flow"),
    )
    return with_total(agg)


def flow_totals_dedup(log: DataFrame, line_key: tuple[str, ...] | None = ("source_file", "line_no")) -> DataFrame:
    """Totals after collapsing redelivered copies of a row to one.

    A redelivered row equals another in every column. When rows equal in
    ``line_key`` are always copies (true of gateway logs, where a line is
    identified by its file and line number), lines are parsed first and only the
    small parsed rows are de-duplicated on that key, so the raw text is never
    shuffled. With ``line_key=None`` whole raw rows are compared.
    """
    if line_key is None:
        return flow_totals(parse_flow(log.distinct(), keep=[]))
    parsed = parse_flow(log, keep=list(line_key)).dropDuplicates(list(line_key))
    return flow_totals(parsed)


def event_hour(ms: str = "event_ms"):
    """UTC hour of an epoch-millisecond time, as a timestamp."""
    return F.timestamp_millis(F.floor(F.col(ms) / HOUR_MS).cast("bigint") * HOUR_MS)


def utc_day(time: str):
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / (DAY_MS * 1000)).cast("int"))


def event_day(ms: str = "event_ms"):
    """UTC date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(F.col(ms) / DAY_MS).cast("int"))


def flow_hourly_totals(timed: DataFrame) -> DataFrame:
    """``phone, hour, lines, up_flow, down_flow, sum_flow`` per phone and event hour."""
    agg = timed.groupBy("phone", event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    )
    return with_total(agg)


def flow_daily(timed: DataFrame) -> DataFrame:
    """``phone, day, up_flow, down_flow, sum_flow`` per phone and UTC event day."""
    return flow_totals(timed.withColumn("day", event_day()), keys=("phone", "day"))


def phone_hour_profile(timed: DataFrame) -> DataFrame:
    """Per phone and UTC hour of day: lines, traffic, the phone's active days and the
    mean traffic of that hour per active day.

    Active days are counted per phone by a distinct (phone, day) aggregate and
    joined back on the phone, so no window gathers a phone's lines.
    """
    rows = timed.select(
        "phone", (F.col("up_flow") + F.col("down_flow")).alias("_flow"),
        (F.floor((F.col("event_ms") % DAY_MS) / HOUR_MS)).cast("int").alias("hour_of_day"),
        event_day().alias("_day"))
    per_hour = rows.groupBy("phone", "hour_of_day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_flow").alias("sum_flow"))
    days = rows.select("phone", "_day").distinct().groupBy("phone").agg(F.count(F.lit(1)).alias("active_days"))
    return per_hour.join(days, "phone").select(
        "phone", "hour_of_day", "lines", "sum_flow", "active_days",
        (F.col("sum_flow") / F.col("active_days")).alias("mean_sum_flow"))


def timed_cells(log: DataFrame) -> DataFrame:
    """``timed_flow`` with the line's network cell, its third field."""
    keyed = evaluate_once(log, split_fields(F.col("line"), TAB).alias("_f"), carry=["line"])
    return timed_flow(keyed.select("line", field_at("_f", 3).alias("cell")), keep=["cell"])


ROLLUP_LEVELS = ("all", "province", "cell", "hour")


def traffic_rollup(log: DataFrame) -> DataFrame:
    """Traffic and exact distinct phones of everything, each province, cell and hour:
    ``level, province_id, cell, hour, phones, lines, up_flow, down_flow, sum_flow``.

    The log is read once and summed per phone in the finest groups. Each coarser level is
    summed from those sums, still per phone, so a phone counts once in every group and no
    group's phones are ever gathered.
    """
    shared_dir(log.sparkSession)
    flows = ["lines", "up_flow", "down_flow"]

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in flows])

    rows = assign_province(timed_cells(log)).withColumn("lines", F.lit(1)).withColumn("hour", event_hour())
    by_hour = summed(rows, "province_id", "cell", "hour", "phone").checkpoint(eager=True)
    by_cell = summed(by_hour, "province_id", "cell", "phone")
    by_province = summed(by_cell, "province_id", "phone")
    keys, found = ["province_id", "cell", "hour"], None
    for depth, part in enumerate((by_province, by_province, by_cell, by_hour)):
        level = part.groupBy(*keys[:depth]).agg(F.count(F.lit(1)).alias("phones"), *[F.sum(c).alias(c) for c in flows])
        level = level.where("phones > 0").select(
            F.lit(ROLLUP_LEVELS[depth]).alias("level"), *[F.col(k) if k in keys[:depth] else F.lit(None).cast(t).alias(k)
                                                          for k, t in zip(keys, ("int", "string", "timestamp"))], "phones", *flows)
        found = level if found is None else found.unionByName(level)
    return with_total(found)


def cell_busy_hour(log: DataFrame) -> DataFrame:
    """Each cell's hour with the most traffic, the earliest on ties: ``cell, busy_hour,
    phones, lines, sum_flow, total_flow``. Lines are first summed per cell, hour and phone,
    which also makes the phones exact."""
    rows = timed_cells(log)
    per_phone = rows.groupBy("cell", event_hour().alias("hour"), "phone").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("up_flow") + F.col("down_flow")).alias("flow"))
    hourly = per_phone.groupBy("cell", "hour").agg(
        F.count(F.lit(1)).alias("phones"), F.sum("lines").alias("lines"), F.sum("flow").alias("sum_flow"))
    busiest = F.max_by(F.struct("hour", "phones", "lines", "sum_flow"), F.struct("sum_flow", -F.unix_seconds("hour")))
    found = hourly.groupBy("cell").agg(busiest.alias("b"), F.sum("sum_flow").alias("total_flow"))
    return found.select("cell", F.col("b.hour").alias("busy_hour"), "b.phones", "b.lines", "b.sum_flow", "total_flow")


def phone_retention(timed: DataFrame) -> DataFrame:
    """How many phones first seen on a day are active on each later day: ``first_day, day,
    days_later, phones, group_size, retention``."""
    active = timed.select("phone", event_day().alias("day")).distinct()
    first = active.groupBy("phone").agg(F.min("day").alias("first_day"))
    seen = active.join(first, "phone").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("phones"))
    sizes = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("group_size"))
    return seen.join(sizes, "first_day").select(
        "first_day", "day", F.date_diff("day", "first_day").alias("days_later"), "phones", "group_size",
        (F.col("phones") / F.col("group_size")).alias("retention"))


def flow_day_completeness(log: DataFrame) -> DataFrame:
    """How much of each event day's traffic had arrived by the end of each arrival day:
    ``day, received_day, lines, sum_flow, known_flow, completeness``. Redelivered lines count
    once, on the day they first arrived."""
    rows = timed_flow(log, keep=["source_file", "line_no", "received_at"])
    once = last_per_key(rows.withColumn("_first", -F.unix_micros("received_at")), ["source_file", "line_no"], "_first")
    sums = once.groupBy(event_day().alias("day"), utc_day("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("up_flow") + F.col("down_flow")).alias("sum_flow"))
    by_arrival = Window.partitionBy("day").orderBy("received_day")
    known = sums.withColumn("known_flow", F.sum("sum_flow").over(by_arrival))
    whole = F.sum("sum_flow").over(Window.partitionBy("day"))
    return known.withColumn("completeness", F.try_divide(F.col("known_flow").cast("double"), whole))


def late_line_report(classified: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per source file: rows, timed rows, rows later than the limit, largest delay.

    The delay is ``received_at`` minus the event time, in whole seconds rounded down.
    Seconds and the rest below a second are subtracted apart, so that no 64-bit event
    time overflows.
    """
    timed = F.col("reason").isNull() & F.col("event_ms").isNotNull()
    event_s = F.expr("event_ms div 1000 - if(event_ms % 1000 < 0, 1, 0)")
    rest_us = F.pmod(F.unix_micros("received_at"), F.lit(1_000_000)) - F.pmod("event_ms", F.lit(1000)) * 1000
    delay_s = F.unix_seconds("received_at") - event_s - (rest_us < 0).cast("int")
    late = (delay_s > late_after_seconds) | ((delay_s == late_after_seconds) & (rest_us != 0))
    df = classified.select("source_file", timed.alias("_timed"), F.when(timed, delay_s).alias("_delay"),
                           (timed & late).alias("_late"))
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_timed"), 1)).alias("timed_lines"),
        F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def flow_anomaly_days(timed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Phone-days whose traffic lies more than ``threshold`` population standard
    deviations above the mean of that day.

    The per-day statistics are one row per day, joined back to the phone-days.
    """
    daily = flow_daily(timed).select("phone", "day", "sum_flow")
    stats = daily.groupBy("day").agg(
        F.avg("sum_flow").alias("_mean"), F.stddev_pop("sum_flow").alias("_sd")
    ).where(F.col("_sd") > 0)
    z = (F.col("sum_flow") - F.col("_mean")) / F.col("_sd")
    return daily.join(stats, "day").select("phone", "day", "sum_flow", z.alias("z")).where(
        F.col("z") > threshold
    )


def phone_sessions(timed: DataFrame, gap_ms: int = 30 * 60 * 1000, split_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Activity sessions per phone: a new session starts where the gap to the
    previous event of the phone exceeds ``gap_ms``.

    A phone's timeline is cut into ``split_ms`` slices (ten minutes by default), no
    longer than the gap, so that no session starts inside a slice. Lines are therefore
    summed by slice before they are shuffled, and no task ever holds all lines of one
    busy phone; a phone active all week leaves about a thousand slices. Gaps are then
    found between the slices of a phone.
    """
    ts = F.col("event_ms")
    slices = timed.groupBy("phone", F.floor(ts / min(split_ms, gap_ms)).cast("bigint").alias("slice")).agg(
        F.min(ts).alias("_min"), F.max(ts).alias("_max"), F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("up_flow") + F.col("down_flow")).alias("_flow"))
    by_phone = Window.partitionBy("phone").orderBy("slice")
    prev_max = F.lag("_max").over(by_phone)
    slices = slices.withColumn("_first", F.when(prev_max.isNull() | (F.col("_min") - prev_max > gap_ms), F.col("_min")))
    running = by_phone.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = slices.withColumn("_start", F.last("_first", ignorenulls=True).over(running))
    return slices.groupBy("phone", "_start").agg(
        F.max("_max").alias("_end"), F.sum("_lines").alias("lines"), F.sum("_flow").alias("sum_flow")).select(
        "phone", F.timestamp_millis("_start").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"), "lines", "sum_flow")


def merge_sessions(old: DataFrame, new: DataFrame, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """What ``new`` sessions change in the ``old`` ones of their phones: every session that
    holds a new one, and each old one that is no longer there, marked ``replaced``.

    Sessions no more than the gap apart become one. Old sessions are all more than the gap
    apart, and so are new ones, so the rows compared per phone are few.
    """
    rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    by_start = Window.partitionBy("phone").orderBy("session_start", "session_end")
    reached = F.max(F.unix_millis("session_end")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.unix_millis("session_start") - reached > gap_ms)
    rows = rows.withColumn("_first", F.when(starts, F.col("session_start")))
    running = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_first", F.last("_first", ignorenulls=True).over(running))
    # Only a new session can join an old one to an earlier start, so such an old one has changed.
    part = F.struct(F.col("_first").alias("session_start"), "session_end", "lines", "sum_flow", F.lit(False).alias("replaced"))
    gone = F.struct("session_start", F.lit(None).cast("timestamp").alias("session_end"), F.lit(None).cast("bigint").alias("lines"),
                    F.lit(None).cast("bigint").alias("sum_flow"), F.lit(True).alias("replaced"))
    moved = ~F.col("_new") & (F.col("session_start") != F.col("_first"))
    parts = rows.select("phone", "_new", F.inline(F.when(moved, F.array(part, gone)).otherwise(F.array(part))))
    merged = parts.groupBy("phone", "session_start", "replaced").agg(
        F.max("session_end").alias("session_end"), F.sum("lines").alias("lines"), F.sum("sum_flow").alias("sum_flow"), F.max("_new").alias("_changed"))
    return merged.where("_changed OR replaced").select("phone", "session_start", "session_end", "lines", "sum_flow", "replaced")


# Session duration bands: lower bound in minutes and label, in ascending order.
SESSION_BANDS = [(0, "under 1 min"), (1, "1-5 min"), (5, "5-15 min"), (15, "15-60 min"), (60, "1-4 h"), (240, "4 h and over")]


def session_length_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per duration band: ``band``, ``band_order``, sessions, distinct phones,
    lines and traffic. Duration is session_end minus session_start."""
    minutes = (F.unix_millis("session_end") - F.unix_millis("session_start")) / 60_000
    band = F.lit(0)
    for i, (low, _) in enumerate(SESSION_BANDS):
        band = F.when(minutes >= low, F.lit(i)).otherwise(band)
    labels = F.create_map(*[x for i, (_, label) in enumerate(SESSION_BANDS) for x in (F.lit(i), F.lit(label))])
    per_phone = sessions.groupBy(band.alias("band_order"), "phone").agg(
        F.count(F.lit(1)).alias("_s"), F.sum("lines").alias("_l"), F.sum("sum_flow").alias("_f"))
    out = per_phone.groupBy("band_order").agg(
        F.sum("_s").cast("bigint").alias("sessions"), F.count(F.lit(1)).alias("phones"),
        F.sum("_l").cast("bigint").alias("lines"), F.sum("_f").cast("bigint").alias("sum_flow"))
    return out.select(labels[F.col("band_order")].alias("band"), F.col("band_order").cast("int"),
                      "sessions", "phones", "lines", "sum_flow")


def approx_distinct_phones(flow: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Per province: HyperLogLog++ estimate of distinct phones."""
    return assign_province(flow).groupBy("province_id").agg(
        F.approx_count_distinct("phone", rsd).cast("double").alias("phones")
    )


def approx_flow_quantiles(totals_by_province: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per province: approximate 50th, 90th and 99th percentile of per-phone totals."""
    q = F.percentile_approx("sum_flow", [0.5, 0.9, 0.99], accuracy)
    return totals_by_province.groupBy("province_id").agg(q.alias("_q")).select(
        "province_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )
