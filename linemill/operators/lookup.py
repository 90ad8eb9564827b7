"""Map-side lookup join: raw entry lines enriched from a small key/value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions import append_field, evaluate_once, field_at, split_fields
from linemill.operators.joins import sized_join

TAB = "\t"


def classify_entries(lines: DataFrame, line: str = "line", index: int = 2,
                     keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all), ``p_id`` (field ``index``) and ``reason``
    (NULL when the line has that field)."""
    keep = list(lines.columns) if keep is None else list(keep)
    df = evaluate_once(lines, split_fields(F.col(line), TAB).alias("_f"), carry=keep)
    return df.select(
        *keep,
        field_at("_f", index).alias("p_id"),
        F.when(F.size("_f") < index, F.lit("too_few_fields")).alias("reason"),
    )


def with_key(lines: DataFrame, line: str = "line", index: int = 2) -> DataFrame:
    """Valid entry lines as ``(value, p_id)``: the raw line and its key field."""
    return classify_entries(lines, line, index, keep=[line]).where(F.col("reason").isNull()).select(
        F.col(line).alias("value"), "p_id")


def lookup_join(keyed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of every keyed line to the lookup: ``(value, p_id, pname)``.

    The lookup is one row per key, so the row count is kept. It is broadcast when
    it measures under the budget (the map-side join), else shuffled.
    """
    return sized_join(keyed, lookup.select("p_id", "pname"), "p_id", "left").select("value", "p_id", "pname")


def with_out_line(joined: DataFrame) -> DataFrame:
    """Adds ``out``: the raw line, a tab and the name, or ``null`` on a miss."""
    return joined.withColumn("out", append_field("value", "pname"))


def lookup_misses(keyed: DataFrame, lookup: DataFrame) -> DataFrame:
    """``(p_id, lines)`` for entry keys the lookup does not know."""
    misses = sized_join(keyed.select("p_id"), lookup.select("p_id"), "p_id", "left_anti")
    return misses.groupBy("p_id").agg(F.count(F.lit(1)).alias("lines"))
