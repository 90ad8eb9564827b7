"""Longest-prefix match of texts against a plan of prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.joins import sized_join


def longest_prefix(texts: DataFrame, plan: DataFrame, text: str, values: list[str]) -> DataFrame:
    """``text``, ``prefix`` and ``values`` of the longest ``plan`` prefix with which each
    distinct text begins; null where none fits. A prefix stands once in ``plan``.

    A text is looked up once for every length that occurs in the plan, so the work grows
    with the number of lengths and not with how many prefixes are nested.
    """
    distinct = texts.select(text).distinct()
    lengths = [r[0] for r in plan.select(F.length("prefix")).distinct().collect()]
    fitting = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]).cast("array<int>"), lambda n: n <= F.length(text))
    starts = distinct.select(text, F.explode_outer(F.transform(fitting, lambda n: F.substring(F.col(text), F.lit(1), n))).alias("prefix"))
    found = sized_join(starts, plan.select("prefix", *values).withColumn("_hit", F.lit(True)), "prefix", "left")
    best = F.max_by(F.struct("prefix", *values), F.when(F.col("_hit"), F.length("prefix"))).alias("_best")
    return found.groupBy(text).agg(best).select(text, "_best.prefix", *[f"_best.{v}" for v in values])
