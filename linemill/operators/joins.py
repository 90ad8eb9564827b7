"""Join helpers: broadcast a side only after measuring it, else a shuffle join."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _row_bytes(df: DataFrame):
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(16))
        else:
            parts.append(F.lit(16))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def measured_bytes(df: DataFrame) -> int:
    """Bytes of a DataFrame's rows (payload plus a per-field overhead), by one aggregate."""
    value = df.agg(F.sum(_row_bytes(df)).alias("b")).first()["b"]
    return int(value or 0)


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is switched off."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10m")).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)\s*([kmgt]?)i?b?", raw).groups()
    return max(0, int(number) * 1024 ** " kmgt".index(unit or " "))


def fits_broadcast(small: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``small`` measures within the broadcast budget."""
    limit = broadcast_limit(small.sparkSession) if max_bytes is None else max_bytes
    return limit > 0 and measured_bytes(small) <= limit


def sized_join(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_bytes: int | None = None, broadcast: bool | None = None) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it measures under budget.

    Beyond the budget the join is a shuffle sort-merge join, where adaptive
    execution splits skewed keys of ``big``. Pass ``broadcast`` to reuse an
    earlier measurement.
    """
    if broadcast is None:
        broadcast = fits_broadcast(small, max_bytes)
    if broadcast:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
