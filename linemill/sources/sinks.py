"""Text sinks: tab-separated lines, plain record lines, and one folder per bucket.

Sorted output is spread over several part files, to be read in name order; nothing
is squeezed into one file. Every writer refuses an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions import format_tsv


def check_absent(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, before a job starts its work."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    if where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        raise FileExistsError(f"output exists: {path}")


def write_tsv(df: DataFrame, path: str, cols: list[str | Column]) -> None:
    """Write ``key TAB values`` lines in the order of ``df``, no header or quoting; fail
    if ``path`` exists. Part files follow the order in name order."""
    df.select(format_tsv(*cols).alias("value")).write.mode("errorifexists").text(path)


def write_lines(df: DataFrame, path: str, col: str | Column) -> None:
    """Write one rendered record per line in the order of ``df``; fail if ``path`` exists."""
    c = F.col(col) if isinstance(col, str) else col
    df.select(c.alias("value")).write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, path: str, bucket: str, key: list[str], cols: list[str]) -> None:
    """One folder per bucket value (``bucket=N``) for rows already ordered by bucket and
    key: each bucket's files are in that order, and a large bucket has several."""
    df.sortWithinPartitions(bucket, *key).select(F.col(bucket), format_tsv(*cols).alias("value")).write.mode(
        "errorifexists").partitionBy(bucket).text(path)
