"""Exact phrases, found through an index of word positions instead of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.joins import fits_broadcast, sized_join
from linemill.operators.words import tokenize

#: Lines of a file whose places of a word share a row of the index, which bounds that row.
BLOCK_LINES = 1024
#: Phrases are sent to every executor up to this size, and shuffled beyond.
PHRASE_BYTES = 64 * 1024 * 1024


def write_position_index(lines: DataFrame, path: str) -> DataFrame:
    """Write ``(word, file_name, block, places)`` of every token, a row for each word and block of
    lines, ordered by word, so that readers skip the parts without a word they look for; returns
    the written index. A place is ``line_no`` in its upper 32 bits and the position below."""
    block = F.floor(F.col("line_no") / BLOCK_LINES).cast("int").alias("block")
    place = F.shiftleft(F.col("line_no").cast("long"), 32).bitwiseOR(F.col("position").cast("long"))
    rows = tokenize(lines).groupBy("word", "file_name", block).agg(F.collect_list(place).alias("places"))
    rows.sortWithinPartitions("word", "file_name").write.parquet(path)
    return lines.sparkSession.read.schema(rows.schema).parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the phrases of ``phrases (words)``, arrays of words, occur: ``phrase, file_name,
    hits, line_no, position``, the last two being the first occurrence's place.

    The places of all words asked for are put back in line order, and each run of neighbours
    as long as some phrase is looked up among the phrases. So the work grows with the places
    and not with places times phrases. Occurrences may overlap.
    """
    phrases = phrases.where(F.size("words") > 0).select(F.array_join("words", " ").alias("phrase"), "words").distinct()
    sizes = sorted(r[0] for r in phrases.select(F.size("words")).distinct().collect()) or [1]
    small = fits_broadcast(phrases.select("phrase"), PHRASE_BYTES)
    asked = phrases.select(F.explode("words").alias("word")).distinct()
    postings = sized_join(index, asked, "word", "left_semi", broadcast=small).repartition("file_name", "block")
    places = postings.select("word", "file_name", "block", F.explode("places").alias("_place")).select(
        "word", "file_name", "block", F.shiftright("_place", 32).cast("int").alias("line_no"), F.col("_place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("position"))
    ahead = Window.partitionBy("file_name", "block", "line_no").orderBy("position").rangeBetween(0, sizes[-1] - 1)
    runs = places.withColumn("_ahead", F.collect_list(F.struct("position", "word")).over(ahead)).withColumn(
        "_size", F.explode(F.array(*map(F.lit, sizes))))
    whole = F.get("_ahead.position", F.col("_size") - 1) == F.col("position") + F.col("_size") - 1
    runs = runs.where(whole).select("file_name", "line_no", "position", F.slice("_ahead.word", 1, F.col("_size")).alias("words"))
    return sized_join(runs, phrases, "words", broadcast=small).groupBy("phrase", "file_name").agg(
        F.count(F.lit(1)).alias("hits"), F.min(F.struct("line_no", "position")).alias("_first")).select(
        "phrase", "file_name", "hits", "_first.line_no", "_first.position")
