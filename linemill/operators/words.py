"""Word statistics over text lines.

Tokens are the fields of a line split at single spaces with trailing empty fields
dropped (see ``split_fields``): case, punctuation, tabs and Unicode form stay inside
tokens, leading or doubled spaces give empty tokens, and an empty line gives one
empty token. Every count aggregates on the map side before the shuffle, so a very
frequent token (the empty one, say) costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions import split_fields

SPACE = " "


def line_tokens(line: str = "line"):
    """Array of the tokens of a line."""
    return split_fields(F.col(line), SPACE)


def tokenize(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``position`` (1-based) and ``word``."""
    keep = keep if keep is not None else ["file_name", "line_no"]
    return lines.select(*keep, F.posexplode(line_tokens(line)).alias("position", "word")).select(
        *keep, (F.col("position") + 1).cast("int").alias("position"), "word"
    )


def words(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Tokens without positions: the ``keep`` columns and ``word``."""
    keep = keep or []
    return lines.select(*keep, F.explode(line_tokens(line)).alias("word"))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``(word, cnt)``: occurrences of each exact token."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("cnt"))


def merge_counts(partials: DataFrame, word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Sum partial counts per word; equal to ``word_count`` for any split of the input."""
    return partials.groupBy(word).agg(F.sum(cnt).cast("bigint").alias("cnt"))


def word_count_per_file(lines: DataFrame, file_col: str = "file_name", line: str = "line") -> DataFrame:
    """``(file_name, word, cnt)`` for every pair that occurs."""
    return words(lines, line, [file_col]).groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_document_frequency(per_file: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(word, files, cnt)`` from per-file counts: files holding the word and its total."""
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")
    )


def inverted_index(per_file: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(word, files)``: the sorted distinct files holding each word.

    ``per_file`` already has one row per (file, word), so the lists need no
    de-duplication; partial lists are built per task and merged per word.
    """
    return per_file.groupBy("word").agg(F.array_sort(F.collect_list(file_col)).alias("files"))


def bigram_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(first, second, cnt)``: adjacent token pairs within a line."""
    toks = line_tokens(line)
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(toks, 1, n).alias("first"), F.slice(toks, 2, n).alias("second"))
    exploded = lines.select(F.explode(pairs).alias("p")).select(
        F.col("p.first").alias("first"), F.col("p.second").alias("second")
    )
    return exploded.groupBy("first", "second").agg(F.count(F.lit(1)).alias("cnt"))


def tf_idf(per_file: DataFrame, documents: DataFrame, file_col: str = "file_name",
           line: str = "line") -> DataFrame:
    """``(file_name, word, cnt, tf_idf)`` with tf = cnt / tokens of the file and
    idf = ln(D / files holding the word), D the distinct files of ``documents``.

    ``documents`` are the prose lines: the file totals come from their token
    counts directly, with no second pass over the exploded tokens. File totals and
    document frequencies are small aggregates joined back on their keys; adaptive
    execution broadcasts them when small and splits skewed keys.
    """
    n_docs = documents.select(F.countDistinct(file_col)).scalar()
    file_tokens = documents.groupBy(file_col).agg(F.sum(F.size(line_tokens(line))).alias("_file_tokens"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    joined = per_file.join(file_tokens, file_col).join(doc_freq, "word")
    tf = F.col("cnt") / F.col("_file_tokens")
    idf = F.log(n_docs.cast("double") / F.col("_df"))
    return joined.select(file_col, "word", "cnt", (tf * idf).alias("tf_idf"))


def duplicate_lines(lines: DataFrame, file_col: str = "file_name", line: str = "line") -> DataFrame:
    """``(line, occurrences, files)`` for line texts found in two or more rows."""
    per_file = lines.groupBy(line, file_col).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_file.groupBy(line).agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return agg.where(F.col("occurrences") >= 2)


def file_text_stats(lines: DataFrame, file_col: str = "file_name", line: str = "line") -> DataFrame:
    """Per file: lines, empty lines, tokens and the longest line in code points."""
    return lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(line) == "", 1)).alias("empty_lines"),
        F.sum(F.size(line_tokens(line))).cast("bigint").alias("tokens"),
        F.max(F.char_length(line)).cast("int").alias("max_chars"),
    )


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.004) -> DataFrame:
    """One row: HyperLogLog++ estimate of the distinct tokens (relative sd ``rsd``)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
