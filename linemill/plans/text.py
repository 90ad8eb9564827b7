"""Word statistics of the prose corpus (``text_lines``: file_name, line_no, line).

Each function takes a session and the folder holding the tables, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import ordering, words
from linemill.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per token with its file, line and 1-based position."""
    return words.tokenize(_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact token frequencies over all prose lines."""
    return words.word_count(words.words(_lines(spark, root)))


def word_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies per file."""
    return words.word_count_per_file(_lines(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word."""
    counts = word_count(spark, root)
    return ordering.top_k(counts, k, F.col("cnt").desc(), F.col("word").asc()).select("position", "word", "cnt")


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per token: files holding it and total occurrences."""
    return words.word_document_frequency(word_count_per_file(spark, root))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Per token: the sorted files holding it."""
    return words.inverted_index(word_count_per_file(spark, root))


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of adjacent token pairs within lines."""
    return words.bigram_count(_lines(spark, root))


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """tf-idf of every token in every file."""
    lines = _lines(spark, root)
    return words.tf_idf(words.word_count_per_file(lines), lines)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts found in two or more rows."""
    return words.duplicate_lines(_lines(spark, root))


def file_text_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file line, empty-line, token and longest-line statistics."""
    return words.file_text_stats(_lines(spark, root))


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++)."""
    return words.approx_distinct_words(words.words(_lines(spark, root)))


# Tokens of each line: split at spaces with trailing empty tokens dropped.
TOKENS_SQL = """
WITH toks AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines
), tokens AS (
  SELECT file_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
  FROM toks
), per_file AS (
  SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY file_name, word
)
"""

TOKENIZE_SQL = TOKENS_SQL + "SELECT file_name, line_no, position, word FROM tokens"

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"

WORD_COUNT_PER_FILE_SQL = TOKENS_SQL + "SELECT file_name, word, cnt FROM per_file"

TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS position, word, cnt
FROM (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word)
ORDER BY cnt DESC, word LIMIT 100
"""

WORD_DOCUMENT_FREQUENCY_SQL = TOKENS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS files, CAST(sum(cnt) AS BIGINT) AS cnt FROM per_file GROUP BY word
"""

INVERTED_INDEX_SQL = TOKENS_SQL + """
SELECT word, list_sort(list(file_name)) AS files FROM per_file GROUP BY word
"""

BIGRAM_COUNT_SQL = TOKENS_SQL + """
SELECT a.word AS first, b.word AS second, CAST(count(*) AS BIGINT) AS cnt
FROM tokens a JOIN tokens b
  ON a.file_name = b.file_name AND a.line_no = b.line_no AND b.position = a.position + 1
GROUP BY a.word, b.word
"""

TF_IDF_SQL = TOKENS_SQL + """
, totals AS (SELECT file_name, sum(cnt) AS n FROM per_file GROUP BY file_name)
, df AS (SELECT word, count(*) AS df FROM per_file GROUP BY word)
, d AS (SELECT count(DISTINCT file_name) AS d FROM text_lines)
SELECT p.file_name, p.word, p.cnt, (p.cnt / t.n) * ln(d.d / df.df) AS tf_idf
FROM per_file p JOIN totals t USING (file_name) JOIN df USING (word), d
"""

DUPLICATE_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM text_lines GROUP BY line HAVING count(*) >= 2
"""

FILE_TEXT_STATS_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line = '') AS BIGINT) AS empty_lines,
       CAST(sum(CASE WHEN line = '' THEN 1 WHEN rtrim(line, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim(line, ' '), ' ')) END) AS BIGINT) AS tokens,
       CAST(max(length(line)) AS INTEGER) AS max_chars
FROM text_lines GROUP BY file_name
"""
