"""File-tree queries over ``file_store`` (path, modified_at, content).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import fileparts, filetree, words
from linemill.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_store")


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file with its name and size."""
    return filetree.file_inventory(_files(spark, root))


def directory_listing(spark: SparkSession, root: str) -> DataFrame:
    """Direct children of every directory, labelled file or directory."""
    return filetree.directory_listing(_files(spark, root))


def directory_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes below every directory."""
    return filetree.directory_sizes(_files(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Groups of files with byte-identical content."""
    return filetree.duplicate_files(_files(spark, root))


def duplicate_file_members(spark: SparkSession, root: str) -> DataFrame:
    """Every file that has a byte-identical copy, with its group's first path."""
    return filetree.duplicate_file_members(_files(spark, root))


def file_tree_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files added, removed or changed between the two stored snapshots of the tree."""
    return filetree.file_tree_changes(_files(spark, root), read_table(spark, root, "file_store_later"))


def shared_file_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every part of the later snapshot's files, with the place where the earlier one holds it."""
    return fileparts.shared_parts(_files(spark, root), read_table(spark, root, "file_store_later"))


def largest_files(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest files."""
    return filetree.largest_files(_files(spark, root), 20)


def file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of the data files, decompressed and decoded."""
    return filetree.file_lines(_files(spark, root))


def file_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over the ``.txt``, ``.log`` and ``.log.gz`` files."""
    lines = filetree.text_file_lines(_files(spark, root))
    return words.word_count(words.words(lines))


FILE_INVENTORY_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, CAST(octet_length(content) AS BIGINT) AS length
FROM file_store
"""

# Every (parent, name) step along every file path.
DIRECTORY_LISTING_SQL = """
WITH segs AS (SELECT string_split(path, '/') AS s FROM file_store),
steps AS (
  SELECT array_to_string(s[1:i - 1], '/') AS parent, s[i] AS name, i = len(s) AS is_file
  FROM segs, LATERAL (SELECT unnest(range(1, len(s) + 1)) AS i)
)
SELECT parent, name, CASE WHEN bool_or(is_file) THEN 'file' ELSE 'directory' END AS kind
FROM steps GROUP BY parent, name
"""

DIRECTORY_SIZES_SQL = """
WITH segs AS (SELECT string_split(path, '/') AS s, octet_length(content) AS n FROM file_store),
dirs AS (
  SELECT array_to_string(s[1:i], '/') AS dir, n
  FROM segs, LATERAL (SELECT unnest(range(0, len(s))) AS i)
)
SELECT dir, CAST(count(*) AS BIGINT) AS files, CAST(sum(n) AS BIGINT) AS bytes FROM dirs GROUP BY dir
"""

DUPLICATE_FILES_SQL = """
SELECT min(path) AS first_path, CAST(any_value(octet_length(content)) AS BIGINT) AS length,
       CAST(count(*) AS BIGINT) AS copies, list_sort(list(path)) AS paths
FROM file_store GROUP BY content HAVING count(*) >= 2
"""

DUPLICATE_FILE_MEMBERS_SQL = """
SELECT min(path) OVER (PARTITION BY content) AS first_path, path, CAST(octet_length(content) AS BIGINT) AS length
FROM file_store QUALIFY count(*) OVER (PARTITION BY content) >= 2
"""

LARGEST_FILES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY octet_length(content) DESC, path) AS BIGINT) AS position,
       path, CAST(octet_length(content) AS BIGINT) AS length
FROM file_store ORDER BY octet_length(content) DESC, path LIMIT 20
"""

FILE_TREE_CHANGES_SQL = """
SELECT path, CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(octet_length(o.content) AS BIGINT) AS old_length, CAST(octet_length(n.content) AS BIGINT) AS new_length
FROM file_store o FULL JOIN file_store_later n USING (path)
WHERE o.content IS DISTINCT FROM n.content
"""
