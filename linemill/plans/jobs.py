"""File-to-file jobs: read raw lines, compute, write text output, quarantine bad input.

Each ``run_*`` function takes DataFrames of raw input and output paths. It saves
its result once to the shared folder (``checkpoint``), writes the output files from
that saved copy, and returns it, so the work is never done twice and a lost
executor only costs a recomputation of its own tasks. Writers refuse an existing
output folder; invalid input lines go to a Parquet quarantine beside the output.

The functions named after each job take ``(spark, data_dir)``, read the tables from
``data_dir``, write under a fresh folder of the shared folder and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import filetree, lookup, orders, ordering, traffic, words
from linemill.plans import filetree as _ft_sql
from linemill.plans import lookup as _lookup_sql
from linemill.plans import orders as _orders_sql
from linemill.plans import text as _text_sql
from linemill.plans import traffic as _traffic_sql
from linemill.session import scratch_path, shared_dir
from linemill.sources import files as file_io
from linemill.sources.sinks import check_absent, write_lines, write_partitioned, write_tsv
from linemill.sources.tables import read_table
from linemill.sources.text import lookup_from_lines

FLOW_COLUMNS = ["phone", "up_flow", "down_flow", "sum_flow"]


def _saved(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _quarantine(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.mode("errorifexists").parquet(path)


# Word counts ------------------------------------------------------------------

def run_word_count_job(lines: DataFrame, dst: str) -> DataFrame:
    """Count every exact token and write ``word TAB cnt`` lines ordered by word."""
    check_absent(lines.sparkSession, dst)
    counts = _saved(words.word_count(words.words(lines)).orderBy("word"))
    write_tsv(counts, dst, ["word", "cnt"])
    return counts


def run_word_count_combined_job(lines: DataFrame, dst: str, file_col: str = "file_name") -> DataFrame:
    """The same counts, summed from per-file partial counts; identical output."""
    check_absent(lines.sparkSession, dst)
    partial = words.word_count_per_file(lines, file_col)
    counts = _saved(words.merge_counts(partial).orderBy("word"))
    write_tsv(counts, dst, ["word", "cnt"])
    return counts


# Traffic totals ---------------------------------------------------------------

def _flow(log: DataFrame, dst: str, quarantine: str | None) -> DataFrame:
    """Valid ``(phone, up_flow, down_flow)`` rows; invalid lines go to the quarantine.

    The log is scanned once for each: keeping the parsed log would cost more memory and
    disk than the second scan.
    """
    check_absent(log.sparkSession, dst)
    if quarantine:
        _quarantine(traffic.flow_line_check(log), quarantine)
    return traffic.parse_flow(log, keep=[])


def run_flow_totals_job(log: DataFrame, dst: str, quarantine: str | None = None) -> DataFrame:
    """Per-phone totals written as ``phone TAB up TAB down TAB total`` ordered by phone."""
    totals = _saved(traffic.flow_totals(_flow(log, dst, quarantine)).orderBy("phone"))
    write_tsv(totals, dst, FLOW_COLUMNS)
    return totals


def run_flow_sorted_job(log: DataFrame, dst: str, quarantine: str | None = None,
                        collapse_ties: bool = False) -> DataFrame:
    """Totals ordered by total traffic, then phone, with their 1-based position.

    With ``collapse_ties`` only the smallest phone of each distinct total is kept.
    """
    totals = traffic.flow_totals(_flow(log, dst, quarantine))
    if collapse_ties:
        totals = ordering.distinct_totals(totals)
    ranked = ordering.with_position(totals, F.col("sum_flow").asc(), F.col("phone").asc())
    ranked = ranked.select("position", *FLOW_COLUMNS)
    write_tsv(ranked, dst, FLOW_COLUMNS)
    return ranked


def run_flow_partitioned_job(log: DataFrame, dst: str, quarantine: str | None = None) -> DataFrame:
    """Per-phone totals in one folder per province, ordered by phone inside each."""
    totals = traffic.flow_totals_by_province(_flow(log, dst, quarantine))
    totals = _saved(totals.orderBy("province_id", "phone"))
    write_partitioned(totals, dst, "province_id", ["phone"], FLOW_COLUMNS)
    return totals


# Reduce-side and map-side joins -----------------------------------------------

def run_order_join_job(mixed: DataFrame, dst: str, quarantine: str | None = None) -> DataFrame:
    """Join order lines to product lines read from one folder and write labelled
    records ordered by p_id. Files named ``order*`` hold orders, all others products."""
    check_absent(mixed.sparkSession, dst)
    routed = orders.route_by_file(mixed)
    order_lines = routed.where(F.col("kind") == "order")
    product_lines = routed.where(F.col("kind") == "product")
    if quarantine:
        cols = ["file_name", "line_no", "line"]
        bad = orders.invalid_lines(orders.classify_orders(order_lines, cols)).select(*cols, "reason").unionByName(
            orders.invalid_lines(orders.classify_products(product_lines, cols)).select(*cols, "reason"))
        _quarantine(bad, quarantine)
    valid_o = orders.parse_orders(order_lines, keep=[])
    valid_p = _saved(orders.latest_product(orders.parse_products(product_lines, keep=[])))
    joined = _saved(orders.render_record(orders.join_orders_products(valid_o, valid_p)).orderBy("p_id"))
    write_lines(joined, dst, "record")
    return joined


def run_order_lookup_job(entries: DataFrame, lookup_lines: DataFrame, dst: str,
                         quarantine: str | None = None) -> DataFrame:
    """Append the lookup name (or ``null``) to every entry line that has a product id."""
    check_absent(entries.sparkSession, dst)
    bad = lookup.classify_entries(entries, keep=["file_name", "line_no", "line"])
    _quarantine(bad.where(F.col("reason").isNotNull()).drop("p_id"), quarantine)
    keyed = lookup.with_key(entries)
    joined = _saved(lookup.with_out_line(lookup.lookup_join(keyed, lookup_from_lines(lookup_lines))))
    write_lines(joined, dst, "out")
    return joined


# File trees ---------------------------------------------------------------------

def run_file_inventory_job(files: DataFrame, dst: str) -> DataFrame:
    """Write the recursive listing ``(path, name, length)`` as a table."""
    filetree.file_inventory(files).write.mode("errorifexists").parquet(dst)
    return files.sparkSession.read.parquet(dst)


def run_split_by_flag_job(records: DataFrame, dst: str) -> DataFrame:
    """Write tagged records to ``side=order`` and ``side=product`` folders."""
    orders.split_by_flag(records).write.mode("errorifexists").partitionBy("side").parquet(dst)
    return records.sparkSession.read.parquet(dst)


# Query forms over a folder of tables ----------------------------------------------

def _out(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/quarantine"


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Word count of the prose lines written as ordered ``word TAB cnt`` lines."""
    dst, _ = _out(spark, "word_count_job")
    return run_word_count_job(read_table(spark, root, "text_lines"), dst)


def word_count_combined_job(spark: SparkSession, root: str) -> DataFrame:
    """The word count from per-file partial counts."""
    dst, _ = _out(spark, "word_count_combined_job")
    return run_word_count_combined_job(read_table(spark, root, "text_lines"), dst)


def flow_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals written ordered by phone."""
    dst, q = _out(spark, "flow_totals_job")
    return run_flow_totals_job(read_table(spark, root, "traffic_log"), dst, q)


def flow_sorted_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals written ordered by total traffic."""
    dst, q = _out(spark, "flow_sorted_job")
    return run_flow_sorted_job(read_table(spark, root, "traffic_log"), dst, q)


def flow_sorted_collapsed_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct total, written ordered by total traffic."""
    dst, q = _out(spark, "flow_sorted_collapsed_job")
    return run_flow_sorted_job(read_table(spark, root, "traffic_log"), dst, q, collapse_ties=True)


def flow_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-phone totals written to one folder per province."""
    dst, q = _out(spark, "flow_partitioned_job")
    return run_flow_partitioned_job(read_table(spark, root, "traffic_log"), dst, q)


def _mixed_folder(spark: SparkSession, root: str) -> DataFrame:
    cols = ["file_name", "line_no", "line"]
    return read_table(spark, root, "order_feed").select(*cols).unionByName(
        read_table(spark, root, "product_feed").select(*cols))


def order_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Reduce-side join of the order and product lines of one folder."""
    dst, q = _out(spark, "order_join_job")
    return run_order_join_job(_mixed_folder(spark, root), dst, q)


def run_order_invoice_job(order_lines: DataFrame, product_lines: DataFrame, dst: str, quarantine: str | None = None) -> DataFrame:
    """Bill every order at its date's prices: invoices go to ``dst/invoices``, lines without a
    price to ``dst/unpriced``, invalid lines of both feeds to the quarantine."""
    check_absent(order_lines.sparkSession, dst)
    cols = ["file_name", "line_no", "line"]
    bad = [orders.invalid_lines(classify(lines, cols)).select(*cols, "reason") for classify, lines in (
        (orders.classify_orders, order_lines), (orders.classify_products, product_lines))]
    _quarantine(bad[0].unionByName(bad[1]), quarantine)
    priced = _saved(orders.order_prices_as_of(orders.parse_orders(order_lines), orders.parse_products(product_lines)))
    priced.where("price IS NULL").select(*cols[:2], *orders.ORDER_COLUMNS).write.parquet(f"{dst}/unpriced")
    orders.order_invoices(priced).write.parquet(f"{dst}/invoices")
    return order_lines.sparkSession.read.parquet(f"{dst}/invoices")


def order_invoice_job(spark: SparkSession, root: str) -> DataFrame:
    """One invoice per order, at the catalog prices of its date."""
    dst, q = _out(spark, "order_invoice_job")
    return run_order_invoice_job(read_table(spark, root, "order_feed"), read_table(spark, root, "product_feed"), dst, q)


def order_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Map-side join of the order entries to the lookup file."""
    dst, q = _out(spark, "order_lookup_job")
    return run_order_lookup_job(read_table(spark, root, "order_entries"), read_table(spark, root, "lookup_feed"),
                                dst, q)


def file_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the stored file tree, written as a table."""
    dst, _ = _out(spark, "file_inventory_job")
    return run_file_inventory_job(read_table(spark, root, "file_store"), dst)


def ingest_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file, byte for byte, written as a table."""
    dst, _ = _out(spark, "ingest_files_job")
    return file_io.ingest_files(read_table(spark, root, "file_store"), dst)


def export_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored file written out under a fresh output root."""
    dst, _ = _out(spark, "export_files_job")
    return file_io.export_files(read_table(spark, root, "file_store"), dst)


def run_file_tree_sync(earlier: DataFrame, later: DataFrame, root: str) -> DataFrame:
    """Write ``earlier`` as a tree below ``root``, bring it up to date with ``later`` and load
    all of it again: ``(path, length, content, written)``, the last telling which files the
    update wrote."""
    tree = file_io.WrittenTree(earlier, root).update(later)
    found = file_io.read_file_tree(earlier.sparkSession, root)
    return found.join(tree.select("path", "written"), "path", "left").select(
        "path", F.octet_length("content").cast("bigint").alias("length"), "content", "written")


def file_tree_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """The earlier file tree, written out and brought up to date with the later one."""
    dst, _ = _out(spark, "file_tree_sync_job")
    return run_file_tree_sync(read_table(spark, root, "file_store"), read_table(spark, root, "file_store_later"), dst)


def pack_small_files_job(spark: SparkSession, root: str) -> DataFrame:
    """All stored files in few large packs, with the written index of where each one is."""
    dst, _ = _out(spark, "pack_small_files_job")
    index = file_io.pack_files(read_table(spark, root, "file_store"), f"{dst}/packs")
    index.write.mode("errorifexists").parquet(f"{dst}/index")
    return spark.read.parquet(f"{dst}/index")


def file_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of the stored data files."""
    return filetree.file_lines(read_table(spark, root, "file_store"))


def split_by_flag_job(spark: SparkSession, root: str) -> DataFrame:
    """Tagged order and product records written to one folder per side."""
    dst, _ = _out(spark, "split_by_flag")
    records = orders.tagged_union(orders.parse_orders(read_table(spark, root, "order_feed")),
                                  orders.parse_products(read_table(spark, root, "product_feed")))
    return run_split_by_flag_job(records, dst)


# DuckDB statements of the job results ---------------------------------------------

WORD_COUNT_JOB_SQL = _text_sql.WORD_COUNT_SQL
WORD_COUNT_COMBINED_JOB_SQL = _text_sql.WORD_COUNT_SQL
FLOW_TOTALS_JOB_SQL = _traffic_sql.FLOW_TOTALS_SQL
FLOW_PARTITIONED_JOB_SQL = _traffic_sql.FLOW_TOTALS_BY_PROVINCE_SQL

FLOW_SORTED_JOB_SQL = _traffic_sql.FLOW_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sum_flow, phone) AS BIGINT) AS position, phone, up_flow, down_flow, sum_flow
FROM totals
"""

FLOW_SORTED_COLLAPSED_JOB_SQL = _traffic_sql.FLOW_SQL + """
, collapsed AS (
  SELECT sum_flow, min({'phone': phone, 'up_flow': up_flow, 'down_flow': down_flow}) AS s FROM totals GROUP BY sum_flow
)
SELECT CAST(row_number() OVER (ORDER BY sum_flow) AS BIGINT) AS position,
       s.phone AS phone, s.up_flow AS up_flow, s.down_flow AS down_flow, sum_flow
FROM collapsed
"""

ORDER_JOIN_JOB_SQL = _orders_sql.ORDERS_SQL + """
SELECT *, 'order_id=' || order_id || ', dateString=' || date_string || ', p_id=' || p_id || ', amount=' || amount
          || ', pname=' || pname || ', category_id=' || category_id || ', price=' || CAST(price AS VARCHAR)
          || ', flag=' || flag AS record
FROM joined
"""

ORDER_INVOICE_JOB_SQL = _orders_sql.PRICED_SQL + """
SELECT order_id, date_string, count(*) AS lines, CAST(sum(amount) AS BIGINT) AS units,
       count(*) FILTER (WHERE price IS NULL) AS unpriced_lines, coalesce(sum(amount * CAST(price AS DOUBLE)), 0) AS total
FROM (SELECT DISTINCT order_id, date_string, p_id, amount, price FROM matched) GROUP BY ALL
"""

ORDER_LOOKUP_JOB_SQL = _lookup_sql.LOOKUP_SQL + """
SELECT k.value, k.p_id, l.pname, k.value || chr(9) || coalesce(l.pname, 'null') AS out
FROM keyed k LEFT JOIN lookup l USING (p_id)
"""

FILE_INVENTORY_JOB_SQL = _ft_sql.FILE_INVENTORY_SQL

INGEST_FILES_JOB_SQL = "SELECT path, CAST(octet_length(content) AS BIGINT) AS length, content FROM file_store"

FILE_TREE_SYNC_JOB_SQL = """
SELECT n.path, CAST(octet_length(n.content) AS BIGINT) AS length, n.content, o.content IS DISTINCT FROM n.content AS written
FROM file_store_later n LEFT JOIN file_store o USING (path)
"""

PACK_SMALL_FILES_JOB_SQL = """
WITH placed AS (
  SELECT path, CAST(octet_length(content) AS BIGINT) AS length,
         coalesce(sum(octet_length(content)) OVER (ORDER BY path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM file_store
)
SELECT path, CAST(start // 262144 AS BIGINT) AS pack,
       CAST(start - min(start) OVER (PARTITION BY start // 262144) AS BIGINT) AS offset, length
FROM placed
"""

EXPORT_FILES_JOB_SQL = "SELECT path, CAST(octet_length(content) AS BIGINT) AS length FROM file_store"

SPLIT_BY_FLAG_JOB_SQL = _orders_sql.SPLIT_BY_FLAG_SQL
