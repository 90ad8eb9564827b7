"""Order and product queries over ``order_feed`` and ``product_feed`` (file_name, line_no, line).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import graph, orders, ordering
from linemill.sources.tables import read_table


def _order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_feed")


def _product_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_feed")


def parse_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows from the order feed."""
    return orders.parse_orders(_order_lines(spark, root))


def parse_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows from the product feed."""
    return orders.parse_products(_product_lines(spark, root))


def route_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds as one folder of lines, each labelled order or product by file name."""
    cols = ["file_name", "line_no"]
    mixed = _order_lines(spark, root).select(*cols).unionByName(_product_lines(spark, root).select(*cols))
    return orders.route_by_file(mixed)


def latest_product(spark: SparkSession, root: str) -> DataFrame:
    """One product row per p_id."""
    return orders.latest_product(parse_products(spark, root))


def join_orders_products(spark: SparkSession, root: str) -> DataFrame:
    """Order lines joined to their product."""
    return orders.join_orders_products(parse_orders(spark, root), latest_product(spark, root))


def tagged_union(spark: SparkSession, root: str) -> DataFrame:
    """Orders and products in one tagged schema."""
    return orders.tagged_union(parse_orders(spark, root), parse_products(spark, root))


def split_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Tagged records labelled with their side."""
    return orders.split_by_flag(tagged_union(spark, root))


def unmatched_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid order lines whose p_id has no product."""
    return orders.unmatched_orders(parse_orders(spark, root), parse_products(spark, root))


def products_without_orders(spark: SparkSession, root: str) -> DataFrame:
    """Products no order line refers to."""
    return orders.products_without_orders(latest_product(spark, root), parse_orders(spark, root))


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Order lines, orders, units and revenue per category."""
    return orders.category_sales(join_orders_products(spark, root))


def daily_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines, units and products per order date."""
    return orders.daily_order_summary(parse_orders(spark, root))


def top_products_by_amount(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most ordered units."""
    units = join_orders_products(spark, root).groupBy("p_id").agg(
        F.max("pname").alias("pname"), F.sum("amount").cast("bigint").alias("units"))
    top = ordering.top_k(units, k, F.col("units").desc(), F.col("p_id").asc())
    return top.select("position", "p_id", "pname", "units")


def order_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with their number of copies."""
    return orders.order_line_dedup(parse_orders(spark, root))


def order_prices_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with the product version valid on the order's date."""
    return orders.order_prices_as_of(orders.parse_orders(read_table(spark, root, "order_feed")),
                                     orders.parse_products(read_table(spark, root, "product_feed")))


def product_co_order_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How many orders hold each pair of products."""
    return graph.co_order_pairs(orders.order_products(parse_orders(spark, root)))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """The five products that each product most typically shares orders with."""
    return graph.related_items(orders.order_products(parse_orders(spark, root)))


def order_line_check(spark: SparkSession, root: str) -> DataFrame:
    """Every order feed line that cannot be parsed, with the reason."""
    cols = ["file_name", "line_no", "line"]
    classified = orders.classify_orders(_order_lines(spark, root), cols)
    return orders.invalid_lines(classified).select(*cols, "reason")


def product_line_check(spark: SparkSession, root: str) -> DataFrame:
    """Every product feed line that cannot be parsed, with the reason."""
    cols = ["file_name", "line_no", "line"]
    classified = orders.classify_products(_product_lines(spark, root), cols)
    return orders.invalid_lines(classified).select(*cols, "reason")


def product_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of products linked by shared orders."""
    return graph.connected_components(orders.order_products(parse_orders(spark, root)))


# Order and product lines: tab fields with trailing empty ones dropped.
ORDERS_SQL = """
WITH of AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM order_feed
), orders AS (
  SELECT file_name, line_no,
         CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS INTEGER) AS order_id,
         f[2] AS date_string, f[3] AS p_id,
         CAST(CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS INTEGER) AS amount,
         len(f) AS n
  FROM of
), valid_orders AS (
  SELECT file_name, line_no, order_id, date_string, p_id, amount FROM orders
  WHERE n >= 4 AND order_id IS NOT NULL AND amount IS NOT NULL
), pf AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM product_feed
), products AS (
  SELECT file_name, line_no, f[1] AS p_id, f[2] AS pname,
         CAST(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS INTEGER) AS category_id,
         CASE WHEN regexp_full_match(f[4], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
              THEN TRY_CAST(trim(f[4]) AS FLOAT) END AS price,
         len(f) AS n
  FROM pf
), valid_products AS (
  SELECT file_name, line_no, p_id, pname, category_id, price FROM products
  WHERE n >= 4 AND category_id IS NOT NULL AND price IS NOT NULL
), latest AS (
  SELECT p_id, s.pname AS pname, s.category_id AS category_id, s.price AS price
  FROM (SELECT p_id, max({'pname': pname, 'category_id': category_id, 'price': price}) AS s
        FROM valid_products GROUP BY p_id)
), joined AS (
  SELECT o.order_id, o.date_string, o.p_id, o.amount, l.pname, l.category_id, l.price, '0' AS flag
  FROM valid_orders o JOIN latest l USING (p_id)
)
"""

PARSE_ORDERS_SQL = ORDERS_SQL + "SELECT * FROM valid_orders"

ORDER_LINE_CHECK_SQL = ORDERS_SQL + """
SELECT o.file_name, o.line_no, f.line,
       CASE WHEN o.n < 4 THEN 'too_few_fields' WHEN o.order_id IS NULL THEN 'bad_order_id' ELSE 'bad_amount' END AS reason
FROM orders o JOIN order_feed f USING (file_name, line_no)
WHERE o.n < 4 OR o.order_id IS NULL OR o.amount IS NULL
"""

PRODUCT_LINE_CHECK_SQL = ORDERS_SQL + """
SELECT p.file_name, p.line_no, f.line,
       CASE WHEN p.n < 4 THEN 'too_few_fields' WHEN p.category_id IS NULL THEN 'bad_category_id'
            ELSE 'bad_price' END AS reason
FROM products p JOIN product_feed f USING (file_name, line_no)
WHERE p.n < 4 OR p.category_id IS NULL OR p.price IS NULL
"""

PARSE_PRODUCTS_SQL = ORDERS_SQL + "SELECT * FROM valid_products"

ROUTE_BY_FILE_SQL = """
SELECT file_name, line_no, CASE WHEN starts_with(file_name, 'order') THEN 'order' ELSE 'product' END AS kind
FROM (SELECT file_name, line_no FROM order_feed UNION ALL SELECT file_name, line_no FROM product_feed)
"""

LATEST_PRODUCT_SQL = ORDERS_SQL + "SELECT * FROM latest"

JOIN_ORDERS_PRODUCTS_SQL = ORDERS_SQL + "SELECT * FROM joined"

TAGGED_UNION_SQL = ORDERS_SQL + """
, tagged AS (
  SELECT order_id, date_string, p_id, amount, '' AS pname, 0 AS category_id, CAST(0 AS FLOAT) AS price,
         '0' AS flag FROM valid_orders
  UNION ALL
  SELECT 0, '', p_id, 0, pname, category_id, price, '1' FROM valid_products
)
SELECT * FROM tagged
"""

SPLIT_BY_FLAG_SQL = TAGGED_UNION_SQL.replace(
    "SELECT * FROM tagged", "SELECT *, CASE WHEN flag = '1' THEN 'product' ELSE 'order' END AS side FROM tagged")

UNMATCHED_ORDERS_SQL = ORDERS_SQL + """
SELECT file_name, line_no, order_id, p_id FROM valid_orders
WHERE p_id NOT IN (SELECT p_id FROM valid_products)
"""

PRODUCTS_WITHOUT_ORDERS_SQL = ORDERS_SQL + """
SELECT p_id, pname FROM latest WHERE p_id NOT IN (SELECT p_id FROM valid_orders)
"""

CATEGORY_SALES_SQL = ORDERS_SQL + """
SELECT category_id, CAST(count(*) AS BIGINT) AS order_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(amount) AS BIGINT) AS amount, sum(amount * CAST(price AS DOUBLE)) AS revenue
FROM joined GROUP BY category_id
"""

DAILY_ORDER_SUMMARY_SQL = ORDERS_SQL + """
SELECT date_string, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(sum(amount) AS BIGINT) AS amount, CAST(count(DISTINCT p_id) AS BIGINT) AS products
FROM valid_orders GROUP BY date_string
"""

TOP_PRODUCTS_BY_AMOUNT_SQL = ORDERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY units DESC, p_id) AS INTEGER) AS position, p_id, pname, units
FROM (SELECT p_id, max(pname) AS pname, CAST(sum(amount) AS BIGINT) AS units FROM joined GROUP BY p_id)
ORDER BY units DESC, p_id LIMIT 20
"""

ORDER_LINE_DEDUP_SQL = ORDERS_SQL + """
SELECT order_id, date_string, p_id, amount, CAST(count(*) AS BIGINT) AS copies FROM valid_orders GROUP BY ALL
"""

PRODUCT_CO_ORDER_PAIRS_SQL = ORDERS_SQL + """
, m AS (SELECT DISTINCT order_id, p_id FROM valid_orders)
SELECT a.p_id AS p_id_a, b.p_id AS p_id_b, CAST(count(*) AS BIGINT) AS orders
FROM m a JOIN m b ON a.order_id = b.order_id AND a.p_id < b.p_id
GROUP BY a.p_id, b.p_id
"""

RELATED_PRODUCTS_SQL = ORDERS_SQL + """
, m AS (SELECT DISTINCT order_id, p_id FROM valid_orders)
, sizes AS (SELECT p_id, count(*) AS n FROM m GROUP BY p_id)
, pairs AS (
  SELECT a.p_id, b.p_id AS related, count(*) AS orders
  FROM m a JOIN m b ON a.order_id = b.order_id AND a.p_id <> b.p_id GROUP BY ALL
), compared AS (
  SELECT pairs.*, orders / (s.n + t.n - orders) AS similarity
  FROM pairs JOIN sizes s ON s.p_id = pairs.p_id JOIN sizes t ON t.p_id = related
)
SELECT p_id, CAST(row_number() OVER (PARTITION BY p_id ORDER BY similarity DESC, related) AS INTEGER) AS position,
       related, orders, similarity
FROM compared QUALIFY position <= 5
"""

PRODUCT_COMPONENTS_SQL = ORDERS_SQL.replace("WITH of AS", "WITH RECURSIVE of AS", 1) + """
, m AS (SELECT DISTINCT order_id, p_id FROM valid_orders)
, edges AS (
  SELECT DISTINCT a.p_id AS src, b.p_id AS dst FROM m a JOIN m b ON a.order_id = b.order_id
), walk(node, reach) AS (
  SELECT DISTINCT p_id, p_id FROM m
  UNION
  SELECT w.node, e.dst FROM walk w JOIN edges e ON e.src = w.reach
)
SELECT node AS p_id, min(reach) AS component FROM walk GROUP BY node
"""

PRICED_SQL = ORDERS_SQL + """
, dated AS (
  SELECT *, regexp_extract(file_name, '([0-9]{8})\\.txt$', 1) AS valid_from FROM valid_products
), matched AS (
  SELECT o.file_name, o.line_no, o.order_id, o.date_string, o.p_id, o.amount, p.pname, p.category_id, p.price, p.valid_from
  FROM valid_orders o LEFT JOIN dated p ON o.p_id = p.p_id AND p.valid_from <= o.date_string
  QUALIFY row_number() OVER (PARTITION BY o.file_name, o.line_no ORDER BY p.valid_from DESC, p.file_name DESC, p.line_no DESC) = 1
)
"""

ORDER_PRICES_AS_OF_SQL = PRICED_SQL + "SELECT * FROM matched"
