"""Order and product feeds: parsing, routing by file, the reduce-side join and its reports.

Order lines are ``order_id TAB date TAB p_id TAB amount`` and product lines
``p_id TAB pname TAB category_id TAB price``; both are split at tabs with trailing
empty fields dropped, fields past the fourth ignored, and lines with fewer than
four fields or bad numbers treated as invalid. Product ids are exact strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions import (
    evaluate_once,
    field_at,
    float_text,
    format_record,
    has_prefix,
    parse_decimal_float,
    parse_integer,
    split_fields,
)
from linemill.operators.joins import sized_join
from linemill.operators.ordering import with_previous

TAB = "\t"
ORDER_COLUMNS = ["order_id", "date_string", "p_id", "amount"]
PRODUCT_COLUMNS = ["p_id", "pname", "category_id", "price"]
TAGGED_COLUMNS = ["order_id", "date_string", "p_id", "amount", "pname", "category_id", "price", "flag"]
# Labels of the rendered join record, in output order.
RECORD_LABELS = ["order_id", "dateString", "p_id", "amount", "pname", "category_id", "price", "flag"]


def classify_orders(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """The ``keep`` columns (default: all), typed order fields and ``reason``
    (NULL when the line is valid)."""
    keep = list(lines.columns) if keep is None else list(keep)
    df = evaluate_once(lines, split_fields(F.col(line), TAB).alias("_f"), carry=keep)
    df = evaluate_once(
        df, F.size("_f").alias("_n"),
        parse_integer(field_at("_f", 1), "int").alias("_order_id"),
        parse_integer(field_at("_f", 4), "int").alias("_amount"),
    )
    reason = (
        F.when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when(F.col("_order_id").isNull(), F.lit("bad_order_id"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
    )
    return df.select(
        *keep, F.col("_order_id").alias("order_id"), field_at("_f", 2).alias("date_string"),
        field_at("_f", 3).alias("p_id"), F.col("_amount").alias("amount"), reason.alias("reason"),
    )


def classify_products(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """The ``keep`` columns (default: all), typed product fields and ``reason``
    (NULL when the line is valid)."""
    keep = list(lines.columns) if keep is None else list(keep)
    df = evaluate_once(lines, split_fields(F.col(line), TAB).alias("_f"), carry=keep)
    df = evaluate_once(
        df, F.size("_f").alias("_n"),
        parse_integer(field_at("_f", 3), "int").alias("_category"),
        parse_decimal_float(field_at("_f", 4)).alias("_price"),
    )
    reason = (
        F.when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when(F.col("_category").isNull(), F.lit("bad_category_id"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
    )
    return df.select(
        *keep, field_at("_f", 1).alias("p_id"), field_at("_f", 2).alias("pname"),
        F.col("_category").alias("category_id"), F.col("_price").alias("price"), reason.alias("reason"),
    )


def parse_orders(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid order lines: the ``keep`` columns, then the four order fields."""
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_orders(lines, keep).where(F.col("reason").isNull()).select(*keep, *ORDER_COLUMNS)


def parse_products(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid product lines: the ``keep`` columns, then the four product fields."""
    keep = ["file_name", "line_no"] if keep is None else keep
    return classify_products(lines, keep).where(F.col("reason").isNull()).select(*keep, *PRODUCT_COLUMNS)


def invalid_lines(classified: DataFrame) -> DataFrame:
    """Rows that failed to parse, with their reason."""
    return classified.where(F.col("reason").isNotNull())


def route_by_file(tagged: DataFrame, prefix: str = "order", file_col: str = "file_name") -> DataFrame:
    """Adds ``kind``: ``order`` for files whose name starts with ``prefix``
    (case-sensitive), ``product`` for every other file."""
    return tagged.withColumn(
        "kind", F.when(has_prefix(file_col, prefix), F.lit("order")).otherwise(F.lit("product"))
    )


def latest_product(products: DataFrame) -> DataFrame:
    """One row per p_id: the greatest (pname, category_id, price) wins."""
    best = F.max(F.struct("pname", "category_id", "price")).alias("_best")
    return products.groupBy("p_id").agg(best).select(
        "p_id", "_best.pname", "_best.category_id", "_best.price"
    )


def join_orders_products(orders: DataFrame, products: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner many-to-one join on exact p_id; each order keeps flag ``0``.

    ``products`` must hold one row per p_id (see ``latest_product``), so order rows
    are never multiplied. The product side is broadcast when it measures small
    enough, else both sides are shuffled and adaptive execution splits hot ids.
    """
    joined = sized_join(orders.select(*ORDER_COLUMNS), products.select(*PRODUCT_COLUMNS), "p_id", "inner",
                        broadcast=broadcast)
    return joined.select(*ORDER_COLUMNS, "pname", "category_id", "price", F.lit("0").alias("flag"))


def render_record(joined: DataFrame) -> DataFrame:
    """Adds ``record``: ``order_id=V, dateString=V, ...`` with prices as ``4.0``."""
    values = [F.col(c) for c in TAGGED_COLUMNS]
    values[6] = float_text("price")
    return joined.withColumn("record", format_record(list(zip(RECORD_LABELS, values))))


def tagged_union(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders (flag ``0``) and products (flag ``1``) in one schema; absent fields are
    ``0`` or empty text, never NULL."""
    o = orders.select(
        *ORDER_COLUMNS, F.lit("").alias("pname"), F.lit(0).alias("category_id"),
        F.lit(0.0).cast("float").alias("price"), F.lit("0").alias("flag"),
    )
    p = products.select(
        F.lit(0).alias("order_id"), F.lit("").alias("date_string"), "p_id", F.lit(0).alias("amount"),
        "pname", "category_id", "price", F.lit("1").alias("flag"),
    )
    return o.unionByName(p)


def split_by_flag(records: DataFrame) -> DataFrame:
    """Adds ``side``: ``product`` when flag is exactly ``1``, else ``order``."""
    return records.withColumn(
        "side", F.when(F.col("flag").eqNullSafe("1"), F.lit("product")).otherwise(F.lit("order"))
    )


def unmatched_orders(orders: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Order lines whose p_id matches no product id exactly (a measured anti-join)."""
    ids = product_ids.select("p_id").distinct()
    return sized_join(orders, ids, "p_id", "left_anti").select("file_name", "line_no", "order_id", "p_id")


def products_without_orders(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Products that no order line refers to. Measuring the referred ids would read the
    order feed twice, so adaptive execution picks the join."""
    refs = orders.select("p_id").distinct()
    return products.join(refs, "p_id", "left_anti").select("p_id", "pname")


def category_sales(joined: DataFrame) -> DataFrame:
    """Per category: order lines, distinct orders, units and revenue (amount times price)."""
    per_order = joined.groupBy("category_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"),
        F.sum(F.col("amount") * F.col("price").cast("double")).alias("_revenue"),
    )
    return per_order.groupBy("category_id").agg(
        F.sum("_lines").cast("bigint").alias("order_lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("_amount").cast("bigint").alias("amount"), F.sum("_revenue").alias("revenue"),
    )


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Per order date: distinct orders, lines, units and distinct products.

    Each distinct count is a plain two-level aggregation (per date and order, per
    date and product); the two per-date results, one row per date, are joined.
    """
    per_order = orders.groupBy("date_string", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amount"))
    by_orders = per_order.groupBy("date_string").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("bigint").alias("order_lines"),
        F.sum("_amount").cast("bigint").alias("amount"))
    by_products = orders.select("date_string", "p_id").distinct().groupBy("date_string").agg(
        F.count(F.lit(1)).alias("products"))
    return by_orders.join(by_products, "date_string").select(
        "date_string", "orders", "order_lines", "amount", "products")


def order_line_dedup(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, date_string, p_id, amount) with the number of copies."""
    return orders.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def order_products(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, p_id) memberships."""
    return orders.select("order_id", "p_id").distinct()


#: Lines of a file that one task looks at together when it compares a product's versions.
VERSION_LINES = 100_000


def product_versions(products: DataFrame) -> DataFrame:
    """Every version of each product: ``p_id, version, pname, category_id, price, file_name,
    line_no, current``.

    A version starts at a product's first line and wherever name, category or price differ
    from its line before, files taken in byte order of their names. Versions are numbered
    within slices of a file first, so a product on very many lines is spread over tasks.
    """
    values, place = ["pname", "category_id", "price"], ["file_name", "line_no"]
    rows = products.dropDuplicates(place).withColumn("_slice", F.floor(F.col("line_no") / VERSION_LINES))
    slices = ["file_name", "_slice"]
    rows = with_previous(rows, ["p_id"], slices, place, F.struct(*values), "_previous")
    starts = rows.where(~F.struct(*values).eqNullSafe(F.col("_previous")))
    in_slice = Window.partitionBy("p_id", *slices).orderBy("line_no")
    counts = starts.groupBy("p_id", *slices).agg(F.count(F.lit(1)).alias("_n"))
    by_product = Window.partitionBy("p_id")
    earlier = by_product.orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("p_id", *slices, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"),
                           F.sum("_n").over(by_product).alias("_all"))
    numbered = starts.withColumn("_own", F.row_number().over(in_slice)).join(counts, ["p_id", *slices])
    version = F.col("_earlier") + F.col("_own")
    return numbered.select("p_id", version.cast("int").alias("version"), *values, *place, (version == F.col("_all")).alias("current"))


def order_prices_as_of(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with the product line valid on its date: ``orders`` plus ``pname,
    category_id, price, valid_from``, null where none applies.

    A product line is valid from the date at the end of its file's name, or from the
    beginning without one; of lines from the same date the last one counts. A product's
    versions, at most one per date, travel as one sorted array, so the join never
    multiplies order lines and a busy product is spread like any other.
    """
    date = F.regexp_extract("file_name", r"([0-9]{8})\.txt\z", 1)
    values = F.struct("pname", "category_id", "price")
    by_date = products.groupBy("p_id", date.alias("valid_from")).agg(F.max_by(values, F.struct("file_name", "line_no")).alias("_v"))
    versions = by_date.groupBy("p_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "_v"))).alias("_versions"))
    valid = F.filter("_versions", lambda v: v["valid_from"] <= F.col("date_string"))
    rows = sized_join(orders, versions, "p_id", "left").withColumn("_valid", F.try_element_at(valid, F.lit(-1)))
    return rows.select(*orders.columns, "_valid._v.pname", "_valid._v.category_id", "_valid._v.price", "_valid.valid_from")


def order_invoices(priced: DataFrame) -> DataFrame:
    """One row per order and date: its different lines, units, lines without a price and total.
    A line delivered again is billed once."""
    once = priced.groupBy(*ORDER_COLUMNS).agg(F.max("price").alias("price"))
    amount = F.col("amount") * F.col("price").cast("double")
    return once.groupBy("order_id", "date_string").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("units"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced_lines"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"))
