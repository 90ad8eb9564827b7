"""Products linked by shared orders: pair counts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.session import shared_dir


def co_order_pairs(memberships: DataFrame, order_col: str = "order_id", item_col: str = "p_id") -> DataFrame:
    """``(p_id_a, p_id_b, orders)``: orders holding both products, a < b in byte order.

    ``memberships`` holds distinct (order, product) rows. The pairs of an order are
    the result itself, so they are produced by an equi-join on the order id;
    adaptive execution splits an order with very many lines over several tasks.
    """
    a = memberships.select(F.col(order_col), F.col(item_col).alias("p_id_a"))
    b = memberships.select(F.col(order_col), F.col(item_col).alias("p_id_b"))
    pairs = a.join(b, order_col).where(F.col("p_id_a") < F.col("p_id_b"))
    return pairs.groupBy("p_id_a", "p_id_b").agg(F.count(F.lit(1)).alias("orders"))


def related_items(memberships: DataFrame, k: int = 5, order_col: str = "order_id", item_col: str = "p_id") -> DataFrame:
    """``(p_id, position, related, orders, similarity)``: the ``k`` products that each product
    most typically shares orders with.

    The similarity is the share of orders with both products among those with either. Equal
    ones go by product id. ``memberships`` holds distinct (order, product) rows.
    """
    sizes = memberships.groupBy(item_col).agg(F.count(F.lit(1)).alias("n"))
    pairs = co_order_pairs(memberships, order_col, item_col)
    pairs = pairs.join(sizes.select(F.col(item_col).alias("p_id_a"), F.col("n").alias("n_a")), "p_id_a")
    pairs = pairs.join(sizes.select(F.col(item_col).alias("p_id_b"), F.col("n").alias("n_b")), "p_id_b")
    similarity = F.col("orders") / (F.col("n_a") + F.col("n_b") - F.col("orders"))
    both = F.inline(F.array(F.struct(F.col("p_id_a").alias(item_col), F.col("p_id_b").alias("related")),
                            F.struct(F.col("p_id_b").alias(item_col), F.col("p_id_a").alias("related"))))
    ranked = pairs.select("orders", similarity.alias("similarity"), both)
    position = F.row_number().over(Window.partitionBy(item_col).orderBy(F.desc("similarity"), "related"))
    return ranked.withColumn("position", position).where(F.col("position") <= k).select(
        item_col, "position", "related", "orders", "similarity")


def connected_components(memberships: DataFrame, order_col: str = "order_id", item_col: str = "p_id") -> DataFrame:
    """``(p_id, component)``: the smallest product id reachable through shared orders.

    Minimum labels travel over the product-order graph: each order takes the
    smallest label of its products, then each product the smallest label of its
    orders, then each product jumps to its label's label (pointer jumping), until
    no label changes. No pairs of products are formed. Labels are checkpointed to
    the shared folder every round so the lineage stays short.
    """
    shared_dir(memberships.sparkSession)
    edges = memberships.select(F.col(order_col).alias("o"), F.col(item_col).alias("p")).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("p").distinct().withColumn("label", F.col("p"))
    while True:
        order_label = edges.join(labels, "p").groupBy("o").agg(F.min("label").alias("ol"))
        via_orders = edges.join(order_label, "o").groupBy("p").agg(F.min("ol").alias("nl"))
        moved = labels.join(via_orders, "p", "left").select(
            "p", F.col("label").alias("_old"), F.least("label", F.coalesce("nl", "label")).alias("label"))
        hop = moved.select(F.col("p").alias("label"), F.col("label").alias("_jump"))
        new = moved.join(hop, "label", "left").select(
            "p", F.least("label", F.coalesce("_jump", "label")).alias("label"),
            (F.least("label", F.coalesce("_jump", "label")) != F.col("_old")).alias("_changed"))
        new = new.checkpoint(eager=True)
        labels = new.select("p", "label")
        if new.where("_changed").limit(1).count() == 0:
            break
    return labels.select(F.col("p").alias(item_col), F.col("label").alias("component"))
