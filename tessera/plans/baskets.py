"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table


def bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence both ways and lift.

    A basket is one order's set of products, so a pair is worked out inside its
    order; pairs are counted before they are shuffled.
    """
    items = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    baskets = items.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    orders = baskets.count()
    each = F.posexplode("items").alias("at", "product_a")
    pairs = (baskets.where(F.size("items") > 1).select("items", each)
             .select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    held = items.groupBy("product_id").agg(F.count("*").alias("n"))
    a, b = (held.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    share = F.col("baskets") / F.lit(orders)
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets", share.alias("support"), (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (share / (F.col("n_a") / F.lit(orders) * (F.col("n_b") / F.lit(orders)))).alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which products are ordered together, how often, and how much more often than chance."""
    return bought_together(read_table(spark, folder, "order_lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id)::DOUBLE AS orders FROM i),
     h AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
     p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
           FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / orders AS support, baskets / ha.n AS confidence_ab, baskets / hb.n AS confidence_ba,
       (baskets / orders) / ((ha.n / orders) * (hb.n / orders)) AS lift
FROM p, n, h ha, h hb WHERE ha.product_id = product_a AND hb.product_id = product_b
"""
