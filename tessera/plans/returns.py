"""Reports on returned orders from one stored table that needs no further join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.tables import read_table

TABLE = "returned_lines"
ATTRIBUTES = ("category", "subcategory", "product_id", "segment", "region", "state", "ship_mode", "customer_id")


def store_marked_lines(lines: DataFrame, returned: DataFrame, table: str = TABLE, buckets: int | None = None) -> DataFrame:
    """Keep the order lines with ``is_returned`` as a catalog table, bucketed and sorted by order.

    Reports that count orders then read each order in one place and shuffle no lines. A rerun writes
    a new folder and then points the table to it.
    """
    spark = lines.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = returned.where("order_id is not null").select("order_id").distinct().withColumn("is_returned", F.lit(True))
    marked = (lines.join(marks, "order_id", "left").withColumn("is_returned", F.coalesce("is_returned", F.lit(False)))
              .repartition(buckets, "order_id"))
    (marked.write.mode("overwrite").option("path", run_dir(spark, table)).bucketBy(buckets, "order_id").sortBy("order_id")
     .saveAsTable(table))
    return spark.table(table)


def returns_of(marked: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """attribute, value, orders, returned_orders, return_rate, sales, returned_sales for every value of every attribute."""
    cells = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes)))
    # One row per order and value; the table's buckets hold whole orders.
    orders = (marked.select("order_id", "is_returned", "sales", cells.alias("cell"))
              .groupBy("order_id", "is_returned", "cell.attribute", "cell.value").agg(F.sum("sales").alias("sales")))
    known, back = F.col("order_id").isNotNull(), F.col("is_returned")
    sums = orders.groupBy("attribute", "value").agg(
        F.count_if(known).alias("orders"), F.count_if(known & back).alias("returned_orders"), F.sum("sales").alias("sales"),
        F.sum(F.when(back, F.col("sales"))).alias("returned_sales"))
    return sums.select("attribute", "value", "orders", "returned_orders", F.try_divide("returned_orders", "orders").alias("return_rate"),
                       F.col("sales").cast("double").alias("sales"), F.coalesce(F.col("returned_sales").cast("double"), F.lit(0.0)).alias("returned_sales"))


def returns_by_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate and returned sales for every product, customer, place and other attribute of the orders."""
    return returns_of(store_marked_lines(read_table(spark, folder, "order_lines"), read_table(spark, folder, "returned_orders")))


RETURNS_BY_ATTRIBUTE_SQL = f"""
WITH cells AS (UNPIVOT (SELECT order_id, sales, order_id IN (SELECT order_id FROM returned_orders WHERE order_id IS NOT NULL) AS r,
                               {", ".join(ATTRIBUTES)} FROM order_lines)
               ON {", ".join(ATTRIBUTES)} INTO NAME attribute VALUE value)
SELECT attribute, value, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (r) AS returned_orders,
       count(DISTINCT order_id) FILTER (r) / count(DISTINCT order_id) AS return_rate, sum(sales)::DOUBLE AS sales,
       coalesce(sum(sales) FILTER (r), 0)::DOUBLE AS returned_sales
FROM cells GROUP BY 1, 2
"""
