"""Order lines stored for quick lookups by customer, product and position."""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.numbering import number_stored
from tessera.session import run_dir
from tessera.sources.clustered import ClusteredTable, write_clustered
from tessera.tables import read_table

KEYS = ["customer_id", "product_id", "position"]
SHOWN = ("position", "row_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "sales")


def lines_in_order(lines: DataFrame) -> DataFrame:
    """Every line once, in order of date and row_id over the partitions and inside them.

    Copies of a line are equal, so they lie in the same range of dates and ids, and lines are moved only once.
    """
    order = ["order_date", "row_id"]
    return lines.repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order)


def store_lines(lines: DataFrame, path: str) -> ClusteredTable:
    """Store every line once, with its position in order of date and row_id."""
    write_clustered(number_stored(lines_in_order(lines), "position", 0), path, KEYS)
    return ClusteredTable(lines.sparkSession, path)


def answer(table: ClusteredTable, lookups: dict[str, dict[str, tuple]]) -> tuple[DataFrame, DataFrame]:
    """The lines of all lookups, and per lookup files_read and files (all that the table has)."""
    found = {name: table.find(**wanted) for name, wanted in lookups.items()}
    rows = [f.rows.select(F.lit(name).alias("lookup"), *SHOWN) for name, f in found.items()]
    report = table.spark.createDataFrame([(name, f.files_read, f.files) for name, f in found.items()],
                                         "lookup string, files_read long, files long")
    return functools.reduce(DataFrame.unionByName, rows), report


def order_lines_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of one customer, a range of customers, a product, both together, a page and the last five.

    How many files each lookup reads is stored beside the lines, in ``lookups``.
    """
    path = run_dir(spark, "order-lookup")
    table = store_lines(read_table(spark, folder, "order_lines"), path)
    customer, product = ("ZZ-00001",) * 2, ("SUP-BI-100000",) * 2
    rows, report = answer(table, {
        "customer": {"customer_id": customer},
        "customer_range": {"customer_id": ("AA-000100", "AA-000199")},
        "product": {"product_id": product},
        "customer_product": {"customer_id": customer, "product_id": product},
        "page": {"position": (1000, 1049)},
        "last": {"position": (table.count - 5, table.count)},
    })
    report.coalesce(1).write.parquet(os.path.join(path, "lookups"))
    return rows


ORDER_LINES_LOOKUP_SQL = """
WITH once AS (SELECT DISTINCT ON (row_id) * FROM order_lines),
     placed AS (SELECT *, row_number() OVER (ORDER BY order_date, row_id) - 1 AS position, count(*) OVER () AS n FROM once)
SELECT lookup, position, row_id, order_id, order_date, customer_id, product_id, quantity, sales FROM (
  SELECT 'customer' AS lookup, * FROM placed WHERE customer_id = 'ZZ-00001'
  UNION ALL SELECT 'customer_range', * FROM placed WHERE customer_id BETWEEN 'AA-000100' AND 'AA-000199'
  UNION ALL SELECT 'product', * FROM placed WHERE product_id = 'SUP-BI-100000'
  UNION ALL SELECT 'customer_product', * FROM placed WHERE customer_id = 'ZZ-00001' AND product_id = 'SUP-BI-100000'
  UNION ALL SELECT 'page', * FROM placed WHERE position BETWEEN 1000 AND 1049
  UNION ALL SELECT 'last', * FROM placed WHERE position >= n - 5)
"""
