"""An archive of customer statements as text files, and its audit against the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.customers import monthly_statements
from tessera.session import run_dir
from tessera.sources.records import read_records, write_records
from tessera.tables import read_table

ENTRY = r"(?s)^(\d{4}-\d{2}-\d{2}) (.*): (\d+) item\(s\), (-?\d+\.\d{2})$"
ORDER = ["customer_id", "customer_name", "order_date", "order_id"]
AMOUNT = "decimal(28,2)"


def write_archive(lines: DataFrame, path: str) -> None:
    """Write the statements of all months; id and name stand before the text of each."""
    write_records(monthly_statements(lines), F.concat(F.array("customer_id", "customer_name"), F.col("texts")), path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """customer_id, customer_name, order_date, order_id, items, amount: one row per order entry in the archive."""
    fields = F.col("fields")
    # The heading comes third; the last line is the total.
    entries = F.slice(fields, F.lit(4), F.size(fields) - 4)
    rows = read_records(spark, path).select(fields[0].alias("customer_id"), fields[1].alias("customer_name"), F.explode(entries).alias("entry"))
    date, order, items, amount = (F.regexp_extract("entry", ENTRY, i) for i in range(1, 5))
    return rows.select("customer_id", "customer_name", date.try_cast("date").alias("order_date"), order.alias("order_id"),
                       items.try_cast("long").alias("items"), amount.try_cast(AMOUNT).alias("amount"))


def reconcile(archived: DataFrame, lines: DataFrame) -> DataFrame:
    """The archive's entries with ``booked``, what the order lines say, and whether both agree."""
    booked = lines.dropDuplicates(["row_id"]).groupBy(*ORDER).agg(F.round(F.sum("sales"), 2).cast(AMOUNT).alias("booked"))
    agrees = F.coalesce(F.col("amount") == F.col("booked"), F.lit(False))
    return booked.join(archived, ORDER, "right").select(*ORDER, "items", "amount", "booked", agrees.alias("agrees"))


def statements_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the statements of every month, read them back and check each amount."""
    lines, path = read_table(spark, folder, "order_lines"), run_dir(spark, "statements")
    write_archive(lines, path)
    return reconcile(read_archive(spark, path), lines)


STATEMENTS_RECONCILE_SQL = """
SELECT customer_id, customer_name, order_date, order_id, count(*) AS items, round(sum(sales), 2)::DECIMAL(28,2) AS amount,
       round(sum(sales), 2)::DECIMAL(28,2) AS booked, true AS agrees
FROM (SELECT DISTINCT ON (row_id) * FROM order_lines) GROUP BY 1, 2, 3, 4
"""
