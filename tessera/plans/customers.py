"""Customers over time: retention, monthly statements, and the assortment that they buy from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quantiles import ranked_values
from tessera.session import shared_dir
from tessera.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month.

    One row per cohort and month up to the table's latest one, months without orders included.
    """
    months = (_lines(spark, folder).where("customer_id is not null and order_date is not null")
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    active = months.join(cohorts, "customer_id").groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("customers"))
    last = F.lit(months.agg(F.max("month")).first()[0]).cast("date")
    grid = sizes.select("cohort", "customers", F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))).alias("months_since"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", count.alias("active"), (count / F.col("customers")).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM order_lines
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
     g AS (SELECT a.cohort, b.month, a.n FROM (SELECT cohort, count(*) AS n FROM c GROUP BY 1) a
           JOIN (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m) b ON b.month >= a.cohort)
SELECT g.cohort, datediff('month', g.cohort, g.month)::INT AS months_since, g.n AS customers, count(c.customer_id) AS active,
       count(c.customer_id) / g.n AS retention
FROM g LEFT JOIN m ON m.month = g.month LEFT JOIN c ON c.customer_id = m.customer_id AND c.cohort = g.cohort GROUP BY 1, 2, 3
"""


def title_case(name: Column) -> Column:
    """Every run of letters with its first one in upper case and the others in lower case."""
    runs = F.regexp_extract_all(name, F.lit(r"(\p{L}+|\P{L}+)"))
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))), "")


def amount(value: Column) -> Column:
    """A sum with exactly two decimals, rounded half away from zero."""
    return F.round(value, 2).cast("decimal(38,2)").cast("string")


def monthly_statements(lines: DataFrame) -> DataFrame:
    """customer_id, customer_name, month, orders and ``texts``, the text lines of the customer's statement for the month.

    Order lines are first summed per order, so a customer's group holds one row per order.
    """
    once = (lines.select("row_id", "customer_id", "customer_name", "order_date", "order_id", "sales").dropDuplicates(["row_id"])
            .where("order_date is not null"))
    orders = (once.groupBy("customer_id", "customer_name", "order_date", "order_id")
              .agg(F.count("*").alias("n"), F.sum("sales").alias("sales")))
    text = F.format_string("%s %s: %d item(s), %s", F.col("order_date").cast("string"), F.col("order_id"), F.col("n"), amount(F.col("sales")))
    per = orders.groupBy("customer_id", "customer_name", F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("sales").alias("total"),
        F.sort_array(F.collect_list(F.struct("order_date", "order_id", text.alias("text")))).alias("entries"))
    head = F.concat(F.lit("Statement for "), title_case(F.col("customer_name")), F.lit(", "), F.col("month"))
    texts = F.concat(F.array(head), F.transform("entries", lambda t: t["text"]), F.array(F.concat(F.lit("Total: "), amount(F.col("total")))))
    return per.select("customer_id", "customer_name", "month", "orders", texts.alias("texts"))


def customer_statements(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Each customer's statement for a month as ready-to-send text."""
    first = dt.date(year, month, 1)
    inside = (F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.add_months(F.lit(first), 1))
    return monthly_statements(_lines(spark, folder).where(inside)).select(
        "customer_id", "customer_name", "orders", F.array_join("texts", "\n").alias("statement"))


def value_scores(lines: DataFrame, day: dt.date) -> DataFrame:
    """Every customer's days since the last order, orders and sales up to ``day``, each with a score from 1 to 5.

    A score is 1 plus the whole part of five times the share of customers who are strictly worse.
    All three measures are ranked in one distributed sort of their distinct values.
    """
    known = lines.where((F.col("order_date") <= F.lit(day)) & F.col("customer_id").isNotNull()).dropDuplicates(["row_id"])
    shared_dir(lines.sparkSession)
    customers = known.groupBy("customer_id").agg(
        F.datediff(F.lit(day), F.max("order_date")).alias("days_since"), F.count_distinct("order_id").alias("orders"),
        F.sum("sales").cast("decimal(28,4)").alias("sales")).checkpoint()
    n = customers.count()
    # Higher is better in each; the numbers keep the measures apart in the common ranking.
    measures = {"recency_score": -F.col("days_since"), "frequency_score": F.col("orders"), "sales_score": F.col("sales")}
    long = customers.select("customer_id", F.posexplode(F.array(*(m.cast("double") for m in measures.values()))).alias("measure", "value"))
    worse = F.col("__start") - F.col("measure") * n
    scores = ranked_values(long, "value", ["measure"]).select("measure", F.col("__v").alias("value"), (1 + F.floor(5 * worse / F.lit(n))).cast("int").alias("score"))
    wide = long.join(scores, ["measure", "value"]).groupBy("customer_id").agg(
        *(F.max(F.when(F.col("measure") == i, F.col("score"))).alias(name) for i, name in enumerate(measures)))
    return customers.join(wide, "customer_id").select("customer_id", "days_since", "orders", "sales", *measures)


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all customers at the end of 2019, to pick customers for a campaign."""
    return value_scores(_lines(spark, folder), dt.date(2019, 12, 31))


CUSTOMER_VALUE_SCORES_SQL = """
WITH c AS (SELECT customer_id, datediff('day', max(order_date), DATE '2019-12-31')::INT AS days_since, count(DISTINCT order_id) AS orders,
                  sum(sales) AS sales
           FROM (SELECT DISTINCT ON (row_id) * FROM order_lines) WHERE order_date <= DATE '2019-12-31' AND customer_id IS NOT NULL GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS sales_score
FROM c
"""


def assortment_change(spark: SparkSession, folder: str, before: int = 2018, after: int = 2019) -> DataFrame:
    """Products new, dropped or kept between two years, with both years' figures side by side."""
    def year(n: int) -> DataFrame:
        inside = (F.col("order_date") >= F.lit(dt.date(n, 1, 1))) & (F.col("order_date") < F.lit(dt.date(n + 1, 1, 1)))
        return (_lines(spark, folder).where(inside & F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.sum("sales").alias(f"sales_{n}"), F.sum("quantity").alias(f"quantity_{n}"),
                     F.count_distinct("order_id").alias(f"orders_{n}")))

    old, new = f"orders_{before}", f"orders_{after}"
    state = F.when(F.col(old).isNull(), "new").when(F.col(new).isNull(), "dropped").otherwise("kept")
    change = F.coalesce(f"sales_{after}", F.lit(0)) - F.coalesce(f"sales_{before}", F.lit(0))
    return year(before).join(year(after), "product_id", "full").select(
        "product_id", state.alias("state"), *(F.col(f"sales_{n}").cast("double").alias(f"sales_{n}") for n in (before, after)),
        f"quantity_{before}", f"quantity_{after}", old, new, change.cast("double").alias("sales_change"))


ASSORTMENT_CHANGE_SQL = """
WITH y AS (SELECT product_id, year(order_date) AS y, sum(sales) AS s, sum(quantity)::BIGINT AS q, count(DISTINCT order_id) AS o
           FROM order_lines WHERE year(order_date) IN (2018, 2019) AND product_id IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT * FROM y WHERE y = 2018), b AS (SELECT * FROM y WHERE y = 2019)
SELECT coalesce(a.product_id, b.product_id) AS product_id,
       CASE WHEN a.o IS NULL THEN 'new' WHEN b.o IS NULL THEN 'dropped' ELSE 'kept' END AS state,
       a.s::DOUBLE AS sales_2018, b.s::DOUBLE AS sales_2019, a.q AS quantity_2018, b.q AS quantity_2019, a.o AS orders_2018, b.o AS orders_2019,
       (coalesce(b.s, 0) - coalesce(a.s, 0))::DOUBLE AS sales_change
FROM a FULL JOIN b ON a.product_id = b.product_id
"""
