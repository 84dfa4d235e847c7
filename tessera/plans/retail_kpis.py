"""Seven retail KPI reports, each computed from the flat order lines or from the star.

Every report is written once over a *report line* frame with the columns
year, month, customer_key, order_id, sales, profit, discount, state, segment,
customer_name, category, subcategory. ``flat_report_lines`` makes that frame
from the staging order lines and ``star_report_lines`` from the fact table
joined to its dimensions, so both forms share one definition.

Period filters are half-open date ranges on order_date (flat) or on the
calendar dimension (star), so they reach the Parquet scan or prune the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import round_away, rounded_ratio
from tessera.tables import read_table

MEASURES = ("total_sales", "total_profit", "total_customers", "sales_per_customer",
            "total_orders", "profit_per_order", "avg_discount", "profit_ratio")


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt


# ---------------------------------------------------------------- inputs

def flat_report_lines(lines: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Report lines from staging order lines; customers are keyed by customer_id."""
    if year is not None:
        lo, hi = month_bounds(year, month)
        lines = lines.filter((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))
    return lines.select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"),
        F.col("customer_id").alias("customer_key"), "order_id", "sales", "profit", "discount",
        "state", "segment", "customer_name", "category", "subcategory")


def star_report_lines(star: dict, year: int | None = None, month: int | None = None,
                      dims=("geo", "customers", "products")) -> DataFrame:
    """Report lines from the fact joined to the calendar and the dimensions in ``dims``.

    Customers are keyed by the fact's surrogate customer id. Fact rows without
    a calendar day drop out (inner join); other dimensions join left so a
    missing id gives null attributes rather than a lost line. A period filter
    also selects the fact's order-month partition, so other months are never read.
    """
    cal = star["calendar"].select(F.col("date_id").alias("order_date_id"), "year", "month")
    fact = star["sales"]
    if year is not None:
        cal = cal.filter((F.col("year") == year) & (F.col("month") == month))
        fact = fact.filter(F.col("order_month") == year * 100 + month)
    out = fact.join(F.broadcast(cal), "order_date_id")
    attrs = {"state": None, "customer_name": None, "segment": None, "category": None, "subcategory": None}
    if "geo" in dims:
        out = out.join(star["geo"].select(F.col("id").alias("geo_id"), "state"), "geo_id", "left")
        attrs["state"] = F.col("state")
    if "customers" in dims:
        out = out.join(star["customers"].select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")),
                       "customer_id", "left")
        attrs["customer_name"] = F.col("customer_name")
    if "products" in dims:
        out = out.join(star["products"].select(F.col("id").alias("product_id"), "segment", "category", "subcategory"),
                       "product_id", "left")
        for c in ("segment", "category", "subcategory"):
            attrs[c] = F.col(c)
    return out.select("year", "month", F.col("customer_id").alias("customer_key"), "order_id", "sales", "profit", "discount",
                      *[(e if e is not None else F.lit(None).cast("string")).alias(n) for n, e in attrs.items()])


# ---------------------------------------------------------------- reports

def _measure_sums():
    """Sums in exact integer units (sales and profit in 1e-4, discount in 1e-2) and the counts."""
    return [(F.sum("sales") * 10000).cast("decimal(38,0)").alias("su"), (F.sum("profit") * 10000).cast("decimal(38,0)").alias("pu"),
            F.count_distinct("customer_key").alias("c"), F.count_distinct("order_id").alias("o"),
            (F.sum("discount") * 100).cast("decimal(38,0)").alias("du"), F.count("discount").alias("n")]


def _monthly_sums(lines: DataFrame) -> DataFrame:
    """What ``_measure_sums`` gives, per month.

    Two distinct counts in one aggregation copy every row three times, so the lines are
    first summed per customer and order.
    """
    month = ["year", "month"]
    units = [(F.sum(name) * scale).cast("decimal(38,0)").alias(unit)
             for name, scale, unit in (("sales", 10000, "su"), ("profit", 10000, "pu"), ("discount", 100, "du"))]
    orders = (lines.filter(F.col("year").isNotNull()).groupBy(*month, "customer_key", "order_id")
              .agg(*units, F.count("discount").alias("n")))
    return orders.groupBy(*month).agg(*[F.sum(name).alias(name) for name in ("su", "pu", "du", "n")],
                                      F.count_distinct("customer_key").alias("c"), F.count_distinct("order_id").alias("o"))


def _measures(percent: bool):
    """The eight measures from the unit sums, each rounded half away from zero on its exact value."""
    share_places, share_scale = (3, 1) if percent else (2, 2)
    return [rounded_ratio("su", F.lit(10000), 0).alias("total_sales"),
            rounded_ratio("pu", F.lit(10000), 0).alias("total_profit"),
            F.col("c").alias("total_customers"),
            rounded_ratio("su", F.col("c") * 10000, 0).alias("sales_per_customer"),
            F.col("o").alias("total_orders"),
            rounded_ratio("pu", F.col("o") * 10000, 0).alias("profit_per_order"),
            rounded_ratio("du", F.col("n") * 100, share_places, share_scale).alias("avg_discount"),
            rounded_ratio("pu", "su", share_places, share_scale).alias("profit_ratio")]


def overview(lines: DataFrame) -> DataFrame:
    """Eight measures over all given lines, one row (counts 0 on no lines)."""
    return lines.agg(*_measure_sums()).select(*_measures(percent=False))


def year_over_year(lines: DataFrame) -> DataFrame:
    """Per month: eight measures and their change against the same month a year earlier.

    The prior year comes from a window over the monthly aggregate (one row per
    month, partitioned by calendar month, ordered by year, frame exactly one
    year back), so the lines are scanned once; a missing prior
    month leaves the frame empty and the change null. Changes of ratios are
    cross-multiplied into one exact fraction before rounding; the fractions
    are projected first so the rounding works on plain columns.
    """
    monthly = _monthly_sums(lines)
    prior = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    base = ["su", "pu", "c", "o", "du", "n"]
    m = monthly.select("year", "month", *base, *[F.max(b).over(prior).alias(f"{b}_p") for b in base])
    su, pu, c, o, du, n = (F.col(b) for b in base)
    sup, pup, cp, op, dup, np_ = (F.col(f"{b}_p") for b in base)
    # (numerator, denominator, guard) of each change; guards null a change whose measure is undefined.
    fractions = {
        "total_sales": (su - sup, sup, None),
        "total_profit": (pu - pup, pup, None),
        "total_customers": (c - cp, cp, None),
        "sales_per_customer": (su * cp - sup * c, sup * c, (c != 0) & (cp != 0)),
        "total_orders": (o - op, op, None),
        "profit_per_order": (pu * op - pup * o, pup * o, (o != 0) & (op != 0)),
        "avg_discount": (du * np_ - dup * n, dup * n, (n != 0) & (np_ != 0)),
        "profit_ratio": (pu * sup - pup * su, pup * su, (su != 0) & (sup != 0)),
    }
    projected = m.select("year", "month", *base, *[
        e for name, (num, den, guard) in fractions.items()
        for e in (num.cast("decimal(38,0)").alias(f"{name}__n"),
                  (den if guard is None else F.when(guard, den)).cast("decimal(38,0)").alias(f"{name}__d"))])
    out = [F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")]
    for value, name in zip(_measures(percent=True), MEASURES):
        out += [value, rounded_ratio(f"{name}__n", f"{name}__d", 3, 1).alias(f"{name}_yoy")]
    return projected.select(*out).orderBy("year", "month")


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Rounded sales and profit per month, in date order."""
    return (lines.filter(F.col("year").isNotNull()).groupBy("year", "month")
            .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"))
            .select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    round_away("s").alias("total_sales"), round_away("p").alias("total_profit"))
            .orderBy("year", "month"))


def state_profit(lines: DataFrame) -> DataFrame:
    """Rounded profit per state, most profitable first."""
    return (lines.groupBy("state").agg(round_away(F.sum("profit")).alias("total_profit"))
            .orderBy(F.desc_nulls_last("total_profit"), F.asc_nulls_last("state")))


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k most profitable customer names per segment (unrounded ranking, name breaks ties)."""
    groups = lines.groupBy("segment", "customer_name").agg(F.sum("profit").alias("p"))
    rank = Window.partitionBy("segment").orderBy(F.desc_nulls_last("p"), F.asc_nulls_last("customer_name"))
    return (groups.withColumn("rk", F.row_number().over(rank)).filter(F.col("rk") <= k)
            .select("segment", "customer_name", round_away("p").alias("total_profit"))
            .orderBy(F.asc_nulls_last("segment"), F.desc_nulls_last("total_profit"), F.asc_nulls_last("customer_name")))


def category_totals(lines: DataFrame) -> DataFrame:
    """Rounded sales and profit per (category, subcategory); category then sales descending."""
    return (lines.groupBy("category", "subcategory")
            .agg(round_away(F.sum("sales")).alias("total_sales"), round_away(F.sum("profit")).alias("total_profit"))
            .orderBy(F.asc_nulls_last("category"), F.desc_nulls_last("total_sales"), F.asc_nulls_last("subcategory")))


def returns_share(lines: DataFrame, returned_ids: DataFrame) -> DataFrame:
    """All-time sales, sales of returned orders and their share.

    Returned ids are made distinct before the join so a repeated listing
    cannot multiply a line. The id set grows with the data, so the join is
    left to the planner (broadcast when small, sort-merge otherwise).
    """
    ids = returned_ids.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("is_returned", F.lit(True))
    tagged = lines.select("order_id", "sales").join(ids, "order_id", "left")
    sums = tagged.agg((F.sum("sales") * 10000).cast("decimal(38,0)").alias("t"),
                      (F.sum(F.when(F.col("is_returned"), F.col("sales"))) * 10000).cast("decimal(38,0)").alias("r"))
    return sums.select(rounded_ratio("t", F.lit(10000), 0).alias("total_sales"),
                       rounded_ratio("r", F.lit(10000), 0).alias("returned_orders_sum"),
                       rounded_ratio("r", "t", 2).alias("share_of_returned_sales"))


# ---------------------------------------------------------------- flat queries

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def kpi_overview_flat(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Eight retail measures for one month from the flat order lines."""
    return overview(flat_report_lines(_lines(spark, folder), year, month))


def kpi_yoy_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures with year-over-year change from the flat order lines."""
    return year_over_year(flat_report_lines(_lines(spark, folder)))


def kpi_monthly_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per month from the flat order lines."""
    return monthly_totals(flat_report_lines(_lines(spark, folder)))


def kpi_state_profit_flat(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Profit per state for one month from the flat order lines."""
    return state_profit(flat_report_lines(_lines(spark, folder), year, month))


def kpi_top_customers_flat(spark: SparkSession, folder: str, year: int = 2019, month: int = 11, k: int = 5) -> DataFrame:
    """Top customer names per segment for one month from the flat order lines."""
    return top_customers(flat_report_lines(_lines(spark, folder), year, month), k)


def kpi_category_flat(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Sales and profit per subcategory for one month from the flat order lines."""
    return category_totals(flat_report_lines(_lines(spark, folder), year, month))


def kpi_returns_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales in returned orders from the flat order lines."""
    return returns_share(flat_report_lines(_lines(spark, folder)), read_table(spark, folder, "returned_orders"))


def kpi_customers_approx(spark: SparkSession, folder: str, precision: int = 14) -> DataFrame:
    """Approximate distinct customers and orders per month (HyperLogLog sketches).

    Each month keeps two fixed-size sketches instead of the sets of ids, in one
    scan. With 2^14 registers a sketch lists small sets exactly and is within about
    one percent for large ones.
    """
    lines = _lines(spark, folder).filter(F.col("order_date").isNotNull())

    def distinct(name):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(name, precision)), F.lit(0)).cast("long")

    return (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(distinct("customer_id").alias("approx_customers"), distinct("order_id").alias("approx_orders"))
            .orderBy("year", "month"))


# ---------------------------------------------------------------- star queries

def _star(spark: SparkSession, folder: str) -> dict:
    from tessera.plans.warehouse import star_for_folder
    return star_for_folder(spark, folder)


def kpi_overview_star(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Eight retail measures for one month from the star schema."""
    return overview(star_report_lines(_star(spark, folder), year, month, dims=()))


def kpi_yoy_star(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures with year-over-year change from the star schema."""
    return year_over_year(star_report_lines(_star(spark, folder), dims=()))


def kpi_monthly_star(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and profit per month from the star schema."""
    return monthly_totals(star_report_lines(_star(spark, folder), dims=()))


def kpi_state_profit_star(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Profit per state for one month through the geo and calendar dimensions."""
    return state_profit(star_report_lines(_star(spark, folder), year, month, dims=("geo",)))


def kpi_top_customers_star(spark: SparkSession, folder: str, year: int = 2019, month: int = 11, k: int = 5) -> DataFrame:
    """Top customer names per segment for one month from the star schema."""
    return top_customers(star_report_lines(_star(spark, folder), year, month, dims=("customers", "products")), k)


def kpi_category_star(spark: SparkSession, folder: str, year: int = 2019, month: int = 11) -> DataFrame:
    """Sales and profit per subcategory for one month from the star schema."""
    return category_totals(star_report_lines(_star(spark, folder), year, month, dims=("products",)))


def kpi_returns_star(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales in returned orders from the fact and the star's returns table."""
    star = _star(spark, folder)
    return returns_share(star_report_lines(star, dims=()), star["returns"])


REPORTS = {
    "overview": (kpi_overview_flat, kpi_overview_star),
    "yoy": (kpi_yoy_flat, kpi_yoy_star),
    "monthly": (kpi_monthly_flat, kpi_monthly_star),
    "state_profit": (kpi_state_profit_flat, kpi_state_profit_star),
    "top_customers": (kpi_top_customers_flat, kpi_top_customers_star),
    "category": (kpi_category_flat, kpi_category_star),
    "returns": (kpi_returns_flat, kpi_returns_star),
}


def multiset_difference(report: str, a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: row counts of a and b and the rows of either not matched in the other.

    Rows are compared on all columns with nulls equal, by grouping the union.
    """
    cols = a.columns
    both = a.withColumn("__side", F.lit(1)).unionByName(b.select(*cols).withColumn("__side", F.lit(-1)))
    per_row = both.groupBy(*cols).agg(F.sum(F.when(F.col("__side") == 1, 1).otherwise(0)).alias("fa"),
                                      F.sum(F.when(F.col("__side") == -1, 1).otherwise(0)).alias("fb"))
    return per_row.agg(F.lit(report).alias("report"), F.sum("fa").cast("long").alias("rows_flat"),
                       F.sum("fb").cast("long").alias("rows_star"),
                       F.sum(F.abs(F.col("fa") - F.col("fb"))).cast("long").alias("mismatched"))


def kpi_flat_star_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the seven reports, compare the flat and star forms as multisets of rows."""
    parts = [multiset_difference(name, flat(spark, folder), star(spark, folder)) for name, (flat, star) in REPORTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("report", F.coalesce("rows_flat", F.lit(0)).alias("rows_flat"),
                      F.coalesce("rows_star", F.lit(0)).alias("rows_star"),
                      F.coalesce("mismatched", F.lit(0)).alias("mismatched"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _rr(num: str, den: str, places: int, scale_out: int | None = None) -> str:
    """SQL for num / den rounded half away from zero, in exact integer arithmetic."""
    out = 10 ** (places if scale_out is None else scale_out)
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d}))) / {float(out)} + 0.0 END)")


_UNITS = """CAST(sum(sales) * 10000 AS HUGEINT) AS su, CAST(sum(profit) * 10000 AS HUGEINT) AS pu,
       count(DISTINCT {cust}) AS c, count(DISTINCT order_id) AS o,
       CAST(sum(discount) * 100 AS HUGEINT) AS du, count(discount) AS n"""


def _measures_sql(percent: bool, prefix: str = "") -> list[str]:
    p = prefix
    places, scale = (3, 1) if percent else (2, 2)
    return [f"{_rr(p + 'su', '10000', 0)} AS total_sales", f"{_rr(p + 'pu', '10000', 0)} AS total_profit",
            f"{p}c AS total_customers", f"{_rr(p + 'su', p + 'c * 10000', 0)} AS sales_per_customer",
            f"{p}o AS total_orders", f"{_rr(p + 'pu', p + 'o * 10000', 0)} AS profit_per_order",
            f"{_rr(p + 'du', p + 'n * 100', places, scale)} AS avg_discount",
            f"{_rr(p + 'pu', p + 'su', places, scale)} AS profit_ratio"]


KPI_OVERVIEW_FLAT_SQL = f"""
WITH m AS (SELECT {_UNITS.format(cust="customer_id")} FROM order_lines
           WHERE order_date >= DATE '2019-11-01' AND order_date < DATE '2019-12-01')
SELECT {", ".join(_measures_sql(False))} FROM m
"""


def _yoy_sql(cust: str) -> str:
    def chg(num, den, guard=None):
        r = _rr(num, den, 3, 1)
        return r if guard is None else f"CASE WHEN {guard} THEN {r} END"
    changes = [
        chg("c.su - p.su", "p.su"), chg("c.pu - p.pu", "p.pu"), chg("c.c - p.c", "p.c"),
        chg("c.su * p.c - p.su * c.c", "p.su * c.c", "c.c <> 0 AND p.c <> 0"),
        chg("c.o - p.o", "p.o"),
        chg("c.pu * p.o - p.pu * c.o", "p.pu * c.o", "c.o <> 0 AND p.o <> 0"),
        chg("c.du * p.n - p.du * c.n", "p.du * c.n", "c.n <> 0 AND p.n <> 0"),
        chg("c.pu * p.su - p.pu * c.su", "p.pu * c.su", "c.su <> 0 AND p.su <> 0"),
    ]
    cols = []
    for value, change, name in zip(_measures_sql(True, "c."), changes, MEASURES):
        cols += [value, f"{change} AS {name}_yoy"]
    return f"""
WITH m AS (SELECT year(order_date) AS year, month(order_date) AS month, {_UNITS.format(cust=cust)}
           FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(c.year AS INTEGER) AS year, CAST(c.month AS INTEGER) AS month, {", ".join(cols)}
FROM m c LEFT JOIN m p ON c.year = p.year + 1 AND c.month = p.month
ORDER BY 1, 2
"""


KPI_YOY_FLAT_SQL = _yoy_sql("customer_id")

KPI_MONTHLY_FLAT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       round(sum(sales)::DOUBLE) + 0.0 AS total_sales, round(sum(profit)::DOUBLE) + 0.0 AS total_profit
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

KPI_STATE_PROFIT_FLAT_SQL = """
SELECT state, round(sum(profit)::DOUBLE) + 0.0 AS total_profit
FROM order_lines
WHERE order_date >= DATE '2019-11-01' AND order_date < DATE '2019-12-01'
GROUP BY state ORDER BY total_profit DESC NULLS LAST, state
"""

KPI_TOP_CUSTOMERS_FLAT_SQL = """
WITH g AS (
  SELECT segment, customer_name, sum(profit) AS p,
         row_number() OVER (PARTITION BY segment ORDER BY sum(profit) DESC NULLS LAST, customer_name ASC NULLS LAST) AS rk
  FROM order_lines
  WHERE order_date >= DATE '2019-11-01' AND order_date < DATE '2019-12-01'
  GROUP BY segment, customer_name)
SELECT segment, customer_name, round(p::DOUBLE) + 0.0 AS total_profit FROM g WHERE rk <= 5
"""

KPI_CATEGORY_FLAT_SQL = """
SELECT category, subcategory, round(sum(sales)::DOUBLE) + 0.0 AS total_sales, round(sum(profit)::DOUBLE) + 0.0 AS total_profit
FROM order_lines
WHERE order_date >= DATE '2019-11-01' AND order_date < DATE '2019-12-01'
GROUP BY 1, 2 ORDER BY category NULLS LAST, total_sales DESC NULLS LAST
"""

KPI_RETURNS_FLAT_SQL = f"""
WITH r AS (SELECT DISTINCT order_id FROM returned_orders WHERE order_id IS NOT NULL),
     t AS (SELECT CAST(sum(l.sales) * 10000 AS HUGEINT) AS t,
                  CAST(sum(CASE WHEN r.order_id IS NOT NULL THEN l.sales END) * 10000 AS HUGEINT) AS r
           FROM order_lines l LEFT JOIN r ON l.order_id = r.order_id)
SELECT {_rr("t", "10000", 0)} AS total_sales, {_rr("r", "10000", 0)} AS returned_orders_sum,
       {_rr("r", "t", 2)} AS share_of_returned_sales
FROM t
"""

# Star forms: the star keys customers by (customer_id, customer_name) pair and
# drops lines outside the calendar (2000-01-01 to 2030-01-01); on tables whose
# dimension attributes are never null the other reports equal the flat ones.
KPI_OVERVIEW_STAR_SQL = KPI_OVERVIEW_FLAT_SQL.replace(
    "count(DISTINCT customer_id)", "count(DISTINCT (customer_id, customer_name))")
KPI_YOY_STAR_SQL = _yoy_sql("(customer_id, customer_name)")
KPI_MONTHLY_STAR_SQL = KPI_MONTHLY_FLAT_SQL
KPI_STATE_PROFIT_STAR_SQL = KPI_STATE_PROFIT_FLAT_SQL
KPI_TOP_CUSTOMERS_STAR_SQL = KPI_TOP_CUSTOMERS_FLAT_SQL
KPI_CATEGORY_STAR_SQL = KPI_CATEGORY_FLAT_SQL
KPI_RETURNS_STAR_SQL = KPI_RETURNS_FLAT_SQL
