"""Order-line jobs: quality rules, numbering, first and best lines, set comparisons,
the region-by-month grid, and the statistical views of line measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.operators.numbering import ordered_ids
from tessera.operators.ordering import top_k
from tessera.tables import read_table

MEASURES = ("sales", "quantity", "discount", "profit")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def rule_checks(lines: DataFrame) -> DataFrame:
    """Rows breaking each data-quality rule; a null operand breaks no rule except the 'missing' ones."""
    rules = [
        ("ship_before_order", F.col("ship_date") < F.col("order_date")),
        ("missing_ship_date", F.col("ship_date").isNull()),
        ("discount_out_of_range", (F.col("discount") < 0) | (F.col("discount") > 1)),
        ("nonpositive_quantity", F.col("quantity") <= 0),
        ("nonpositive_sales", F.col("sales") <= 0),
        ("missing_postal_code", F.col("postal_code").isNull()),
        ("bad_postal_code", F.col("postal_code").isNotNull() & ~F.col("postal_code").rlike(r"^[0-9]{5}\z")),
        ("profit_above_sales", F.col("profit") > F.col("sales")),
    ]
    one = lines.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules])
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _ in rules]))
    return one.select(cells.alias("c"), "rows").select("c.rule", "c.violations", "rows")


def order_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines breaking each data-quality rule."""
    return rule_checks(_lines(spark, folder))


def customer_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers numbered 1..n in (customer_id, customer_name) order."""
    pairs = (_lines(spark, folder).filter(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
             .select("customer_id", "customer_name").distinct())
    return ordered_ids(pairs, ["customer_id", "customer_name"], "seq").select("seq", "customer_id", "customer_name")


def first_order_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first line by order date (then row id); undated lines come last."""
    order = F.struct(F.col("order_date").isNull(), "order_date", "row_id")
    return (_lines(spark, folder).filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.min_by(F.struct("row_id", "order_id", "order_date"), order).alias("f"))
            .select("customer_id", F.col("f.row_id").alias("first_row_id"), F.col("f.order_id").alias("first_order_id"),
                    F.col("f.order_date").alias("first_order_date")))


def best_line_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The most profitable line of each segment; the smaller row id wins a tie."""
    lines = _lines(spark, folder).filter(F.col("segment").isNotNull() & F.col("profit").isNotNull())
    return (lines.groupBy("segment").agg(F.max_by(F.struct("row_id", "order_id", "profit"), F.struct("profit", -F.col("row_id"))).alias("b"))
            .select("segment", "b.row_id", "b.order_id", "b.profit"))


def top_sales_lines(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n lines with the highest sales."""
    lines = _lines(spark, folder).filter(F.col("sales").isNotNull())
    return top_k(lines, n, [F.desc("sales"), F.asc("row_id")]).select("row_id", "order_id", "customer_id", "sales")


def order_set_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order ids of lines and returns with membership flags."""
    a = _lines(spark, folder).select("order_id", F.lit(True).alias("l"), F.lit(False).alias("r"))
    b = read_table(spark, folder, "returned_orders").select("order_id", F.lit(False).alias("l"), F.lit(True).alias("r"))
    return (a.unionByName(b).filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max("l").alias("in_lines"), F.max("r").alias("in_returns")))


def returns_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Returned order ids that match no order line."""
    r = read_table(spark, folder, "returned_orders").filter(F.col("order_id").isNotNull()).select("order_id").distinct()
    # Semi-join first: the returned ids are the build side, so the planner can
    # broadcast them when small instead of shuffling every order line; only
    # the matched ids (at most as many as returns) meet the anti-join.
    matched = _lines(spark, folder).select("order_id").join(r, "order_id", "left_semi").distinct()
    return r.join(matched, "order_id", "left_anti")


def region_month_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Sales for every region and every month between the first and last order date (0 when none)."""
    lines = _lines(spark, folder)
    dated = lines.filter(F.col("order_date").isNotNull())
    sums = (dated.filter(F.col("region").isNotNull())
            .groupBy("region", F.trunc("order_date", "month").alias("m")).agg(F.sum("sales").alias("s")))
    span = dated.agg(F.trunc(F.min("order_date"), "month").alias("lo"), F.trunc(F.max("order_date"), "month").alias("hi")).first()
    regions = lines.filter(F.col("region").isNotNull()).select("region").distinct()
    if span["lo"] is None:
        return regions.select("region", F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
                              F.lit(None).cast("double").alias("total_sales")).limit(0)
    months = F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]), F.expr("INTERVAL 1 MONTH")))
    grid = regions.select("region", months.alias("m"))
    return (grid.join(sums, ["region", "m"], "left")
            .select("region", F.year("m").alias("year"), F.month("m").alias("month"),
                    F.coalesce(F.col("s"), F.lit(0)).cast("double").alias("total_sales")))


def ship_days_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping lead time per order month and ship mode.

    lines: all lines of the month and mode; shipped: lines with a ship date;
    avg_ship_days and max_ship_days: days from order to shipment over shipped
    lines; shipped_before_order: lines whose ship date precedes the order date.
    """
    lines = _lines(spark, folder).filter(F.col("order_date").isNotNull())
    days = F.datediff("ship_date", "order_date")
    return (lines.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "ship_mode")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("ship_date").alias("shipped"),
                 F.avg(days).alias("avg_ship_days"), F.max(days).alias("max_ship_days"),
                 F.count_if(F.col("ship_date") < F.col("order_date")).alias("shipped_before_order")))


# ---------------------------------------------------------------- statistics of line measures

def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each line measure."""
    # One long (column_name, value) table: a single sort serves all four quartile sets.
    long = _lines(spark, folder).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in MEASURES])).alias("m")).select("m.*")
    return stats.describe(long, "value", ["column_name"])


def outliers_zscore(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    """Lines whose sales lie more than ``threshold`` population deviations from the mean."""
    return stats.zscore_outliers(_lines(spark, folder).select("row_id", "order_id", "sales"), "sales", threshold)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of line measures."""
    return stats.correlation_matrix(_lines(spark, folder), list(MEASURES))


def profit_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot figures of line profit per category."""
    return stats.boxplot(_lines(spark, folder), "profit", "category")


def discount_profit_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of profit on discount per category."""
    return stats.regression(_lines(spark, folder), "discount", "profit", "category")


def category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and total sales per category with share and stacked offset."""
    return stats.category_shares(_lines(spark, folder), "sales", "category")


def monthly_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line sales per month for each category."""
    lines = _lines(spark, folder).filter(F.col("order_date").isNotNull() & F.col("category").isNotNull() & F.col("sales").isNotNull())
    return (lines.groupBy(F.trunc("order_date", "month").alias("x"), F.col("category").alias("series"))
            .agg(F.avg(F.col("sales").cast("double")).alias("value")))


def region_category_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit for each (region, category) pair with lines."""
    lines = _lines(spark, folder).filter(F.col("region").isNotNull() & F.col("category").isNotNull())
    return lines.groupBy("region", "category").agg(F.sum("profit").cast("double").alias("total_profit"))


def sales_minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Line sales rescaled to [0, 1]."""
    return stats.minmax_scale(_lines(spark, folder).select("row_id", "sales"), "sales", "sales_scaled")


def sales_boxcox(spark: SparkSession, folder: str) -> DataFrame:
    """Box-Cox transform of positive line sales with the maximum-likelihood lambda."""
    lines = _lines(spark, folder).select("row_id", "sales")
    lam = stats.boxcox_lambda(lines, "sales")
    return stats.boxcox(lines, "sales", "sales_boxcox", lam).select("row_id", "sales", "lambda", "sales_boxcox")


def profit_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Line profit minus the mean profit."""
    return stats.center(_lines(spark, folder).select("row_id", "profit"), "profit", "profit_centered")


def sales_profit_density_2d(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Joint Gaussian kernel density of line sales and profit."""
    return stats.kde_2d(_lines(spark, folder), "sales", "profit", points)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_RULE_CHECKS_SQL = """
SELECT rule, violations, total_rows AS rows FROM (UNPIVOT (SELECT count_if(ship_date < order_date) AS ship_before_order, count_if(ship_date IS NULL) AS missing_ship_date,
    count_if(discount < 0 OR discount > 1) AS discount_out_of_range, count_if(quantity <= 0) AS nonpositive_quantity,
    count_if(sales <= 0) AS nonpositive_sales, count_if(postal_code IS NULL) AS missing_postal_code,
    count_if(postal_code IS NOT NULL AND NOT regexp_full_match(postal_code, '[0-9]{5}')) AS bad_postal_code,
    count_if(profit > sales) AS profit_above_sales, count(*) AS total_rows FROM order_lines)
ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule VALUE violations)
"""
CUSTOMER_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY customer_id, customer_name) AS seq, customer_id, customer_name
FROM (SELECT DISTINCT customer_id, customer_name FROM order_lines WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL)
"""
FIRST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_id, arg_min(row_id, (order_date IS NULL, order_date, row_id)) AS first_row_id,
       arg_min(order_id, (order_date IS NULL, order_date, row_id)) AS first_order_id,
       arg_min(order_date, (order_date IS NULL, order_date, row_id)) AS first_order_date
FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""
BEST_LINE_PER_SEGMENT_SQL = """
SELECT segment, row_id, order_id, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY profit DESC, row_id) AS rk
  FROM order_lines WHERE segment IS NOT NULL AND profit IS NOT NULL) WHERE rk = 1
"""
TOP_SALES_LINES_SQL = """
SELECT row_id, order_id, customer_id, sales FROM order_lines WHERE sales IS NOT NULL ORDER BY sales DESC, row_id LIMIT 10
"""
ORDER_SET_COMPARE_SQL = """
WITH a AS (SELECT DISTINCT order_id FROM order_lines WHERE order_id IS NOT NULL),
     b AS (SELECT DISTINCT order_id FROM returned_orders WHERE order_id IS NOT NULL)
SELECT coalesce(a.order_id, b.order_id) AS order_id, a.order_id IS NOT NULL AS in_lines, b.order_id IS NOT NULL AS in_returns
FROM a FULL JOIN b ON a.order_id = b.order_id
"""
RETURNS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT order_id FROM returned_orders r WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = r.order_id)
"""
REGION_MONTH_GRID_SQL = """
WITH r AS (SELECT DISTINCT region FROM order_lines WHERE region IS NOT NULL),
b AS (SELECT date_trunc('month', min(order_date)) AS lo, date_trunc('month', max(order_date)) AS hi FROM order_lines),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM b),
s AS (SELECT region, date_trunc('month', order_date) AS m, sum(sales) AS s FROM order_lines
      WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT r.region, CAST(year(m.m) AS INTEGER) AS year, CAST(month(m.m) AS INTEGER) AS month, CAST(coalesce(s.s, 0) AS DOUBLE) AS total_sales
FROM r, m LEFT JOIN s ON s.region = r.region AND s.m = m.m
"""
PROFILE_DESCRIBE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM order_lines""" for c in MEASURES)
OUTLIERS_ZSCORE_SQL = """
WITH s AS (SELECT avg(CAST(sales AS DOUBLE)) AS m, stddev_pop(CAST(sales AS DOUBLE)) AS sd FROM order_lines)
SELECT row_id, order_id, sales, (CAST(sales AS DOUBLE) - m) / sd AS z FROM order_lines, s
WHERE sales IS NOT NULL AND sd > 0 AND abs((CAST(sales AS DOUBLE) - m) / sd) > 2
"""
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
    f"AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
    f"sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS corr FROM order_lines"
    for a in MEASURES for b in MEASURES)
PROFIT_BOXPLOT_SQL = """
WITH v AS (SELECT category, CAST(profit AS DOUBLE) AS p FROM order_lines WHERE category IS NOT NULL AND profit IS NOT NULL),
q AS (SELECT category, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3 FROM v GROUP BY 1)
SELECT v.category, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1) AND p <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1) AND p <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count_if(p < q1 - 1.5 * (q3 - q1) OR p > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (category) GROUP BY 1
"""
DISCOUNT_PROFIT_REGRESSION_SQL = """
WITH v AS (SELECT category, CAST(discount AS DOUBLE) AS x, CAST(profit AS DOUBLE) AS y FROM order_lines
           WHERE category IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL)
SELECT category, count(*) AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_sxy(y, x) / regr_sxx(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN avg(y) - regr_sxy(y, x) / regr_sxx(y, x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) * regr_sxy(y, x) / (regr_sxx(y, x) * regr_syy(y, x)) END AS r2
FROM v GROUP BY 1
"""
CATEGORY_SHARES_SQL = """
WITH g AS (SELECT category, avg(CAST(sales AS DOUBLE)) AS mean_sales, sum(sales) AS t FROM order_lines
           WHERE category IS NOT NULL AND sales IS NOT NULL GROUP BY 1)
SELECT category, mean_sales, CAST(t AS DOUBLE) AS total_sales, CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) AS share,
       CAST(coalesce(sum(t) OVER (ORDER BY category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS offset
FROM g
"""
MONTHLY_SALES_LINES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS x, category AS series, avg(CAST(sales AS DOUBLE)) AS value
FROM order_lines WHERE order_date IS NOT NULL AND category IS NOT NULL AND sales IS NOT NULL GROUP BY 1, 2
"""
REGION_CATEGORY_HEATMAP_SQL = """
SELECT region, category, CAST(sum(profit) AS DOUBLE) AS total_profit FROM order_lines
WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""
SALES_MINMAX_SCALE_SQL = """
WITH s AS (SELECT min(CAST(sales AS DOUBLE)) AS mn, max(CAST(sales AS DOUBLE)) AS mx FROM order_lines)
SELECT row_id, sales, CASE WHEN mx > mn THEN (CAST(sales AS DOUBLE) - mn) / (mx - mn) END AS sales_scaled FROM order_lines, s
"""
PROFIT_CENTERED_SQL = """
WITH s AS (SELECT avg(CAST(profit AS DOUBLE)) AS m FROM order_lines)
SELECT row_id, profit, CAST(profit AS DOUBLE) - m AS profit_centered FROM order_lines, s
"""
SHIP_DAYS_BY_MODE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, ship_mode,
       count(*) AS lines, count(ship_date) AS shipped, avg(date_diff('day', order_date, ship_date)) AS avg_ship_days,
       CAST(max(date_diff('day', order_date, ship_date)) AS INTEGER) AS max_ship_days,
       count_if(ship_date < order_date) AS shipped_before_order
FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
"""
