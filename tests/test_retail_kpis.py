from decimal import Decimal as D

import pytest

from tessera.plans import retail_kpis as k
from tests.sqlcheck import duck, same_rows

CASES = [
    (k.kpi_overview_flat, k.KPI_OVERVIEW_FLAT_SQL),
    (k.kpi_yoy_flat, k.KPI_YOY_FLAT_SQL),
    (k.kpi_monthly_flat, k.KPI_MONTHLY_FLAT_SQL),
    (k.kpi_state_profit_flat, k.KPI_STATE_PROFIT_FLAT_SQL),
    (k.kpi_top_customers_flat, k.KPI_TOP_CUSTOMERS_FLAT_SQL),
    (k.kpi_category_flat, k.KPI_CATEGORY_FLAT_SQL),
    (k.kpi_returns_flat, k.KPI_RETURNS_FLAT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_flat_reports_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert same_rows(query(spark, folder), duck(folder, sql))


def test_yoy_sign_and_nulls(spark):
    import datetime as dt
    from decimal import Decimal
    rows = [("A", "O1", dt.date(2018, 1, 5), Decimal("200"), Decimal("-50"), Decimal("0.1")),
            ("A", "O2", dt.date(2019, 1, 5), Decimal("250"), Decimal("25"), Decimal("0.2"))]
    df = spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, sales decimal(18,4), profit decimal(18,4), discount decimal(4,2)")
    for c in ("state", "segment", "customer_name", "category", "subcategory"):
        df = df.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit("x"))
    out = {r["year"]: r for r in k.year_over_year(k.flat_report_lines(df)).collect()}
    assert out[2018]["total_sales_yoy"] is None
    assert out[2019]["total_sales_yoy"] == 25.0
    assert out[2019]["total_profit_yoy"] == -150.0


def test_empty_month_overview(spark, small):
    r = k.kpi_overview_flat(spark, small, 1990, 1).collect()
    assert len(r) == 1 and r[0]["total_customers"] == 0 and r[0]["total_sales"] is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_customers_approx_within_bounds(spark, request, which):
    from pyspark.sql import functions as F
    from tessera.tables import read_table
    folder = request.getfixturevalue(which)
    exact = (read_table(spark, folder, "order_lines").filter(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
             .agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("order_id").alias("o")))
    rows = k.kpi_customers_approx(spark, folder).join(exact, ["year", "month"]).collect()
    errs = [(abs(r.approx_customers - r.c) / r.c, r.c) for r in rows] + [(abs(r.approx_orders - r.o) / r.o, r.o) for r in rows]
    assert all(e <= 0.02 for e, n in errs if n < 1000)
    assert sum(e <= 0.05 for e, _ in errs) >= 0.95 * len(errs)


def test_exact_ties_round_away_from_zero(spark):
    import datetime as dt
    from decimal import Decimal
    from pyspark.sql import functions as F
    # Two lines with discounts 0.09 and 0.20: the mean is exactly 0.145, which binary floating point holds as 0.14499...
    rows = [("C1", "O1", dt.date(2019, 11, 3), Decimal("100"), Decimal("14.5"), Decimal("0.09")),
            ("C2", "O2", dt.date(2019, 11, 4), Decimal("100"), Decimal("14.5"), Decimal("0.20"))]
    df = spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, sales decimal(18,4), profit decimal(18,4), discount decimal(4,2)")
    for c in ("state", "segment", "customer_name", "category", "subcategory"):
        df = df.withColumn(c, F.lit("x"))
    r = k.overview(k.flat_report_lines(df, 2019, 11)).first()
    assert r.avg_discount == 0.15 and r.profit_ratio == 0.15 and r.total_sales == 200.0


def test_yoy_counts_a_month_without_any_customer_or_order(spark):
    lines = spark.createDataFrame([(2018, 1, None, None, D(5)), (2018, 2, "A", "O1", D(7)), (2018, 2, "A", None, D(1)), (2018, 2, None, "O1", D(1))],
                                  "year int, month int, customer_key string, order_id string, sales decimal(18,4)")
    lines = lines.selectExpr("*", "sales as profit", "cast(0.1 as decimal(4,2)) as discount")
    found = [(r["month"], r["total_sales"], r["total_customers"], r["total_orders"]) for r in k.year_over_year(lines).collect()]
    assert found == [(1, 5, 0, 0), (2, 9, 1, 1)]
