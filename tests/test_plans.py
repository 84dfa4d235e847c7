"""Plan checks: native jobs stay in the JVM, and period filters reach the Parquet scan."""

import contextlib
import io

import pytest

from tessera.plans import calls, contacts, cycle_time, orders, retail_kpis

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

NATIVE = [retail_kpis.kpi_overview_flat, retail_kpis.kpi_yoy_flat, retail_kpis.kpi_top_customers_flat,
          retail_kpis.kpi_returns_flat, calls.calls_by_type_zip, calls.calls_delay_quantiles_approx,
          calls.profile_describe_grouped, contacts.contacts_clean, contacts.phone_normalize, orders.order_rule_checks,
          orders.first_order_per_customer, orders.region_month_grid, cycle_time.issue_property_intervals,
          cycle_time.issue_status_durations, orders.correlation_matrix]


def plan_of(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", NATIVE, ids=[q.__name__ for q in NATIVE])
def test_no_python_in_native_jobs(spark, small, query):
    plan = plan_of(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_period_filter_reaches_scan(spark, small):
    plan = plan_of(retail_kpis.kpi_overview_flat(spark, small))
    assert "GreaterThanOrEqual(order_date,2019-11-01)" in plan and "LessThan(order_date,2019-12-01)" in plan


def test_report_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(retail_kpis.kpi_state_profit_flat(spark, small))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "product_name" not in schema and "state" in schema


def test_year_over_year_scans_once(spark, small):
    plan = plan_of(retail_kpis.kpi_yoy_flat(spark, small))
    assert plan.count("Scan parquet") == 2  # the tree line and its detail block: one scan


def test_star_period_reads_one_month(spark, small):
    plan = plan_of(retail_kpis.kpi_category_star(spark, small))
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert any("order_month" in line and "= 201911" in line for line in filters)
