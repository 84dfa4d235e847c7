"""Every job that has reference SQL must give the same rows as DuckDB does on the same tables."""

import pytest

from tessera.plans import baskets, calls, contacts, customers, cycle_time, orders, retail_kpis, spelling, warehouse
from tests.sqlcheck import duck, same_rows

CASES = [
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (customers.customer_value_scores, customers.CUSTOMER_VALUE_SCORES_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (customers.assortment_change, customers.ASSORTMENT_CHANGE_SQL),
    (spelling.calls_unify_spelling, spelling.CALLS_UNIFY_SPELLING_SQL),
    (retail_kpis.kpi_overview_star, retail_kpis.KPI_OVERVIEW_STAR_SQL),
    (retail_kpis.kpi_yoy_star, retail_kpis.KPI_YOY_STAR_SQL),
    (retail_kpis.kpi_monthly_star, retail_kpis.KPI_MONTHLY_STAR_SQL),
    (retail_kpis.kpi_state_profit_star, retail_kpis.KPI_STATE_PROFIT_STAR_SQL),
    (retail_kpis.kpi_top_customers_star, retail_kpis.KPI_TOP_CUSTOMERS_STAR_SQL),
    (retail_kpis.kpi_category_star, retail_kpis.KPI_CATEGORY_STAR_SQL),
    (retail_kpis.kpi_returns_star, retail_kpis.KPI_RETURNS_STAR_SQL),
    (warehouse.postal_code_repair_query, warehouse.POSTAL_CODE_REPAIR_SQL),
    (warehouse.geo_null_audit_query, warehouse.GEO_NULL_AUDIT_SQL),
    (warehouse.star_returns_query, warehouse.STAR_RETURNS_SQL),
    (warehouse.star_unmatched_lines, warehouse.STAR_UNMATCHED_LINES_SQL),
    (cycle_time.issue_change_events, cycle_time.ISSUE_CHANGE_EVENTS_SQL),
    (cycle_time.issue_status_entered, cycle_time.ISSUE_STATUS_ENTERED_SQL),
    (cycle_time.issue_status_left, cycle_time.ISSUE_STATUS_LEFT_SQL),
    (cycle_time.issue_select, cycle_time.ISSUE_SELECT_SQL),
    (cycle_time.issue_dev_window, cycle_time.ISSUE_DEV_WINDOW_SQL),
    (cycle_time.issue_property_intervals, cycle_time.ISSUE_PROPERTY_INTERVALS_SQL),
    (cycle_time.issue_time_in_status, cycle_time.ISSUE_TIME_IN_STATUS_SQL),
    (cycle_time.issue_forecast, cycle_time.ISSUE_FORECAST_SQL),
    (cycle_time.issue_blocked_time, cycle_time.ISSUE_BLOCKED_TIME_SQL),
    (cycle_time.issue_duedate_moves, cycle_time.ISSUE_DUEDATE_MOVES_SQL),
    (cycle_time.issue_duedate_error, cycle_time.ISSUE_DUEDATE_ERROR_SQL),
    (cycle_time.issue_status_durations, cycle_time.ISSUE_STATUS_DURATIONS_SQL),
    (calls.profile_info, calls.PROFILE_INFO_SQL),
    (calls.profile_cardinality, calls.PROFILE_CARDINALITY_SQL),
    (calls.delay_density, calls.DELAY_DENSITY_SQL),
    (contacts.drop_null_columns, contacts.DROP_NULL_COLUMNS_SQL),
    (calls.calls_type_count, calls.CALLS_TYPE_COUNT_SQL),
    (calls.calls_types, calls.CALLS_TYPES_SQL),
    (calls.calls_by_type_zip, calls.CALLS_BY_TYPE_ZIP_SQL),
    (calls.calls_by_neighborhood, calls.CALLS_BY_NEIGHBORHOOD_SQL),
    (calls.calls_delay_summary, calls.CALLS_DELAY_SUMMARY_SQL),
    (calls.calls_busiest_week, calls.CALLS_BUSIEST_WEEK_SQL),
    (calls.calls_slowest_neighborhoods, calls.CALLS_SLOWEST_NEIGHBORHOODS_SQL),
    (calls.call_date_parse_mixed, calls.CALL_DATE_PARSE_MIXED_SQL),
    (calls.day_of_month_audit, calls.DAY_OF_MONTH_AUDIT_SQL),
    (calls.calls_delay_backfill, calls.CALLS_DELAY_BACKFILL_SQL),
    (calls.call_type_value_counts, calls.CALL_TYPE_VALUE_COUNTS_SQL),
    (calls.profile_describe_grouped, calls.PROFILE_DESCRIBE_GROUPED_SQL),
    (calls.outliers_iqr, calls.OUTLIERS_IQR_SQL),
    (calls.delay_histogram, calls.DELAY_HISTOGRAM_SQL),
    (contacts.phone_normalize, contacts.PHONE_NORMALIZE_SQL),
    (contacts.address_split, contacts.ADDRESS_SPLIT_SQL),
    (contacts.flag_recode, contacts.FLAG_RECODE_SQL),
    (contacts.missing_to_blank, contacts.MISSING_TO_BLANK_SQL),
    (contacts.contacts_drop_duplicates, contacts.CONTACTS_DROP_DUPLICATES_SQL),
    (contacts.contacts_find_duplicates, contacts.CONTACTS_FIND_DUPLICATES_SQL),
    (contacts.drop_null_rows, contacts.DROP_NULL_ROWS_SQL),
    (contacts.string_length_audit, contacts.STRING_LENGTH_AUDIT_SQL),
    (contacts.contacts_clean, contacts.CONTACTS_CLEAN_SQL),
    (contacts.profile_null_counts, contacts.PROFILE_NULL_COUNTS_SQL),
    (contacts.profile_missing_percent, contacts.PROFILE_MISSING_PERCENT_SQL),
    (orders.order_rule_checks, orders.ORDER_RULE_CHECKS_SQL),
    (orders.customer_numbering, orders.CUSTOMER_NUMBERING_SQL),
    (orders.first_order_per_customer, orders.FIRST_ORDER_PER_CUSTOMER_SQL),
    (orders.best_line_per_segment, orders.BEST_LINE_PER_SEGMENT_SQL),
    (orders.top_sales_lines, orders.TOP_SALES_LINES_SQL),
    (orders.order_set_compare, orders.ORDER_SET_COMPARE_SQL),
    (orders.returns_without_orders, orders.RETURNS_WITHOUT_ORDERS_SQL),
    (orders.region_month_grid, orders.REGION_MONTH_GRID_SQL),
    (orders.ship_days_by_mode, orders.SHIP_DAYS_BY_MODE_SQL),
    (orders.profile_describe, orders.PROFILE_DESCRIBE_SQL),
    (orders.outliers_zscore, orders.OUTLIERS_ZSCORE_SQL),
    (orders.correlation_matrix, orders.CORRELATION_MATRIX_SQL),
    (orders.profit_boxplot, orders.PROFIT_BOXPLOT_SQL),
    (orders.discount_profit_regression, orders.DISCOUNT_PROFIT_REGRESSION_SQL),
    (orders.category_shares, orders.CATEGORY_SHARES_SQL),
    (orders.monthly_sales_lines, orders.MONTHLY_SALES_LINES_SQL),
    (orders.region_category_heatmap, orders.REGION_CATEGORY_HEATMAP_SQL),
    (orders.sales_minmax_scale, orders.SALES_MINMAX_SCALE_SQL),
    (orders.profit_centered, orders.PROFIT_CENTERED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert same_rows(query(spark, folder), duck(folder, sql))
