"""Each report against its reference SQL on DuckDB, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from orderlake.plans import records, reports
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("gold", reports.gold_rows, reports.GOLD_SQL, False),
    ("group_by_product", reports.group_by_product, reports.GROUP_BY_PRODUCT_SQL, False),
    ("sum_revenue", reports.sum_revenue, reports.SUM_REVENUE_SQL, False),
    ("count_orders", reports.count_orders, reports.COUNT_ORDERS_SQL, False),
    ("sort_revenue", reports.sort_revenue_report, reports.SORT_REVENUE_SQL, True),
    ("top_products", reports.top_products_report, reports.TOP_PRODUCTS_SQL, True),
    ("revenue_by_time", reports.revenue_by_time, reports.REVENUE_BY_TIME_SQL, False),
    ("revenue_by_hour", reports.revenue_by_hour, reports.REVENUE_BY_HOUR_SQL, False),
    ("revenue_by_month", reports.revenue_by_month, reports.REVENUE_BY_MONTH_SQL, False),
    ("revenue_by_product_day", reports.revenue_by_product_day, reports.REVENUE_BY_PRODUCT_DAY_SQL, False),
    ("revenue_by_status", reports.revenue_by_status, reports.REVENUE_BY_STATUS_SQL, False),
    ("revenue_by_product_status", reports.revenue_by_product_status, reports.REVENUE_BY_PRODUCT_STATUS_SQL, False),
    ("completed_revenue_by_product", reports.completed_revenue_by_product, reports.COMPLETED_REVENUE_BY_PRODUCT_SQL, False),
    ("cancellation_rate_by_product", reports.cancellation_rate_by_product, reports.CANCELLATION_RATE_BY_PRODUCT_SQL, False),
    ("average_order_value_by_product", reports.average_order_value_by_product, reports.AVERAGE_ORDER_VALUE_BY_PRODUCT_SQL, False),
    ("revenue_by_customer", reports.revenue_by_customer, reports.REVENUE_BY_CUSTOMER_SQL, False),
    ("top_customers", reports.top_customers_report, reports.TOP_CUSTOMERS_SQL, True),
    ("distinct_customers_by_product", reports.distinct_customers_by_product, reports.DISTINCT_CUSTOMERS_BY_PRODUCT_SQL, False),
    ("revenue_share_by_product", reports.revenue_share_by_product, reports.REVENUE_SHARE_BY_PRODUCT_SQL, False),
    ("cumulative_revenue_by_day", reports.cumulative_revenue_by_day, reports.CUMULATIVE_REVENUE_BY_DAY_SQL, False),
    ("revenue_change_day_over_day", reports.revenue_change_day_over_day, reports.REVENUE_CHANGE_DAY_OVER_DAY_SQL, False),
    ("top_products_by_day", reports.top_products_by_day, reports.TOP_PRODUCTS_BY_DAY_SQL, False),
    ("price_histogram", reports.price_histogram, reports.PRICE_HISTOGRAM_SQL, False),
    ("orders_by_hour_of_day", reports.orders_by_hour_of_day, reports.ORDERS_BY_HOUR_OF_DAY_SQL, False),
    ("customer_activity", reports.customer_activity, reports.CUSTOMER_ACTIVITY_SQL, False),
    ("customer_monthly_cohorts", reports.customer_monthly_cohorts, reports.CUSTOMER_MONTHLY_COHORTS_SQL, False),
    ("latest_order_state", records.latest_order_state, records.LATEST_ORDER_STATE_SQL, False),
    ("duplicate_orders_report", records.duplicate_orders_report, records.DUPLICATE_ORDERS_REPORT_SQL, False),
    ("late_orders_report", records.late_orders_report, records.LATE_ORDERS_REPORT_SQL, False),
    ("revenue_by_week", reports.revenue_by_week, reports.REVENUE_BY_WEEK_SQL, False),
    ("customer_repeat_rate", reports.customer_repeat_rate, reports.CUSTOMER_REPEAT_RATE_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duckdb_frame(sf001, sql), ordered=ordered)
