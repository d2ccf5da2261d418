"""Record, quality, product, field and unified reports against reference SQL on DuckDB (sf0.01)."""

from __future__ import annotations

import pytest

from orderlake.plans import fields, products, records, streams
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("order_status_transitions", records.order_status_transitions, records.ORDER_STATUS_TRANSITIONS_SQL),
    ("bronze_quality_report", records.bronze_quality_report, records.BRONZE_QUALITY_REPORT_SQL),
    ("bronze_object_stats", records.bronze_object_stats, records.BRONZE_OBJECT_STATS_SQL),
    ("unknown_fields_report", records.unknown_fields_report, records.UNKNOWN_FIELDS_REPORT_SQL),
    ("normalized_product_revenue", products.normalized_product_revenue, products.NORMALIZED_PRODUCT_REVENUE_SQL),
    ("unknown_products", products.unknown_products, products.UNKNOWN_PRODUCTS_SQL),
    ("revenue_by_category", products.revenue_by_category, products.REVENUE_BY_CATEGORY_SQL),
    ("cast_timestamp", fields.cast_timestamp_table, fields.CAST_TIMESTAMP_SQL),
    ("format_timestamp", fields.format_timestamp_table, fields.FORMAT_TIMESTAMP_SQL),
    ("round_price", fields.round_price_table, fields.ROUND_PRICE_SQL),
    ("stream_windowed_revenue", streams.stream_windowed_revenue, streams.STREAM_WINDOWED_REVENUE_SQL),
    ("stream_late_events", streams.stream_late_events, streams.STREAM_LATE_EVENTS_SQL),
    ("stream_event_lag", streams.stream_event_lag, streams.STREAM_EVENT_LAG_SQL),
    ("unified_orders", streams.unified_orders, streams.UNIFIED_ORDERS_SQL),
    ("unified_revenue_by_product", streams.unified_revenue_by_product, streams.UNIFIED_REVENUE_BY_PRODUCT_SQL),
    ("stream_sink_audit", streams.stream_sink_audit, streams.STREAM_SINK_AUDIT_SQL),
    ("bronze_quarantine", records.bronze_quarantine, records.BRONZE_QUARANTINE_SQL),
    ("parquet_scan", products.catalog_table, products.CATALOG_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same_rows(query(spark, sf001), duckdb_frame(sf001, sql))
