"""Stream jobs against reference SQL on DuckDB, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from orderlake.plans import streams
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("stream_to_silver", streams.stream_to_silver_table, streams.STREAM_ROWS_SQL, False),
    ("stream_append", streams.stream_append_table, streams.STREAM_APPEND_SQL, False),
    ("flatten_struct", streams.flatten_struct_table, streams.FLATTEN_STRUCT_SQL, False),
    ("kafka_source", streams.kafka_source_table, streams.KAFKA_SOURCE_SQL, False),
    ("stream_parquet_sink", streams.stream_parquet_sink_table, streams.STREAM_PARQUET_SINK_SQL, False),
    ("stream_bad_messages", streams.stream_bad_messages, streams.STREAM_BAD_MESSAGES_SQL, False),
    ("stream_quarantine", streams.stream_quarantine, streams.STREAM_QUARANTINE_SQL, False),
    ("stream_partition_offsets", streams.stream_partition_offsets, streams.STREAM_PARTITION_OFFSETS_SQL, False),
    ("stream_ingest_rate", streams.stream_ingest_rate, streams.STREAM_INGEST_RATE_SQL, False),
    ("stream_top_products", streams.stream_top_products, streams.STREAM_TOP_PRODUCTS_SQL, True),
    ("stream_revenue_by_product", streams.stream_revenue_by_product, streams.STREAM_REVENUE_BY_PRODUCT_SQL, False),
    ("json_landing", streams.json_landing_table, streams.STREAM_ROWS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql, ordered):
    assert_same_rows(query(spark, sf001), duckdb_frame(sf001, sql), ordered=ordered)
