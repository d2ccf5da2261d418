"""Incremental refresh, live Gold, listings in force, order history and customer comparisons."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlake.plans import batch, customers, listings, records, reports, streams
from orderlake.plans.refresh import IncrementalRefresh, incremental_refresh
from orderlake.sources.bronze import landed_lines_from_files, read_landed_lines
from orderlake.sources.messages import envelope_stream, message_table
from orderlake.sources.tables import read_catalog
from orderlake.streaming import aggregates, ingest
from orderlake.streaming.state import read_latest, start_update_log
from tests.compare import assert_same_rows, duckdb_frame, rows

CASES = [
    (incremental_refresh, reports.GOLD_SQL),
    (streams.stream_gold_by_product, streams.STREAM_GOLD_BY_PRODUCT_SQL),
    (listings.stream_orders_with_listing, listings.STREAM_ORDERS_WITH_LISTING_SQL),
    (records.order_state_history, records.ORDER_STATE_HISTORY_SQL),
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


def test_refresh_reads_each_object_once(spark, sf001, tmp_path):
    lines = read_landed_lines(spark, sf001)
    refresh = IncrementalRefresh(spark, str(tmp_path / "refresh"))
    assert refresh.gold().count() == 0
    late = F.pmod(F.xxhash64("object_key"), F.lit(5)) == 0
    assert refresh.run(lines.where(~late)) and refresh.write_silver(lines)  # stopped before Gold
    assert refresh.gold().agg(F.sum("total_orders")).first()[0] == refresh.silver().where("order_uuid is not null").count()
    again = IncrementalRefresh(spark, str(tmp_path / "refresh"))
    assert again.run(lines) and not again.run(lines)
    assert_same_rows(again.gold(), duckdb_frame(sf001, reports.GOLD_SQL))
    assert again.silver().count() == batch.silver_from_root(spark, sf001).count() and again.runs().count() == 2


def test_stream_results_do_not_depend_on_batches(spark, sf001, tmp_path):
    """Messages arrive in reverse, in three batches, with a restart after each."""
    for part in (2, 1, 0):
        path = str(tmp_path / "topic")
        message_table(spark, sf001).where(F.pmod(F.col("offset"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(path)
        stream = envelope_stream(spark, path)
        timed = ingest.orders_from_messages(stream.withColumn("log_time", F.col("timestamp")), keep=["partition", "offset", "log_time"])
        gold = aggregates.first_contributions(timed)
        keys = ["order_id", "nameless"]
        ingest.run_to_end(start_update_log(gold, str(tmp_path / "gold"), str(tmp_path / "gold-checkpoint"), keys))
        ingest.run_to_end(listings.start_orders_with_listing(
            spark, stream, read_catalog(spark, sf001), str(tmp_path / "listed"), str(tmp_path / "listed-checkpoint")))
    latest = read_latest(spark, str(tmp_path / "gold"), keys, gold.columns)
    assert_same_rows(aggregates.gold_of_contributions(latest), duckdb_frame(sf001, streams.STREAM_GOLD_BY_PRODUCT_SQL))
    assert_same_rows(spark.read.parquet(str(tmp_path / "listed")), duckdb_frame(sf001, listings.STREAM_ORDERS_WITH_LISTING_SQL))


def test_open_states_are_the_latest(spark, sf001):
    history = records.order_state_history(spark, sf001).where("valid_to is null").drop("valid_from", "valid_to")
    latest = records.latest_order_state(spark, sf001).drop("landed_at")
    assert rows(history.toPandas()) == rows(latest.toPandas())


def test_files_keep_every_byte(spark, tmp_path):
    bodies = {"my file+1%.json": "﻿{\"a\": 1}\r\n\n x \r\n\n", "b.json": "no line feed at the end", "é.json": "\n", "empty.json": "", "c.JSON": "no\n"}
    for name, text in bodies.items():
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, ns=(1_775_001_600_123_000_000,) * 2)
    found = landed_lines_from_files(spark, str(tmp_path)).withColumn("ms", F.unix_millis("landed_at")).collect()
    assert {r.ms for r in found} == {1_775_001_600_123}
    assert sorted((r.object_key, r.body) for r in found) == sorted(
        [("orders/my file+1%.json", b) for b in ("﻿{\"a\": 1}\r", "", " x \r", "")]
        + [("orders/b.json", "no line feed at the end"), ("orders/é.json", "")])


def test_numeric_ids_keep_their_written_form(spark):
    """Batch and stream give one text for one id, and nested values and prices stay as they are."""
    numbers = ["5.1", "5.10", "1e5", "-0", "-0.0", "12", "123456789012345678901234567890"]
    values = [f'{{"order_id": {n}, "price": 2.50, "quantity": 3, "product_name": {{"a": 1.50}}}}' for n in numbers] + ['{"order_id": "1.0 \\" 5.10"}']
    messages = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    found = messages.select("i", ingest.parse_order(F.col("text")).alias("o")).orderBy("i").select("o.*").collect()
    assert [r.order_id for r in found] == [*numbers, '1.0 " 5.10']
    assert {(r.price, r.quantity) for r in found[:-1]} == {(2.5, 3)} and {r.product_name for r in found[:-1]} == {'{"a":1.5}'}
    lines = messages.selectExpr("'orders/a.json' as object_key", "timestamp'2026-04-01' as landed_at", "text as body")
    assert sorted(r.order_uuid for r in batch.silver_rows(lines).collect()) == sorted(r.order_id for r in found)
