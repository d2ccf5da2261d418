"""Silver lifecycle jobs over the sf0.001 tables and hand-written lines."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.plans import batch, lifecycle, records
from orderlake.session import run_dir
from orderlake.sources.bronze import read_landed_lines
from tests.helpers import lines_df, utc

SILVER_TYPED = ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]


def _multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_upsert_merge_equals_latest_state_and_is_idempotent(spark, sf0001):
    merged = lifecycle.silver_upsert_merge(spark, sf0001)
    latest = records.latest_order_state(spark, sf0001)
    cols = lifecycle.rec.LATEST_COLUMNS
    assert _multiset(merged, cols) == _multiset(latest, cols)
    assert merged.select("order_uuid").distinct().count() == merged.count()

    base = tempfile.mkdtemp(prefix="orderlake-merge-")
    table = lifecycle.VersionedTable(spark, f"{base}/keyed")
    recs = records.records(spark, sf0001)
    cutoff = lifecycle.MERGE_CUTOFF
    table.commit(lifecycle.rec.latest_records(recs.where(F.col("landed_at") < F.lit(cutoff))).select(*lifecycle.KEYED_COLUMNS))
    after = recs.where(F.col("landed_at") >= F.lit(cutoff))
    table.commit(lifecycle.merge_latest(table.read(), after))
    once = _multiset(table.read(), cols)
    table.commit(lifecycle.merge_latest(table.read(), after))
    assert _multiset(table.read(), cols) == once
    assert table.current_version() == 2


def test_latest_state_prefers_final_status_on_ties(spark):
    same_time = utc(2026, 5, 1)
    rows = [
        ("orders/a.json", same_time, '{"order_id":"x","status":"PENDING","price":1}'),
        ("orders/a.json", same_time, '{"order_id":"x","status":" completed ","price":2}'),
        ("orders/b.json", utc(2026, 4, 1), '{"order_id":"y","status":"CANCELLED","price":3}'),
        ("orders/c.json", utc(2026, 4, 2), '{"order_id":"y","status":"PENDING","price":4}'),
    ]
    lines = spark.createDataFrame(rows, "object_key string, landed_at timestamp, body string")
    from orderlake.operators.projections import typed_records
    from orderlake.sources.bronze import json_records

    recs = typed_records(json_records(lines), records.KEEP)
    got = {r.order_uuid: r.price for r in lifecycle.rec.latest_order_state(recs).collect()}
    assert got == {"x": 2.0, "y": 4.0}
    trans = {r.order_uuid: (r.statuses, r.n_records, r.final_status) for r in lifecycle.rec.status_transitions(recs).collect()}
    assert trans == {"x": (["COMPLETED", "PENDING"], 2, "COMPLETED"), "y": (["CANCELLED", "PENDING"], 2, "PENDING")}


def test_incremental_load_equals_full_load(spark, sf0001):
    inc = lifecycle.incremental_bronze_to_silver(spark, sf0001, runs=4)
    full = batch.silver_from_root(spark, sf0001)
    assert _multiset(inc, SILVER_TYPED) == _multiset(full, SILVER_TYPED)
    assert inc.select("processed_at").distinct().count() >= 2


def test_delete_customer_is_complete_and_idempotent(spark, sf0001):
    after = lifecycle.delete_customer_orders(spark, sf0001, 7311)
    full = batch.silver_from_root(spark, sf0001)
    assert after.where(F.col("customer_id") == 7311).count() == 0
    kept = full.where(F.col("customer_id").isNull() | (F.col("customer_id") != 7311))
    assert _multiset(after, SILVER_TYPED) == _multiset(kept, SILVER_TYPED)
    base = tempfile.mkdtemp(prefix="orderlake-delete-")
    table = lifecycle.VersionedTable(spark, f"{base}/silver")
    table.commit(after)
    again = lifecycle.delete_customer(spark, table, f"{base}/gold", 7311)
    assert _multiset(again, SILVER_TYPED) == _multiset(after, SILVER_TYPED)
    gold = spark.read.parquet(f"{base}/gold")
    assert gold.agg(F.sum("total_orders")).first()[0] == after.where(F.col("order_uuid").isNotNull()).count()


def test_silver_as_of_uses_landing_time(spark, sf0001):
    as_of = lifecycle.silver_as_of(spark, sf0001)
    lines = read_landed_lines(spark, sf0001).where(F.col("landed_at") <= F.lit(lifecycle.AS_OF))
    assert as_of.count() == batch.silver_rows(lines).count()
    assert 0 < as_of.count() < batch.silver_from_root(spark, sf0001).count()


def test_full_refresh_refuses_empty_bronze_and_keeps_tables(spark):
    base = tempfile.mkdtemp(prefix="orderlake-refresh-")
    good = lines_df(spark, ['{"order_id":"a","product_name":"lamp","price":1.5}'])
    gold = batch.full_refresh(spark, good, f"{base}/silver", f"{base}/gold")
    assert [tuple(r) for r in gold.collect()] == [("lamp", 1.5, 1)]
    empty = lines_df(spark, ['{"order_id":"b"}'], key="orders/archive/2026-04/x.json")
    with pytest.raises(batch.EmptyBronzeError):
        batch.full_refresh(spark, empty, f"{base}/silver", f"{base}/gold")
    assert spark.read.parquet(f"{base}/gold").count() == 1
    assert spark.read.parquet(f"{base}/silver").count() == 1


def test_overwrite_twice_keeps_second_write(spark, sf0001):
    out = batch.parquet_overwrite_table(spark, sf0001)
    assert out.count() == batch.silver_from_root(spark, sf0001).count()
    assert out.select("processed_at").distinct().count() == 1


def test_quarantine_partitions_every_record(spark, sf0001):
    quarantine = records.bronze_quarantine(spark, sf0001)
    recs = records.records(spark, sf0001)
    reasons = recs.select(lifecycle.rec.quarantine_reason().alias("r"))
    assert quarantine.count() == reasons.where(F.col("r").isNotNull()).count()
    assert set(r.reason for r in quarantine.collect()) <= {"not_object", "no_order_id", "bad_price", "bad_created_at"}


def test_incremental_ignores_an_attempt_with_another_bound(spark, sf0001):
    base = tempfile.mkdtemp(prefix="orderlake-inc-")
    lines = read_landed_lines(spark, sf0001)
    us = sorted(r[0] for r in lines.select(F.unix_micros("landed_at")).distinct().collect())
    loader = lifecycle.IncrementalLoader(spark, f"{base}/silver", f"{base}/ck")
    loader.write_run(lines, us[len(us) // 3])  # interrupted before its commit
    loader.run(lines, us[len(us) // 2])  # the retry takes a later bound
    loader.run(lines, us[-1])
    full = batch.silver_from_root(spark, sf0001)
    assert _multiset(loader.read(), SILVER_TYPED) == _multiset(full, SILVER_TYPED)


def test_objects_that_appear_late_are_loaded(spark):
    """Objects found after a run with a landing time at or before its bound still reach Silver."""
    base = run_dir(spark, "late-objects")
    body = '{"order_id":"%s","customer_id":1,"product_name":"p","price":1.0,"status":"PENDING","created_at":"2026-04-01 10:00:00"}'
    landed = dt.datetime(2026, 4, 2, 12, tzinfo=dt.timezone.utc)
    rows = [("orders/a.json", landed, body % "a"), ("orders/same-time.json", landed, body % "b"),
            ("orders/older.json", landed - dt.timedelta(days=3), body % "c")]
    schema = "object_key string, landed_at timestamp, body string"
    loader = lifecycle.IncrementalLoader(spark, f"{base}/silver", f"{base}/ck")
    upper = int(landed.timestamp() * 1_000_000)
    loader.run(spark.createDataFrame(rows[:1], schema), upper)
    loader.run(spark.createDataFrame(rows, schema), upper)
    loader.run(spark.createDataFrame(rows, schema), upper)
    assert loader.read().count() == 3


def test_no_file_holds_an_erased_customer(spark, tmp_path):
    bodies = ['{"order_id":"a","customer_id":1,"price":2}', '{"order_id":"b","customer_id":2,"price":3}', '{"order_id":"c"}']
    table = lifecycle.VersionedTable(spark, str(tmp_path / "silver"))
    table.commit(batch.silver_rows(lines_df(spark, bodies)))
    left = lifecycle.delete_customer(spark, table, str(tmp_path / "gold"), 1)
    assert sorted(r.order_uuid for r in left.collect()) == ["b", "c"]
    stored = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").schema(left.schema)
    folders = [str(p) for p in (tmp_path / "silver").glob("v*")]
    assert len(folders) == 2
    assert sorted(r.order_uuid for r in stored.parquet(*folders).collect()) == ["b", "c"]
