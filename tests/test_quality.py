"""Quality views of the landing on small hand-built objects, odd lines included."""

from __future__ import annotations

import datetime as dt

from orderlake.operators import quality
from orderlake.operators.projections import typed_fields
from orderlake.sources.bronze import json_records

T0 = dt.datetime(2026, 4, 1, 12, 0)


def _lines(spark, rows):
    return spark.createDataFrame([(k, T0, b) for k, b in rows], "object_key string, landed_at timestamp, body string")


ROWS = [
    ("orders/export_a.json", '{"order_id":"a","customer_id":"x1","price":"N/A","created_at":"soon","coupon":"SAVE5"}'),
    ("orders/export_a.json", "\ufeff" + '{"order_id":"b","price":1.5,"Price":2,"created_at":"2026-04-01"}\r'),
    ("orders/export_a.json", "   "),
    ("orders/export_a.json", ""),
    ("orders/export_a.json", '{"order_id":'),
    ("orders/export_a.json", '[{"order_id":"c","channel":"web"},{"order_id":"d","channel":"app","coupon":null}]'),
    ("orders/export_a.json", "order_id,price"),
    ("orders/export_a.json", "[1,2]"),
    ("orders/order_b.json.tmp", '{"order_id":"e"}'),
    ("orders/order_b.json.tmp", "null"),
]


def test_object_stats(spark):
    got = {r.object_key: tuple(r)[1:] for r in quality.object_stats(_lines(spark, ROWS)).collect()}
    assert got == {
        "orders/export_a.json": (True, T0, 8, 2, 2),
        "orders/order_b.json.tmp": (False, T0, 2, 0, 1),
    }


def test_unknown_fields(spark):
    lines = _lines(spark, [r for r in ROWS if r[0].endswith(".json")])
    got = {r.field_name: r.n_objects for r in quality.unknown_fields(lines).collect()}
    assert got == {"coupon": 2, "Price": 1, "channel": 2}


def test_quality_report(spark):
    lines = _lines(spark, [r for r in ROWS if r[0].endswith(".json")])
    recs = json_records(lines)
    text = [recs[n].alias(f"t_{n}") for n in ["order_id", "customer_id", "product_name", "price", "status", "created_at"]]
    paired = recs.select(*text, *typed_fields(), "_corrupt_record")
    got = {r.column_name: tuple(r)[1:] for r in quality.quality_report(paired).collect()}
    # Records: a, b, truncated (corrupt), c, d, csv header (corrupt), two elements of [1,2].
    assert got["order_uuid"] == (8, 4, 0, 2)
    assert got["customer_id"] == (8, 8, 1, 2)
    assert got["price"] == (8, 7, 1, 2)
    assert got["created_at"] == (8, 7, 1, 2)
    assert got["product_name"] == (8, 8, 0, 2)
