"""Bronze parsing, typing and the batch report on hand-written lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators.aggregates import gold, revenue_by_time
from orderlake.operators.ranking import top_products
from orderlake.plans.batch import silver_rows
from orderlake.sources.bronze import json_records
from tests.helpers import as_utc, lines_df, utc

WELL_FORMED = [
    '{"order_id":"a1","customer_id":1001,"product_name":"lamp","price":100.10,"status":"COMPLETED","created_at":"2026-04-01 09:00:00"}',
    '{"order_id":"a2","customer_id":1002,"product_name":"lamp","price":200.20,"status":"CANCELLED","created_at":"2026-04-01 09:30:00"}',
    '{"order_id":"a3","customer_id":1001,"product_name":"desk","price":1500.00,"status":"PENDING","created_at":"2026-04-01 23:59:59"}',
    '{"order_id":"a3","customer_id":1001,"product_name":"desk","price":1500.00,"status":"PENDING","created_at":"2026-04-01 23:59:59"}',
    '{"order_id":"a4","customer_id":9999,"product_name":"chair","price":300.30,"status":"COMPLETED","created_at":"2026-04-02 00:00:00"}',
]

DIRTY = [
    '{"order_id":"b1","customer_id":"1003","product_name":"lamp","price":"12.5","status":"COMPLETED","created_at":"2026-04-01T10:00:00+07:00"}',
    '{"order_id":"b2","customer_id":12.7,"product_name":"lamp","price":10,"status":"unknown","created_at":"2026-04-01","extra":1}',
    '{"order_id":"b3","customer_id":3000000000,"product_name":"rug","price":"abc","status":"PENDING","created_at":"2026-02-30 00:00:00"}',
    '{"customer_id":1004,"product_name":"lamp","price":5.0}',
    '{"order_id":"b5","price":7.0}',
    '{"order_id":',
]


def _silver_tuples(df):
    cols = ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]
    return [tuple(as_utc(v) if c == "created_at" else v for c, v in zip(cols, r)) for r in df.select(*cols).collect()]


def test_well_formed_report_and_days(spark):
    silver = silver_rows(lines_df(spark, WELL_FORMED))
    report = [tuple(r) for r in top_products(gold(silver)).collect()]
    assert report == [("desk", 3000.0, 2), ("chair", 300.3, 1), ("lamp", 300.3, 2)]
    days = {as_utc(r.period): (r.total_revenue, r.total_orders) for r in revenue_by_time(silver).collect()}
    assert days == {utc(2026, 4, 1): (3300.3, 4), utc(2026, 4, 2): (300.3, 1)}


def test_dirty_batch_keeps_every_record(spark):
    silver = silver_rows(lines_df(spark, DIRTY))
    got = sorted(_silver_tuples(silver), key=repr)
    want = sorted(
        [
            ("b1", 1003, "lamp", 12.5, "COMPLETED", utc(2026, 4, 1, 3)),
            ("b2", 12, "lamp", 10.0, "unknown", utc(2026, 4, 1)),
            ("b3", None, "rug", None, "PENDING", None),
            (None, 1004, "lamp", 5.0, None, None),
            ("b5", None, None, 7.0, None, None),
            (None, None, None, None, None, None),
        ],
        key=repr,
    )
    assert got == want
    report = [tuple(r) for r in top_products(gold(silver)).collect()]
    assert report == [("lamp", 27.5, 2), (None, 7.0, 1), ("rug", None, 1)]


def test_json_lines_reader_rules(spark):
    bodies = [
        "",
        "   \t",
        "\ufeff" + '{"order_id":"bom"}',
        '{"order_id":"cr"}\r',
        '[{"order_id":"x1"},{"order_id":"x2","price":1}]',
        "[]",
        "[1,2]",
        "null",
        "{}",
        "<html><body>502 Bad Gateway</body></html>",
        '{"Price":5,"order_id":"case"}',
    ]
    recs = json_records(lines_df(spark, bodies)).select("order_id", "price", "_corrupt_record", "element").collect()
    got = sorted([tuple(r) for r in recs], key=repr)
    want = sorted(
        [
            ("bom", None, None, 0),
            ("cr", None, None, 0),
            ("x1", None, None, 0),
            ("x2", "1", None, 1),
            (None, None, None, 0),  # [1,2]: one record per element, neither an object
            (None, None, None, 1),
            (None, None, "null", 0),
            (None, None, None, 0),
            (None, None, "<html><body>502 Bad Gateway</body></html>", 0),
            ("case", None, None, 0),
        ],
        key=repr,
    )
    assert got == want


def test_numbers_keep_their_written_text(spark):
    bodies = ['{"order_id":"n","customer_id":4821.0,"price":1e+16}', '{"order_id":"m","customer_id":"42","price":"12.50"}']
    recs = json_records(lines_df(spark, bodies), exact_numbers=True).select("order_id", "customer_id", "price").collect()
    assert sorted(tuple(r) for r in recs) == [("m", "42", "12.50"), ("n", "4821.0", "1e+16")]


def test_only_orders_glob_objects_are_read(spark):
    from orderlake.sources.bronze import orders_glob_lines

    keys = [
        "orders/order_1_a.json",
        "orders/order_1_a.json.tmp",
        "orders/order_1_a.JSON",
        "orders/order_1_a.txt",
        "orders/archive/2026-04/order_1_a.json",
        "other/order_1_a.json",
    ]
    rows = [(k, dt.datetime(2026, 4, 1), '{"order_id":"x"}') for k in keys]
    lines = spark.createDataFrame(rows, "object_key string, landed_at timestamp, body string")
    assert [r.object_key for r in orders_glob_lines(lines).collect()] == ["orders/order_1_a.json"]


def test_processing_stamp_is_one_value(spark):
    silver = silver_rows(lines_df(spark, WELL_FORMED))
    assert silver.agg(F.countDistinct("processed_at")).first()[0] == 1


def test_unknown_grain_is_refused(spark):
    import pytest

    silver = silver_rows(lines_df(spark, WELL_FORMED))
    with pytest.raises(ValueError):
        revenue_by_time(silver, "fortnight")
    weeks = revenue_by_time(silver, "week").collect()
    assert [as_utc(r.period) for r in weeks] == [utc(2026, 3, 30)]  # Monday of that ISO week


def test_only_standard_json_is_an_order(spark):
    """Deliberately malformed lines, made up for this test, are kept as corrupt records."""
    corrupt = [
        "{'order_id':'a'}", '{"order_id":"a"} trailing', '{"order_id":"a","price":NaN}', '{"order_id":"a"}{"order_id":"b"}',
        '{"order_id":"a"},{"order_id":"b"}', '{"order_id":"a"}] }', '[{"order_id":"a"}] x', '{"order_id":01}',
    ]
    recs = json_records(lines_df(spark, corrupt), exact_numbers=True).collect()
    assert sorted(r._corrupt_record for r in recs) == sorted(corrupt)
    assert {r.order_id for r in recs} == {None}
    ids = json_records(lines_df(spark, ['{"order_id":5.10,"price":2.50}'])).collect()
    assert [(r.order_id, r.price) for r in ids] == [("5.10", "2.50")]


def test_array_elements_keep_type_and_written_numbers(spark):
    bodies = [
        r'["{\"order_id\":\"text\"}",{"order_id":5.10,"product_name":"7\" disc 1.50"},3]',
        '[{"order_id":"a","price":1},{"order_id":"b","price":2e+16,"status":[1.50,{"k":2}]}]',
    ]
    recs = json_records(lines_df(spark, bodies), exact_numbers=True)
    got = sorted([tuple(r) for r in recs.select("element", "order_id", "product_name", "price", "status", "_object").collect()], key=repr)
    assert got == sorted([
        (0, None, None, None, None, False), (1, "5.10", '7" disc 1.50', None, None, True), (2, None, None, None, None, False),
        (0, "a", None, "1", None, True), (1, "b", None, "2e+16", '[1.5,{"k":2}]', True),
    ], key=repr)


def test_files_and_landing_table_give_the_same_silver(spark, tmp_path):
    from orderlake.plans.batch import silver_from_json_files

    bodies = WELL_FORMED + DIRTY + ["", "[]", "[1,2]", '[{"order_id":"x"}]', "null"]
    (tmp_path / "order_1.json").write_text("\n".join(bodies[:6]))
    (tmp_path / "order_2.json").write_text("\n".join(bodies[6:]) + "\n")
    (tmp_path / "order_3.json.tmp").write_text(WELL_FORMED[0])
    from_files = _silver_tuples(silver_from_json_files(spark, str(tmp_path)))
    assert sorted(from_files, key=repr) == sorted(_silver_tuples(silver_rows(lines_df(spark, bodies))), key=repr)


def test_project_rename_keeps_six_columns_in_order(spark):
    from orderlake.operators.projections import project_rename

    row = spark.sql("select 'late' status, 'x' extra, 'id' order_id, '7' customer_id, 'lamp' product_name, '1.0' price, 'now' created_at")
    out = project_rename(row)
    assert out.columns == ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]
    assert tuple(out.first()) == ("id", "7", "lamp", "1.0", "late", "now")
