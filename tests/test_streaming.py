"""Stream ingest: message parsing, exactly-once restarts, and batch-split independence."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.plans import streams
from orderlake.sources.messages import envelope_stream
from orderlake.streaming import aggregates as sagg
from orderlake.streaming import ingest
from orderlake.streaming.state import read_latest, start_update_log
from tests.helpers import utc

MESSAGES = [
    ('{"order_id":"s1","product_name":"lamp","price":512.25,"quantity":2,"timestamp":"2026-04-01 09:00:00"}',
     ("s1", "lamp", 512.25, 2, "2026-04-01 09:00:00")),
    ('{"order_id":"s2","product_name":"bàn","price":600,"extra":true}', ("s2", "bàn", 600.0, None, None)),
    ('{"order_id":"s3","price":"12.5","quantity":2}', ("s3", None, None, 2, None)),
    ('{"order_id":"s4","price":1.5,"quantity":2.5,"timestamp":"soon"}', ("s4", None, 1.5, None, "soon")),
    ('{"order_id":123,"Price":1.5,"quantity":3000000000}', ("123", None, None, None, None)),
    ('[{"order_id":"s6"}]', (None, None, None, None, None)),
    ("junk", (None, None, None, None, None)),
    ("", (None, None, None, None, None)),
    (None, (None, None, None, None, None)),
]


def _envelope(spark, values, topic="orders", start_offset=0, partition=0):
    rows = [
        (None, v.encode("utf-8") if isinstance(v, str) else v, topic, partition, start_offset + i, utc(2026, 4, 1, 2, 0, i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_every_message_gives_one_row(spark):
    env = _envelope(spark, [m[0] for m in MESSAGES]).unionByName(_envelope(spark, ['{"order_id":"dlq"}'], topic="orders.dlq"))
    got = ingest.orders_from_messages(env, keep=["offset"]).orderBy("offset").collect()
    assert [tuple(r)[1:] for r in got] == [m[1] for m in MESSAGES]


def test_bad_message_reasons(spark):
    env = _envelope(spark, [m[0] for m in MESSAGES] + ['{"product_name":"x","price":1}', '{"order_id":"p","price":"1"}'])
    got = {r.offset: r.reason for r in streams.bad_messages(env).collect()}
    assert got == {2: "no_price", 4: "no_price", 5: "not_object", 6: "not_object", 7: "not_object", 8: "tombstone",
                   9: "no_order_id", 10: "no_price"}


def _land(spark, folder, values, start):
    _envelope(spark, values, start_offset=start).write.mode("append").parquet(folder)


def _run(spark, landing, sink, ck):
    ingest.run_to_end(ingest.stream_to_silver(spark, envelope_stream(spark, landing), sink, ck))


def test_restart_exactly_once_and_guard(spark):
    base = tempfile.mkdtemp(prefix="orderlake-restart-")
    landing, sink, ck = f"{base}/landing", f"{base}/sink", f"{base}/ck"
    msg = '{"order_id":"o%d","price":1.0}'
    _land(spark, landing, [msg % 1, msg % 2], 0)
    _run(spark, landing, sink, ck)
    assert ingest.read_sink(spark, sink).count() == 2
    _land(spark, landing, [msg % 3], 2)
    _run(spark, landing, sink, ck)
    assert ingest.read_sink(spark, sink).count() == 3
    _run(spark, landing, sink, ck)
    assert ingest.read_sink(spark, sink).count() == 3
    # A crash after the files of the last batch were written but before its commit.
    last = sorted(p for p in glob.glob(f"{ck}/commits/*") if os.path.basename(p).isdigit())[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _run(spark, landing, sink, ck)
    assert ingest.read_sink(spark, sink).count() == 3
    _land(spark, landing, [msg % 4], 3)
    with pytest.raises(ingest.CheckpointMismatchError):
        _run(spark, landing, sink, f"{base}/new_ck")
    _run(spark, landing, sink, ck)
    assert sorted(r.order_id for r in ingest.read_sink(spark, sink).collect()) == ["o1", "o2", "o3", "o4"]


def test_stream_aggregates_do_not_depend_on_batch_split(spark):
    base = tempfile.mkdtemp(prefix="orderlake-split-")
    values = [
        '{"order_id":"a","product_name":"lamp","price":1.005,"quantity":2,"timestamp":"2026-04-01 09:10:00"}',
        '{"order_id":"a","product_name":"lamp","price":1.005,"quantity":2,"timestamp":"2026-04-01 09:10:00"}',
        '{"order_id":"b","product_name":"desk","price":2.5,"timestamp":"2026-04-01 10:59:59"}',
        '{"order_id":"c","product_name":"lamp","price":3.1,"quantity":1,"timestamp":"2026-03-30 08:00:00"}',
        '{"order_id":"d","price":4.0,"quantity":5,"timestamp":"bad"}',
        None,
    ]
    for i, v in enumerate(values):  # one file per message, one file per micro-batch
        _land(spark, f"{base}/landing", [v], i)
    src = envelope_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    orders = ingest.orders_from_messages(src)
    ingest.run_to_end(start_update_log(sagg.revenue_by_product(orders), f"{base}/log", f"{base}/ck", ["product_name"]))
    latest = read_latest(spark, f"{base}/log", ["product_name"], ["product_name", "cents", "n_messages", "total_quantity"])
    got = {r.product_name: (r.total_revenue, r.n_messages, r.total_quantity) for r in sagg.finish_revenue(latest).collect()}
    assert got == {"lamp": (5.12, 3, 5), "desk": (2.5, 1, None), None: (4.0, 2, 5)}
    assert len(glob.glob(f"{base}/log/updates/batch_id=*")) >= 6  # one micro-batch per landed file at least

    ingest.run_to_end(start_update_log(sagg.windowed_revenue(ingest.orders_from_messages(envelope_stream(spark, f"{base}/landing", 1))), f"{base}/wlog", f"{base}/wck", ["window_start", "product_name"]))
    w = read_latest(spark, f"{base}/wlog", ["window_start", "product_name"], ["window_start", "product_name", "cents", "n_messages"])
    got_w = sorted((r.product_name, r.n_messages, float(r.cents)) for r in w.collect())
    assert got_w == [("desk", 1, 2.5), ("lamp", 1, 3.1), ("lamp", 2, 2.02)]

    deduped = sagg.dedup_orders(ingest.orders_from_messages(envelope_stream(spark, f"{base}/landing", 1)))
    ingest.run_to_end(start_update_log(deduped, f"{base}/dlog", f"{base}/dck", ["order_id"]))
    cols = ["order_id", "product_name", "price", "quantity", "timestamp"]
    rows = read_latest(spark, f"{base}/dlog", ["order_id"], cols).collect()
    assert sorted(r.order_id for r in rows) == ["a", "b", "c", "d"]
    assert [tuple(r) for r in rows if r.order_id == "a"] == [("a", "lamp", 1.005, 2, "2026-04-01 09:10:00")]
    # A restart that replays the same messages on a new landing copy adds no row for a seen id.
    _land(spark, f"{base}/landing", [values[0]], 100)
    again = sagg.dedup_orders(ingest.orders_from_messages(envelope_stream(spark, f"{base}/landing", 1)))
    ingest.run_to_end(start_update_log(again, f"{base}/dlog", f"{base}/dck", ["order_id"]))
    assert read_latest(spark, f"{base}/dlog", ["order_id"], cols).count() == 4


def test_json_landing_appends_and_round_trips(spark):
    base = tempfile.mkdtemp(prefix="orderlake-landing-")
    env = _envelope(spark, [m[0] for m in MESSAGES])
    rows = ingest.orders_from_messages(env)
    streams.json_landing(rows, f"{base}/bronze")
    back = streams.read_landed_json(spark, f"{base}/bronze")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    streams.json_landing(rows, f"{base}/bronze")
    assert streams.read_landed_json(spark, f"{base}/bronze").count() == 2 * len(MESSAGES)
    assert all(p.endswith(".json") for p in glob.glob(f"{base}/bronze/part-*"))


def test_encode_json_parses_back(spark):
    env = _envelope(spark, [m[0] for m in MESSAGES])
    rows = ingest.orders_from_messages(env, keep=["offset"])
    published = rows.select("offset", streams.publish_messages(rows.drop("offset")).columns and F.lit(1).alias("x"))
    encoded = rows.select("offset", F.to_json(F.struct("order_id", "product_name", "price", "quantity", "timestamp")).alias("j"))
    back = encoded.select("offset", ingest.parse_payload(F.col("j")).alias("d")).select("offset", "d.*")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert published.count() == len(MESSAGES)
    all_null = [r.j for r in encoded.collect() if r.offset == 6][0]
    assert all_null == "{}"


def test_dedup_keeps_one_input_row_per_id(spark, sf001):
    out = streams.stream_dedup_orders(spark, sf001)
    rows = streams.stream_rows(spark, sf001).where(F.col("order_id").isNotNull())
    assert out.count() == rows.select("order_id").distinct().count()
    cols = ["order_id", "product_name", "price", "quantity", "timestamp"]
    cond = [out[c].eqNullSafe(rows[c]) for c in cols]
    matched = out.join(rows, cond, "left_semi").count()
    assert matched == out.count()


def test_compaction_swaps_atomically_and_stream_keeps_appending(spark):
    from orderlake.streaming.maintenance import CompactedSink

    base = tempfile.mkdtemp(prefix="orderlake-compact-")
    landing, sink, ck = f"{base}/landing", f"{base}/sink", f"{base}/ck"
    msg = '{"order_id":"o%d","price":1.0}'
    for i in range(4):  # four micro-batches, four small files
        _land(spark, landing, [msg % i], i)
        ingest.run_to_end(ingest.stream_to_silver(spark, envelope_stream(spark, landing, 1), sink, ck))
    view = CompactedSink(spark, sink, f"{base}/compacted")
    before = sorted(r.order_id for r in view.read().collect())
    view.compact()
    after = sorted(r.order_id for r in view.read().collect())
    assert before == after == ["o0", "o1", "o2", "o3"]
    assert len(spark.read.parquet(f"{base}/compacted/v000000/segment").inputFiles()) == 1
    _land(spark, landing, [msg % 4], 4)
    ingest.run_to_end(ingest.stream_to_silver(spark, envelope_stream(spark, landing, 1), sink, ck))
    assert sorted(r.order_id for r in view.read().collect()) == ["o0", "o1", "o2", "o3", "o4"]
    # A reader opens the large file and the one sink file written since.
    opened = sorted(f.removeprefix(f"file://{base}/").split("/part-")[0] for f in view.read().inputFiles())
    assert opened == ["compacted/v000000/segment", "sink"]
    view.compact()
    assert view.compact() == view.current_version() == 1
    assert sorted(r.order_id for r in view.read().collect()) == ["o0", "o1", "o2", "o3", "o4"]
    # The second compaction wrote only the row the stream added after the first.
    assert spark.read.parquet(f"{base}/compacted/v000001/segment").count() == 1


def test_quarantine_and_silver_hold_every_message_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="orderlake-quarantine-")
    from orderlake.sources.messages import message_stream, message_table, subscribe

    silver, quarantine = streams.start_quarantine_split(
        spark, message_stream(spark, sf001), f"{base}/silver", f"{base}/quarantine", base
    )
    n_orders = subscribe(message_table(spark, sf001)).count()
    assert silver.count() + quarantine.count() == n_orders
    assert quarantine.select("partition", "offset").distinct().count() == quarantine.count()
    assert silver.where(F.col("order_id").isNull() | F.col("price").isNull()).count() == 0


def test_stream_jobs_read_folder_tables_and_empty_topics(spark):
    base = tempfile.mkdtemp(prefix="orderlake-folder-")
    env = _envelope(spark, [m[0] for m in MESSAGES])
    env.repartition(3).write.parquet(f"{base}/order_messages.parquet")  # a table stored as a folder of parts
    assert streams.stream_to_silver_table(spark, base).count() == len(MESSAGES)
    empty = tempfile.mkdtemp(prefix="orderlake-empty-")
    env.where("false").write.parquet(f"{empty}/order_messages.parquet")
    assert streams.stream_to_silver_table(spark, empty).count() == 0
    assert streams.stream_revenue_by_product(spark, empty).count() == 0


def test_only_one_standard_json_object_is_an_order(spark):
    """Deliberately malformed messages, made up for this test."""
    values = [
        b'{"order_id":"ok","price":1.5}', b"{'order_id':'a','price':1}", b'{"order_id":"a","price":1} x',
        b'{"order_id":"\xff","price":1}', b'{"order_id":"a","price":"NaN"}', b'{"order_id":"a","price":"Infinity"}', b"", None,
    ]
    reasons = {r.offset: r.reason for r in streams.bad_messages(_envelope(spark, values)).collect()}
    assert reasons == {1: "not_object", 2: "not_object", 3: "not_object", 4: "no_price", 5: "no_price", 6: "not_object", 7: "tombstone"}
    prices = {r.offset: r.price for r in ingest.orders_from_messages(_envelope(spark, values), keep=["offset"]).collect()}
    assert prices == {0: 1.5} | {i: None for i in range(1, 8)}


def test_new_checkpoint_over_an_old_update_log_is_refused(spark, tmp_path):
    _envelope(spark, [m[0] for m in MESSAGES]).write.parquet(f"{tmp_path}/landing")
    counts = sagg.product_message_counts(ingest.orders_from_messages(envelope_stream(spark, f"{tmp_path}/landing", 1)))
    ingest.run_to_end(start_update_log(counts, f"{tmp_path}/log", f"{tmp_path}/checkpoint", ["product_name"]))
    ingest.run_to_end(start_update_log(counts, f"{tmp_path}/log", f"{tmp_path}/checkpoint", ["product_name"]))
    with pytest.raises(ingest.CheckpointMismatchError):
        start_update_log(counts, f"{tmp_path}/log", f"{tmp_path}/new", ["product_name"])


def test_folded_update_log_is_read_from_its_latest_full_table(spark, tmp_path):
    landing, log = f"{tmp_path}/landing", f"{tmp_path}/log"
    columns = ["product_name", "n_messages"]
    for i in range(5):
        _land(spark, landing, ['{"order_id":"o%d","product_name":"%s","price":1.0}' % (i, "lamp" if i else "desk")], i)
        counts = sagg.product_message_counts(ingest.orders_from_messages(envelope_stream(spark, landing, 1)))
        ingest.run_to_end(start_update_log(counts, log, f"{tmp_path}/checkpoint", ["product_name"], fold_every=2))
        latest = read_latest(spark, log, ["product_name"], columns)
        assert {tuple(r) for r in latest.collect()} == {("desk", 1)} | ({("lamp", i)} if i else set())
    assert len(list((tmp_path / "log" / "full").glob("batch_id=*"))) >= 2
    # Updates before the latest full table play no part any more.
    first = f"{log}/updates/batch_id=000000000000"
    spark.createDataFrame([("ghost", 9)], "product_name string, n_messages long").write.mode("overwrite").parquet(first)
    assert {r.product_name for r in read_latest(spark, log, ["product_name"], columns).collect()} == {"desk", "lamp"}


def test_published_messages_hold_the_present_fields(spark):
    orders = spark.createDataFrame(
        [("a", 'say "hi"', 2.5, 3, "2026-04-01 00:00:00"), (None, "x", None, None, None), (None,) * 5],
        "order_id string, product_name string, price double, quantity int, timestamp string",
    )
    sent = [(r.key, bytes(r.value)) for r in streams.publish_messages(orders).collect()]
    assert sent == [
        (None, b'{"order_id":"a","product_name":"say \\"hi\\"","price":2.5,"quantity":3,"timestamp":"2026-04-01 00:00:00"}'),
        (None, b'{"product_name":"x"}'),
        (None, b"{}"),
    ]
