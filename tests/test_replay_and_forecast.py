"""Replay of dead letters, demand forecasts, active customers and corrections by late orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators.aggregates import active_by_day
from orderlake.operators.forecast import forecast, known_days, landed_before
from orderlake.plans import dead_letters, forecasts, records, reports
from orderlake.plans.reference_sql import PRODUCT_KEY, with_silver
from orderlake.schemas import ENVELOPE
from orderlake.sources.messages import envelope_stream, message_table
from orderlake.streaming import ingest
from orderlake.streaming.maintenance import CompactedSink
from tests.compare import assert_same_rows, duckdb_frame, rows

CASES = [
    (dead_letters.dead_letter_replay, dead_letters.DEAD_LETTER_REPLAY_SQL),
    (records.late_order_corrections, records.LATE_ORDER_CORRECTIONS_SQL),
    (reports.active_customers, reports.ACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duckdb_frame(sf001, sql))


def test_replay_beside_a_running_ingest(spark, sf001, tmp_path):
    """Half the topic, a replay, the other half on the same checkpoint, and two more replays."""
    sink, topic, messages = str(tmp_path / "sink"), str(tmp_path / "topic"), message_table(spark, sf001)

    def ingest_part(part: int) -> None:
        messages.where(F.col("offset") % 2 == part).coalesce(1).write.mode("append").parquet(topic)
        ingest.run_to_end(ingest.stream_to_silver(spark, envelope_stream(spark, topic), sink, str(tmp_path / "checkpoint")))

    ingest_part(0)
    before = ingest.read_sink(spark, sink).toPandas()
    dead_letters.replay(spark, messages, sink)
    added = dead_letters.replayed_letters(spark, sink).toPandas()
    assert len(added) and added.order_id.is_unique and not set(added.order_id) & set(before.order_id)
    both = sorted(map(repr, rows(before) + rows(added[before.columns])))
    assert sorted(map(repr, rows(ingest.read_silver(spark, sink).toPandas()))) == both
    ingest_part(1)
    silver = ingest.read_silver(spark, sink).count()
    assert silver == messages.where("topic = 'orders'").count() + len(added)
    for _ in range(2):
        dead_letters.replay(spark, messages, sink)
    assert ingest.read_silver(spark, sink).count() == silver
    compacted = CompactedSink(spark, sink, str(tmp_path / "compacted"))
    compacted.compact()
    assert compacted.read().count() == silver


def test_replay_of_odd_letters(spark, tmp_path):
    """Ties in log time, copies, ids that differ in case or white space, unusable letters and an empty Silver."""
    def letter(value, partition, offset, second=0, topic="orders.dlq"):
        return (None, value, topic, partition, offset, dt.datetime(2026, 4, 1, 0, 0, second), 0)

    made_up = [letter(b'{"order_id": "a", "price": 1}', 1, 5), letter(b'{"order_id": "a", "price": 2}', 0, 9), letter(b'{"order_id": "a", "price": 2}', 0, 9),
               letter(b'{"order_id": "A", "price": 3}', 0, 1, 9), letter(b'{"order_id": "a ", "price": 4}', 0, 2), letter(b'{"order_id": "b"}', 0, 3),
               letter(None, 0, 4), letter(b"[]", 0, 5), letter(b'{"order_id": "c", "price": 5}', 0, 6, topic="Orders.DLQ")]
    sink = str(tmp_path / "sink")
    dead_letters.replay(spark, spark.createDataFrame(made_up, ENVELOPE), sink)
    assert sorted((r.order_id, r.price, r.partition, r.offset) for r in dead_letters.replayed_letters(spark, sink).collect()) == [
        ("A", 3.0, 0, 1), ("a", 2.0, 0, 9), ("a ", 4.0, 0, 2)]
    dead_letters.replay(spark, spark.createDataFrame([], ENVELOPE), sink)
    assert ingest.read_silver(spark, sink).count() == 3


def test_active_customers_of_odd_days(spark):
    """Gaps as long as a span, repeats on one day and times before 1970."""
    days = {1: [-3, -3, 0, 7], 2: [0, 6, 40], 3: [29, 30, 59]}
    made_up = [(who, dt.datetime(1970, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=d)) for who, found in days.items() for d in found]
    spans = {"day": 1, "week": 7, "month": 30}
    found = active_by_day(spark.createDataFrame(made_up, "who int, at timestamp"), "who", "at", spans)
    found = {r.d: (r.day, r.week, r.month) for r in found.selectExpr("unix_seconds(period) div 86400 as d", "*").collect()}
    assert found == {d: tuple(sum(any(d - n < x <= d for x in own) for own in days.values()) for n in spans.values()) for d in {d for own in days.values() for d in own}}


def made_up_orders(spark, origin: dt.date):
    """Made-up orders of 60 days: product 1 sells 20 a day and twice that on every seventh day, product 2 started
    ten days ago with 10 a day, product 3 sold once, long ago. A fifth of all orders lands on the same day, the rest after 1 to 4 days."""
    start = dt.datetime.combine(origin, dt.time(), dt.timezone.utc)
    sold = [(1, age, 40 if age % 7 == 0 else 20) for age in range(-6, 61)] + [(2, age, 10) for age in range(-6, 11)]
    orders = [(p, start - dt.timedelta(days=age), start - dt.timedelta(days=age - i % 5)) for p, age, n in sold for i in range(n)]
    return spark.createDataFrame([*orders, (3, start - dt.timedelta(days=400), start - dt.timedelta(days=50))], "product int, created_at timestamp, landed_at timestamp")


def test_forecast_of_known_demand(spark):
    origin = dt.date(2026, 3, 2)
    counts = landed_before(made_up_orders(spark, origin), origin, "product").cache()
    shares = {r.age: r.share for r in known_days(counts, 60).collect()}
    assert [round(shares[a], 2) for a in (1, 2, 3, 4, 5, 60)] == [0.2, 0.4, 0.6, 0.8, 1, 1]
    found = {(r["product"], r.period.day - 2): r.expected_orders for r in forecast(counts, origin, "product").collect()}
    assert len(found) == 21 and all(v >= 0 for v in found.values())
    assert 30 < found[1, 0] < 42 and all(18 < found[1, d] < 24 for d in range(1, 7))
    assert all(8 < found[2, d] < 18 for d in range(7)) and all(found[3, d] < 1 for d in range(7))
    counts.unpersist()
    assert forecast(landed_before(made_up_orders(spark, origin).limit(0), origin, "product"), origin, "product").count() == 0


def test_forecast_beats_a_flat_one_when_days_are_incomplete(spark, sf001):
    orders = duckdb_frame(sf001, with_silver(
        f"""SELECT product_id, date_trunc('day', created_at) AS period, count(*) AS n,
  count(*) FILTER (WHERE landed_at < TIMESTAMPTZ '2026-06-24 00:00:00Z') AS known FROM (SELECT *, {PRODUCT_KEY} AS k FROM silver) s
JOIN (SELECT {PRODUCT_KEY} AS k, min(product_id) AS product_id FROM product_catalog GROUP BY 1) c ON s.k = c.k
WHERE order_uuid IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""))
    recent = orders[(orders.period >= "2026-05-27") & (orders.period < "2026-06-24")]
    flat = recent.groupby("product_id").known.sum() / 28
    found = forecasts.demand_forecast(spark, sf001).toPandas().merge(orders, "left", ["product_id", "period"]).fillna({"n": 0})
    assert len(found) == 7 * orders[orders.known > 0].product_id.nunique() and found.expected_orders.notna().all()
    error = ((found.expected_orders - found.n) ** 2).mean()
    assert error < ((found.product_id.map(flat).fillna(0) - found.n) ** 2).mean()
