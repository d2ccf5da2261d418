"""The audited refresh against reference SQL, hour by hour, with stops and releases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.plans import audit, reports
from orderlake.sources.bronze import read_landed_lines
from tests.compare import assert_same_rows, duckdb_frame

NOON = dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc)


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(audit.audited_refresh(spark, sf001), duckdb_frame(sf001, audit.AUDITED_REFRESH_SQL))


def test_runs_and_releases_add_up(spark, sf001, tmp_path):
    """Three runs, the second one also stopped before its log, then every batch released."""
    lines = read_landed_lines(spark, sf001)
    refresh = audit.AuditedRefresh(spark, str(tmp_path / "audit"))
    assert refresh.gold().count() == 0 and refresh.held_back().count() == 0
    refresh.run(lines, dt.datetime(2026, 5, 1, 10, 30, tzinfo=dt.timezone.utc))
    refresh.run(lines, dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    typed = spark.read.parquet(str(tmp_path / "audit/silver")).where("batch < '2026-05-01'").withColumn("batch", F.lit(NOON + dt.timedelta(days=80)))
    typed.drop("run").write.parquet(str(tmp_path / "audit/silver/run=stopped"))
    refresh.run(lines)
    refresh.run(lines)
    assert_same_rows(refresh.gold(), duckdb_frame(sf001, audit.AUDITED_REFRESH_SQL))
    assert refresh.silver().count() == refresh.log().where("accepted").agg(F.sum("records")).first()[0]
    for _ in range(2):
        refresh.release(refresh.log())
    assert refresh.held_back().count() == 0
    assert_same_rows(refresh.gold(), duckdb_frame(sf001, reports.GOLD_SQL))


def test_verdicts_at_the_limit(spark, tmp_path):
    """Made-up hours: exactly a tenth unusable, just above it, nothing but blank lines, and objects of another kind."""
    good, bad = '{"order_id": "a", "price": 2, "product_name": "p", "created_at": "2026-04-01 10:00:00"}', "broken"
    hours = [[good] * 9 + [bad], [good] * 8 + [bad], ["", " "], [good]]
    rows = [(f"orders/{h}.json" if h < 3 else "other/3.json", NOON + dt.timedelta(hours=h, minutes=59), body) for h, found in enumerate(hours) for body in found]
    refresh = audit.AuditedRefresh(spark, str(tmp_path))
    refresh.run(spark.createDataFrame(rows, "object_key string, landed_at timestamp, body string"))
    assert [(r.records, r.unusable, r.accepted) for r in refresh.log().orderBy("batch").collect()] == [(10, 1, True), (9, 1, False)]
    assert sorted((r.product_name or "", r.total_revenue or 0, r.total_orders) for r in refresh.gold().collect()) == [("", 0, 0), ("p", 18, 9)]
