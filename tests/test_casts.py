"""Casts and wire formats on the documented examples."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.functions.casts import cast_double, cast_int, cast_timestamp
from orderlake.functions.wire import format_timestamp, round_price
from orderlake.operators.aggregates import GRAINS, period_start, utc_hour_of_day
from tests.helpers import as_utc, utc


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_cast_int(spark):
    values = ["4821", "4821.7", "-4821.7", "1e3", " 42 ", "+7", "3000004821", "NaN", "abc", "", "1.5d", "2147483647", "-2147483648", "2147483648"]
    assert _apply(spark, cast_int, values) == [4821, 4821, -4821, 1000, 42, 7, None, None, None, None, None, 2147483647, -2147483648, None]


def test_cast_double(spark):
    values = ["12.5", "1e+16", " 7 ", "", "N/A", "abc", "1,299.00", "$45.10", "1.5d", "0x10", "Infinity", "-Infinity"]
    got = _apply(spark, cast_double, values)
    assert got[:10] == [12.5, 1e16, 7.0, None, None, None, None, None, None, None]
    assert got[10] == math.inf and got[11] == -math.inf
    assert math.isnan(_apply(spark, cast_double, ["NaN"])[0])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def test_cast_timestamp_is_zone_independent(spark, zone):
    values = [
        "2026-04-01T10:00:00+07:00", "2026-04-01 10:00:00", "2026-04-01", "2026-04-01T10:00:00Z",
        "2026-04-01 10:00:00.250", "2026-02-30 00:00:00", "2026-04-01 24:00:00", "1775037600", "01/04/2026 10:00", "soon",
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(cast_timestamp("v").cast("long").alias("s")).collect()]
        ms = [r[0] for r in df.select((cast_timestamp("v").cast("double") * 1000).cast("long")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expect = [utc(2026, 4, 1, 3), utc(2026, 4, 1, 10), utc(2026, 4, 1), utc(2026, 4, 1, 10)]
    assert got[:4] == [int(e.timestamp()) for e in expect]
    assert ms[4] == int(utc(2026, 4, 1, 10).timestamp() * 1000) + 250
    assert got[5:] == [None] * 5


def test_round_price_ties_to_even_on_decimal_form(spark):
    assert _apply(spark, round_price, [2.675, 2.665, 12.345, 10.0], "double") == [2.68, 2.66, 12.34, 10.0]


def test_format_timestamp_utc_wall_time(spark):
    df = spark.createDataFrame([(utc(2026, 4, 1, 3, 4, 5, 999000),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(format_timestamp("t")).first()[0] == "2026-04-01 03:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert as_utc(df.first()[0]) == utc(2026, 4, 1, 3, 4, 5, 999000)


def test_exponents_truncate_and_trailing_newlines_are_no_times(spark):
    df = spark.createDataFrame([("1.99999999e0", "2026-04-01 10:00:00\n"), ("4821.9999999e0", "2026-04-01\n")], "n string, t string")
    assert [tuple(r) for r in df.select(cast_int("n"), cast_timestamp("t")).collect()] == [(1, None), (4821, None)]


def test_utc_periods_and_texts_ignore_clock_changes_of_the_session(spark):
    """02:30 UTC on 2026-03-08 is a wall time that New York skips."""
    df = spark.sql("SELECT timestamp_seconds(1772937000) AS t")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(format_timestamp("t")).first()[0] == "2026-03-08 02:30:00"
        starts = {g: df.select(F.unix_seconds(period_start("t", g))).first()[0] for g in GRAINS}
        assert df.select(utc_hour_of_day("t")).first()[0] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = {"year": (1, 1), "quarter": (1, 1), "month": (3, 1), "week": (3, 2), "day": (3, 8), "hour": (3, 8, 2),
                "minute": (3, 8, 2, 30), "second": (3, 8, 2, 30)}
    assert starts == {g: int(dt.datetime(2026, *v, tzinfo=dt.timezone.utc).timestamp()) for g, v in expected.items()}
