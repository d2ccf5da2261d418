"""Small input builders for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc
LANDED = dt.datetime(2026, 4, 2, 12, 0, tzinfo=UTC)


def lines_df(spark: SparkSession, bodies: list[str], key: str = "orders/export_20260402_t.json",
             landed: dt.datetime = LANDED) -> DataFrame:
    """A landing table of one object holding ``bodies`` as its lines."""
    return spark.createDataFrame([(key, landed, b) for b in bodies], "object_key string, landed_at timestamp, body string")


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def as_utc(value):
    """A collected timestamp as an aware UTC datetime (the session zone is UTC in tests)."""
    if value is None:
        return None
    return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
