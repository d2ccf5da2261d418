"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["landed_orders", "order_messages", "product_catalog"]


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def cell(x):
    """A comparable form of one value: NULL-likes to None, numbers to 9 digits, times to UTC text."""
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, (np.ndarray, list, tuple)):
        return tuple(cell(v) for v in x)
    if isinstance(x, (bytes, bytearray)):
        return bytes(x)
    if isinstance(x, (np.integer,)):
        return int(x)
    if isinstance(x, (float, np.floating)):
        x = float(x)
        if math.isnan(x):
            return None
        if x.is_integer() and abs(x) < 2**53:
            return int(x)
        return float(f"{x:.9g}")
    if isinstance(x, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(x)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(x, (np.bool_,)):
        return bool(x)
    return x


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(cell(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, duck_df: pd.DataFrame, ordered: bool = False) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a, b = rows(left), rows(duck_df)
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
