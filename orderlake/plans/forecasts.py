"""Forecasts for planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.forecast import forecast, landed_before
from orderlake.plans.products import listed_products
from orderlake.plans.records import records
from orderlake.session import run_dir

ORIGIN = dt.date(2026, 6, 24)


def demand_forecast(spark: SparkSession, root: str, origin: dt.date = ORIGIN) -> DataFrame:
    """Expected orders of each catalog product on each of the seven days from ``origin``.

    Only lines landed before ``origin`` count, so a forecast for a past day is the one that
    could have been made then.
    """
    orders = records(spark, root).where("order_uuid is not null and created_at is not null")
    by_name = landed_before(orders, origin, "product_name")
    path = run_dir(spark, "demand_forecast")
    by_name.write.parquet(f"{path}/names")
    by_name = spark.read.parquet(f"{path}/names")
    listed = listed_products(spark, root, by_name.select("product_name").distinct())
    by_name.join(listed, "product_name").groupBy("product_id", "age", "delay").agg(F.sum("n").alias("n")).write.parquet(f"{path}/products")
    return forecast(spark.read.parquet(f"{path}/products"), origin, "product_id")
