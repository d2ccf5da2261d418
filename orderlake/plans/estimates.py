"""Approximate reports: distinct customers, price quantiles and heavy customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import sketches
from orderlake.plans.batch import silver_from_root

HEAVY_SHARE = 0.01


def approx_distinct_customers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per product."""
    return sketches.approx_distinct_by(silver_from_root(spark, root), "product_name", "customer_id", "n_customers_approx")


def approx_price_quantiles_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of counted prices per product."""
    return sketches.approx_price_quantiles(silver_from_root(spark, root))


def approx_heavy_customers(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Customers placing more than ``share`` of all orders with a known customer."""
    s = silver_from_root(spark, root).select("customer_id")
    return sketches.heavy_hitters(s, "customer_id", share).select(
        F.col("customer_id").cast("int"), F.col("est_rows").cast("long")
    )
