"""Sorted reports and top-k cuts with a repeatable tie-break.

A top-k is ``orderBy(...).limit(n)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own best n rows and only those
reach the final merge, so nothing is fully sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP = 20


def revenue_order(name: str = "product_name") -> list:
    """Revenue descending with NULL last, then name ascending (binary order) with NULL last."""
    return [F.col("total_revenue").desc_nulls_last(), F.col(name).asc_nulls_last()]


def sort_revenue(gold_df: DataFrame) -> DataFrame:
    """All Gold rows, highest revenue first, ties by product name."""
    return gold_df.orderBy(*revenue_order())


def top_products(gold_df: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The first ``n`` rows of ``sort_revenue``."""
    return sort_revenue(gold_df).limit(n)


def top_customers(by_customer: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` customers with the highest revenue, ties by customer id; NULL customer excluded."""
    return by_customer.where(F.col("customer_id").isNotNull()).orderBy(*revenue_order("customer_id")).limit(n)


def top_per_group(df: DataFrame, group: str, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``group`` by ``order``, numbered from 1 with no shared ranks.

    The window is partitioned by ``group``, so each group is ranked in its own task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
