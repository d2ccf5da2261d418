"""Approximate aggregates for dashboards at scale.

Each is a mergeable sketch that Spark builds per task and combines after the
shuffle, so memory per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import counted_price

# HyperLogLog++ relative standard deviation for distinct customers.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: rank error at most 1/ACCURACY of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``key`` (HyperLogLog++)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_price_quantiles(silver: DataFrame, key: str = "product_name") -> DataFrame:
    """Exact count of counted prices with approximate p50, p90 and p99 per ``key``."""
    price = counted_price("price")
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = silver.groupBy(key).agg(F.count(price).alias("n_priced"), q.alias("_q"))
    return out.select(
        key,
        "n_priced",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Values of ``key`` holding more than ``share`` of the non-NULL rows, with their row counts.

    One pass over the input: counts per value are combined map-side before the
    shuffle, so a value holding a third of all rows costs one partial row per
    task.  The total is a scalar subquery over the same counts, which Spark
    serves from the same shuffle (a reused exchange) instead of reading the input
    again.  The counts are exact, which is within any error a sketch would allow,
    and the input (parsing landed JSON) is read once rather than once per pass
    as a sketch-then-recount scheme would.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") > total * F.lit(share))
