"""Revenue aggregates over Silver orders.

All of them are hash aggregations: Spark combines partial results map-side
before the shuffle, so a hot key (one customer placing a tenth of all orders)
sends one partial row per task, not its rows.  Group keys compare exactly:
case, white space and Unicode form all matter, and NULL is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import counted_price, counts_as_price, revenue_total

DEFAULT_GRAIN = "day"
# Calendar grains of date_trunc; any other text would silently give NULL periods.
GRAINS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")
# UTC has no clock changes, so these grains have a fixed length in seconds.
FIXED_GRAINS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}


def _cols(keys: str | Column | list) -> list:
    if isinstance(keys, (str, Column)):
        return [keys]
    return list(keys)


def order_count(order_id: str = "order_uuid") -> Column:
    """Aggregate: rows whose order id is not NULL; a repeated id counts again."""
    return F.count(F.col(order_id))


def revenue_total_col(price: str = "price") -> Column:
    """Aggregate: exact revenue of the counted prices, as a double."""
    return revenue_total(price)


def group_by_product(silver: DataFrame, key: str = "product_name") -> DataFrame:
    """Row count per product name (NULL one group), repeats included."""
    return silver.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def sum_revenue(silver: DataFrame, key: str = "product_name") -> DataFrame:
    """Total revenue per product over every status, cancelled orders included."""
    return silver.groupBy(key).agg(revenue_total("price").alias("total_revenue"))


def count_orders(silver: DataFrame, key: str = "product_name", order_id: str = "order_uuid") -> DataFrame:
    """Non-NULL order ids per product: not distinct ids, not rows."""
    return silver.groupBy(key).agg(order_count(order_id).alias("total_orders"))


def revenue_by(silver: DataFrame, keys, order_id: str = "order_uuid") -> DataFrame:
    """``total_revenue`` and ``total_orders`` per group of ``keys``."""
    return silver.groupBy(*_cols(keys)).agg(
        revenue_total("price").alias("total_revenue"), order_count(order_id).alias("total_orders")
    )


def gold(silver: DataFrame) -> DataFrame:
    """Gold: revenue and order count per product name."""
    return revenue_by(silver, "product_name")


def period_start(ts: Column | str, grain: str = DEFAULT_GRAIN) -> Column:
    """First instant of the UTC calendar ``grain`` (hour, day, week, month, ...) holding ``ts``.

    ``date_trunc`` works in the session zone, whose clock changes would shift some
    periods; seconds since the epoch and dates give the same result in any session.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    t = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(t)
    if grain in FIXED_GRAINS:
        return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(FIXED_GRAINS[grain])))
    day = F.date_from_unix_date(F.floor(seconds / FIXED_GRAINS["day"]).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, grain)).cast("long") * FIXED_GRAINS["day"])


def revenue_by_time(silver: DataFrame, grain: str = DEFAULT_GRAIN, ts: str = "created_at") -> DataFrame:
    """Revenue and order count per UTC ``grain`` of order creation; NULL time is one group."""
    return revenue_by(silver.withColumn("period", period_start(ts, grain)), "period")


def utc_hour_of_day(ts: Column | str) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.pmod(F.unix_seconds(t), F.lit(FIXED_GRAINS["day"])) / FIXED_GRAINS["hour"]).cast("int")


def normalised_status(status: Column | str = "status") -> Column:
    """Status trimmed of white space and upper-cased, for status tests."""
    s = F.col(status) if isinstance(status, str) else status
    return F.upper(F.regexp_replace(s, r"^\s+|\s+$", ""))


def completed_revenue_by_product(silver: DataFrame) -> DataFrame:
    """Gold over completed orders only (status compared trimmed and upper-cased)."""
    return revenue_by(silver.where(normalised_status() == "COMPLETED"), "product_name")


def cancellation_rate_by_product(silver: DataFrame) -> DataFrame:
    """Orders, cancelled orders and their ratio per product."""
    has_id = F.col("order_uuid").isNotNull()
    cancelled = has_id & (normalised_status() == "CANCELLED")
    out = silver.groupBy("product_name").agg(
        F.count(F.when(has_id, 1)).alias("n_orders"), F.count(F.when(cancelled, 1)).alias("n_cancelled")
    )
    rate = F.when(F.col("n_orders") > 0, F.col("n_cancelled") / F.col("n_orders"))
    return out.withColumn("cancel_rate", rate.cast("double"))


def price_stats_by_product(silver: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of counted prices (rounded to cents) per product."""
    cents = F.when(counts_as_price("price"), F.round("price", 2).cast("decimal(18,2)"))
    priced = silver.select("product_name", cents.alias("cents"))
    out = priced.groupBy("product_name").agg(
        F.count("cents").alias("n_priced"),
        F.sum("cents").alias("_sum"),
        F.min("cents").cast("double").alias("min_price"),
        F.max("cents").cast("double").alias("max_price"),
    )
    # The exact decimal sum divided in double precision: the mean to full double accuracy.
    mean = F.when(F.col("n_priced") > 0, F.col("_sum").cast("double") / F.col("n_priced"))
    return out.select("product_name", "n_priced", mean.alias("avg_price"), "min_price", "max_price")


def distinct_customers_by_product(silver: DataFrame) -> DataFrame:
    """Exact distinct non-NULL customers and all rows per product."""
    return silver.groupBy("product_name").agg(
        F.countDistinct("customer_id").alias("n_customers"), F.count(F.lit(1)).alias("n_rows")
    )


def price_histogram(silver: DataFrame, width: float = 100.0) -> DataFrame:
    """Counted prices per product in buckets ``[k*width, (k+1)*width)``."""
    price = counted_price("price")
    bucket = (F.floor(price / F.lit(width)) * F.lit(width)).cast("double")
    return (
        silver.where(counts_as_price("price"))
        .groupBy("product_name", bucket.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def revenue_share(gold_df: DataFrame) -> DataFrame:
    """Each Gold row's share of the total of non-NULL revenue.

    The total is a scalar subquery, planned as its own small aggregate, so no
    window gathers Gold into a single task and no join is needed.
    """
    total = gold_df.agg(F.sum("total_revenue")).scalar()
    share = F.when(total != 0, F.col("total_revenue") / total)
    return gold_df.select("product_name", "total_revenue", share.alias("share"))


def active_by_day(rows: DataFrame, who: str, ts: str, spans: dict[str, int]) -> DataFrame:
    """Per UTC day with rows, the exact number of distinct ``who`` in each span of days that ends with it.

    Someone active on a day counts from that day until the span has passed or they are
    active again. So each active day of theirs adds one at its start and takes one away at
    its end, whatever the span's length, and running totals over the days give the counts.
    """
    day = F.floor(F.unix_seconds(ts) / FIXED_GRAINS["day"])
    active = rows.select(who, day.alias("_day")).distinct()
    again = F.lead("_day").over(Window.partitionBy(who).orderBy("_day"))
    active = active.withColumn("_again", again)
    none = {name: F.lit(0) for name in spans}
    changes = [F.struct(F.col("_day").alias("_day"), F.lit(1).alias("_is_active"), *[F.lit(1).alias(name) for name in spans])]
    for name, length in spans.items():
        end = F.least(F.col("_day") + length, F.col("_again"))
        changes.append(F.struct(end.alias("_day"), F.lit(0).alias("_is_active"), *[v.alias(n) for n, v in (none | {name: F.lit(-1)}).items()]))
    per_day = active.select(F.inline(F.array(*changes))).groupBy("_day").agg(F.sum("_is_active").alias("_is_active"), *[F.sum(n).alias(n) for n in spans])
    # One row per calendar day by now.
    so_far = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select("_day", "_is_active", *[F.sum(n).over(so_far).alias(n) for n in spans])
    return running.where("_is_active > 0").select(F.timestamp_seconds(F.col("_day") * FIXED_GRAINS["day"]).alias("period"), *spans)
