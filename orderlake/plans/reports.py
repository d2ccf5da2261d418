"""Reports over the Silver orders of the batch path.

Every report reads the landing table, types it exactly as ``bronze_to_silver``
does and aggregates the result in the same plan: Catalyst prunes the Silver
columns a report does not use, and the aggregation's partial step runs before
any shuffle.  Each ``*_SQL`` constant states the same result in DuckDB SQL over
the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import cents_sum
from orderlake.operators import aggregates as agg
from orderlake.operators.ranking import revenue_order, sort_revenue, top_customers, top_per_group, top_products
from orderlake.plans.batch import silver_from_root
from orderlake.plans.reference_sql import CENTS, ORDERS, REVENUE, with_silver
from orderlake.plans.reference_sql import NORM_STATUS as _NORM_STATUS


def silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_from_root(spark, root)


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    return agg.gold(silver(spark, root))


GOLD_SQL = with_silver(
    f"SELECT product_name, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM silver GROUP BY product_name"
)


def group_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Silver row count per product name; NULL names form one group."""
    return agg.group_by_product(silver(spark, root))


GROUP_BY_PRODUCT_SQL = with_silver("SELECT product_name, count(*) AS n_rows FROM silver GROUP BY product_name")


def sum_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product over every status, cancelled included."""
    return agg.sum_revenue(silver(spark, root))


SUM_REVENUE_SQL = with_silver(f"SELECT product_name, {REVENUE} AS total_revenue FROM silver GROUP BY product_name")


def count_orders(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL order ids per product (repeats count again)."""
    return agg.count_orders(silver(spark, root))


COUNT_ORDERS_SQL = with_silver(f"SELECT product_name, {ORDERS} AS total_orders FROM silver GROUP BY product_name")


def sort_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """All Gold rows by revenue, highest first, ties by name."""
    return sort_revenue(gold_rows(spark, root))


SORT_REVENUE_SQL = f"""WITH gold AS ({GOLD_SQL})
SELECT * FROM gold ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST"""


def top_products_report(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` Gold rows by revenue."""
    return top_products(gold_rows(spark, root), n)


TOP_PRODUCTS_SQL = SORT_REVENUE_SQL + "\nLIMIT 20"


def _time_sql(grain: str) -> str:
    return with_silver(
        f"SELECT date_trunc('{grain}', created_at) AS period, {REVENUE} AS total_revenue, {ORDERS} AS total_orders "
        "FROM silver GROUP BY 1"
    )


def revenue_by_time(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Revenue and order count per UTC calendar day (or ``grain``) of order creation."""
    return agg.revenue_by_time(silver(spark, root), grain)


REVENUE_BY_TIME_SQL = _time_sql("day")


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per UTC clock hour of order creation."""
    return agg.revenue_by_time(silver(spark, root), "hour")


REVENUE_BY_HOUR_SQL = _time_sql("hour")


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per UTC calendar month of order creation."""
    return agg.revenue_by_time(silver(spark, root), "month")


REVENUE_BY_MONTH_SQL = _time_sql("month")


def revenue_by_product_day(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per product and UTC day."""
    s = silver(spark, root).withColumn("period", agg.period_start("created_at", "day"))
    return agg.revenue_by(s, ["product_name", "period"])


REVENUE_BY_PRODUCT_DAY_SQL = with_silver(
    f"SELECT product_name, date_trunc('day', created_at) AS period, {REVENUE} AS total_revenue, "
    f"{ORDERS} AS total_orders FROM silver GROUP BY 1, 2"
)


def revenue_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per status text as landed."""
    return agg.revenue_by(silver(spark, root), "status")


REVENUE_BY_STATUS_SQL = with_silver(
    f"SELECT status, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM silver GROUP BY status"
)


def revenue_by_product_status(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per product and status."""
    return agg.revenue_by(silver(spark, root), ["product_name", "status"])


REVENUE_BY_PRODUCT_STATUS_SQL = with_silver(
    f"SELECT product_name, status, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM silver GROUP BY 1, 2"
)


def completed_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Gold over completed orders only."""
    return agg.completed_revenue_by_product(silver(spark, root))


COMPLETED_REVENUE_BY_PRODUCT_SQL = with_silver(
    f"SELECT product_name, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM silver "
    f"WHERE {_NORM_STATUS} = 'COMPLETED' GROUP BY product_name"
)


def cancellation_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders, cancelled orders and cancellation rate per product."""
    return agg.cancellation_rate_by_product(silver(spark, root))


CANCELLATION_RATE_BY_PRODUCT_SQL = with_silver(
    "SELECT product_name, count(order_uuid) AS n_orders, "
    f"count(CASE WHEN order_uuid IS NOT NULL AND {_NORM_STATUS} = 'CANCELLED' THEN 1 END) AS n_cancelled, "
    f"CASE WHEN count(order_uuid) > 0 THEN count(CASE WHEN order_uuid IS NOT NULL AND {_NORM_STATUS} = 'CANCELLED' THEN 1 END) "
    "/ count(order_uuid) END AS cancel_rate FROM silver GROUP BY product_name"
)


def average_order_value_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, minimum and maximum of counted prices per product."""
    return agg.price_stats_by_product(silver(spark, root))


AVERAGE_ORDER_VALUE_BY_PRODUCT_SQL = with_silver(
    f"SELECT product_name, count({CENTS}) AS n_priced, CAST(avg({CENTS}) AS DOUBLE) AS avg_price, "
    f"CAST(min({CENTS}) AS DOUBLE) AS min_price, CAST(max({CENTS}) AS DOUBLE) AS max_price FROM silver GROUP BY product_name"
)


def revenue_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per typed customer id; NULL is one group."""
    return agg.revenue_by(silver(spark, root), "customer_id")


REVENUE_BY_CUSTOMER_SQL = with_silver(
    f"SELECT customer_id, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM silver GROUP BY customer_id"
)


def top_customers_report(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue."""
    return top_customers(agg.revenue_by(silver(spark, root), "customer_id"), n)


TOP_CUSTOMERS_SQL = f"""WITH c AS ({REVENUE_BY_CUSTOMER_SQL})
SELECT * FROM c WHERE customer_id IS NOT NULL ORDER BY total_revenue DESC NULLS LAST, customer_id ASC LIMIT 20"""


def distinct_customers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers and rows per product."""
    return agg.distinct_customers_by_product(silver(spark, root))


DISTINCT_CUSTOMERS_BY_PRODUCT_SQL = with_silver(
    "SELECT product_name, count(DISTINCT customer_id) AS n_customers, count(*) AS n_rows FROM silver GROUP BY product_name"
)


def revenue_share_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of total revenue."""
    return agg.revenue_share(gold_rows(spark, root))


REVENUE_SHARE_BY_PRODUCT_SQL = f"""WITH gold AS ({GOLD_SQL})
SELECT product_name, total_revenue,
  CASE WHEN (SELECT sum(total_revenue) FROM gold) <> 0 THEN total_revenue / (SELECT sum(total_revenue) FROM gold) END AS share
FROM gold"""


def _daily_cents(spark: SparkSession, root: str) -> DataFrame:
    s = silver(spark, root).withColumn("period", agg.period_start("created_at", "day"))
    return s.where(F.col("period").isNotNull()).groupBy("period").agg(cents_sum("price").alias("cents"))


def cumulative_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and its running total since the first day.

    The running total is a window over the daily rows, one per calendar day, so
    its single ordered partition holds days, not orders.  Sums stay exact
    decimals until the final cast.
    """
    daily = _daily_cents(spark, root)
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.coalesce(F.col("cents"), F.lit(0))).over(w)
    return daily.select(
        "period", F.col("cents").cast("double").alias("total_revenue"), running.cast("double").alias("running_revenue")
    )


CUMULATIVE_REVENUE_BY_DAY_SQL = with_silver(
    f"""SELECT period, CAST(cents AS DOUBLE) AS total_revenue,
  CAST(sum(coalesce(cents, 0)) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue
FROM (SELECT date_trunc('day', created_at) AS period, sum({CENTS}) AS cents FROM silver WHERE created_at IS NOT NULL GROUP BY 1)"""
)


def revenue_change_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue against the previous calendar day's, NULL when that day has no orders.

    A window over the daily rows, so the orders are read once and its single
    ordered partition holds days.
    """
    w = Window.orderBy("period")
    follows = F.lag("period").over(w) + F.expr("INTERVAL 24 HOURS") == F.col("period")
    daily = _daily_cents(spark, root).withColumn("prev_cents", F.when(follows, F.lag("cents").over(w)))
    change = F.col("cents") - F.col("prev_cents")
    return daily.select(
        "period",
        F.col("cents").cast("double").alias("total_revenue"),
        F.col("prev_cents").cast("double").alias("previous_revenue"),
        change.cast("double").alias("change"),
    )


REVENUE_CHANGE_DAY_OVER_DAY_SQL = with_silver(
    f"""WITH d AS (SELECT date_trunc('day', created_at) AS period, sum({CENTS}) AS cents FROM silver WHERE created_at IS NOT NULL GROUP BY 1)
SELECT d.period, CAST(d.cents AS DOUBLE) AS total_revenue, CAST(p.cents AS DOUBLE) AS previous_revenue,
  CAST(d.cents - p.cents AS DOUBLE) AS change
FROM d LEFT JOIN d p ON p.period = d.period - INTERVAL 1 DAY"""
)


def top_products_by_day(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue products of each UTC day, ranked 1..n."""
    by_day = revenue_by_product_day(spark, root).where(F.col("period").isNotNull())
    ranked = top_per_group(by_day, "period", n, revenue_order())
    return ranked.select(
        "period", F.col("rank").cast("int"), "product_name", "total_revenue", "total_orders"
    )


TOP_PRODUCTS_BY_DAY_SQL = f"""WITH d AS ({REVENUE_BY_PRODUCT_DAY_SQL})
SELECT period, CAST(rank AS INTEGER) AS rank, product_name, total_revenue, total_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS rank
  FROM d WHERE period IS NOT NULL) WHERE rank <= 3"""


def price_histogram(spark: SparkSession, root: str, width: float = 100.0) -> DataFrame:
    """Counted prices per product in buckets of ``width``."""
    return agg.price_histogram(silver(spark, root), width)


PRICE_HISTOGRAM_SQL = with_silver(
    f"SELECT product_name, CAST(floor(CAST({CENTS} AS DOUBLE) / 100) * 100 AS DOUBLE) AS bucket_start, count(*) AS n "
    f"FROM silver WHERE {CENTS} IS NOT NULL GROUP BY 1, 2"
)


def orders_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, revenue and orders per UTC hour of day (0-23) of order creation."""
    s = silver(spark, root).withColumn("hour", agg.utc_hour_of_day("created_at"))
    return s.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_rows"),
        agg.revenue_total_col().alias("total_revenue"),
        agg.order_count().alias("total_orders"),
    )


ORDERS_BY_HOUR_OF_DAY_SQL = with_silver(
    f"SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS n_rows, {REVENUE} AS total_revenue, "
    f"{ORDERS} AS total_orders FROM silver GROUP BY 1"
)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: orders, distinct orders, first and last order time, revenue."""
    s = silver(spark, root).where(F.col("customer_id").isNotNull())
    return s.groupBy("customer_id").agg(
        agg.order_count().alias("n_orders"),
        F.countDistinct("order_uuid").alias("n_distinct_orders"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        agg.revenue_total_col().alias("total_revenue"),
    )


CUSTOMER_ACTIVITY_SQL = with_silver(
    f"SELECT customer_id, {ORDERS} AS n_orders, count(DISTINCT order_uuid) AS n_distinct_orders, "
    f"min(created_at) AS first_created_at, max(created_at) AS last_created_at, {REVENUE} AS total_revenue "
    "FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id"
)


def customer_monthly_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per cohort month (month of first order) and activity month.

    Rows are first reduced to distinct (customer, month) pairs, which caps what
    even the busiest customer contributes at one row per month before the window.
    """
    s = silver(spark, root).where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    active = s.select("customer_id", agg.period_start("created_at", "month").alias("activity_month")).distinct()
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )


CUSTOMER_MONTHLY_COHORTS_SQL = with_silver(
    """WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', created_at) AS activity_month FROM silver
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT customer_id, min(activity_month) AS cohort_month FROM a GROUP BY customer_id)
SELECT cohort_month, activity_month, count(*) AS n_customers FROM a JOIN c USING (customer_id) GROUP BY 1, 2"""
)


def revenue_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per UTC ISO week (Monday to Sunday) of order creation."""
    return agg.revenue_by_time(silver(spark, root), "week")


REVENUE_BY_WEEK_SQL = _time_sql("week")


def customer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort month (month of a customer's first order): customers, repeat customers, rate.

    A repeat customer has two or more distinct order ids over all of their
    rows.  One aggregate per customer (combined map-side, so the busiest
    customer costs one partial row per task) feeds one aggregate per month.
    """
    s = silver(spark, root).where(F.col("customer_id").isNotNull())
    per_customer = s.groupBy("customer_id").agg(
        F.min("created_at").alias("first"), F.countDistinct("order_uuid").alias("n_distinct")
    ).where(F.col("first").isNotNull())
    cohorts = per_customer.groupBy(agg.period_start("first", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count(F.when(F.col("n_distinct") >= 2, 1)).alias("n_repeat_customers"),
    )
    return cohorts.withColumn("repeat_rate", (F.col("n_repeat_customers") / F.col("n_customers")).cast("double"))


CUSTOMER_REPEAT_RATE_SQL = with_silver(
    """SELECT cohort_month, count(*) AS n_customers, count(*) FILTER (WHERE n_distinct >= 2) AS n_repeat_customers,
  count(*) FILTER (WHERE n_distinct >= 2) / count(*) AS repeat_rate
FROM (SELECT customer_id, date_trunc('month', min(created_at)) AS cohort_month, count(DISTINCT order_uuid) AS n_distinct
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING min(created_at) IS NOT NULL)
GROUP BY cohort_month"""
)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per day with orders, the customers who ordered on it and in the 7 and 30 days that end with it."""
    ordered = silver(spark, root).where("customer_id is not null and created_at is not null")
    return agg.active_by_day(ordered, "customer_id", "created_at", ACTIVE_SPANS)


ACTIVE_SPANS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
_ACTIVE = ", ".join(
    f"count(DISTINCT customer_id) FILTER (WHERE a.day > d.day - INTERVAL {n} DAYS) AS {name}" for name, n in ACTIVE_SPANS.items()
)
ACTIVE_CUSTOMERS_SQL = with_silver(
    f"""WITH a AS (SELECT DISTINCT customer_id, date_trunc('day', created_at) AS day FROM silver
  WHERE customer_id IS NOT NULL AND created_at IS NOT NULL)
SELECT d.day AS period, {_ACTIVE} FROM (SELECT DISTINCT day FROM a) d
JOIN a ON a.day <= d.day AND a.day > d.day - INTERVAL {max(ACTIVE_SPANS.values())} DAYS GROUP BY 1"""
)
