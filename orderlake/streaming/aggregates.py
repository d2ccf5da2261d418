"""Stream transforms over typed order messages: revenue, windows, dedup, lag and health.

All are DataFrame functions valid on streaming and batch input alike.  The
stateful ones keep their state in the query checkpoint; the stateless ones
(late events, bad messages) are filters that add no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import cast_timestamp
from orderlake.functions.money import cents_sum, counted_cents
from orderlake.operators.aggregates import period_start
from orderlake.schemas import MESSAGE_COLUMNS

# Payload times are the producers' wall time, UTC+7, with no zone.
PRODUCER_OFFSET_HOURS = 7
LATE_EVENT_SECONDS = 300


def revenue_by_product(orders: DataFrame) -> DataFrame:
    """Revenue (exact cents), messages and quantity per product name."""
    return orders.groupBy("product_name").agg(
        cents_sum("price").alias("cents"),
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
    )


def finish_revenue(df: DataFrame) -> DataFrame:
    """Turn the exact cents of a revenue aggregate into ``total_revenue``."""
    cols = [c if c != "cents" else F.col("cents").cast("double").alias("total_revenue") for c in df.columns]
    return df.select(*cols)


def event_time_utc_wall(timestamp_text: Column | str = "timestamp") -> Column:
    """The payload time parsed as a UTC wall time (as the batch reports read ``created_at``)."""
    return cast_timestamp(timestamp_text)


def event_instant(timestamp_text: Column | str = "timestamp") -> Column:
    """The payload time as an instant: producers' wall time (UTC+7) minus the offset."""
    return event_time_utc_wall(timestamp_text) - F.expr(f"INTERVAL {PRODUCER_OFFSET_HOURS} HOURS")


def windowed_revenue(orders: DataFrame, width: str = "1 hour") -> DataFrame:
    """Revenue and messages per product in tumbling event-time windows.

    No watermark: late events are never dropped, and state holds one row per
    window and product (hours times products, not messages).
    """
    timed = orders.withColumn("event_time", event_time_utc_wall()).where(F.col("event_time").isNotNull())
    return timed.groupBy(F.window("event_time", width).alias("w"), "product_name").agg(
        cents_sum("price").alias("cents"), F.count(F.lit(1)).alias("n_messages")
    ).select(F.col("w.start").alias("window_start"), "product_name", "cents", "n_messages")


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per order id, the first one seen; later repeats (retries, restarts) add nothing.

    A streaming aggregate keeping the first row of each id: its state (the seen
    ids) lives in the checkpoint, and unlike ``dropDuplicates`` it combines rows
    map-side before the shuffle, so an id repeated into a large share of all
    messages costs one partial row per task.  In update mode a repeat re-emits
    the id's unchanged first row; folding the update log by id (``read_latest``)
    leaves exactly one row per id.  At large scale run it with the RocksDB
    state store provider so the state lives on disk.
    """
    fields = [c for c in MESSAGE_COLUMNS if c != "order_id"]
    first = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.first(F.struct(*[F.col(c) for c in fields])).alias("_first")
    )
    return first.select("order_id", *[F.col("_first")[c].alias(c) for c in fields])


def first_contributions(orders: DataFrame) -> DataFrame:
    """What each order adds to Gold: the product and price of its earliest message.

    ``orders`` are typed messages with ``partition, offset, log_time``. The state per order
    is the least of its messages by log time, partition and offset, so an earlier message
    that arrives later replaces what the order added before. Messages without an order id
    all count; they add up per product (``nameless``), without a row per message.
    """
    nameless = F.col("order_id").isNull()
    return orders.withColumn("nameless", F.when(nameless, F.struct("product_name"))).groupBy("order_id", "nameless").agg(
        F.min(F.when(~nameless, F.struct("log_time", "partition", "offset", "product_name", "price"))).alias("first"),
        F.sum(F.when(nameless, counted_cents("price"))).alias("cents"))


def gold_of_contributions(contributions: DataFrame) -> DataFrame:
    """Gold from the latest value of every row of ``first_contributions``."""
    has_id = F.col("order_id").isNotNull()
    each = contributions.select(
        F.when(has_id, F.col("first.product_name")).otherwise(F.col("nameless.product_name")).alias("product_name"),
        F.when(has_id, counted_cents("first.price")).otherwise(F.col("cents")).alias("cents"), "order_id")
    return each.groupBy("product_name").agg(F.sum("cents").cast("double").alias("total_revenue"), F.count("order_id").alias("total_orders"))


def late_events(parsed: DataFrame, late_seconds: int = LATE_EVENT_SECONDS) -> DataFrame:
    """Messages whose log time trails the event time by more than ``late_seconds``.

    ``parsed`` holds typed payload fields with the message's ``log_time``.
    """
    timed = parsed.select("partition", "offset", "order_id", event_instant().alias("event_time"), "log_time")
    lag = F.expr("(unix_micros(log_time) - unix_micros(event_time)) div 1000000")
    timed = timed.where(F.col("event_time").isNotNull()).withColumn("lag_seconds", lag)
    return timed.where(F.col("lag_seconds") > late_seconds)


def event_lag_by_hour(parsed: DataFrame) -> DataFrame:
    """Messages and mean and largest delivery lag (seconds, fractions kept) per UTC log hour."""
    et = event_instant()
    lag = (F.unix_micros("log_time") - F.unix_micros(et)) / F.lit(1_000_000.0)
    timed = parsed.select(period_start("log_time", "hour").alias("hour_start"), lag.alias("lag"))
    timed = timed.where(F.col("lag").isNotNull())
    return timed.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def ingest_rate(messages: DataFrame) -> DataFrame:
    """Messages and value bytes per UTC minute of log time, tombstones counted with 0 bytes."""
    return messages.groupBy(period_start("timestamp", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0)).cast("long")).alias("n_bytes"),
    )


def product_message_counts(orders: DataFrame) -> DataFrame:
    """Messages per non-NULL product name."""
    return orders.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def bad_message_reason(value: Column, order: Column) -> Column:
    """Why a message cannot be used as an order, or NULL when it can; ``order`` is its parsed object, if any."""
    return (
        F.when(value.isNull(), F.lit("tombstone"))
        .when(order.isNull(), F.lit("not_object"))
        .when(order["order_id"].isNull(), F.lit("no_order_id"))
        .when(order["price"].isNull(), F.lit("no_price"))
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, offset range, gaps, log-time range, tombstones."""
    out = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_log_time"),
        F.max("timestamp").alias("last_log_time"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_tombstones"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_messages")
    return out.select(
        "topic", "partition", "n_messages", "min_offset", "max_offset", missing.alias("n_missing"),
        "first_log_time", "last_log_time", "n_tombstones",
    )
