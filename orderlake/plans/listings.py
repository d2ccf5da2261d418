"""Live orders with the catalog listing that was in force when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.names import product_key
from orderlake.plans.reference_sql import PRODUCT_KEY, timestamp_sql, with_messages
from orderlake.session import run_dir
from orderlake.sources.messages import message_stream
from orderlake.sources.tables import broadcast_if_small, read_catalog
from orderlake.streaming import ingest
from orderlake.streaming.aggregates import event_instant

COLUMNS = ["partition", "offset", "order_id", "price", "event_time", "product_id", "category", "list_price"]


def listing_periods(catalog: DataFrame) -> DataFrame:
    """``product_key, from, to`` and the listing in force, in periods that do not overlap.

    Each launch or retirement under a key starts a period. Of several listings in force
    the latest launched applies, then the one with the least id. ``to`` is NULL for the
    last period; periods without a listing are left out.
    """
    listings = catalog.withColumn("product_key", product_key("product_name")).where("product_key is not null")
    edges = listings.select("product_key", F.explode(F.array("launched_at", "retired_at")).alias("from")).where("`from` is not null")
    nexts = edges.distinct().groupBy("product_key").agg(F.array_sort(F.collect_list("from")).alias("edges"))
    periods = nexts.select("product_key", F.posexplode("edges").alias("i", "from"), "edges").select(
        "product_key", "from", F.expr("get(edges, i + 1)").alias("to"))
    order = F.struct("launched_at", -F.col("product_id"))
    return (periods.join(listings, "product_key").where("launched_at <= `from` and (retired_at is null or retired_at > `from`)")
            .groupBy("product_key", "from", "to").agg(F.max_by(F.struct("product_id", "category", "list_price"), order).alias("_l"))
            .select("product_key", "from", "to", "_l.*"))


def with_listing(orders: DataFrame, periods: DataFrame) -> DataFrame:
    """Typed messages, batch or streaming, each with its one listing or NULLs."""
    timed = orders.withColumn("event_time", event_instant()).withColumn("_key", product_key("product_name"))
    in_force = ((F.col("_key") == F.col("product_key")) & (F.col("event_time") >= F.col("from"))
                & (F.col("to").isNull() | (F.col("event_time") < F.col("to"))))
    return timed.join(periods, in_force, "left").select(*COLUMNS)


def start_orders_with_listing(
    spark: SparkSession, messages: DataFrame, catalog: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each message of the order topic with its listing to ``sink``, exactly once across restarts."""
    orders = ingest.orders_from_messages(messages, keep=["partition", "offset"])
    enriched = with_listing(orders, broadcast_if_small(listing_periods(catalog)))
    return ingest.start_parquet_sink(spark, enriched, sink, checkpoint, trigger)


def stream_orders_with_listing(spark: SparkSession, root: str) -> DataFrame:
    """The enriched orders after the stream has drained the topic."""
    base = run_dir(spark, "stream_orders_with_listing")
    query = start_orders_with_listing(spark, message_stream(spark, root), read_catalog(spark, root), f"{base}/sink", f"{base}/checkpoint")
    ingest.run_to_end(query)
    schema = "partition int, offset long, order_id string, price double, event_time timestamp, product_id long, category string, list_price double"
    return ingest.read_sink(spark, f"{base}/sink", schema).select(*COLUMNS)


_PAYLOAD_TIME = '"timestamp"'
STREAM_ORDERS_WITH_LISTING_SQL = with_messages(
    f"""WITH o AS (SELECT *, ({timestamp_sql(_PAYLOAD_TIME)} - INTERVAL 7 HOURS) AS event_time, {PRODUCT_KEY} AS product_key FROM messages),
c AS (SELECT *, {PRODUCT_KEY} AS product_key FROM product_catalog)
SELECT "partition", "offset", order_id, price, event_time, product_id, category, list_price FROM (
  SELECT o."partition", o."offset", o.order_id, o.price, o.event_time, c.product_id, c.category, c.list_price,
    row_number() OVER (PARTITION BY o."partition", o."offset" ORDER BY c.launched_at DESC NULLS LAST, c.product_id) AS place
  FROM o LEFT JOIN c ON o.product_key = c.product_key AND c.launched_at <= o.event_time
    AND (c.retired_at IS NULL OR c.retired_at > o.event_time)) WHERE place = 1"""
)
