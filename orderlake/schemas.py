"""Schemas of the order data at each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a batch order as it lands in Bronze, in their landing order.
ORDER_FIELDS = ["order_id", "customer_id", "product_name", "price", "status", "created_at"]

# Bronze fields are read as text and typed afterwards, so a quoted number is still a number.
BRONZE_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in ORDER_FIELDS])

SILVER = T.StructType(
    [
        T.StructField("order_uuid", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
    ]
)

# The order message payload; the event time stays text, as producers send it.
MESSAGE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]

# The fixed envelope of a message-source row.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)
