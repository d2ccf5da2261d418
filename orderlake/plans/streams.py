"""Jobs and reports over the order topic.

Streaming jobs read the stored topic copy as a file stream and run with an
available-now trigger, which processes everything available and stops; on a
cluster the same functions take ``kafka_source`` and a processing-time trigger.
Sinks and checkpoints go under a new folder of the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.casts import cast_timestamp
from orderlake.functions.money import revenue_total
from orderlake.functions.wire import encode_json
from orderlake.plans.batch import silver_from_root
from orderlake.plans.reference_sql import REVENUE, with_messages
from orderlake.plans.reference_sql import timestamp_sql as _ts
from orderlake.plans.reference_sql import with_silver as _with_silver
from orderlake.schemas import ENVELOPE, MESSAGE, MESSAGE_COLUMNS
from orderlake.session import run_dir
from orderlake.sources.messages import ORDERS_TOPIC, message_stream, message_table, subscribe
from orderlake.streaming import aggregates as sagg
from orderlake.streaming import ingest
from orderlake.streaming.maintenance import CompactedSink
from orderlake.streaming.state import read_latest, start_update_log

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _drain(query) -> None:
    ingest.run_to_end(query)


def kafka_source_table(spark: SparkSession, root: str) -> DataFrame:
    """The ``orders`` topic read as a stream from its start, landed unchanged in a sink."""
    base = run_dir(spark, "kafka_source")
    stream = subscribe(message_stream(spark, root))
    _drain(ingest.start_parquet_sink(spark, stream, f"{base}/sink", f"{base}/checkpoint"))
    return ingest.read_sink(spark, f"{base}/sink", ENVELOPE).select(*ENVELOPE_COLUMNS)


def decode_value_table(spark: SparkSession, root: str) -> DataFrame:
    """Messages of topic ``orders`` with the value decoded to text."""
    return ingest.decode_value(subscribe(message_table(spark, root)))


def parse_json_table(spark: SparkSession, root: str) -> DataFrame:
    """Messages of topic ``orders`` with the parsed payload struct."""
    return ingest.parse_json(decode_value_table(spark, root))


def flatten_struct_table(spark: SparkSession, root: str) -> DataFrame:
    """Messages of topic ``orders`` with the payload fields as columns."""
    return ingest.flatten_payload(parse_json_table(spark, root))


def encode_json_table(spark: SparkSession, root: str) -> DataFrame:
    """Each flattened message serialised back to its JSON wire form."""
    flat = flatten_struct_table(spark, root)
    return flat.select(*ingest.ID_COLUMNS, encode_json(*MESSAGE_COLUMNS).alias("json"))


def stream_to_silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Streaming Silver after the ingest has drained the topic."""
    base = run_dir(spark, "stream_to_silver")
    q = ingest.stream_to_silver(spark, message_stream(spark, root), f"{base}/sink", f"{base}/checkpoint")
    _drain(q)
    return ingest.read_silver(spark, f"{base}/sink").select(*MESSAGE_COLUMNS)


def stream_parquet_sink_table(spark: SparkSession, root: str) -> DataFrame:
    """All topics, all envelope columns, appended to a Parquet sink and read back by folder."""
    base = run_dir(spark, "stream_parquet_sink")
    _drain(ingest.start_parquet_sink(spark, message_stream(spark, root), f"{base}/sink", f"{base}/checkpoint"))
    return ingest.read_sink(spark, f"{base}/sink", ENVELOPE).select(*ENVELOPE_COLUMNS)


def stream_append_table(spark: SparkSession, root: str, trigger: dict | None = None) -> DataFrame:
    """Append-mode ingest that keeps each message's partition and offset."""
    base = run_dir(spark, "stream_append")
    rows = ingest.orders_from_messages(message_stream(spark, root), keep=["partition", "offset"])
    _drain(ingest.start_parquet_sink(spark, rows, f"{base}/sink", f"{base}/checkpoint", trigger))
    return ingest.read_sink(spark, f"{base}/sink", rows.schema).select("partition", "offset", *MESSAGE_COLUMNS)


def stream_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of streaming Silver computed as a batch over the stored topic."""
    return ingest.orders_from_messages(message_table(spark, root))


def json_landing(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines files (NULL fields omitted); earlier files are kept.

    Spark names every file uniquely (``part-<n>-<uuid>...json``), so landing the
    same rows twice doubles them and never replaces a file.
    """
    df.write.mode("append").option("ignoreNullFields", "true").json(path)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE).option("pathGlobFilter", "*.json").json(path)


def json_landing_table(spark: SparkSession, root: str) -> DataFrame:
    """Streaming Silver rows landed as JSON Lines and read back with their types."""
    base = run_dir(spark, "json_landing")
    json_landing(stream_rows(spark, root), f"{base}/bronze")
    return read_landed_json(spark, f"{base}/bronze")


def publish_messages(orders: DataFrame) -> DataFrame:
    """Keyless message rows (``key``, ``value``) for publishing orders to a topic."""
    return orders.select(F.lit(None).cast("binary").alias("key"), encode_json(*MESSAGE_COLUMNS).cast("binary").alias("value"))


def kafka_publish_table(spark: SparkSession, root: str) -> DataFrame:
    """The messages a publish of streaming Silver rows sends (writing needs a broker)."""
    return publish_messages(stream_rows(spark, root))


def unified_orders(spark: SparkSession, root: str) -> DataFrame:
    """Batch and stream Silver in one order shape, every row of both kept."""
    batch = silver_from_root(spark, root).select(
        F.lit("batch").alias("source"),
        F.col("order_uuid").alias("order_id"),
        "customer_id",
        "product_name",
        "price",
        F.lit(None).cast("int").alias("quantity"),
        "status",
        F.col("created_at").alias("event_time"),
    )
    stream = stream_rows(spark, root).select(
        F.lit("stream").alias("source"),
        "order_id",
        F.lit(None).cast("int").alias("customer_id"),
        "product_name",
        "price",
        "quantity",
        F.lit(None).cast("string").alias("status"),
        cast_timestamp("timestamp").alias("event_time"),
    )
    return batch.unionByName(stream)


def unified_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per product over batch and stream orders, with each source's order count."""
    u = unified_orders(spark, root)
    has_id = F.col("order_id").isNotNull()
    return u.groupBy("product_name").agg(
        revenue_total("price").alias("total_revenue"),
        F.count(F.when(has_id & (F.col("source") == "batch"), 1)).alias("n_batch"),
        F.count(F.when(has_id & (F.col("source") == "stream"), 1)).alias("n_stream"),
    )


def _run_update_log(spark: SparkSession, label: str, aggregated: DataFrame, keys: list[str]):
    """Drain an aggregate into an update log; returns the log's path and row schema."""
    base = run_dir(spark, label)
    _drain(start_update_log(aggregated, f"{base}/log", f"{base}/checkpoint", keys))
    return f"{base}/log", aggregated.schema


def _orders_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest.orders_from_messages(message_stream(spark, root))


def stream_revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Final per-product revenue, messages and quantity of a stateful stream aggregate."""
    keys = ["product_name"]
    log, schema = _run_update_log(spark, "stream_revenue_by_product", sagg.revenue_by_product(_orders_stream(spark, root)), keys)
    latest = read_latest(spark, log, keys, ["product_name", "cents", "n_messages", "total_quantity"], schema)
    return sagg.finish_revenue(latest).select("product_name", "total_revenue", "n_messages", "total_quantity")


def stream_windowed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Final revenue per product and hourly event-time window, late events included."""
    keys = ["window_start", "product_name"]
    log, schema = _run_update_log(spark, "stream_windowed_revenue", sagg.windowed_revenue(_orders_stream(spark, root)), keys)
    cols = ["window_start", "product_name", "cents", "n_messages"]
    latest = read_latest(spark, log, keys, cols, schema)
    return sagg.finish_revenue(latest).select("window_start", "product_name", "total_revenue", "n_messages")


def stream_dedup_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id from a deduplicating stream, folded from its update log."""
    log, schema = _run_update_log(spark, "stream_dedup_orders", sagg.dedup_orders(_orders_stream(spark, root)), ["order_id"])
    return read_latest(spark, log, ["order_id"], MESSAGE_COLUMNS, schema)


def _parsed_with_log_time(messages: DataFrame) -> DataFrame:
    with_log_time = messages.withColumn("log_time", F.col("timestamp"))
    return ingest.orders_from_messages(with_log_time, keep=["partition", "offset", "log_time"])


def stream_gold_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Gold over the order stream, each order counted once by its earliest message."""
    contributions = sagg.first_contributions(_parsed_with_log_time(message_stream(spark, root)))
    keys = ["order_id", "nameless"]
    log, schema = _run_update_log(spark, "stream_gold_by_product", contributions, keys)
    return sagg.gold_of_contributions(read_latest(spark, log, keys, contributions.columns, schema))


def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose log time trails the event time by more than five minutes."""
    return sagg.late_events(_parsed_with_log_time(message_table(spark, root)))


def stream_event_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag between event time and log time per UTC log hour."""
    return sagg.event_lag_by_hour(_parsed_with_log_time(message_table(spark, root)))


def stream_partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and partition: messages, offset range and gaps, log times, tombstones."""
    return sagg.partition_offsets(message_table(spark, root))


def messages_with_reason(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Messages of ``topic`` with ``order``, the parsed object, and ``reason``, why it is unusable, if it is."""
    # A filter on the output of explode stays above it, so the parse runs once per message.
    parsed = F.explode_outer(F.array(ingest.parse_order(F.col("value").cast("string"))))
    orders = subscribe(messages, topic).select("partition", "offset", "value", "timestamp", parsed.alias("order"))
    return orders.withColumn("reason", sagg.bad_message_reason(F.col("value"), F.col("order")))


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages of topic ``orders`` that cannot be used as orders, with value, log time and reason."""
    return messages_with_reason(messages).where(F.col("reason").isNotNull()).drop("order")


def stream_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bad messages of the order topic with the reason."""
    return bad_messages(message_table(spark, root)).select("partition", "offset", "reason")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ingest routing bad messages to a quarantine sink and the rest to Silver; returns the quarantine.

    Two queries over the same source, each with its own checkpoint and file sink,
    so each sink is exactly-once on its own and together they hold every message
    once (the reason is a pure function of the message).
    """
    base = run_dir(spark, "stream_quarantine")
    src = message_stream(spark, root)
    return start_quarantine_split(spark, src, f"{base}/silver", f"{base}/quarantine", base)[1]


def start_quarantine_split(
    spark: SparkSession, messages: DataFrame, silver: str, quarantine: str, checkpoints: str
) -> tuple[DataFrame, DataFrame]:
    """Run the split ingest to the end; returns (Silver rows, quarantined messages) as stored."""
    bad = bad_messages(messages).select("partition", "offset", "reason", "value", "timestamp")
    good = messages_with_reason(messages).where(F.col("reason").isNull()).select(
        *[F.col("order")[n].alias(n) for n in MESSAGE_COLUMNS]
    )
    q1 = ingest.start_parquet_sink(spark, bad, quarantine, f"{checkpoints}/checkpoint_quarantine")
    q2 = ingest.start_parquet_sink(spark, good, silver, f"{checkpoints}/checkpoint_silver")
    _drain(q1)
    _drain(q2)
    return (
        ingest.read_sink(spark, silver, good.schema).select(*MESSAGE_COLUMNS),
        ingest.read_sink(spark, quarantine, bad.schema).select("partition", "offset", "reason", "value", "timestamp"),
    )


def stream_ingest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Final messages and bytes per UTC minute of log time on the order topic."""
    rate = sagg.ingest_rate(subscribe(message_stream(spark, root)))
    log, schema = _run_update_log(spark, "stream_ingest_rate", rate, ["minute"])
    return read_latest(spark, log, ["minute"], ["minute", "n_messages", "n_bytes"], schema)


def stream_top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with most messages on the stream, ranked."""
    counts = sagg.product_message_counts(_orders_stream(spark, root))
    log, schema = _run_update_log(spark, "stream_top_products", counts, ["product_name"])
    final = read_latest(spark, log, ["product_name"], ["product_name", "n_messages"], schema)
    order = [F.col("n_messages").desc(), F.col("product_name").asc()]
    top = final.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_name", "n_messages")


def stream_silver_compaction(spark: SparkSession, root: str, target_rows_per_file: int = 1_000_000) -> DataFrame:
    """Streaming Silver as readers see it after a compaction, with the stream still appending.

    The ingest drains the topic into its sink, the sink is compacted into a new
    version, and the result is read back through the compacted view.
    """
    base = run_dir(spark, "stream_silver_compaction")
    q = ingest.stream_to_silver(spark, message_stream(spark, root), f"{base}/sink", f"{base}/checkpoint")
    _drain(q)
    compacted = CompactedSink(spark, f"{base}/sink", f"{base}/compacted")
    compacted.compact(target_rows_per_file)
    return compacted.read().select(*MESSAGE_COLUMNS)


def sink_audit(messages: DataFrame, sink_rows: DataFrame) -> DataFrame:
    """Per partition of topic ``orders``: messages, sink rows, messages missing and extra rows.

    Both sides are first counted per (partition, offset), so the join is one row
    per message on each side.
    """
    m = subscribe(messages).groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("m"))
    s = sink_rows.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("s"))
    j = m.join(s, ["partition", "offset"], "full_outer").fillna(0, ["m", "s"])
    missing = F.when(F.col("s") == 0, F.col("m")).otherwise(F.lit(0))
    extra = F.greatest(F.col("s") - F.col("m"), F.lit(0))
    return j.groupBy("partition").agg(
        F.sum("m").alias("n_messages"),
        F.sum("s").alias("n_sink_rows"),
        F.sum(missing).alias("n_missing"),
        F.sum(extra).alias("n_extra"),
    )


def stream_sink_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the append-mode sink against the topic, per partition."""
    sink = stream_append_table(spark, root)
    return sink_audit(message_table(spark, root), sink).select(
        "partition", *[F.col(c).cast("long").alias(c) for c in ["n_messages", "n_sink_rows", "n_missing", "n_extra"]]
    )


# Reference SQL (DuckDB) for the results plain SQL can state.
STREAM_ROWS_SQL = with_messages('SELECT order_id, product_name, price, quantity, "timestamp" FROM messages')
STREAM_APPEND_SQL = with_messages('SELECT "partition", "offset", order_id, product_name, price, quantity, "timestamp" FROM messages')
FLATTEN_STRUCT_SQL = with_messages(
    "SELECT 'orders' AS topic, \"partition\", \"offset\", order_id, product_name, price, quantity, \"timestamp\" FROM messages"
)
KAFKA_SOURCE_SQL = "SELECT * FROM order_messages WHERE topic = 'orders'"
STREAM_PARQUET_SINK_SQL = "SELECT * FROM order_messages"
STREAM_BAD_MESSAGES_SQL = with_messages('SELECT "partition", "offset", reason FROM messages WHERE reason IS NOT NULL')
STREAM_QUARANTINE_SQL = with_messages(
    'SELECT "partition", "offset", reason, "value", log_time AS "timestamp" FROM messages WHERE reason IS NOT NULL'
)
STREAM_PARTITION_OFFSETS_SQL = """SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset,
  max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS n_missing,
  min("timestamp") AS first_log_time, max("timestamp") AS last_log_time,
  count(CASE WHEN "value" IS NULL THEN 1 END) AS n_tombstones
FROM order_messages GROUP BY topic, "partition\""""
STREAM_INGEST_RATE_SQL = """SELECT date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute, count(*) AS n_messages,
  CAST(sum(coalesce(octet_length("value"), 0)) AS BIGINT) AS n_bytes
FROM order_messages WHERE topic = 'orders' GROUP BY 1"""
STREAM_TOP_PRODUCTS_SQL = with_messages(
    """SELECT CAST(row_number() OVER (ORDER BY n_messages DESC, product_name ASC) AS INTEGER) AS rank, product_name, n_messages
FROM (SELECT product_name, count(*) AS n_messages FROM messages WHERE product_name IS NOT NULL GROUP BY 1)
ORDER BY n_messages DESC, product_name ASC LIMIT 10"""
)
STREAM_REVENUE_BY_PRODUCT_SQL = with_messages(
    f"""SELECT product_name, {REVENUE} AS total_revenue, count(*) AS n_messages,
  CAST(sum(quantity) AS BIGINT) AS total_quantity FROM messages GROUP BY product_name"""
)
STREAM_GOLD_BY_PRODUCT_SQL = with_messages(
    f"""SELECT product_name, {REVENUE} AS total_revenue, count(order_id) AS total_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_time, "partition", "offset") AS place FROM messages)
WHERE order_id IS NULL OR place = 1 GROUP BY product_name"""
)

# The payload's event-time column, quoted for DuckDB (timestamp is a keyword).
_PAYLOAD_TIME = '"timestamp"'
STREAM_WINDOWED_REVENUE_SQL = with_messages(
    f"""SELECT date_trunc('hour', et) AS window_start, product_name, {REVENUE} AS total_revenue, count(*) AS n_messages
FROM (SELECT *, {_ts(_PAYLOAD_TIME)} AS et FROM messages) WHERE et IS NOT NULL GROUP BY 1, 2"""
)
_EVENT = f"({_ts(_PAYLOAD_TIME)} - INTERVAL 7 HOURS)"
STREAM_LATE_EVENTS_SQL = with_messages(
    f"""SELECT "partition", "offset", order_id, event_time, log_time, lag_seconds FROM (
  SELECT "partition", "offset", order_id, {_EVENT} AS event_time, log_time,
    CAST(trunc((epoch_us(log_time) - epoch_us({_EVENT})) / 1000000) AS BIGINT) AS lag_seconds
  FROM messages) WHERE event_time IS NOT NULL AND lag_seconds > 300"""
)
STREAM_EVENT_LAG_SQL = with_messages(
    f"""SELECT date_trunc('hour', log_time AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_messages,
  avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT log_time, (epoch_us(log_time) - epoch_us({_EVENT})) / 1000000.0 AS lag FROM messages)
WHERE lag IS NOT NULL GROUP BY 1"""
)
_MESSAGES_AS_ORDERS = (
    "SELECT 'stream' AS source, order_id, CAST(NULL AS INTEGER) AS customer_id, product_name, price, quantity, "
    f"CAST(NULL AS VARCHAR) AS status, {_ts(_PAYLOAD_TIME)} AS event_time FROM messages"
)
UNIFIED_ORDERS_SQL = with_messages(
    _with_silver(
        "SELECT 'batch' AS source, order_uuid AS order_id, customer_id, product_name, price, "
        "CAST(NULL AS INTEGER) AS quantity, status, created_at AS event_time FROM silver\nUNION ALL\n" + _MESSAGES_AS_ORDERS
    )
)
UNIFIED_REVENUE_BY_PRODUCT_SQL = f"""WITH u AS ({UNIFIED_ORDERS_SQL})
SELECT product_name, {REVENUE} AS total_revenue,
  count(*) FILTER (WHERE order_id IS NOT NULL AND source = 'batch') AS n_batch,
  count(*) FILTER (WHERE order_id IS NOT NULL AND source = 'stream') AS n_stream
FROM u GROUP BY product_name"""
STREAM_SINK_AUDIT_SQL = """SELECT "partition", count(*) AS n_messages, count(*) AS n_sink_rows, CAST(0 AS BIGINT) AS n_missing,
  CAST(0 AS BIGINT) AS n_extra FROM order_messages WHERE topic = 'orders' GROUP BY 1"""
