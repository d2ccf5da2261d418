"""Replay of dead letters: orders that were set aside, brought back into streaming Silver.

Only the running ingest may write to its sink, whose readers see just the files in the
stream's commit log. Replayed orders therefore go to a table beside the sink, and
``ingest.read_silver`` returns both. The ingest keeps its checkpoint and need not stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.reference_sql import MESSAGE_ROWS_SQL, with_messages
from orderlake.plans.streams import messages_with_reason
from orderlake.schemas import MESSAGE_COLUMNS
from orderlake.session import run_dir
from orderlake.sources.messages import message_stream, message_table
from orderlake.streaming import ingest

DEAD_LETTER_TOPIC = "orders.dlq"
# A letter's place is not one in the topic of orders, so it has names of its own beside other Silver rows.
LETTERS = "letter_partition int, letter_offset long, order_id string, product_name string, price double, quantity int, timestamp string"


def usable_letters(messages: DataFrame, topic: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """The earliest usable letter of each order, with its place in the dead-letter topic."""
    usable = messages_with_reason(messages, topic).where("reason is null")
    first = F.min(F.struct("timestamp", "partition", "offset", "order")).alias("first")
    return usable.groupBy("order.order_id").agg(first).select(
        F.col("first.partition").alias("letter_partition"), F.col("first.offset").alias("letter_offset"), "first.order.*")


def replay(spark: SparkSession, messages: DataFrame, sink: str, topic: str = DEAD_LETTER_TOPIC) -> None:
    """Adds the usable dead letters among ``messages`` to the Silver ``sink``, save orders it already holds.

    A replay may be repeated at any time: orders that an earlier one added, even one that
    was stopped halfway, are in Silver and are left out. One replay runs at a time. An order
    that is published again after its replay gives a further row, as any repeated message does.
    """
    # Stored first, so that the planner knows how few letters there are beside all of Silver.
    path = run_dir(spark, "dead_letters")
    usable_letters(messages, topic).write.parquet(path)
    letters = spark.read.schema(LETTERS).parquet(path)
    held = ingest.read_silver(spark, sink).select("order_id").join(letters.select("order_id"), "order_id", "left_semi").distinct()
    new = letters.join(held, "order_id", "left_anti").select(letters.columns)
    new.write.mode("append").parquet(ingest.path_beside(sink, ingest.REPLAYED))


def replayed_letters(spark: SparkSession, sink: str) -> DataFrame:
    """All orders replayed into ``sink``, with their letters' places."""
    stored = spark.read.schema(LETTERS).parquet(ingest.path_beside(sink, ingest.REPLAYED))
    return stored.select(F.col("letter_partition").alias("partition"), F.col("letter_offset").alias("offset"), *MESSAGE_COLUMNS)


def dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    """The orders that a replay of the dead-letter topic adds to streaming Silver."""
    base = run_dir(spark, "dead_letter_replay")
    ingest.run_to_end(ingest.stream_to_silver(spark, message_stream(spark, root), f"{base}/sink", f"{base}/checkpoint"))
    replay(spark, message_table(spark, root), f"{base}/sink")
    return replayed_letters(spark, f"{base}/sink")


_LETTER_ROWS_SQL = MESSAGE_ROWS_SQL.replace("topic = 'orders'", f"topic = '{DEAD_LETTER_TOPIC}'")
DEAD_LETTER_REPLAY_SQL = with_messages(
    f"""WITH letters AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_time, "partition", "offset") AS place
  FROM ({_LETTER_ROWS_SQL}) WHERE reason IS NULL)
SELECT "partition", "offset", order_id, product_name, price, quantity, "timestamp" FROM letters
WHERE place = 1 AND order_id NOT IN (SELECT order_id FROM messages WHERE order_id IS NOT NULL)"""
)
