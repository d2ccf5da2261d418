"""The order message source, in the fixed envelope (key, value, topic, partition, offset, timestamp, timestampType).

In production this is Kafka (``kafka_source``).  Any stream or table with the
same envelope can stand in for it: ``message_table`` and ``message_stream`` read
a stored copy of the topic, as a batch or as a file stream, so the ingest jobs
run unchanged on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import ENVELOPE
from orderlake.session import table_path

ORDERS_TOPIC = "orders"
MESSAGE_TABLE = "order_messages"


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str = ORDERS_TOPIC,
    options: dict[str, str] | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Subscribe to one topic; source options (``minPartitions``, ``startingOffsets``,
    ``maxOffsetsPerTrigger``, security settings) pass through unchanged.

    Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def message_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored topic copy as a batch DataFrame, all topics."""
    return spark.read.parquet(table_path(root, MESSAGE_TABLE))


def message_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored topic copy as a file stream with the envelope schema, all topics.

    The table may be a folder of part files (as Spark writes tables), read as the
    stream's folder, or a single file, read from its parent folder through a file
    name filter, since a file stream source lists a folder.
    """
    path = table_path(root, MESSAGE_TABLE)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{MESSAGE_TABLE}.parquet")
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{MESSAGE_TABLE}.parquet").parquet(root)
    return reader.parquet(path)


def envelope_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of envelope Parquet files as a stream (a landing area for topic copies)."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def subscribe(messages: DataFrame, topic: str = ORDERS_TOPIC) -> DataFrame:
    """Only the messages of ``topic`` (exact match), envelope unchanged."""
    return messages.where(F.col("topic") == topic)


def kafka_publish(messages: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None, checkpoint: str | None = None):
    """Publish rows with ``key``/``value`` binary columns to ``topic``.

    A batch DataFrame is written once; a streaming one starts a query that needs
    ``checkpoint``.  Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    if messages.isStreaming:
        w = messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        return w.option("checkpointLocation", checkpoint).start()
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
    return None
