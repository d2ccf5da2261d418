"""Order messages -> typed streaming Silver.

Every message of the ``orders`` topic gives exactly one Silver row, late,
repeated or malformed: the value is decoded as UTF-8 and parsed against the
five-field payload schema, and a value that is not a JSON object gives an
all-NULL row.  The sink is Spark's Parquet file sink, whose commit log and the
query checkpoint together make the output exactly-once per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.strict_json import parse_whole, quote_numbers
from orderlake.functions.wire import decode_value as _decode
from orderlake.schemas import MESSAGE, MESSAGE_COLUMNS
from orderlake.sources.messages import subscribe
from orderlake.sources.tables import is_missing_table

ID_COLUMNS = ["topic", "partition", "offset"]
TEXT_FIELDS = [f.name for f in MESSAGE.fields if f.dataType == T.StringType()]
# A text field holding a number whose written form parsing can change.
_WRITTEN_NUMBER = rf'"(?:{"|".join(TEXT_FIELDS)})"\s*:\s*(?:-?[0-9]+[.eE]|-0)'

# Kinds of orders that other jobs add to a Silver sink.
REPLAYED, BACKFILLED = ADDED = ("replayed", "backfilled")


class CheckpointMismatchError(RuntimeError):
    """A new checkpoint was given for a sink that already holds committed batches."""


def decode_value(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` envelope columns and ``value`` decoded from UTF-8; key and times dropped."""
    cols = ID_COLUMNS if keep is None else keep
    return messages.select(*cols, _decode("value").alias("value"))


def _as_written(parsed: Column) -> Column:
    """The order of a parse, its text fields taken from the parse with quoted numbers, if there is one."""
    plain, quoted = parsed["plain"], parsed["quoted"]

    def value(name: str) -> Column:
        scalar = ~plain[name].startswith("{") & ~plain[name].startswith("[")
        return (F.when(scalar, quoted[name]).otherwise(plain[name]) if name in TEXT_FIELDS else plain[name]).alias(name)

    return F.when(quoted.isNull(), plain).otherwise(F.struct(*[value(n) for n in MESSAGE_COLUMNS]))


def parse_order(text: Column) -> Column:
    """The payload struct, or NULL when the text is not exactly one JSON object in valid UTF-8.

    Field names are case-sensitive and extra fields are ignored; a field of the
    wrong JSON type (a quoted price, a fractional or out-of-range quantity) is NULL
    while the others survive.  String fields take a scalar's text, a number's as written.
    """
    quoted = F.when(text.rlike(_WRITTEN_NUMBER), parse_whole(quote_numbers(text), MESSAGE))
    both = F.array(F.struct(parse_whole(text, MESSAGE).alias("plain"), quoted.alias("quoted")))
    return F.when(F.is_valid_utf8(text), F.get(F.transform(both, _as_written), F.lit(0)))


def parse_payload(text: Column) -> Column:
    """The payload struct: NULL for NULL or empty text, all-NULL fields for non-objects."""
    return F.when(text != "", F.coalesce(parse_order(text), F.from_json(F.lit("{}"), MESSAGE)))


def parse_json(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``data``, the parsed payload struct."""
    cols = ID_COLUMNS if keep is None else keep
    return decoded.select(*cols, parse_payload(F.col("value")).alias("data"))


def flatten_payload(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns and the five payload fields; a NULL struct gives NULL fields."""
    cols = ID_COLUMNS if keep is None else keep
    return parsed.select(*cols, *[F.col("data")[n].alias(n) for n in MESSAGE_COLUMNS])


def orders_from_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed order rows from envelope rows of the ``orders`` topic (batch or streaming)."""
    cols = keep or []
    text = _decode("value")
    parsed = subscribe(messages).select(*cols, parse_payload(text).alias("data"))
    return parsed.select(*cols, *[F.col("data")[n].alias(n) for n in MESSAGE_COLUMNS])


def _has_rows(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.text(path).isEmpty()
    except Exception as e:
        if is_missing_table(e):
            return False
        raise


def _has_committed_batches(spark: SparkSession, sink: str) -> bool:
    """True when the sink has committed a batch: its commit log has an entry or, without one, the folder has data."""
    if _has_rows(spark, f"{sink.rstrip('/')}/_spark_metadata"):
        return True
    try:
        spark.read.parquet(sink)
        return True
    except Exception as e:
        if is_missing_table(e):
            return False
        raise


def check_sink_pairing(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint over a sink that already committed batches.

    The file sink skips batch ids it has already committed, so a new checkpoint
    (restarting at batch 0) over an old sink would silently drop data.
    """
    sink_committed = _has_committed_batches(spark, sink)
    checkpoint_started = _has_rows(spark, f"{checkpoint.rstrip('/')}/offsets")
    if sink_committed and not checkpoint_started:
        raise CheckpointMismatchError(
            f"sink {sink} already holds committed batches but checkpoint {checkpoint} is new"
        )


def start_parquet_sink(
    spark: SparkSession,
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to Parquet files at ``sink`` with the query checkpoint.

    ``trigger`` takes ``DataStreamWriter.trigger`` arguments, such as
    ``{"availableNow": True}`` for a bounded run or ``{"processingTime": "1 minute"}``.
    """
    check_sink_pairing(spark, sink, checkpoint)
    w = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def stream_to_silver(
    spark: SparkSession,
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep: list[str] | None = None,
) -> StreamingQuery:
    """Start the ingest: ``orders`` messages -> typed rows -> Parquet sink (append)."""
    return start_parquet_sink(spark, orders_from_messages(messages, keep), sink, checkpoint, trigger)


def read_sink(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """A file sink read by its folder, so only files of committed batches are seen.

    A sink with no data files yet gives an empty table when ``schema`` is known.
    """
    try:
        return spark.read.parquet(sink)
    except Exception as e:
        if schema is not None and is_missing_table(e):
            return spark.createDataFrame([], schema)
        raise


def path_beside(sink: str, kind: str) -> str:
    """Where orders added to a Silver sink lie: beside it, since only its own stream may write to it."""
    return f"{sink.rstrip('/')}_{kind}"


def with_added(rows: DataFrame, sink: str) -> DataFrame:
    """``rows`` of a Silver sink and the orders replayed or backfilled into it, if any, in the columns of ``rows``."""
    for kind in ADDED:
        try:
            added = rows.sparkSession.read.parquet(path_beside(sink, kind))
        except Exception as e:
            if is_missing_table(e):
                continue
            raise
        rows = rows.unionByName(added.select([c for c in rows.columns if c in added.columns]), allowMissingColumns=True)
    return rows


def read_silver(spark: SparkSession, sink: str, schema=MESSAGE) -> DataFrame:
    """Streaming Silver as its readers see it: what the ingest wrote and what was added beside it."""
    return with_added(read_sink(spark, sink, schema), sink)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) run to finish, raising its failure if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
