"""Stateful stream aggregates with an exactly-once changelog sink.

Aggregates run in update mode: each micro-batch emits only the groups it
changed, with their new totals, while Spark keeps the running state in the
checkpoint.  ``start_update_log`` writes every batch's updates to a folder named
after the batch id; a batch replayed after a failure overwrites its own folder,
so the log holds each batch once.  Every ``fold_every`` batches the log is folded
into a full table, the current value of every group.  ``read_latest`` returns
those values from the latest full table and the updates after it, so a read costs
the groups and a bounded number of batches, however long the stream has run.
Updates and full tables older than the latest full one are no longer read; the
storage's retention can remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.tables import is_missing_table
from orderlake.streaming.ingest import check_sink_pairing

BATCH_COLUMN = "batch_id"
FOLD_EVERY = 50


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={batch_id:012d}"


def _updates(path: str) -> str:
    return f"{path.rstrip('/')}/updates"


def _full(path: str) -> str:
    return f"{path.rstrip('/')}/full"


def start_update_log(
    aggregated: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    trigger: dict | None = None,
    output_mode: str = "update",
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Run a streaming aggregate over ``keys``, writing each batch's updated groups under ``path``.

    A new checkpoint over an old log is refused: its batches would start at 0 again,
    below the old ones, and the old totals would win.
    """
    check_sink_pairing(aggregated.sparkSession, _updates(path), checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(_updates(path), batch_id))
        if (batch_id + 1) % fold_every == 0:
            current = _fold(_log_since_full(batch.sparkSession, path, before=batch_id), keys, batch.columns)
            current.write.mode("overwrite").parquet(_batch_path(_full(path), batch_id))

    return (
        aggregated.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _log_since_full(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The latest full table (of a batch ``before`` the given one) and all updates after it."""
    updates = spark.read.parquet(_updates(path))
    try:
        full = spark.read.parquet(_full(path))
    except Exception as e:
        if is_missing_table(e):
            return updates
        raise
    if before is not None:
        full = full.where(F.col(BATCH_COLUMN) < before)
    last = full.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return updates
    return full.where(F.col(BATCH_COLUMN) == last).unionByName(updates.where(F.col(BATCH_COLUMN) > last))


def _fold(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of the highest batch per key.

    ``max_by`` over the batch id is an aggregate combined map-side, so a key updated
    in every batch costs one partial row per task.
    """
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*columns)


def read_latest(spark: SparkSession, path: str, keys: list[str], columns: list[str], schema=None) -> DataFrame:
    """The latest value of every group in an update log.

    A log with no batches yet gives an empty table when the row ``schema`` is known.
    """
    try:
        log = _log_since_full(spark, path)
    except Exception as e:
        if schema is None or not is_missing_table(e):
            raise
        return spark.createDataFrame([], schema).select(*columns)
    return _fold(log, keys, columns)
