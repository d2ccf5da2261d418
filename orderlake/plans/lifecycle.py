"""Silver table lifecycle: point-in-time rebuilds, deletes, keyed upserts, incremental loads.

Tables that change are kept as immutable versions: each change writes a new
version folder and then records it in the table's version log, a small
append-only Parquet table.  Readers open the latest logged version, so they see
the old table or the new one, never a half-written one, and a failed write
leaves no trace in the log.
"""

from __future__ import annotations

import uuid

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import records as rec
from orderlake.operators.aggregates import gold
from orderlake.operators.projections import to_silver, typed_records
from orderlake.plans.batch import silver_rows
from orderlake.schemas import SILVER
from orderlake.session import run_dir
from orderlake.sources.bronze import json_records, orders_glob_lines, read_landed_lines
from orderlake.sources.tables import is_missing_table, parquet_overwrite

UTC = _dt.timezone.utc
AS_OF = _dt.datetime(2026, 5, 15, tzinfo=UTC)
MERGE_CUTOFF = _dt.datetime(2026, 5, 15, tzinfo=UTC)
ERASED_CUSTOMER = 7311


class VersionedTable:
    """A table stored as immutable version folders plus an append-only version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_versions: list[int] = []

    @property
    def _log(self) -> str:
        return f"{self.root}/_log"

    def current_version(self) -> int | None:
        try:
            log = self.spark.read.parquet(self._log)
        except Exception as e:
            if is_missing_table(e):
                return None
            raise
        return log.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version of {self.root}")
        return self.spark.read.parquet(f"{self.root}/v{v:06d}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then log it; returns the version number."""
        current = self.current_version()
        v = 0 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v{v:06d}")
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(self._log)
        self._own_versions.append(v)
        return v

    def empty_before(self, version: int) -> None:
        """Replace the rows of earlier versions that this object wrote by none.

        Versions written elsewhere stay: their readers are unknown here, so the
        storage's retention has to remove them.
        """
        for v in [v for v in self._own_versions if v < version]:
            self.spark.createDataFrame([], self.read(v).schema).write.mode("overwrite").parquet(f"{self.root}/v{v:06d}")


def silver_as_of(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Silver rebuilt from only the objects landed at or before ``as_of``.

    The landing-time filter is pushed to the Parquet scan, so row groups landed
    later are skipped without being read.
    """
    lines = read_landed_lines(spark, root).where(F.col("landed_at") <= F.lit(as_of))
    return silver_rows(lines)


def delete_customer(spark: SparkSession, silver_table: VersionedTable, gold_path: str, customer: int) -> DataFrame:
    """Rewrite Silver without ``customer``'s rows and rebuild Gold from it; returns the new Silver.

    Once both are written, the earlier versions of ``silver_table`` are emptied, so
    none of its files holds the customer (see ``VersionedTable.empty_before``).
    """
    current = silver_table.read()
    kept = current.where(F.col("customer_id").isNull() | (F.col("customer_id") != customer))
    version = silver_table.commit(kept)
    new = silver_table.read(version)
    parquet_overwrite(gold(new), gold_path)
    silver_table.empty_before(version)
    return new


def delete_customer_orders(spark: SparkSession, root: str, customer: int = ERASED_CUSTOMER) -> DataFrame:
    """Silver after erasing one customer's orders (Gold rebuilt beside it)."""
    base = run_dir(spark, "delete_customer_orders")
    table = VersionedTable(spark, f"{base}/silver")
    table.commit(silver_rows(read_landed_lines(spark, root)))
    return delete_customer(spark, table, f"{base}/gold", customer)


KEYED_COLUMNS = rec.LATEST_COLUMNS + ["object_key"]


def merge_latest(stored: DataFrame, incoming_records: DataFrame) -> DataFrame:
    """The keyed table after merging new records: per order id, the winner among stored and new.

    Stored rows keep the landing time and object of the record that won.  The lines
    of one object arrive together, so its own records are compared before the merge
    and line texts are neither stored nor shuffled again.  Merging the same records
    twice changes nothing.
    """
    new_latest = rec.latest_records(incoming_records).select(*KEYED_COLUMNS)
    both = stored.select(*KEYED_COLUMNS).unionByName(new_latest)
    return rec.latest_records(both, within_object=[]).select(*KEYED_COLUMNS)


def silver_upsert_merge(spark: SparkSession, root: str, cutoff: _dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Keyed Silver built from objects landed before ``cutoff``, then merged with the later ones."""
    base = run_dir(spark, "silver_upsert_merge")
    table = VersionedTable(spark, f"{base}/keyed")
    recs = typed_records(json_records(orders_glob_lines(read_landed_lines(spark, root))), ["object_key", "landed_at", "body", "element"])
    before = recs.where(F.col("landed_at") < F.lit(cutoff))
    after = recs.where(F.col("landed_at") >= F.lit(cutoff))
    first = table.commit(rec.latest_records(before).select(*KEYED_COLUMNS))
    merged = table.commit(merge_latest(table.read(first), after))
    return table.read(merged).select(*rec.LATEST_COLUMNS)


class IncrementalLoader:
    """Types objects not yet processed on each run and appends them to Silver.

    A checkpoint table names every processed object, so an object that appears
    late is loaded whatever its ``landed_at``.  A run finds new objects from the
    key and time columns alone, writes their rows to a folder of its own and only
    then appends their keys to the checkpoint.  A run stopped in between leaves a
    folder that no reader opens, and its objects are new again for the next one.
    """

    def __init__(self, spark: SparkSession, silver_root: str, checkpoint: str):
        self.spark = spark
        self.silver_root = silver_root.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")

    def processed(self) -> DataFrame:
        """``object_key, run`` of each object in Silver."""
        try:
            return self.spark.read.parquet(self.checkpoint)
        except Exception as e:
            if is_missing_table(e):
                return self.spark.createDataFrame([], "object_key string, run string")
            raise

    def write_run(self, lines: DataFrame, upper_us: int) -> str:
        """Type and write the unprocessed objects landed up to ``upper_us``; does not commit."""
        run = f"run-{uuid.uuid4().hex}"
        landed = lines.where(F.col("landed_at") <= F.timestamp_micros(F.lit(upper_us)))
        new = landed.select("object_key").distinct().join(self.processed(), "object_key", "left_anti")
        keys = f"{self.checkpoint}-pending/{run}"
        new.withColumn("run", F.lit(run)).write.parquet(keys)
        chosen = landed.join(self.spark.read.parquet(keys).select("object_key"), "object_key", "left_semi")
        to_silver(json_records(orders_glob_lines(chosen.select(lines.columns)), scan=lines)).write.parquet(f"{self.silver_root}/run={run}")
        return run

    def commit(self, run: str) -> None:
        self.spark.read.parquet(f"{self.checkpoint}-pending/{run}").write.mode("append").parquet(self.checkpoint)

    def run(self, lines: DataFrame, upper_us: int) -> None:
        self.commit(self.write_run(lines, upper_us))

    def read(self) -> DataFrame:
        """Silver rows of committed runs only."""
        runs = self.processed().select("run").distinct()
        try:
            stored = self.spark.read.parquet(self.silver_root)
        except Exception as e:
            if is_missing_table(e):
                return self.spark.createDataFrame([], SILVER)
            raise
        return stored.join(runs, "run", "left_semi").select(*[f.name for f in SILVER.fields])


def incremental_bronze_to_silver(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Silver loaded in ``runs`` incremental runs, one of them interrupted before its commit.

    Run bounds are quantiles of the objects' landing times, the last being the
    latest landing time, so the runs together cover every object.
    """
    base = run_dir(spark, "incremental_bronze_to_silver")
    lines = read_landed_lines(spark, root)
    loader = IncrementalLoader(spark, f"{base}/silver", f"{base}/checkpoint")
    probs = [i / runs for i in range(1, runs)]
    # Quantiles over objects, not lines: one bulk export can hold most of the lines.
    stamps = lines.select("object_key", F.unix_micros("landed_at").alias("us")).distinct()
    cuts = stamps.approxQuantile("us", probs, 0.001) if probs else []
    last = stamps.agg(F.max("us")).first()[0]
    if last is None:
        return loader.read()
    bounds = sorted(set(int(c) for c in cuts if c < last)) + [int(last)]
    for i, upper in enumerate(bounds):
        if i == 1:
            loader.write_run(lines, upper)  # a stop after writing, before committing
        loader.run(lines, upper)
    return loader.read()
