"""Upkeep of a streaming Parquet sink: compaction with an atomic swap for readers.

A file sink collects many small files, one set per micro-batch.  ``CompactedSink``
keeps a compacted copy beside the sink without touching it, so the running
stream and its checkpoint stay valid:

* ``compact`` reads one snapshot of the sink through its commit log and writes
  the rows of files no earlier version covers as a new segment of a few large
  files, with the names of the sink files they replace, as version ``n``;
* it then appends ``n`` to a version log, a one-row Parquet append that Spark
  commits atomically: that append is the swap;
* ``read`` opens the latest version's segments and the sink files that version
  does not cover (those the stream wrote after it), found by file name.

A reader therefore sees either the old version with more uncovered files or the
new one with fewer, never both copies of a row and never neither.  A compaction
that fails before its log append leaves no trace readers can see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import is_missing_table
from orderlake.streaming.ingest import read_sink, with_added

FILE_COLUMN = "_source_file"


class CompactedSink:
    def __init__(self, spark: SparkSession, sink: str, root: str):
        self.spark = spark
        self.sink = sink
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_versions"

    def current_version(self) -> int | None:
        try:
            log = self.spark.read.parquet(self._log)
        except Exception as e:
            if is_missing_table(e):
                return None
            raise
        return log.agg(F.max("version")).first()[0]

    def _version_dir(self, v: int) -> str:
        return f"{self.root}/v{v:06d}"

    def _segments(self, v: int) -> list[str]:
        # One row per compaction so far: a short list, read on the driver.
        return [r.path for r in self.spark.read.parquet(f"{self._version_dir(v)}/segments").collect()]

    def _uncovered(self, sink_rows: DataFrame, version: int | None) -> DataFrame:
        """Names of the sink files that ``version`` does not cover; reads no data columns."""
        names = sink_rows.select(F.col("_metadata.file_name").alias(FILE_COLUMN)).distinct()
        if version is None:
            return names
        return names.join(self.spark.read.parquet(f"{self._version_dir(version)}/files"), FILE_COLUMN, "left_anti")

    def _sink_files(self, names: DataFrame) -> list[str]:
        # What the stream wrote since the last compaction: a short list, read on the driver.
        return [f"{self.sink.rstrip('/')}/{r[0]}" for r in names.collect()]

    def compact(self, target_rows_per_file: int = 1_000_000) -> int:
        """Compact the sink files no version covers yet into a new segment; returns the latest version.

        Incremental: earlier segments are kept as they are, so each run reads and
        writes only what the stream added since the last one.  With nothing added
        there is no new version.
        """
        snapshot = read_sink(self.spark, self.sink)  # one listing of the commit log, fixed for this run
        current = self.current_version()
        v = 0 if current is None else current + 1
        base = self._version_dir(v)
        self._uncovered(snapshot, current).write.mode("overwrite").parquet(f"{base}/new_files")
        covered = self.spark.read.parquet(f"{base}/new_files")
        rows, segments = snapshot, []
        if current is not None:
            fresh = self._sink_files(covered)
            if not fresh:
                return current
            rows = self.spark.read.schema(snapshot.schema).parquet(*fresh)
            covered = self.spark.read.parquet(f"{self._version_dir(current)}/files").unionByName(covered)
            segments = self._segments(current)
        covered.write.mode("overwrite").parquet(f"{base}/files")
        files = max(1, -(-rows.count() // target_rows_per_file))
        segment = f"{base}/segment"
        # coalesce merges input splits into ``files`` writers without a shuffle.
        rows.coalesce(files).write.mode("overwrite").parquet(segment)
        self.spark.createDataFrame([(p,) for p in segments + [segment]], "path string").write.mode(
            "overwrite"
        ).parquet(f"{base}/segments")
        self.spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(self._log)
        return v

    def read(self) -> DataFrame:
        """The compacted segments of the latest version, the sink files written after it, and orders added beside it."""
        v = self.current_version()
        live = read_sink(self.spark, self.sink)
        if v is None:
            return with_added(live, self.sink)
        newer = self._sink_files(self._uncovered(live, v))
        return with_added(self.spark.read.schema(live.schema).parquet(*self._segments(v), *newer), self.sink)
