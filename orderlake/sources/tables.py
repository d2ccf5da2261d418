"""Parquet tables: read by path, replace whole, and small dimension tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import table_path

CATALOG_TABLE = "product_catalog"
# A dimension table is broadcast only when it holds at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table by path, schema from the files."""
    return spark.read.parquet(path)


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``; a rerun adds no rows.

    The replacement is not atomic: a write that fails midway leaves the table
    partly written.  Jobs that use it rebuild their tables from Bronze.
    """
    df.write.mode("overwrite").parquet(path)


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, CATALOG_TABLE))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows.  A larger side is left to the
    planner, which then shuffles both sides of the join.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def is_missing_table(error: Exception) -> bool:
    """True when ``error`` says a table path does not exist or holds no data files yet.

    Callers treat only this as "nothing written yet"; any other read failure (a
    storage outage, a permission error) propagates instead of being mistaken
    for an empty table.
    """
    if not isinstance(error, AnalysisException):
        return False
    text = str(error)
    return any(k in text for k in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA"))
