"""The batch path: Bronze lines -> Silver -> Gold -> ranked report.

Each job reads and writes Parquet by path and takes the session from its
caller.  ``bronze_to_silver`` and ``silver_to_gold`` are map-only and
one-shuffle jobs respectively: typing is per line, and Gold is a hash
aggregation whose partial step collapses every task's rows to one per product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.aggregates import gold
from orderlake.operators.projections import to_silver
from orderlake.operators.ranking import DEFAULT_TOP, top_products
from orderlake.sources.bronze import json_records, landed_lines_from_files, orders_glob_lines, read_landed_lines
from orderlake.sources.tables import parquet_overwrite, parquet_scan
from orderlake.session import run_dir


class EmptyBronzeError(RuntimeError):
    """Raised when no landed object matches ``orders/*.json``."""


def silver_rows(lines: DataFrame, stamp: _dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """Silver rows typed from landed lines (lazy; the batch job's read, parse and cast)."""
    return to_silver(json_records(orders_glob_lines(lines)), stamp, keep)


def silver_from_json_files(spark: SparkSession, folder: str, stamp: _dt.datetime | None = None) -> DataFrame:
    """Silver rows typed from a folder of landed JSON Lines files (``*.json``), as stored in an object store."""
    return silver_rows(landed_lines_from_files(spark, folder), stamp)


def import_landed_files(spark: SparkSession, folder: str, landed_path: str, silver_path: str) -> DataFrame:
    """Write the landing table from a folder of landed files, then Silver from that table; returns the landing table."""
    parquet_overwrite(landed_lines_from_files(spark, folder), landed_path)
    landed = parquet_scan(spark, landed_path)
    bronze_to_silver(spark, landed, silver_path)
    return landed


def silver_from_root(spark: SparkSession, root: str, stamp: _dt.datetime | None = None) -> DataFrame:
    return silver_rows(read_landed_lines(spark, root), stamp)


def bronze_to_silver(
    spark: SparkSession, lines: DataFrame, silver_path: str, stamp: _dt.datetime | None = None
) -> DataFrame:
    """Type every landed order line and overwrite the Silver table; returns Silver as stored."""
    parquet_overwrite(silver_rows(lines, stamp), silver_path)
    return parquet_scan(spark, silver_path)


def silver_to_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Revenue and order count per product from stored Silver; overwrites Gold."""
    parquet_overwrite(gold(parquet_scan(spark, silver_path)), gold_path)
    return parquet_scan(spark, gold_path)


def revenue_report(spark: SparkSession, gold_path: str, n: int = DEFAULT_TOP) -> DataFrame:
    """The top ``n`` products of the stored Gold table by revenue."""
    return top_products(parquet_scan(spark, gold_path), n)


def full_refresh(
    spark: SparkSession, lines: DataFrame, silver_path: str, gold_path: str, stamp: _dt.datetime | None = None
) -> DataFrame:
    """Rebuild Silver from all of Bronze, then Gold from Silver; returns Gold.

    Refuses a Bronze with no matching object, so a wrong path cannot blank both
    tables, and does not touch Gold when the Silver step fails.
    """
    if orders_glob_lines(lines).isEmpty():
        raise EmptyBronzeError("no landed object matches orders/*.json")
    bronze_to_silver(spark, lines, silver_path, stamp)
    return silver_to_gold(spark, silver_path, gold_path)


# Functions of (spark, root): each runs a job over the tables in ``root`` and
# writes its outputs under a new folder of the session's work folder.


def bronze_to_silver_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver as written by ``bronze_to_silver`` from the landing table in ``root``."""
    base = run_dir(spark, "bronze_to_silver")
    return bronze_to_silver(spark, read_landed_lines(spark, root), f"{base}/silver")


def silver_to_gold_table(spark: SparkSession, root: str) -> DataFrame:
    """Gold as written by ``silver_to_gold`` from a freshly built Silver."""
    base = run_dir(spark, "silver_to_gold")
    bronze_to_silver(spark, read_landed_lines(spark, root), f"{base}/silver")
    return silver_to_gold(spark, f"{base}/silver", f"{base}/gold")


def revenue_report_table(spark: SparkSession, root: str, n: int = DEFAULT_TOP) -> DataFrame:
    """The top-``n`` report over a Gold table built from ``root``."""
    base = run_dir(spark, "revenue_report")
    bronze_to_silver(spark, read_landed_lines(spark, root), f"{base}/silver")
    silver_to_gold(spark, f"{base}/silver", f"{base}/gold")
    return revenue_report(spark, f"{base}/gold", n)


def full_refresh_table(spark: SparkSession, root: str) -> DataFrame:
    """Gold from one full refresh over the landing table in ``root``."""
    base = run_dir(spark, "full_refresh")
    return full_refresh(spark, read_landed_lines(spark, root), f"{base}/silver", f"{base}/gold")


def parquet_overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    """Silver written twice to one path; the path holds only the second write."""
    base = run_dir(spark, "parquet_overwrite")
    lines = read_landed_lines(spark, root)
    parquet_overwrite(silver_rows(lines), f"{base}/silver")
    parquet_overwrite(silver_rows(lines), f"{base}/silver")
    return parquet_scan(spark, f"{base}/silver")
