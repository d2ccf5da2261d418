"""Field-level views: the Bronze text, each cast over the distinct texts it meets, wire formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.casts import cast_double, cast_int, cast_timestamp
from orderlake.functions.wire import format_timestamp, round_price
from orderlake.operators.projections import project_rename
from orderlake.plans.batch import bronze_to_silver_table, silver_from_root
from orderlake.sources.bronze import json_scan
from orderlake.plans.reference_sql import timestamp_sql, with_silver


def json_scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Bronze orders as a JSON Lines reader reads them: six text fields and ``_corrupt_record``."""
    return json_scan(spark, root)


def project_rename_table(spark: SparkSession, root: str) -> DataFrame:
    """The six Bronze text fields in order, ``order_id`` renamed ``order_uuid``."""
    return project_rename(json_scan(spark, root))


def _distinct_text(spark: SparkSession, root: str, field: str, out: str) -> DataFrame:
    scanned = json_scan(spark, root)
    return scanned.where(F.col(field).isNotNull()).select(F.col(field).alias(out)).distinct()


def cast_int_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ``customer_id`` text with its 32-bit integer."""
    t = _distinct_text(spark, root, "customer_id", "customer_id_text")
    return t.select("customer_id_text", cast_int("customer_id_text").alias("customer_id"))


def cast_double_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ``price`` text with its double."""
    t = _distinct_text(spark, root, "price", "price_text")
    return t.select("price_text", cast_double("price_text").alias("price"))


def cast_timestamp_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ``created_at`` text with its instant."""
    t = _distinct_text(spark, root, "created_at", "created_at_text")
    return t.select("created_at_text", cast_timestamp("created_at_text").alias("created_at"))


def processing_stamp_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct stamps and the stamp of one written Silver run."""
    stored = bronze_to_silver_table(spark, root)
    return stored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("processed_at").alias("n_stamps"),
        F.max("processed_at").alias("stamp"),
    )


def format_timestamp_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct Silver ``created_at`` in the wire format."""
    s = silver_from_root(spark, root).where(F.col("created_at").isNotNull()).select("created_at").distinct()
    return s.select("created_at", format_timestamp("created_at").alias("created_at_text"))


def round_price_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct Silver price rounded to cents, ties to even."""
    s = silver_from_root(spark, root).where(F.col("price").isNotNull()).select("price").distinct()
    return s.select("price", round_price("price").alias("price_cents"))


# Reference SQL (DuckDB) for the casts whose input text DuckDB reads the same way.
CAST_TIMESTAMP_SQL = with_silver(
    f"SELECT DISTINCT t_created_at AS created_at_text, {timestamp_sql('t_created_at')} AS created_at "
    "FROM silver WHERE t_created_at IS NOT NULL"
)
FORMAT_TIMESTAMP_SQL = with_silver(
    "SELECT DISTINCT created_at, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at_text FROM silver "
    "WHERE created_at IS NOT NULL"
)
ROUND_PRICE_SQL = with_silver(
    "SELECT DISTINCT price, CASE WHEN isnan(price) OR isinf(price) THEN price "
    "ELSE CAST(round_even(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) END AS price_cents "
    "FROM silver WHERE price IS NOT NULL"
)
