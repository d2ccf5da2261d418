"""Record-level and data-quality reports over the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.operators import records as rec
from orderlake.operators.projections import processing_time, typed_fields, typed_records
from orderlake.sources.bronze import json_records, orders_glob_lines, read_landed_lines
from orderlake.plans.reference_sql import NORM_STATUS as _NS
from orderlake.plans.reference_sql import REVENUE, with_silver
from orderlake.session import run_dir

KEEP = ["object_key", "landed_at", "body", "element"]


def records(spark: SparkSession, root: str) -> DataFrame:
    """Typed Bronze records with their line's key, landing time, text and element position."""
    parsed = json_records(orders_glob_lines(read_landed_lines(spark, root)))
    return typed_records(parsed, KEEP + ["_object", "_corrupt_record"])


def latest_order_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each order: its most recently landed record."""
    return rec.latest_order_state(records(spark, root))


_PRECEDENCE_SQL = (
    f"landed_at DESC, coalesce({_NS} IN ('COMPLETED','CANCELLED'), false) DESC, object_key DESC, body DESC, element DESC"
)

LATEST_ORDER_STATE_SQL = with_silver(
    f"""SELECT order_uuid, customer_id, product_name, price, status, created_at, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_uuid ORDER BY {_PRECEDENCE_SQL}) AS rn
  FROM silver WHERE order_uuid IS NOT NULL) WHERE rn = 1"""
)


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose landed records disagree on status."""
    return rec.status_transitions(records(spark, root))


def duplicate_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Order ids occurring more than once, with how they repeat."""
    return rec.duplicate_orders(records(spark, root))


DUPLICATE_ORDERS_REPORT_SQL = with_silver(
    """SELECT order_uuid, count(*) AS n_records,
  count(DISTINCT (customer_id, product_name, price, status, created_at)) AS n_versions,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM silver WHERE order_uuid IS NOT NULL GROUP BY order_uuid HAVING count(*) >= 2"""
)


def bronze_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records (with reason) as written beside the clean Silver rows.

    One pass writes both tables as two partitions of one output (``lane`` =
    ``silver`` or ``quarantine``), so every record lands exactly once and the
    split commits as one write.
    """
    r = records(spark, root).withColumn("reason", rec.quarantine_reason())
    lane = F.when(F.col("reason").isNull(), F.lit("silver")).otherwise(F.lit("quarantine"))
    out = r.select(
        "object_key", "landed_at", "body", "reason",
        *rec.TYPED, processing_time().alias("processed_at"), lane.alias("lane"),
    )
    base = run_dir(spark, "bronze_quarantine")
    out.write.mode("overwrite").partitionBy("lane").parquet(f"{base}/split")
    stored = spark.read.parquet(f"{base}/split")
    return stored.where(F.col("lane") == "quarantine").select("object_key", "landed_at", "body", "reason")


def quarantine_split(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The (silver, quarantine) tables of a split written by ``bronze_quarantine``."""
    stored = spark.read.parquet(path)
    silver = stored.where(F.col("lane") == "silver").select(*rec.TYPED, "processed_at")
    quarantine = stored.where(F.col("lane") == "quarantine").select("object_key", "landed_at", "body", "reason")
    return silver, quarantine


def late_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """How late batch orders land after they were placed, per landing day."""
    return rec.late_orders(records(spark, root))


LATE_ORDERS_REPORT_SQL = with_silver(
    """SELECT date_trunc('day', landed_at AT TIME ZONE 'UTC') AS period, count(*) AS n_records,
  count(CASE WHEN lag > 3600 THEN 1 END) AS n_late, max(lag) AS max_lag_seconds
FROM (SELECT landed_at, CAST(trunc((epoch_us(landed_at) - epoch_us(created_at) + 25200000000) / 1000000) AS BIGINT) AS lag
      FROM silver WHERE created_at IS NOT NULL) GROUP BY 1"""
)


def late_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What late orders add to days that reports have already shown, per landing day."""
    return rec.late_corrections(records(spark, root))


LATE_ORDER_CORRECTIONS_SQL = with_silver(
    f"""SELECT date_trunc('day', landed_at AT TIME ZONE 'UTC') AS landing_day, date_trunc('day', created_at) AS period,
  {REVENUE} AS late_revenue, count(order_uuid) AS late_orders FROM silver
WHERE trunc((epoch_us(landed_at) - epoch_us(created_at) + 25200000000) / 1000000) > 3600 GROUP BY 1, 2"""
)


def _text_and_typed(spark: SparkSession, root: str) -> DataFrame:
    parsed = json_records(orders_glob_lines(read_landed_lines(spark, root)).select("body"))
    text_cols = [F.col(n).alias(f"t_{n}") for n in ["order_id", "customer_id", "product_name", "price", "status", "created_at"]]
    return parsed.select(*text_cols, *typed_fields(), "_corrupt_record")


def bronze_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per Silver column: rows, NULLs, unparseable values and corrupt lines."""
    return quality.quality_report(_text_and_typed(spark, root))


def bronze_object_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed object: glob match, lines, blank lines and lines that are not JSON."""
    return quality.object_stats(read_landed_lines(spark, root))


def unknown_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Unexpected top-level field names in landed order objects."""
    return quality.unknown_fields(orders_glob_lines(read_landed_lines(spark, root)).select("body"))


# Reference SQL (DuckDB) for the record and quality reports.

ORDER_STATUS_TRANSITIONS_SQL = with_silver(
    f"""WITH r AS (SELECT *, {_NS} AS ns FROM silver WHERE order_uuid IS NOT NULL),
w AS (SELECT order_uuid, ns AS final_status FROM (
  SELECT order_uuid, ns, row_number() OVER (PARTITION BY order_uuid ORDER BY {_PRECEDENCE_SQL}) AS rn FROM r) WHERE rn = 1),
g AS (SELECT order_uuid, list_sort(list_distinct(list(ns) FILTER (WHERE ns IS NOT NULL))) AS statuses, count(*) AS n_records
      FROM r GROUP BY order_uuid)
SELECT g.order_uuid, statuses, n_records, final_status FROM g JOIN w USING (order_uuid) WHERE len(statuses) >= 2"""
)

_QUALITY_PARTS = [
    ("order_uuid", "t_order_id"),
    ("customer_id", "t_customer_id"),
    ("product_name", "t_product_name"),
    ("price", "t_price"),
    ("status", "t_status"),
    ("created_at", "t_created_at"),
]
BRONZE_QUALITY_REPORT_SQL = with_silver(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(*) FILTER (WHERE {t} IS NOT NULL AND {c} IS NULL) AS n_unparsed, count(*) FILTER (WHERE corrupt) AS n_corrupt FROM silver"
        for c, t in _QUALITY_PARTS
    )
)

_LINE_TEXT = "regexp_replace(regexp_replace(body, '^\\x{FEFF}', ''), '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
_BLANK = "regexp_full_match(body, '[ \\t\\n\\r\\x0B\\f]*')"
BRONZE_OBJECT_STATS_SQL = f"""SELECT object_key, regexp_full_match(object_key, 'orders/[^/]+\\.json') AS matches_glob,
  max(landed_at) AS landed_at, count(*) AS n_lines, count(*) FILTER (WHERE {_BLANK}) AS n_blank,
  count(*) FILTER (WHERE NOT {_BLANK} AND NOT (CASE WHEN json_valid(t) THEN json_type(t) IN ('OBJECT', 'ARRAY') ELSE false END)) AS n_not_object
FROM (SELECT *, {_LINE_TEXT} AS t FROM landed_orders) GROUP BY object_key"""

UNKNOWN_FIELDS_REPORT_SQL = f"""WITH l AS (
  SELECT {_LINE_TEXT} AS t FROM landed_orders
  WHERE body IS NOT NULL AND regexp_full_match(object_key, 'orders/[^/]+\\.json')
), objs AS (
  SELECT t::JSON AS o FROM l WHERE json_valid(t) AND json_type(t) = 'OBJECT'
  UNION ALL
  SELECT unnest(json_extract(t, '$[*]')) AS o FROM l WHERE json_valid(t) AND json_type(t) = 'ARRAY'
), keys AS (
  SELECT unnest(list_distinct(json_keys(o))) AS field_name FROM objs WHERE json_type(o) = 'OBJECT'
)
SELECT field_name, count(*) AS n_objects FROM keys
WHERE field_name NOT IN ('order_id', 'customer_id', 'product_name', 'price', 'status', 'created_at')
GROUP BY field_name"""

BRONZE_QUARANTINE_REASON_SQL = """CASE WHEN NOT is_object THEN 'not_object' WHEN order_uuid IS NULL THEN 'no_order_id'
  WHEN price IS NULL THEN 'bad_price' WHEN created_at IS NULL THEN 'bad_created_at' END"""
BRONZE_QUARANTINE_SQL = with_silver(
    f"""SELECT object_key, landed_at, body, reason FROM (SELECT object_key, landed_at, body, {BRONZE_QUARANTINE_REASON_SQL} AS reason FROM silver)
WHERE reason IS NOT NULL"""
)


def order_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each order with the time span in which it held."""
    return rec.state_history(records(spark, root))


ORDER_STATE_HISTORY_SQL = with_silver(
    f"""WITH s AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_uuid, landed_at ORDER BY {_PRECEDENCE_SQL}) AS rn
  FROM silver WHERE order_uuid IS NOT NULL) WHERE rn = 1),
t AS (SELECT *, (customer_id, product_name, price, status, created_at) AS state FROM s),
u AS (SELECT *, row_number() OVER o AS place, lag(state) OVER o AS earlier FROM t WINDOW o AS (PARTITION BY order_uuid ORDER BY landed_at))
SELECT order_uuid, customer_id, product_name, price, status, created_at, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY order_uuid ORDER BY landed_at) AS valid_to
FROM u WHERE place = 1 OR state IS DISTINCT FROM earlier"""
)
