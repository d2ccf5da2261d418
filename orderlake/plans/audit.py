"""Hourly refresh with an audit: newly landed orders are checked before anyone sees them.

What landed within one hour is a batch. A run types the hours since the last one into a
Silver folder of its own, adds up what each batch would bring to Gold, and judges each
batch by its share of unusable records. Appending the verdicts to the log publishes the
run: Silver and Gold are the batches that the log accepts, so both change at once. Batches
held back stay stored and join both when they are released. A run stopped before it wrote
the log leaves nothing that readers or later runs see. One refresh runs at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.aggregates import period_start
from orderlake.operators.projections import to_silver
from orderlake.operators.records import quarantine_reason
from orderlake.plans.records import BRONZE_QUARANTINE_REASON_SQL
from orderlake.plans.reference_sql import ORDERS, REVENUE, with_silver
from orderlake.plans.refresh import SILVER_ROWS, totals
from orderlake.schemas import SILVER_COLUMNS
from orderlake.session import run_dir
from orderlake.sources.bronze import json_records, orders_glob_lines, read_landed_lines
from orderlake.sources.tables import is_missing_table

MAX_UNUSABLE_PERCENT = 10
LOG = "batch timestamp, run string, records long, unusable long, accepted boolean"


class AuditedRefresh:
    """Silver and Gold under ``root``, from batches with at most ``max_unusable`` percent unusable records."""

    def __init__(self, spark: SparkSession, root: str, max_unusable: int = MAX_UNUSABLE_PERCENT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_unusable = max_unusable

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except Exception as e:
            if is_missing_table(e):
                return self.spark.createDataFrame([], schema)
            raise

    def log(self) -> DataFrame:
        """One row per batch with records: their number, how many are unusable, and the verdict."""
        return self._read("log", LOG)

    def held_back(self) -> DataFrame:
        """Log rows of the batches that are neither accepted nor released."""
        return self.log().where("not accepted").join(self._read("released", "batch timestamp"), "batch", "left_anti")

    def run(self, lines: DataFrame, until: dt.datetime | None = None) -> None:
        """Audits the hours of ``lines`` after the last audited one that ended by ``until``; all of them by default."""
        last = self.log().agg(F.max("batch")).first()[0]
        new = orders_glob_lines(lines)
        if last is not None:
            new = new.where(F.col("landed_at") >= F.lit(last) + F.expr("interval 1 hour"))
        if until is not None:
            new = new.where(F.col("landed_at") < period_start(F.lit(until), "hour"))
        run = uuid.uuid4().hex
        records = json_records(new, scan=lines).withColumn("batch", period_start("landed_at", "hour"))
        typed = to_silver(records, keep=["batch", "_object"])
        typed.withColumn("unusable", quarantine_reason().isNotNull()).drop("_object").write.parquet(f"{self.root}/silver/run={run}")
        typed = self.spark.read.schema(f"batch timestamp, {SILVER_ROWS}, unusable boolean").parquet(f"{self.root}/silver/run={run}")
        totals(typed, "batch", "product_name").write.parquet(f"{self.root}/totals/run={run}")
        counts = typed.groupBy("batch").agg(F.lit(run).alias("run"), F.count("*").alias("records"), F.count_if("unusable").alias("unusable"))
        verdicts = counts.withColumn("accepted", F.col("unusable") * 100 <= F.col("records") * self.max_unusable)
        # One file, so that all verdicts of a run appear at once.
        verdicts.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def release(self, batches: DataFrame) -> None:
        """Publishes held-back batches, given by their hour ``batch``, after all."""
        batches.select("batch").coalesce(1).write.mode("append").parquet(f"{self.root}/released")

    def _published(self, name: str, schema: str) -> DataFrame:
        published = self.log().select("batch", "run").join(self.held_back(), ["batch", "run"], "left_anti")
        return self._read(name, f"batch timestamp, {schema}, run string").join(published, ["batch", "run"], "left_semi")

    def silver(self) -> DataFrame:
        """All records of published batches, unusable ones included."""
        return self._published("silver", SILVER_ROWS).select(SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        """Revenue and order count per product over the published batches."""
        added = self._published("totals", "product_name string, cents decimal(38,2), total_orders long")
        return added.groupBy("product_name").agg(F.sum("cents").cast("double").alias("total_revenue"), F.sum("total_orders").alias("total_orders"))


def audited_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gold from the landed hours that pass the audit."""
    refresh = AuditedRefresh(spark, run_dir(spark, "audited_refresh"))
    refresh.run(read_landed_lines(spark, root))
    return refresh.gold()


AUDITED_REFRESH_SQL = with_silver(
    f"""WITH r AS (SELECT *, date_trunc('hour', landed_at AT TIME ZONE 'UTC') AS batch, {BRONZE_QUARANTINE_REASON_SQL} IS NOT NULL AS unusable FROM silver)
SELECT product_name, {REVENUE} AS total_revenue, {ORDERS} AS total_orders FROM r
WHERE batch IN (SELECT batch FROM r GROUP BY batch HAVING 100 * count(*) FILTER (WHERE unusable) <= {MAX_UNUSABLE_PERCENT} * count(*))
GROUP BY product_name"""
)
