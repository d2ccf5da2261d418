"""Hourly refresh from new objects only: Silver and Gold brought up to date together.

A run types the objects that no earlier run processed into a Silver folder of its own,
adds their revenue to the last published Gold and writes that as a new version. Then it
adds one row to the log of runs, a single small file, which publishes the run's objects,
Silver rows and Gold at once. A run stopped anywhere before that leaves nothing that
readers or later runs see, so its objects are simply new again. Earlier orders are never
read again. One refresh runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import cents_sum
from orderlake.operators.projections import to_silver
from orderlake.schemas import SILVER, SILVER_COLUMNS
from orderlake.session import run_dir
from orderlake.sources.bronze import json_records, matches_orders_glob, read_landed_lines
from orderlake.sources.tables import is_missing_table

SILVER_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER.fields)
TOTALS = "product_name string, cents decimal(38,2), total_orders bigint"


def totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Revenue in exact cents and order count per group of ``keys``, in a form that adds up."""
    return silver.groupBy(*keys).agg(cents_sum("price").cast("decimal(38,2)").alias("cents"), F.count("order_uuid").alias("total_orders"))


class IncrementalRefresh:
    """Silver and Gold under ``root``, kept up to date by ``run``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except Exception as e:
            if is_missing_table(e):
                return self.spark.createDataFrame([], schema)
            raise

    def runs(self) -> DataFrame:
        """``number, run`` of each published run."""
        return self._read("runs", "number long, run string")

    def _published(self, name: str, schema: str) -> DataFrame:
        """The rows that published runs wrote to table ``name``."""
        return self._read(name, f"{schema}, run string").join(self.runs().select("run"), "run", "left_semi").drop("run")

    def write_silver(self, lines: DataFrame) -> str | None:
        """Types the objects of ``lines`` that no published run processed; returns the run, None if there are none."""
        run = uuid.uuid4().hex
        objects = lines.where(matches_orders_glob()).select("object_key").distinct()
        new = objects.join(self._published("objects", "object_key string"), "object_key", "left_anti")
        new.write.parquet(f"{self.root}/objects/run={run}")
        new = self.spark.read.schema("object_key string").parquet(f"{self.root}/objects/run={run}")
        if new.isEmpty():
            return None
        chosen = lines.join(new, "object_key", "left_semi").select(lines.columns)
        to_silver(json_records(chosen, scan=lines)).write.parquet(f"{self.root}/silver/run={run}")
        return run

    def publish(self, run: str) -> None:
        """Adds the revenue of ``run`` to Gold and publishes both."""
        last = self.runs().agg(F.max(F.struct("number", "run")).alias("last")).first()["last"]
        added = totals(self.spark.read.schema(SILVER).parquet(f"{self.root}/silver/run={run}"), "product_name")
        if last:
            added = added.unionByName(self.spark.read.schema(TOTALS).parquet(f"{self.root}/gold/run={last['run']}"))
        gold = added.groupBy("product_name").agg(F.sum("cents").cast("decimal(38,2)").alias("cents"), F.sum("total_orders").alias("total_orders"))
        gold.write.parquet(f"{self.root}/gold/run={run}")
        entry = self.spark.createDataFrame([(last["number"] + 1 if last else 0, run)], "number long, run string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def run(self, lines: DataFrame) -> bool:
        """One refresh from the landed ``lines``; False if no object was new."""
        run = self.write_silver(lines)
        if run:
            self.publish(run)
        return run is not None

    def silver(self) -> DataFrame:
        """All published Silver rows."""
        return self._published("silver", SILVER_ROWS).select(SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        """Revenue and order count per product over all published runs."""
        last = self.runs().agg(F.max(F.struct("number", "run")).alias("last")).first()["last"]
        stored = self.spark.read.schema(TOTALS).parquet(f"{self.root}/gold/run={last['run']}") if last else self.spark.createDataFrame([], TOTALS)
        return stored.select("product_name", F.col("cents").cast("double").alias("total_revenue"), "total_orders")


def incremental_refresh(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    """Gold after several refreshes, each seeing more of the landed objects.

    Objects appear in an order that has nothing to do with their landing time. The second
    refresh is stopped once between Silver and Gold, and the last one finds nothing new.
    """
    refresh = IncrementalRefresh(spark, run_dir(spark, "incremental_refresh"))
    lines = read_landed_lines(spark, root)
    for step in range(1, steps + 1):
        seen = lines.where(F.pmod(F.xxhash64("object_key"), F.lit(steps)) < step)
        if step == 2:
            refresh.write_silver(seen)
        refresh.run(seen)
    refresh.run(lines)
    return refresh.gold()
