"""Invariants of the batch path: record counts, order totals, partition independence, no Python."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from orderlake.operators.aggregates import gold
from orderlake.plans import batch
from orderlake.sources.bronze import json_records, orders_glob_lines, read_landed_lines
from tests.test_bronze import DIRTY, WELL_FORMED


def test_silver_has_one_row_per_record(spark, sf0001):
    lines = read_landed_lines(spark, sf0001)
    assert batch.silver_rows(lines).count() == json_records(orders_glob_lines(lines)).count()


def test_gold_orders_sum_to_non_null_ids(spark, sf0001):
    silver = batch.silver_from_root(spark, sf0001)
    total = gold(silver).agg(F.sum("total_orders")).first()[0]
    assert total == silver.where(F.col("order_uuid").isNotNull()).count()


def test_gold_does_not_depend_on_partitioning(spark, sf0001):
    silver = batch.silver_from_root(spark, sf0001).drop("processed_at").cache()
    a = sorted(map(tuple, gold(silver).collect()), key=repr)
    b = sorted(map(tuple, gold(silver.repartition(7, "price")).collect()), key=repr)
    c = sorted(map(tuple, gold(silver.orderBy(F.col("price").desc())).collect()), key=repr)
    assert a == b == c


def test_core_plans_have_no_python(spark, sf0001):
    silver = batch.silver_from_root(spark, sf0001)
    for df in (silver, gold(silver)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_json_files_give_the_same_silver(spark):
    folder = tempfile.mkdtemp(prefix="orderlake-json-")
    with open(os.path.join(folder, "export_1.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(WELL_FORMED + DIRTY) + "\n")
    with open(os.path.join(folder, "upload.json.tmp"), "w", encoding="utf-8") as f:
        f.write(WELL_FORMED[0] + "\n")
    from tests.helpers import lines_df

    cols = ["order_uuid", "customer_id", "product_name", "price", "status", "created_at"]
    from_files = batch.silver_from_json_files(spark, folder).select(*cols)
    from_lines = batch.silver_rows(lines_df(spark, WELL_FORMED + DIRTY)).select(*cols)
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)
