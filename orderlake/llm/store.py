"""Intermediate tables in the cluster's shared folder.

A table written there survives lost executors and cuts the lineage of iterative
jobs; reading it back gives the planner true sizes, so joins broadcast a side
only when its stored size is under the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import run_dir, table_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
