"""Places of values among all rows without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import run_dir


def smaller_rows(df: DataFrame, column: str) -> DataFrame:
    """``value, smaller``: for each value of ``column`` the number of rows with a smaller one.

    NULL is smaller than all values. Rows are first counted per value. The values are then
    dealt to tasks by range, each task adds up its own, and the totals of the tasks, one
    number each, give the rest.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranges = counts.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("part", F.spark_partition_id())
    path = run_dir(spark, "value-ranges")
    ranges.write.parquet(path)  # the parts must not change between the two reads
    ranges = spark.read.schema(ranges.schema).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("own", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return placed.join(F.broadcast(before), "part").select("value", (F.col("own") + F.col("before")).alias("smaller"))
