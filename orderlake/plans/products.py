"""Product reports that merge spelling variants and join the catalog.

Names are first reduced to one row per raw spelling (a partial aggregate, so
each task ships at most one row per spelling).  Only those rows pass through the
name-key UDF and the catalog join, and the catalog is broadcast only after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import cents_sum
from orderlake.functions.names import product_key
from orderlake.plans.batch import silver_from_root
from orderlake.plans.reference_sql import ORDERS as _ORDERS
from orderlake.plans.reference_sql import PRODUCT_KEY as _KEY
from orderlake.plans.reference_sql import REVENUE as _REVENUE
from orderlake.plans.reference_sql import with_silver as _with_silver
from orderlake.sources.tables import broadcast_if_small, read_catalog


def _by_spelling(spark: SparkSession, root: str) -> DataFrame:
    s = silver_from_root(spark, root)
    return s.groupBy("product_name").agg(
        cents_sum("price").alias("cents"),
        F.count("order_uuid").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
    )


def normalized_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Gold by product key, with the number of raw spellings merged into each key."""
    spellings = _by_spelling(spark, root).withColumn("product_key", product_key("product_name"))
    return spellings.groupBy("product_key").agg(
        F.sum("cents").cast("double").alias("total_revenue"),
        F.sum("orders").cast("long").alias("total_orders"),
        F.count("product_name").alias("n_spellings"),
    )


def catalog_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalog listings by product key: the category of the least product id per key."""
    cat = read_catalog(spark, root).withColumn("product_key", product_key("product_name"))
    w = Window.partitionBy("product_key").orderBy("product_id")
    first = cat.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select("product_key", "category")


def listed_products(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """``product_name, product_id``: the catalog listing of each distinct spelling in ``names`` that has one.

    Listings with the same product key count as the one with the least product id.
    """
    keyed = names.select("product_name", product_key("product_name").alias("product_key"))
    catalog = read_catalog(spark, root).withColumn("product_key", product_key("product_name"))
    listings = catalog.groupBy("product_key").agg(F.min("product_id").alias("product_id"))
    return broadcast_if_small(keyed.join(listings, "product_key").select("product_name", "product_id"))


def unknown_products(spark: SparkSession, root: str) -> DataFrame:
    """Sold product names whose key matches no catalog listing."""
    spellings = _by_spelling(spark, root).where(F.col("product_name").isNotNull())
    keyed = spellings.withColumn("product_key", product_key("product_name"))
    known = broadcast_if_small(catalog_keys(spark, root).select("product_key"))
    return keyed.join(known, "product_key", "left_anti").select(
        "product_name", "product_key", F.col("rows").alias("n_rows")
    )


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and order count per catalog category; unmatched names form the NULL category."""
    keyed = _by_spelling(spark, root).withColumn("product_key", product_key("product_name"))
    cats = broadcast_if_small(catalog_keys(spark, root))
    joined = keyed.join(cats, "product_key", "left")
    return joined.groupBy("category").agg(
        F.sum("cents").cast("double").alias("total_revenue"), F.sum("orders").cast("long").alias("total_orders")
    )


def catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog read by path, schema from its files."""
    return read_catalog(spark, root)


# Reference SQL (DuckDB) for the product reports.

NORMALIZED_PRODUCT_REVENUE_SQL = _with_silver(
    f"""SELECT product_key, {_REVENUE} AS total_revenue, {_ORDERS} AS total_orders, count(DISTINCT product_name) AS n_spellings
FROM (SELECT *, {_KEY} AS product_key FROM silver) GROUP BY product_key"""
)

UNKNOWN_PRODUCTS_SQL = _with_silver(
    f"""WITH k AS (SELECT DISTINCT {_KEY} AS product_key FROM product_catalog)
SELECT product_name, {_KEY} AS product_key, count(*) AS n_rows FROM silver
WHERE product_name IS NOT NULL AND {_KEY} NOT IN (SELECT product_key FROM k WHERE product_key IS NOT NULL)
GROUP BY product_name"""
)

REVENUE_BY_CATEGORY_SQL = _with_silver(
    f"""WITH c AS (SELECT product_key, category FROM (
  SELECT {_KEY} AS product_key, category, row_number() OVER (PARTITION BY {_KEY} ORDER BY product_id) AS rn FROM product_catalog)
  WHERE rn = 1)
SELECT c.category, {_REVENUE} AS total_revenue, {_ORDERS} AS total_orders
FROM (SELECT *, {_KEY} AS product_key FROM silver) s LEFT JOIN c ON s.product_key = c.product_key
GROUP BY c.category"""
)

CATALOG_SQL = "SELECT * FROM product_catalog"
