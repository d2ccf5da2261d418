"""Customer reports that compare customers with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.places import smaller_rows
from orderlake.plans.batch import silver_from_root
from orderlake.plans.products import listed_products
from orderlake.plans.reference_sql import PRODUCT_KEY, with_silver
from orderlake.plans.reports import CUSTOMER_ACTIVITY_SQL, customer_activity
from orderlake.session import run_dir

# Score and the customer figure it ranks.
RFM = {"recency_score": "last_created_at", "frequency_score": "n_distinct_orders", "monetary_score": "total_revenue"}
FIFTHS = 5


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for recency, frequency and revenue of each customer in stored ``activity``.

    A score is 1 plus the whole fifths of all customers whose figure is smaller, so equal
    figures get equal scores. NULL is the smallest figure.
    """
    customers = activity.count()
    scored = activity
    for score, figure in RFM.items():
        places = smaller_rows(activity, figure).select(F.col("value").alias("_value"), F.expr(f"cast(1 + {FIFTHS} * smaller div {customers} as int)").alias(score))
        scored = scored.join(places, F.col(figure).eqNullSafe(F.col("_value"))).drop("_value")
    return scored.select("customer_id", *RFM)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and revenue scores of all customers."""
    path = run_dir(spark, "customer_rfm_scores")
    customer_activity(spark, root).write.parquet(path)
    return rfm_scores(spark.read.parquet(path))


CUSTOMER_RFM_SCORES_SQL = f"""WITH a AS ({CUSTOMER_ACTIVITY_SQL})
SELECT customer_id, {", ".join(
    f"CAST(1 + {FIFTHS} * (rank() OVER (ORDER BY {figure} ASC NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS {score}"
    for score, figure in RFM.items())} FROM a"""


def bought_together(owned: DataFrame) -> DataFrame:
    """Pairs of products that customers have both of, from ``customer_id, product_id`` rows in any number.

    Customers with the same set of products are counted together, and only the sets are
    turned into pairs, so popular combinations cost one set however many customers share them.
    """
    sets = (owned.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
            .groupBy("products").agg(F.count("*").alias("n")))
    single = sets.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("n"))
    total = sets.agg(F.sum("n").alias("customers"))
    pairs = (sets.select(F.posexplode("products").alias("i", "product_a"), "products", "n")
             .select("product_a", F.explode(F.expr("slice(products, i + 2, size(products))")).alias("product_b"), "n")
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("n_both")))
    named = (pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
             .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b").crossJoin(F.broadcast(total)))
    lift = F.col("n_both").cast("double") * F.col("customers") / (F.col("n_a").cast("double") * F.col("n_b"))
    return named.select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which catalog products the same customers order, with how much more often than by chance."""
    bought = silver_from_root(spark, root).where("customer_id is not null").select("customer_id", "product_name").distinct()
    # Names are matched once per spelling, not once per customer.
    listed = listed_products(spark, root, bought.select("product_name").distinct())
    return bought_together(bought.join(listed, "product_name").select("customer_id", "product_id"))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_silver(
    f"""WITH c AS (SELECT {PRODUCT_KEY} AS product_key, min(product_id) AS product_id FROM product_catalog GROUP BY 1),
o AS (SELECT DISTINCT s.customer_id, c.product_id FROM (SELECT *, {PRODUCT_KEY} AS product_key FROM silver WHERE customer_id IS NOT NULL) s
  JOIN c ON s.product_key = c.product_key),
k AS (SELECT product_id, count(*) AS n FROM o GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both
  FROM o a JOIN o b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_both, x.n AS n_a, y.n AS n_b,
  CAST(n_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM o) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN k x ON x.product_id = product_a JOIN k y ON y.product_id = product_b"""
)
