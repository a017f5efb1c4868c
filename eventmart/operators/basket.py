"""Market basket: product pairs bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BASKETS = 5


def product_pairs_bought_together(items: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Unordered product pairs found together in at least ``min_baskets`` baskets, with lift.

    A basket is the distinct non-null product_ids of one batch_id (one order message). A pair
    can only be frequent if both products are, so pairs are formed only among products in at
    least ``min_baskets`` baskets; pairs are formed inside one basket, whose size is that of
    a single order.
    """
    baskets = items.filter(F.col("product_id").isNotNull()).select("batch_id", "product_id").distinct()
    product_support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    total = baskets.select("batch_id").distinct().agg(F.count(F.lit(1))).scalar()
    frequent = baskets.join(product_support.filter(F.col("support") >= min_baskets), "product_id")
    left = frequent.select("batch_id", F.col("product_id").alias("product_a"), F.col("support").alias("support_a"))
    right = frequent.select("batch_id", F.col("product_id").alias("product_b"), F.col("support").alias("support_b"))
    pairs = left.join(right, "batch_id").filter(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b", "support_a", "support_b").agg(
        F.count(F.lit(1)).alias("baskets")
    )
    frequent_pairs = counted.filter(F.col("baskets") >= min_baskets)
    return frequent_pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets").cast("double") * total / (F.col("support_a").cast("double") * F.col("support_b"))).alias("lift"),
    )


# Reference SQL (DuckDB dialect) over the stored history tables.
PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT batch_id, product_id FROM loaded_item WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS support FROM b GROUP BY product_id),
n AS (SELECT count(DISTINCT batch_id) AS baskets FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.batch_id = y.batch_id AND x.product_id < y.product_id GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.product_a, p.product_b, p.baskets, p.baskets * n.baskets / (sa.support * sb.support) AS lift
FROM p, n, s sa, s sb WHERE sa.product_id = p.product_a AND sb.product_id = p.product_b
"""
