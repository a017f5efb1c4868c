"""Product recommendations from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.basket import product_pairs_bought_together
from eventmart.operators.orders import current_order_items

TOP = 10
MIN_BASKETS = 2
#: Closest other products that count for each product.
NEIGHBOURS = 50
#: Most bought products from which short lists are filled up.
POPULAR = 1000


def recommend_products(orders: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each customer, up to `top` products that they haven't ordered yet, best first.

    Two products are close if many orders hold both, measured against how many hold each (cosine).
    A product's affinity to a customer is the sum of its closeness to all that they ordered. Lists that
    this leaves short are filled with the most bought products, at an affinity of 0. Ties go to
    products with more buyers, then to the smaller id. Only current headers count, so an order sent
    again is one order. Only customers who ordered a known product get a list.
    """
    lines = current_order_items(orders, items).filter(F.col("product_id").isNotNull())
    owned = lines.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    buyers = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))

    pairs = product_pairs_bought_together(lines.select("batch_id", "product_id"), MIN_BASKETS)
    # Lift times shared orders is the squared cosine, but for the number of all orders, a constant.
    closeness = F.sqrt(F.col("lift") * F.col("baskets")).alias("closeness")
    one_way = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), closeness)
    both_ways = one_way.unionByName(one_way.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "closeness"))
    nearest = Window.partitionBy("product_id").orderBy(F.desc("closeness"), "other")
    near = both_ways.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= NEIGHBOURS)
    related = owned.join(near, "product_id").select("customer_id", F.col("other").alias("product_id"), "closeness")

    # Of the most bought products, each customer gets so many that enough are left without their own.
    most = buyers.orderBy(F.desc("buyers"), "product_id").limit(POPULAR)
    ranked = most.agg(F.sort_array(F.collect_list(F.struct((-F.col("buyers")).alias("n"), "product_id"))).alias("all")).scalar()
    needed = owned.groupBy("customer_id").agg((F.count(F.lit(1)) + top).cast("int").alias("needed"))
    filling = needed.select("customer_id", F.explode(F.slice(ranked, F.lit(1), F.col("needed"))).alias("popular"))
    popular = filling.select("customer_id", "popular.product_id", F.lit(0.0).alias("closeness"))

    scores = related.unionByName(popular).groupBy("customer_id", "product_id").agg(F.sum("closeness").alias("affinity"))
    fresh = scores.join(owned, ["customer_id", "product_id"], "left_anti").join(buyers, "product_id")
    # Sums of doubles can differ in their last bits from run to run; ties must not.
    best = Window.partitionBy("customer_id").orderBy(F.desc("affinity"), F.desc("buyers"), "product_id")
    found = fresh.withColumn("affinity", F.round("affinity", 9)).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= top).select("customer_id", "rank", "product_id", "affinity", "buyers")
