"""Approximate statistics with fixed error bounds, cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: about 1%, well inside a 5% allowance.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of a group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_daily(activity: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day and platform (HyperLogLog++ sketches, merged
    across tasks, so memory per group is fixed)."""
    rows = activity.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day"), "platform").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("users_estimate")
    )


def approx_price_quantiles(items: DataFrame) -> DataFrame:
    """p50, p90 and p99 of price per product from mergeable quantile sketches; each value is a
    price of the product within 1/accuracy of the exact rank."""
    rows = items.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    q = rows.groupBy("product_id").agg(
        F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q")
    )
    return q.select("product_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_products_by_units(items: DataFrame, share: float = 0.0075) -> DataFrame:
    """Heavy-hitter products by units ordered.

    Units are summed per product with map-side partial aggregation, which keeps a bounded,
    spillable hash table per task; the totals are exact, so every product at or above 1% of
    all units is found and no product below ``share`` of all units is listed.
    """
    rows = items.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per_product = rows.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = rows.agg(F.sum("quantity")).scalar()
    return per_product.filter(F.col("units") >= F.lit(share) * total).select("product_id", F.col("units").cast("bigint").alias("units_estimate"))
