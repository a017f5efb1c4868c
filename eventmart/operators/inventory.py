"""Stock views over loaded inventory movements.

A movement is one distinct non-null inventory_id: resends and retried inserts of it count
once, taking the row loaded first. A row without inventory_id counts once per batch_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.ordering import running_sum

INVENTORY_VALUE_COLUMNS = ["product_id", "warehouse_id", "quantity_change", "reason", "timestamp", "source_file"]


def movements(inventory: DataFrame) -> DataFrame:
    """One row per movement: the earliest loaded row of each inventory_id, and one row per
    batch_id among rows without inventory_id."""
    key_batch = F.when(F.col("inventory_id").isNull(), F.col("batch_id")).alias("_null_key_batch")
    first = F.min(F.struct("load_timestamp", "batch_id", *INVENTORY_VALUE_COLUMNS)).alias("_first")
    grouped = inventory.groupBy("inventory_id", key_batch).agg(first)
    return grouped.select("inventory_id", "_first.*")


def stock_level_by_product_warehouse(inventory: DataFrame) -> DataFrame:
    """Net stock, movement count and latest movement time per product and warehouse."""
    moves = movements(inventory).filter(F.col("product_id").isNotNull() & F.col("warehouse_id").isNotNull())
    return moves.groupBy("product_id", "warehouse_id").agg(
        F.sum("quantity_change").alias("stock"),
        F.count(F.lit(1)).alias("movements"),
        F.max("timestamp").alias("last_movement_at"),
    )


def stock_level_as_of(inventory: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stock per product and warehouse from rows loaded at or before ``as_of``."""
    known = inventory.filter(F.col("load_timestamp") <= F.lit(as_of))
    return stock_level_by_product_warehouse(known).select("product_id", "warehouse_id", "stock")


def negative_stock_alerts(inventory: DataFrame) -> DataFrame:
    """First moment each product's stock in a warehouse went below zero, in event-time order.

    Running stock starts at 0 and follows timestamp, then inventory_id (then batch_id to
    settle exact ties). The running sum is computed per hour slice plus the totals of earlier
    hours, so a hot product never lands in a single task.
    """
    moves = movements(inventory).filter(
        F.col("product_id").isNotNull()
        & F.col("warehouse_id").isNotNull()
        & F.col("quantity_change").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    keys = ["product_id", "warehouse_id"]
    order = [F.col("timestamp"), F.col("inventory_id").asc_nulls_first(), F.col("batch_id")]
    running = running_sum(moves, keys, F.date_trunc("hour", "timestamp"), order, "quantity_change", "running")
    below = F.when(F.col("running") < 0, F.struct("timestamp", "inventory_id", "batch_id", "running"))
    levels = running.groupBy(*keys).agg(F.min(below).alias("_first"), F.min("running").alias("min_stock"))
    return levels.filter(F.col("_first").isNotNull()).select(
        *keys,
        F.col("_first.timestamp").alias("first_negative_at"),
        F.col("_first.running").cast("bigint").alias("stock_then"),
        F.col("min_stock").cast("bigint"),
    )


def join_inventory_to_products_sold(inventory: DataFrame, items: DataFrame) -> DataFrame:
    """Net stock change against units ordered per product; a missing side gives 0."""
    stock = (
        movements(inventory)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity_change").alias("net_change"))
    )
    sold = (
        items.filter(F.col("product_id").isNotNull())
        .select("item_id", "product_id", "quantity")
        .distinct()
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    joined = stock.join(sold, "product_id", "full")
    return joined.select(
        "product_id",
        F.coalesce("net_change", F.lit(0)).cast("bigint").alias("net_change"),
        F.coalesce("units_ordered", F.lit(0)).cast("bigint").alias("units_ordered"),
    )


_MOVEMENTS = """
movements AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY inventory_id, CASE WHEN inventory_id IS NULL THEN batch_id END
        ORDER BY load_timestamp, batch_id, product_id NULLS FIRST, warehouse_id NULLS FIRST,
                 quantity_change NULLS FIRST, reason NULLS FIRST, "timestamp" NULLS FIRST, source_file) AS rn
    FROM {source}) WHERE rn = 1
)"""

# Reference SQL (DuckDB dialect) for the stock views, over the stored history tables.
STOCK_LEVEL_BY_PRODUCT_WAREHOUSE_SQL = (
    "WITH "
    + _MOVEMENTS.format(source="loaded_inventory")
    + """
SELECT product_id, warehouse_id, sum(quantity_change)::BIGINT AS stock, count(*) AS movements,
       max("timestamp") AS last_movement_at
FROM movements WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY product_id, warehouse_id"""
)

STOCK_LEVEL_AS_OF_SQL = (
    "WITH "
    + _MOVEMENTS.format(source="(SELECT * FROM loaded_inventory WHERE load_timestamp <= TIMESTAMPTZ '2026-04-20 00:00:00+00')")
    + """
SELECT product_id, warehouse_id, sum(quantity_change)::BIGINT AS stock
FROM movements WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY product_id, warehouse_id"""
)

NEGATIVE_STOCK_ALERTS_SQL = (
    "WITH "
    + _MOVEMENTS.format(source="loaded_inventory")
    + """,
run AS (
  SELECT product_id, warehouse_id, "timestamp", inventory_id, batch_id,
         sum(quantity_change) OVER (PARTITION BY product_id, warehouse_id
                                    ORDER BY "timestamp", inventory_id NULLS FIRST, batch_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM movements
  WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_change IS NOT NULL
    AND "timestamp" IS NOT NULL
), firsts AS (
  SELECT product_id, warehouse_id, "timestamp" AS first_negative_at, running AS stock_then,
         row_number() OVER (PARTITION BY product_id, warehouse_id
                            ORDER BY "timestamp", inventory_id NULLS FIRST, batch_id) AS k
  FROM run WHERE running < 0
)
SELECT f.product_id, f.warehouse_id, f.first_negative_at, f.stock_then::BIGINT AS stock_then,
       (SELECT min(r.running) FROM run r WHERE r.product_id = f.product_id AND r.warehouse_id = f.warehouse_id)::BIGINT
         AS min_stock
FROM firsts f WHERE k = 1"""
)

JOIN_INVENTORY_TO_PRODUCTS_SOLD_SQL = (
    "WITH "
    + _MOVEMENTS.format(source="loaded_inventory")
    + """,
s AS (SELECT product_id, sum(quantity_change) AS net_change FROM movements WHERE product_id IS NOT NULL
      GROUP BY product_id),
o AS (SELECT product_id, sum(quantity) AS units_ordered FROM (SELECT DISTINCT * FROM loaded_item)
      WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT coalesce(s.product_id, o.product_id) AS product_id, coalesce(net_change, 0)::BIGINT AS net_change,
       coalesce(units_ordered, 0)::BIGINT AS units_ordered
FROM s FULL OUTER JOIN o ON s.product_id = o.product_id"""
)
