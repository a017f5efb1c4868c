"""Layout and time-travel jobs over the history tables, and the bridge and current-order tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import layout
from eventmart.operators.bridge import bridge_pairs
from eventmart.operators.orders import latest_order_status
from eventmart.operators.records import extract_orders
from eventmart.plans.common import DEFAULT_LOAD_TIME, history, stamped
from eventmart.schemas import BRIDGE_SCHEMA, CLUSTER_KEYS, DAY_PARTITION_COLUMNS
from eventmart.session import work_dir

# End of the loaded history, and an instant inside its last seven days.
HISTORY_NOW = dt.datetime(2026, 5, 4, 23, 59, 59, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 4, 30, 12, 0, tzinfo=dt.timezone.utc)
DATE_RANGE = (dt.date(2026, 4, 10), dt.date(2026, 4, 16))

CLUSTERED_TABLES = {
    "loaded_order": "order",
    "loaded_item": "item",
    "loaded_shipping_address": "shipping_address",
    "loaded_inventory": "inventory",
    "loaded_user_activity": "user_activity",
    "account_links": "user_customer_bridge",
}


def partition_by_day(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write order, inventory and activity history partitioned by event day; rows per day."""
    root = root or work_dir(spark, "by-day")
    parts = []
    for kind in DAY_PARTITION_COLUMNS:
        path = os.path.join(root, kind)
        layout.write_by_day(history(spark, tables_dir, f"loaded_{kind}"), kind, path)
        counted = spark.read.parquet(path).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(f"loaded_{kind}").alias("table_name"), "event_date", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_date_range(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DATE_RANGE[0],
    last: dt.date = DATE_RANGE[1],
    root: str | None = None,
) -> DataFrame:
    """Inventory movements of an event-date range, read from the day-partitioned layout."""
    path = os.path.join(root or work_dir(spark, "by-day"), "inventory")
    layout.write_by_day(history(spark, tables_dir, "loaded_inventory"), "inventory", path)
    return layout.read_day_range(spark.read.parquet(path), first, last)


def cluster_by_keys(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite each history table clustered by its lookup keys; rows and whether every file is
    sorted, read back."""
    root = root or work_dir(spark, "clustered")
    parts = []
    for name, kind in CLUSTERED_TABLES.items():
        keys = CLUSTER_KEYS[kind]
        path = os.path.join(root, name)
        layout.write_clustered(history(spark, tables_dir, name), keys, path)
        checked = layout.files_sorted(spark.read.parquet(path), keys)
        parts.append(
            checked.agg(F.count(F.lit(1)).alias("rows"), (~F.max("_bad")).alias("sorted_files")).select(
                F.lit(name).alias("table_name"), "rows", F.coalesce("sorted_files", F.lit(True)).alias("sorted_files")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_as_of(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, now: dt.datetime = HISTORY_NOW
) -> DataFrame:
    """The order history as it stood at ``as_of``."""
    return layout.read_as_of(history(spark, tables_dir, "loaded_order"), as_of, now)


def build_user_customer_bridge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the user_customer_bridge table from the supplied pairs and read it back."""
    path = os.path.join(root or work_dir(spark, "bridge"), "user_customer_bridge")
    bridge_pairs(history(spark, tables_dir, "account_links")).write.mode("overwrite").parquet(path)
    return spark.read.schema(BRIDGE_SCHEMA).parquet(path)


CURRENT_ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "batch_id", "load_timestamp"]


def merge_orders(current: DataFrame, new_headers: DataFrame) -> DataFrame:
    """Upsert new headers into a current-state table keyed by order_id.

    A new header beats the current one; among new headers the greatest publish_time, then
    message_id wins. Merging the same new headers again gives the same table.
    """
    old = current.filter(F.col("order_id").isNotNull()).select(
        F.lit(0).alias("_new"),
        F.lit(None).cast("timestamp").alias("_published"),
        F.lit(None).cast("string").alias("_message"),
        *CURRENT_ORDER_COLUMNS,
    )
    new = new_headers.filter(F.col("order_id").isNotNull()).select(
        F.lit(1).alias("_new"),
        F.col("publish_time").alias("_published"),
        F.col("message_id").alias("_message"),
        *CURRENT_ORDER_COLUMNS,
    )
    both = old.unionByName(new)
    winner = F.max(
        F.struct("_new", "_published", "_message", "load_timestamp", "batch_id",
                 *[c for c in CURRENT_ORDER_COLUMNS if c not in ("order_id", "load_timestamp", "batch_id")])
    ).alias("_w")
    merged = both.groupBy("order_id").agg(winner)
    return merged.select("order_id", *[F.col(f"_w.{c}").alias(c) for c in CURRENT_ORDER_COLUMNS[1:]])


def merge_latest_orders(
    spark: SparkSession, tables_dir: str, root: str | None = None, load_time: dt.datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Upsert the stored order messages into the current-state order table built from the
    history, write it, and read it back."""
    path = os.path.join(root or work_dir(spark, "current"), "current_order")
    current = latest_order_status(history(spark, tables_dir, "loaded_order"))
    accepted = stamped(spark, tables_dir, load_time)
    new_headers = extract_orders(accepted, keep=["publish_time"])
    merge_orders(current, new_headers).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the layout jobs, over the stored history tables.
PARTITION_BY_DAY_SQL = """
SELECT 'loaded_order' AS table_name, order_date AS event_date, count(*) AS rows FROM loaded_order GROUP BY 2
UNION ALL
SELECT 'loaded_inventory', CAST(timezone('UTC', "timestamp") AS DATE), count(*) FROM loaded_inventory GROUP BY 2
UNION ALL
SELECT 'loaded_user_activity', CAST(timezone('UTC', "timestamp") AS DATE), count(*) FROM loaded_user_activity GROUP BY 2
"""

READ_DATE_RANGE_SQL = """
SELECT * FROM loaded_inventory
WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2026-04-10' AND DATE '2026-04-16'
"""

CLUSTER_BY_KEYS_SQL = """
SELECT 'loaded_order' AS table_name, (SELECT count(*) FROM loaded_order) AS rows, true AS sorted_files
UNION ALL SELECT 'loaded_item', (SELECT count(*) FROM loaded_item), true
UNION ALL SELECT 'loaded_shipping_address', (SELECT count(*) FROM loaded_shipping_address), true
UNION ALL SELECT 'loaded_inventory', (SELECT count(*) FROM loaded_inventory), true
UNION ALL SELECT 'loaded_user_activity', (SELECT count(*) FROM loaded_user_activity), true
UNION ALL SELECT 'account_links', (SELECT count(*) FROM account_links), true
"""

READ_AS_OF_SQL = """
SELECT * FROM loaded_order WHERE load_timestamp <= TIMESTAMPTZ '2026-04-30 12:00:00+00'
"""
