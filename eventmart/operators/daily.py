"""The business report per day, and which of its days a load changes.

A day's figures depend on rows of other days: an order counts on the day of its current header,
a movement on the day of its first copy. The report can therefore be computed for chosen days
only, from the rows of these days and all other versions of the same orders and movements.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.inventory import movements
from eventmart.operators.orders import latest_order_status

FIGURES = ["orders", "order_value", "units", "stock_change", "active_users"]
#: Business key whose versions decide together on which day they count.
VERSION_KEYS = {"order": "order_id", "inventory": "inventory_id"}

ReadTable = Callable[[str], DataFrame]


def _on(days: list[dt.date] | None, day: str = "event_date") -> Column:
    return F.col(day).isNotNull() if days is None else F.col(day).isin(days)


def versions_of(table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """All rows of the table that share a non-null key with one of `rows`."""
    return table.join(rows.filter(F.col(key).isNotNull()).select(key).distinct(), key, "left_semi")


def changed_days(read: ReadTable, load_id: str) -> list[dt.date]:
    """Days whose figures depend on the rows of a load, those that an order or movement moved away from included."""
    own = F.col("load_id") == load_id
    parts = [read("user_activity").filter(own).select("event_date")]
    for kind, key in VERSION_KEYS.items():
        table = read(kind)
        parts += [table.filter(own).select("event_date"), versions_of(table, key, table.filter(own)).select("event_date")]
    days = reduce(DataFrame.union, parts).filter(F.col("event_date").isNotNull()).distinct()
    return sorted(row[0] for row in days.collect())


def daily_report(read: ReadTable, days: list[dt.date] | None = None) -> DataFrame:
    """Orders, their value and units, stock change and active users of each day.

    `read` gives a record table by its kind, with its event_date. With `days`, only those are
    computed, and only their folders are read for activity. `facts` counts the headers, movements
    and activities of the day.
    """
    orders, moves, activity = read("order"), read("inventory"), read("user_activity").filter(_on(days))
    if days is not None:
        orders = versions_of(orders, "order_id", orders.filter(_on(days)))
        unnamed = moves.filter(_on(days) & F.col("inventory_id").isNull())
        moves = versions_of(moves, "inventory_id", moves.filter(_on(days))).unionByName(unnamed)
    headers = latest_order_status(orders).filter(_on(days, "order_date"))
    items = read("item").select("item_id", "order_id", "batch_id", "quantity")
    sold = items.join(headers.select("order_id", "batch_id", "order_date"), ["order_id", "batch_id"]).dropDuplicates(["item_id"])
    moved = movements(moves).withColumn("day", F.to_date("timestamp")).filter(_on(days, "day"))

    def part(rows: DataFrame, day: str, facts: Column, **figures: Column) -> DataFrame:
        columns = [figures.get(name, F.lit(None)).cast("double" if name == "order_value" else "bigint").alias(name) for name in FIGURES]
        return rows.groupBy(F.col(day).alias("day")).agg(facts.alias("facts"), *columns)

    one = F.count(F.lit(1))
    parts = [
        part(headers, "order_date", one, orders=one, order_value=F.sum("total_amount")),
        part(sold, "order_date", F.lit(0).cast("bigint"), units=F.sum("quantity")),
        part(moved, "day", one, stock_change=F.sum("quantity_change")),
        part(activity, "event_date", one, active_users=F.count_distinct("user_id")),
    ]
    both = reduce(DataFrame.unionByName, parts)
    totals = [F.coalesce(F.sum(name), F.lit(0).cast("double" if name == "order_value" else "bigint")).alias(name) for name in FIGURES]
    return both.groupBy("day").agg(*totals, F.sum("facts").alias("facts"))
