"""Order views over the loaded history: current state, status history, daily and customer views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.components import checkpointed
from eventmart.operators.ordering import attach_ranks, value_ranks

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "batch_id", "load_timestamp"]


def latest_order_status(orders: DataFrame) -> DataFrame:
    """The header from each order's most recent load (greatest load_timestamp, then greatest
    batch_id), with versions = distinct batch_ids seen for the order."""
    keyed = orders.filter(F.col("order_id").isNotNull())
    newest = F.max(
        F.struct("load_timestamp", "batch_id", "customer_id", "order_date", "status", "total_amount")
    ).alias("_newest")
    grouped = keyed.groupBy("order_id").agg(newest, F.count_distinct("batch_id").alias("versions"))
    return grouped.select(
        "order_id",
        "_newest.customer_id",
        "_newest.order_date",
        "_newest.status",
        "_newest.total_amount",
        "_newest.batch_id",
        "_newest.load_timestamp",
        F.col("versions").cast("bigint"),
    )


def daily_order_summary(orders: DataFrame) -> DataFrame:
    """Current headers, distinct customers and stated value per order day."""
    current = latest_order_status(orders)
    return (
        current.filter(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").alias("order_value"),
        )
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Each header of an order in load order, with its version and the previous status."""
    headers = orders.filter(F.col("order_id").isNotNull()).select("order_id", "batch_id", "load_timestamp", "status").distinct()
    w = Window.partitionBy("order_id").orderBy("load_timestamp", "batch_id")
    return headers.select(
        "order_id",
        "batch_id",
        "load_timestamp",
        "status",
        F.row_number().over(w).cast("int").alias("version"),
        F.lag("status").over(w).alias("previous_status"),
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer: current orders, first and last order day, total stated value."""
    current = latest_order_status(orders).filter(F.col("customer_id").isNotNull())
    return current.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("total_amount").alias("total_value"),
    )


def rfm_segments(orders: DataFrame, reference_day: dt.date) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Customers are ranked worst to best on each measure (ties share a rank) and the rank is
    mapped to 1..5 by ``1 + floor(5 * (rank - 1) / N)``.
    """
    clv = customer_lifetime_value(orders).filter(F.col("last_order_date").isNotNull())
    # Computed once: a sum of doubles that is computed again may differ in its last bit and miss its rank.
    base = checkpointed(
        clv.select(
            "customer_id",
            F.datediff(F.lit(reference_day), F.col("last_order_date")).cast("int").alias("recency_days"),
            "orders",
            "total_value",
        )
    )
    # Each measure is ranked on its own distinct values, then all three join the customers.
    scored = base
    for measure, ascending, rank_name in (
        ("recency_days", False, "_r"),
        ("orders", True, "_f"),
        ("total_value", True, "_m"),
    ):
        scored = attach_ranks(scored, value_ranks(base, [(measure, ascending)], rank_name), [measure])
    scored = scored.withColumn("_n", base.agg(F.count(F.lit(1))).scalar())

    def score(rank_col: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("_n"))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


def repeat_purchase_cohorts(orders: DataFrame) -> DataFrame:
    """Customers ordering in each week after their first-order week, per cohort week."""
    current = latest_order_status(orders).filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    weeks = current.select("customer_id", F.to_date(F.date_trunc("week", "order_date")).alias("week")).distinct()
    first = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = weeks.join(first, "customer_id").select(
        "customer_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    counts = offsets.groupBy("cohort_week", "week_offset").agg(F.count_distinct("customer_id").alias("customers"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "customers", "cohort_size")


def top_products_by_revenue(items: DataFrame, top: int = 10) -> DataFrame:
    """The products with the highest item revenue, ties by product_id, ranked 1..top."""
    distinct = items.filter(F.col("product_id").isNotNull()).select("item_id", "product_id", "quantity", "price").distinct()
    complete = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    per_product = distinct.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(complete, F.col("quantity") * F.col("price"))).alias("revenue"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    best = per_product.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "units", "revenue"
    )


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items attached to the header loaded from the same message: (order_id, batch_id)."""
    headers = orders.filter(F.col("order_id").isNotNull() & F.col("batch_id").isNotNull())
    joined = headers.select("order_id", "batch_id", "customer_id", "status", "order_date").distinct().join(
        items.select("order_id", "batch_id", "item_id", "product_id", "quantity", "price").distinct(), ["order_id", "batch_id"]
    )
    return joined.select(
        "order_id", "batch_id", "customer_id", "status", "order_date", "item_id", "product_id", "quantity", "price"
    )


def join_order_address(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every header that names its order, with the address loaded from the same message, or nulls when none."""
    headers = orders.filter(F.col("order_id").isNotNull() & F.col("batch_id").isNotNull())
    headers = headers.select("order_id", "batch_id", "status").distinct()
    places = addresses.select(
        F.col("order_id").alias("_oid"),
        F.col("batch_id").alias("_bid"),
        "shipping_address_id",
        "street",
        "city",
        "country",
    ).distinct()
    joined = headers.join(places, (F.col("order_id") == F.col("_oid")) & (F.col("batch_id") == F.col("_bid")), "left")
    return joined.select("order_id", "batch_id", "status", "shipping_address_id", "street", "city", "country")


_LATEST = """
latest AS (
  SELECT order_id, customer_id, order_date, status, total_amount, batch_id, load_timestamp,
         count(DISTINCT batch_id) OVER (PARTITION BY order_id) AS versions,
         row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC,
                            customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
                            total_amount DESC NULLS LAST) AS rn
  FROM {source} WHERE order_id IS NOT NULL
)"""

# Reference SQL (DuckDB dialect) for the order views, over the stored history tables.
LATEST_ORDER_STATUS_SQL = (
    "WITH "
    + _LATEST.format(source="loaded_order")
    + """
SELECT order_id, customer_id, order_date, status, total_amount, batch_id, load_timestamp, versions
FROM latest WHERE rn = 1"""
)

DAILY_ORDER_SUMMARY_SQL = (
    "WITH "
    + _LATEST.format(source="(SELECT DISTINCT * FROM loaded_order)")
    + """
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_amount) AS order_value
FROM latest WHERE rn = 1 AND order_date IS NOT NULL GROUP BY order_date"""
)

ORDER_STATUS_HISTORY_SQL = """
SELECT order_id, batch_id, load_timestamp, status,
       (row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp, batch_id))::INT AS version,
       lag(status) OVER (PARTITION BY order_id ORDER BY load_timestamp, batch_id) AS previous_status
FROM (SELECT DISTINCT * FROM loaded_order) WHERE order_id IS NOT NULL
"""

CUSTOMER_LIFETIME_VALUE_SQL = (
    "WITH "
    + _LATEST.format(source="loaded_order")
    + """
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(total_amount) AS total_value
FROM latest WHERE rn = 1 AND customer_id IS NOT NULL GROUP BY customer_id"""
)

RFM_SEGMENTS_SQL = (
    "WITH "
    + _LATEST.format(source="loaded_order")
    + """,
clv AS (
  SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date, sum(total_amount) AS total_value
  FROM latest WHERE rn = 1 AND customer_id IS NOT NULL GROUP BY customer_id
), base AS (
  SELECT customer_id, (DATE '2026-05-19' - last_order_date)::INT AS recency_days, orders, total_value
  FROM clv WHERE last_order_date IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC NULLS FIRST) AS r,
            rank() OVER (ORDER BY orders ASC NULLS FIRST) AS f,
            rank() OVER (ORDER BY total_value ASC NULLS FIRST) AS m,
            count(*) OVER () AS n
  FROM base
)
SELECT customer_id, recency_days,
       (1 + floor(5 * (r - 1) / n))::INT AS r_score,
       (1 + floor(5 * (f - 1) / n))::INT AS f_score,
       (1 + floor(5 * (m - 1) / n))::INT AS m_score
FROM ranked"""
)

REPEAT_PURCHASE_COHORTS_SQL = (
    "WITH "
    + _LATEST.format(source="loaded_order")
    + """,
weeks AS (
  SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week
  FROM latest WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
), first AS (SELECT customer_id, min(week) AS cohort_week FROM weeks GROUP BY customer_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY cohort_week)
SELECT f.cohort_week, ((w.week - f.cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT w.customer_id) AS customers, s.cohort_size
FROM weeks w JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_week = f.cohort_week
GROUP BY f.cohort_week, week_offset, s.cohort_size"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH p AS (
  SELECT product_id, sum(quantity)::BIGINT AS units,
         sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL THEN quantity * price END) AS revenue
  FROM (SELECT DISTINCT * FROM loaded_item) WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id))::INT AS rank, product_id, units, revenue
FROM p ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10
"""

JOIN_ORDER_ITEMS_SQL = """
SELECT h.order_id, h.batch_id, h.customer_id, h.status, h.order_date, i.item_id, i.product_id, i.quantity, i.price
FROM (SELECT DISTINCT * FROM loaded_order) h
JOIN (SELECT DISTINCT * FROM loaded_item) i ON h.order_id = i.order_id AND h.batch_id = i.batch_id
"""

JOIN_ORDER_ADDRESS_SQL = """
SELECT h.order_id, h.batch_id, h.status, a.shipping_address_id, a.street, a.city, a.country
FROM (SELECT DISTINCT order_id, batch_id, status FROM loaded_order WHERE order_id IS NOT NULL) h
LEFT JOIN (SELECT DISTINCT * FROM loaded_shipping_address) a ON h.order_id = a.order_id AND h.batch_id = a.batch_id
"""


def current_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The items of each order's current header, so an order sent again with a new status counts once."""
    current = latest_order_status(orders).select("order_id", "batch_id", "customer_id", "order_date", "status")
    return join_order_items(current, items)


def order_items_daily_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units and item revenue per order day and product, from the items of current headers;
    revenue sums quantity * price (price to cents) as decimal."""
    lines = current_order_items(orders, items).filter(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    complete = F.col("quantity").isNotNull() & F.col("price").isNotNull()
    return lines.groupBy("order_date", "product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(complete, F.col("quantity") * F.col("price").cast("decimal(18,2)")))
        .cast("decimal(18,2)")
        .alias("revenue"),
    )


ORDER_ITEMS_DAILY_REVENUE_SQL = """
SELECT h.order_date, i.product_id, count(*) AS items, sum(i.quantity)::BIGINT AS units,
       CAST(sum(CASE WHEN i.quantity IS NOT NULL AND i.price IS NOT NULL
                     THEN i.quantity * CAST(i.price AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM loaded_order
      QUALIFY dense_rank() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1) h
JOIN (SELECT DISTINCT * FROM loaded_item) i ON h.order_id = i.order_id AND h.batch_id = i.batch_id
WHERE h.order_date IS NOT NULL AND i.product_id IS NOT NULL
GROUP BY h.order_date, i.product_id
"""
