"""The change feed of orders: what is new or different between two past instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["customer_id", "order_date", "status", "total_amount"]


def order_changes(orders: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Orders whose state at `until` is new or differs from their state at `since`.

    An order's state at an instant is the newest of its headers loaded by then. Both states come
    from one aggregation over the history. `changed_columns` names what differs; it is null for new
    orders. Put over the state at `since`, the rows give the state at `until`.
    """
    if since > until:
        raise ValueError(f"the feed ends at {until.isoformat()}, before it starts at {since.isoformat()}")
    loaded = orders.filter(F.col("order_id").isNotNull() & (F.col("load_timestamp") <= F.lit(until)))
    header = F.struct("load_timestamp", "batch_id", *STATE_COLUMNS)
    states = loaded.groupBy("order_id").agg(
        F.max(F.when(F.col("load_timestamp") <= F.lit(since), header)).alias("old"), F.max(header).alias("new")
    )
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in STATE_COLUMNS]
    is_new = F.col("old").isNull()
    found = states.withColumn("changed_columns", F.when(~is_new, F.concat_ws(",", *differing)))
    return found.filter(is_new | (F.col("changed_columns") != "")).select(
        "order_id",
        F.when(is_new, "new").otherwise("changed").alias("change"),
        "changed_columns",
        *[F.col(f"new.{c}").alias(c) for c in STATE_COLUMNS],
    )


# Reference SQL (DuckDB dialect): both states ranked apart, for the week from 2026-04-20.
ORDER_CHANGES_SQL = """
WITH old AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM loaded_order
  WHERE order_id IS NOT NULL AND load_timestamp <= TIMESTAMPTZ '2026-04-20 00:00:00+00'
  QUALIFY dense_rank() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
), new AS (
  SELECT DISTINCT order_id, customer_id, order_date, status, total_amount FROM loaded_order
  WHERE order_id IS NOT NULL AND load_timestamp <= TIMESTAMPTZ '2026-04-27 00:00:00+00'
  QUALIFY dense_rank() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) = 1
)
SELECT n.order_id, CASE WHEN o.order_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN o.order_id IS NOT NULL THEN concat_ws(',',
         CASE WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'customer_id' END,
         CASE WHEN o.order_date IS DISTINCT FROM n.order_date THEN 'order_date' END,
         CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
         CASE WHEN o.total_amount IS DISTINCT FROM n.total_amount THEN 'total_amount' END) END AS changed_columns,
       n.customer_id, n.order_date, n.status, n.total_amount
FROM new n LEFT JOIN old o ON o.order_id = n.order_id
WHERE o.order_id IS NULL OR (o.customer_id, o.order_date, o.status, o.total_amount)
      IS DISTINCT FROM (n.customer_id, n.order_date, n.status, n.total_amount)
"""
