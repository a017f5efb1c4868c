"""The user-to-customer bridge and what it links: orders, activity, funnels and identities.

Pairs come from account_links. Ids are compared after trimming white space and lower-casing;
pairs with a null or empty id are left out. The bridge id is a hash of the pair, so a rebuild
gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.ids import uuid_from_parts
from eventmart.functions.joins import join_spread


def normalize_id(c: Column | str) -> Column:
    """Trimmed, lower-cased id text; NULL when empty."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(text != "", text)


def bridge_pairs(links: DataFrame) -> DataFrame:
    """One row per distinct normalized (user_id, customer_id) with a stable id and the first
    time the pair was seen."""
    pairs = links.select(
        normalize_id("user_id").alias("user_id"), normalize_id("customer_id").alias("customer_id"), "linked_at"
    ).filter(F.col("user_id").isNotNull() & F.col("customer_id").isNotNull())
    grouped = pairs.groupBy("user_id", "customer_id").agg(F.min("linked_at").alias("first_linked_at"))
    return grouped.select(
        uuid_from_parts(F.lit("bridge"), F.col("user_id"), F.col("customer_id")).alias("user_customer_bridge_id"),
        "user_id",
        "customer_id",
        "first_linked_at",
    )


def join_bridge_orders(bridge: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders attributed to every user linked to the order's customer."""
    headers = (
        orders.filter(F.col("order_id").isNotNull())
        .select("order_id", "batch_id", "customer_id", "status", "total_amount")
        .distinct()
        .withColumn("customer_id", normalize_id("customer_id"))
    )
    joined = join_spread(headers, bridge.select("user_id", "customer_id"), "customer_id")
    return joined.select("user_id", "customer_id", "order_id", "batch_id", "status", "total_amount")


def join_bridge_activity(bridge: DataFrame, activity: DataFrame) -> DataFrame:
    """Activities of linked users, one row per (activity, linked customer)."""
    rows = activity.select("user_activity_id", "user_id", "activity_type", "timestamp").distinct()
    rows = rows.withColumn("user_id", normalize_id("user_id"))
    joined = join_spread(rows, bridge.select("user_id", "customer_id"), "user_id")
    return joined.select("user_activity_id", "user_id", "customer_id", "activity_type", "timestamp")


def conversion_funnel(activity: DataFrame, bridge: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Per UTC day: users who viewed a product, those who also added to cart, and those who
    also have a linked customer with an order dated that day."""
    rows = activity.filter(F.col("timestamp").isNotNull())
    days = rows.select(F.to_date("timestamp").alias("day")).distinct()
    per_user = (
        rows.select(F.to_date("timestamp").alias("day"), normalize_id("user_id").alias("user_id"), "activity_type")
        .filter(F.col("user_id").isNotNull())
        .groupBy("day", "user_id")
        .agg(
            F.max(F.col("activity_type") == "view_product").alias("viewed"),
            F.max(F.col("activity_type") == "add_to_cart").alias("added"),
        )
        .filter("viewed")
    )
    adders = per_user.filter("added").select("day", "user_id")
    ordered = current_orders.select(
        normalize_id("customer_id").alias("customer_id"), F.col("order_date").alias("day")
    ).filter(F.col("customer_id").isNotNull() & F.col("day").isNotNull()).distinct()
    linked_days = bridge.select("user_id", "customer_id").join(ordered, "customer_id").select("day", "user_id")
    buyers = adders.join(linked_days, ["day", "user_id"], "left_semi").withColumn("bought", F.lit(True))
    flags = per_user.join(buyers, ["day", "user_id"], "left")
    counts = flags.groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if("added").alias("adders"),
        F.count_if(F.coalesce("bought", F.lit(False))).alias("buyers"),
    )
    return days.join(counts, "day", "left").select(
        "day",
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.coalesce("adders", F.lit(0)).cast("bigint").alias("adders"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
    )


def ordered_within_day(moments: DataFrame, placed: DataFrame) -> DataFrame:
    """The rows of `moments` (customer_id, at, more columns) after which the customer placed an
    order within 24 hours; `placed` has customer_id and placed_at.

    Each moment meets the customer's next order only, found in time order within the UTC day, where
    the first order of the day after stands last. So a customer with many orders and many linked
    users costs no more than the rows there are.
    """
    orders = placed.select("customer_id", F.col("placed_at").alias("at"), F.to_date("placed_at").alias("_day"))
    next_day = orders.groupBy("customer_id", "_day").agg(F.min("at").alias("at")).withColumn("_day", F.date_sub("_day", 1))
    known = orders.unionByName(next_day).withColumn("_order_at", F.col("at"))
    asked = moments.withColumn("_day", F.to_date("at"))
    # Latest first; an order at the very moment comes after it, as it does not follow it.
    order = [F.col("at").desc(), F.col("_order_at").asc_nulls_first()]
    from_here = Window.partitionBy("customer_id", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    merged = asked.unionByName(known, allowMissingColumns=True).withColumn("_next_at", F.min("_order_at").over(from_here))
    soon = F.col("_next_at") <= F.col("at") + F.expr("INTERVAL 24 HOURS")
    return merged.filter(F.col("_order_at").isNull() & soon).select(*moments.columns)


def cart_abandonment(activity: DataFrame, bridge: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions with an add_to_cart, and whether a linked customer's order header was loaded
    within 24 hours after the session's last add."""
    adds = activity.filter(F.col("session_id").isNotNull() & (F.col("activity_type") == "add_to_cart"))
    sessions = adds.groupBy("session_id").agg(
        F.min(
            F.struct(
                F.col("timestamp").isNull().alias("_no_time"),
                "timestamp",
                F.col("user_id").isNull().alias("_no_user"),
                "user_id",
            )
        ).alias("_first"),
        F.max("timestamp").alias("last_add_at"),
    ).select("session_id", F.col("_first.user_id").alias("user_id"), "last_add_at")
    last_adds = sessions.filter(F.col("last_add_at").isNotNull()).select(
        "session_id", normalize_id("user_id").alias("user_id"), F.col("last_add_at").alias("at")
    )
    loads = orders.select(normalize_id("customer_id").alias("customer_id"), F.col("load_timestamp").alias("placed_at"))
    moments = join_spread(last_adds, bridge.select("user_id", "customer_id"), "user_id")
    ordered = ordered_within_day(moments, loads.filter(F.col("customer_id").isNotNull()).distinct())
    converted = ordered.select("session_id").distinct()
    return sessions.join(converted.withColumn("converted", F.lit(True)), "session_id", "left").select(
        "session_id", "user_id", "last_add_at", F.coalesce("converted", F.lit(False)).alias("converted")
    )


def session_conversion_by_platform(activity: DataFrame, bridge: DataFrame, orders: DataFrame) -> DataFrame:
    """Per platform and UTC day: sessions with an add_to_cart, and how many of them had an add
    that a linked customer's order followed within 24 hours.

    An order counts from its first load on, for every customer its headers name.
    """
    adds = activity.filter(
        (F.col("activity_type") == "add_to_cart") & F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()
    ).select("platform", F.to_date("timestamp").alias("day"), "session_id", normalize_id("user_id").alias("user_id"), "timestamp")
    headers = orders.filter(F.col("order_id").isNotNull())
    placed = headers.groupBy("order_id").agg(F.min("load_timestamp").alias("placed_at"))
    buyers = headers.select("order_id", normalize_id("customer_id").alias("customer_id")).distinct()
    bought = buyers.filter(F.col("customer_id").isNotNull()).join(placed, "order_id").select("customer_id", "placed_at").distinct()
    moments = join_spread(adds.distinct(), bridge.select("user_id", "customer_id"), "user_id")
    ordered = ordered_within_day(moments.withColumnRenamed("timestamp", "at"), bought)
    converting = ordered.select("platform", "day", "session_id")
    flagged = adds.select("platform", "day", "session_id", F.lit(0).alias("_hit")).unionByName(
        converting.withColumn("_hit", F.lit(1))
    )
    sessions = flagged.groupBy("platform", "day", "session_id").agg(F.max("_hit").alias("_hit"))
    return sessions.groupBy("platform", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_hit").alias("converted"), F.avg("_hit").alias("conversion_share")
    )


_BRIDGE = """
bridge AS (
  SELECT u AS user_id, c AS customer_id, min(linked_at) AS first_linked_at FROM (
    SELECT nullif(lower(regexp_replace(user_id, '^\\s+|\\s+$', '', 'g')), '') AS u,
           nullif(lower(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')), '') AS c, linked_at
    FROM account_links) WHERE u IS NOT NULL AND c IS NOT NULL GROUP BY u, c
)"""


def _norm_sql(col: str) -> str:
    return f"nullif(lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')), '')"


# Reference SQL (DuckDB dialect) for the bridge jobs, over the stored tables.
BUILD_USER_CUSTOMER_BRIDGE_SQL = (
    "WITH "
    + _BRIDGE
    + """
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-' ||
       substr('89ab', (('0x' || substr(h, 17, 1))::INT % 4) + 1, 1) || substr(h, 18, 3) || '-' || substr(h, 21, 12)
         AS user_customer_bridge_id,
       user_id, customer_id, first_linked_at
FROM (SELECT *, sha256('bridge|' || user_id || '|' || customer_id) AS h FROM bridge)"""
)

JOIN_BRIDGE_ORDERS_SQL = (
    "WITH "
    + _BRIDGE
    + f"""
SELECT b.user_id, b.customer_id, o.order_id, o.batch_id, o.status, o.total_amount
FROM bridge b JOIN (SELECT DISTINCT * FROM loaded_order) o ON {_norm_sql('o.customer_id')} = b.customer_id
WHERE o.order_id IS NOT NULL"""
)

JOIN_BRIDGE_ACTIVITY_SQL = (
    "WITH "
    + _BRIDGE
    + f"""
SELECT a.user_activity_id, b.user_id, b.customer_id, a.activity_type, a."timestamp"
FROM (SELECT DISTINCT * FROM loaded_user_activity) a JOIN bridge b ON {_norm_sql('a.user_id')} = b.user_id"""
)

CONVERSION_FUNNEL_SQL = (
    "WITH "
    + _BRIDGE
    + f""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_timestamp DESC, batch_id DESC) AS rn
                 FROM loaded_order WHERE order_id IS NOT NULL) WHERE rn = 1
), a AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, {_norm_sql('user_id')} AS user_id, activity_type
  FROM (SELECT DISTINCT * FROM loaded_user_activity) WHERE "timestamp" IS NOT NULL
), days AS (SELECT DISTINCT day FROM a),
u AS (
  SELECT day, user_id, bool_or(activity_type = 'view_product') AS viewed, bool_or(activity_type = 'add_to_cart') AS added
  FROM a WHERE user_id IS NOT NULL GROUP BY day, user_id
), buyers AS (
  SELECT DISTINCT u.day, u.user_id FROM u JOIN bridge b ON b.user_id = u.user_id
  JOIN latest o ON {_norm_sql('o.customer_id')} = b.customer_id AND o.order_date = u.day
  WHERE u.viewed AND u.added
)
SELECT d.day,
       (SELECT count(*) FROM u WHERE u.day = d.day AND viewed) AS viewers,
       (SELECT count(*) FROM u WHERE u.day = d.day AND viewed AND added) AS adders,
       (SELECT count(*) FROM buyers WHERE buyers.day = d.day) AS buyers
FROM days d"""
)

CART_ABANDONMENT_SQL = (
    "WITH "
    + _BRIDGE
    + f""",
adds AS (SELECT * FROM (SELECT DISTINCT * FROM loaded_user_activity)
         WHERE session_id IS NOT NULL AND activity_type = 'add_to_cart'),
s AS (
  SELECT session_id,
         first(user_id ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST) AS user_id,
         max("timestamp") AS last_add_at
  FROM adds GROUP BY session_id
)
SELECT s.session_id, s.user_id, s.last_add_at,
       coalesce((SELECT true FROM bridge b JOIN loaded_order o ON {_norm_sql('o.customer_id')} = b.customer_id
                 WHERE b.user_id = {_norm_sql('s.user_id')} AND o.load_timestamp > s.last_add_at
                   AND o.load_timestamp <= s.last_add_at + INTERVAL 24 HOURS LIMIT 1), false) AS converted
FROM s"""
)

SESSION_CONVERSION_BY_PLATFORM_SQL = (
    "WITH "
    + _BRIDGE
    + f""",
adds AS (
  SELECT DISTINCT platform, CAST(timezone('UTC', "timestamp") AS DATE) AS day, session_id,
         {_norm_sql('user_id')} AS user_id, "timestamp" AS at
  FROM loaded_user_activity
  WHERE activity_type = 'add_to_cart' AND session_id IS NOT NULL AND "timestamp" IS NOT NULL
), placed AS (
  SELECT {_norm_sql('customer_id')} AS customer_id, min(load_timestamp) OVER (PARTITION BY order_id) AS placed_at
  FROM loaded_order WHERE order_id IS NOT NULL
), hits AS (
  SELECT DISTINCT a.platform, a.day, a.session_id
  FROM adds a JOIN bridge b USING (user_id) JOIN placed p USING (customer_id)
  WHERE p.placed_at > a.at AND p.placed_at <= a.at + INTERVAL 24 HOURS
)
SELECT a.platform, a.day, count(DISTINCT a.session_id) AS sessions, count(DISTINCT h.session_id) AS converted,
       count(DISTINCT h.session_id) / count(DISTINCT a.session_id) AS conversion_share
FROM adds a LEFT JOIN hits h
  ON a.platform IS NOT DISTINCT FROM h.platform AND a.day = h.day AND a.session_id = h.session_id
GROUP BY a.platform, a.day"""
)
