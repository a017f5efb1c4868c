"""User activity reports: sessions, inactivity-based visits, daily counts, skew and devices.

Rows that share a user_activity_id are copies from retried inserts and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.ordering import running_sum

VISIT_GAP_SECONDS = 30 * 60


def user_sessions(activity: DataFrame) -> DataFrame:
    """Per supplied session_id: users, span, activities, products viewed and platforms."""
    columns = ["user_activity_id", "session_id", "user_id", "timestamp", "activity_type", "platform"]
    rows = activity.filter(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()).select(*columns).distinct()
    return rows.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("activity_type") == "view_product").alias("products_viewed"),
        F.count_distinct("platform").alias("platforms"),
    )


def inactivity_sessions(activity: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits per user: a new visit starts when the gap to the previous activity exceeds the limit.

    The previous activity is found inside (user, hour) slices; the first activity of a slice
    looks back to the latest activity of the user's previous active hour, from a small
    per-hour summary. Visit numbers are running sums of visit starts computed the same way.
    So even a user with a third of all rows is spread over many tasks.
    """
    rows = (
        activity.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", "timestamp", "user_activity_id")
        .distinct()
        .withColumn("_day", F.date_trunc("hour", "timestamp"))
    )
    order = [F.col("timestamp"), F.col("user_activity_id").asc_nulls_first()]
    in_day = Window.partitionBy("user_id", "_day").orderBy(*order)
    with_prev = rows.withColumn("_prev", F.lag("timestamp").over(in_day))
    day_last = rows.groupBy("user_id", "_day").agg(F.max("timestamp").alias("_day_last"))
    prev_day_last = day_last.withColumn(
        "_prev_day_last", F.lag("_day_last").over(Window.partitionBy("user_id").orderBy("_day"))
    ).select("user_id", "_day", "_prev_day_last")
    joined = with_prev.join(prev_day_last, ["user_id", "_day"])
    previous = F.coalesce("_prev", "_prev_day_last")
    gap = F.unix_micros("timestamp") - F.unix_micros(previous)
    starts = joined.withColumn(
        "_start", F.when(previous.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    )
    numbered = running_sum(starts, ["user_id"], F.col("_day"), order, "_start", "_visit")
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("timestamp").alias("visit_start"),
        F.max("timestamp").alias("visit_end"),
        F.count(F.lit(1)).alias("activities"),
    ).select("user_id", "visit_start", "visit_end", "activities")


def activity_by_platform_daily(activity: DataFrame) -> DataFrame:
    """Activities and distinct users per UTC day, platform and activity type."""
    columns = ["user_activity_id", "timestamp", "platform", "activity_type", "user_id"]
    rows = activity.filter(F.col("timestamp").isNotNull()).select(*columns).distinct()
    return rows.groupBy(F.to_date("timestamp").alias("day"), "platform", "activity_type").agg(
        F.count(F.lit(1)).alias("activities"), F.count_distinct("user_id").alias("users")
    )


def top_active_users(activity: DataFrame, top: int = 20) -> DataFrame:
    """The most active users with their share of all activities that have a user."""
    rows = activity.filter(F.col("user_id").isNotNull()).select("user_activity_id", "user_id").distinct()
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("activities"))
    order = [F.col("activities").desc(), F.col("user_id").asc()]
    best = per_user.orderBy(*order).limit(top)
    total = rows.agg(F.count(F.lit(1))).scalar()
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "activities",
        (F.col("activities") / total).alias("share"),
    )


def user_device_profile(activity: DataFrame) -> DataFrame:
    """Distinct IP addresses, user agents, platforms and sessions per user."""
    rows = activity.filter(F.col("user_id").isNotNull())
    return rows.groupBy("user_id").agg(
        F.count_distinct("ip_address").alias("ips"),
        F.count_distinct("user_agent").alias("agents"),
        F.count_distinct("platform").alias("platforms"),
        F.count_distinct("session_id").alias("sessions"),
    )


# Reference SQL (DuckDB dialect) for the activity reports, over the stored history tables.
USER_SESSIONS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS activities, count(*) FILTER (WHERE activity_type = 'view_product') AS products_viewed,
       count(DISTINCT platform) AS platforms
FROM (SELECT DISTINCT * FROM loaded_user_activity)
WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY session_id
"""

INACTIVITY_SESSIONS_SQL = """
WITH r AS (
  SELECT user_id, "timestamp", user_activity_id,
         lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp", user_activity_id NULLS FIRST) AS prev
  FROM (SELECT DISTINCT * FROM loaded_user_activity) WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY "timestamp", user_activity_id NULLS FIRST
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM r
)
SELECT user_id, min("timestamp") AS visit_start, max("timestamp") AS visit_end, count(*) AS activities
FROM s GROUP BY user_id, visit
"""

ACTIVITY_BY_PLATFORM_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, platform, activity_type, count(*) AS activities,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM loaded_user_activity) WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

TOP_ACTIVE_USERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS activities FROM (SELECT DISTINCT * FROM loaded_user_activity)
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT (row_number() OVER (ORDER BY activities DESC, user_id))::INT AS rank, user_id, activities,
       activities / (SELECT sum(activities) FROM u) AS share
FROM u ORDER BY activities DESC, user_id LIMIT 20
"""

USER_DEVICE_PROFILE_SQL = """
SELECT user_id, count(DISTINCT ip_address) AS ips, count(DISTINCT user_agent) AS agents,
       count(DISTINCT platform) AS platforms, count(DISTINCT session_id) AS sessions
FROM (SELECT DISTINCT * FROM loaded_user_activity) WHERE user_id IS NOT NULL GROUP BY user_id
"""
