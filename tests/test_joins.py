"""Links between tables in which one key holds very many rows on both sides."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions.joins import join_spread
from eventmart.operators.bridge import join_bridge_activity, join_bridge_orders, ordered_within_day


@pytest.fixture()
def sorted_joins(spark):
    """Join as large tables are joined, although those of the tests are small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def largest_task(rows):
    """Rows in all, and the most in one task."""
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n"))
    return tuple(tasks.agg(F.sum("n"), F.max("n")).first())


def test_orders_of_a_customer_with_many_users_are_shared_out(spark, sorted_joins):
    users = spark.range(5000).select(F.concat(F.lit("u"), "id").alias("user_id"), F.lit("c").alias("customer_id"))
    text = F.col("id").cast("string")
    orders = spark.range(9000).select(
        text.alias("order_id"), text.alias("batch_id"), F.lit("C ").alias("customer_id"),
        F.lit("pending").alias("status"), F.lit(1.0).alias("total_amount"),
    )
    rows, most = largest_task(join_bridge_orders(users, orders))
    assert rows == 45_000_000
    assert most < 0.6 * rows


def test_activity_of_a_user_with_many_customers_is_shared_out(spark, sorted_joins):
    customers = spark.range(50).select(F.lit("u").alias("user_id"), F.concat(F.lit("c"), "id").alias("customer_id"))
    activity = spark.range(40_000).select(
        F.col("id").cast("string").alias("user_activity_id"), F.lit("U").alias("user_id"),
        F.lit("view_product").alias("activity_type"), F.lit(dt.datetime(2026, 4, 1)).alias("timestamp"),
    )
    rows, most = largest_task(join_bridge_activity(customers, activity))
    assert rows == 2_000_000
    assert most < 0.6 * rows


def test_spread_join_equals_a_plain_join(spark):
    left = spark.range(300).select((F.col("id") % 7).alias("k"), F.col("id").alias("a")).unionByName(
        spark.range(9).select(F.lit(None).cast("bigint").alias("k"), F.col("id").alias("a"))
    )
    right = spark.range(90).select((F.col("id") % 11).alias("k"), F.col("id").alias("b"))
    spread, plain = join_spread(left, right, "k", block_rows=5), left.join(right, "k")
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))


def test_next_order_within_a_day_is_found_once(spark):
    def at(text):
        return dt.datetime.fromisoformat(f"2026-04-{text}")

    placed = [("c", at("02 10:00")), ("c", at("02 11:00")), ("c", at("03 09:00")), ("d", at("09 00:00"))]
    moments = [
        (1, "c", at("02 09:00")),  # several orders follow
        (2, "c", at("02 10:00")),  # one at the very moment, one later
        (3, "c", at("02 23:00")),  # the day after
        (4, "c", at("03 09:00")),  # none follows
        (5, "d", at("08 00:00")),  # exactly 24 hours
        (6, "d", at("07 23:59")),  # too early
        (7, "e", at("02 09:00")),  # a customer without orders
    ]
    found = ordered_within_day(
        spark.createDataFrame(moments, "id int, customer_id string, at timestamp"),
        spark.createDataFrame(placed, "customer_id string, placed_at timestamp"),
    )
    assert sorted(row.id for row in found.collect()) == [1, 2, 3, 5]
