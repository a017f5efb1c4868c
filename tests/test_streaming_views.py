"""Streaming running views compared with batch computations and plain-Python rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import brute
import duckdb
import pytest
from pyspark.sql import functions as F

from eventmart.operators import inventory as inv
from eventmart.operators.records import extract_inventory, extract_orders
from eventmart.operators.validate import classify_messages
from eventmart.plans import common, events, streams
from eventmart.sources import read_event_stream
from eventmart.streaming import views


def distinct_messages(folder):
    rows = duckdb.connect().execute(
        f"SELECT message_id, publish_time, ordering_key, delivery_attempt, data FROM '{folder}/event_messages.parquet'"
    ).fetchall()
    return brute.dedupe(rows)


def test_stream_read_equals_batch_read(spark, small, scratch):
    streamed = streams.read_event_stream(spark, small, root=os.path.join(scratch, "raw"))
    batch = events.read_event_batch(spark, small)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_one_file_named_by_a_uri_is_streamed(spark, small, scratch):
    streamed = streams.read_event_stream(spark, f"file://{small}", root=os.path.join(scratch, "raw"))
    assert streamed.count() == events.read_event_batch(spark, small).count()


def test_stream_dedupe_equals_batch_dedupe(spark, small, scratch):
    streamed = streams.stream_dedupe_messages(spark, small, root=os.path.join(scratch, "dedupe"))
    batch = events.dedupe_redelivered_messages(spark, small).select("message_id", "publish_time", "data")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_stock_levels_equal_batch(spark, small, scratch):
    streamed = streams.stream_stock_levels(spark, small, root=os.path.join(scratch, "stock"))
    moves = extract_inventory(common.stamped(spark, small), keep=["publish_time"])
    keyed = moves.withColumn("_k", F.coalesce("inventory_id", F.concat(F.lit("message:"), "message_id")))
    first = keyed.groupBy("_k").agg(F.min(F.struct("publish_time", "message_id", "product_id", "warehouse_id", "quantity_change")).alias("f"))
    batch = (
        first.select("f.*")
        .filter("product_id IS NOT NULL AND warehouse_id IS NOT NULL")
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity_change").alias("stock"), F.count(F.lit(1)).alias("movements"))
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_latest_order_status_matches_plain_python(spark, small, scratch):
    latest, counts = {}, Counter()
    for mid, v in distinct_messages(small).items():
        outcome, _, obj = brute.classify(v[2])
        if outcome != "accepted_order" or obj["order_id"] is None:
            continue
        oid = brute._text(obj["order_id"])
        counts[oid] += 1
        key = (v[0], mid)
        if oid not in latest or key > latest[oid][0]:
            latest[oid] = (key, brute._text(obj["status"]), brute._float(obj["total_amount"]), brute._text(obj["customer_id"]))
    got = {
        r.order_id: (r.status, r.total_amount, r.customer_id, r.messages)
        for r in streams.stream_latest_order_status(spark, small, root=os.path.join(scratch, "orders")).collect()
    }
    assert got == {k: (v[1], v[2], v[3], counts[k]) for k, v in latest.items()}


@pytest.mark.parametrize("order", ["publish_time", "publish_time DESC"])
def test_views_take_back_choices_when_better_copies_arrive(spark, odd, scratch, order):
    """Copies that disagree come in different micro-batches, some only after a restart."""
    folder = os.path.join(scratch, "topic")
    messages = spark.read.parquet(os.path.join(odd, "event_messages.parquet"))
    pieces = messages.withColumn("piece", F.expr(f"ntile(3) OVER (ORDER BY {order}, data)")).persist()
    for piece in (1, 2, 3):
        pieces.filter(F.col("piece") == piece).drop("piece").coalesce(1).write.mode("append").parquet(folder)
        stock = streams.stock_levels_of(spark, read_event_stream(spark, folder), os.path.join(scratch, "stock"))
        status = streams.order_status_of(spark, read_event_stream(spark, folder), os.path.join(scratch, "status"))
    stamped = common.stamped(spark, odd).persist()
    for streamed, batch in (
        (stock, views.stock_levels(extract_inventory(stamped, keep=["publish_time"]))),
        (status, views.latest_order_status(extract_orders(stamped, keep=["publish_time"]))),
    ):
        expected = Counter(map(tuple, batch.collect()))
        assert expected and Counter(map(tuple, streamed.collect())) == expected


def test_windowed_counts_follow_arrival_order(spark, small, scratch):
    acts = []
    for mid, v in distinct_messages(small).items():
        outcome, _, obj = brute.classify(v[2])
        if outcome == "accepted_user_activity" and obj["timestamp"] is not None:
            acts.append((v[0], brute.parse_instant(obj["timestamp"]), brute._text(obj["activity_type"])))
    by_publish = defaultdict(list)
    for pub, ts, kind in acts:
        by_publish[pub].append((ts, kind))
    expected, seen = Counter(), None
    for pub in sorted(by_publish):
        batch = by_publish[pub]
        for ts, kind in batch:
            if seen is None or ts >= seen - dt.timedelta(hours=1):
                start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
                expected[(start, kind)] += 1
        top = max(ts for ts, _ in batch)
        seen = top if seen is None else max(seen, top)
    got = {
        (r.window_start.replace(tzinfo=dt.timezone.utc), r.activity_type): r.activities
        for r in streams.stream_activity_counts_windowed(spark, small, root=os.path.join(scratch, "w")).collect()
    }
    assert got == dict(expected)
    assert sum(expected.values()) < len(acts)


def test_negative_stock_running_sum_split_by_day(spark, small):
    """The day-split running sum equals a plain per-key running sum."""
    history = common.history
    moves = inv.movements(history(spark, small, "loaded_inventory")).filter(
        "product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_change IS NOT NULL AND timestamp IS NOT NULL"
    ).collect()
    groups = defaultdict(list)
    for m in moves:
        groups[(m.product_id, m.warehouse_id)].append(m)
    expected = {}
    for key, rows in groups.items():
        rows.sort(key=lambda m: (m.timestamp, m.inventory_id is not None, m.inventory_id or "", m.batch_id))
        run, first, low = 0, None, None
        for m in rows:
            run += m.quantity_change
            low = run if low is None else min(low, run)
            if run < 0 and first is None:
                first = (m.timestamp, run)
        if first:
            expected[key] = (first[0], first[1], low)
    got = {
        (r.product_id, r.warehouse_id): (r.first_negative_at, r.stock_then, r.min_stock)
        for r in inv.negative_stock_alerts(history(spark, small, "loaded_inventory")).collect()
    }
    assert got == expected


def test_windowed_counts_need_only_the_times_of_activities(spark):
    # Activities made up for the test: the third is over an hour behind the second.
    at = lambda minute: dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    acts = [("login", at(0), at(0)), ("login", at(70), at(71)), ("login", at(5), at(72)), ("login", at(75), at(73))]
    table = spark.createDataFrame(acts, "activity_type string, timestamp timestamp, publish_time timestamp")
    counts, seen = views.windowed_activity_counts(table)
    minute = (F.unix_timestamp("window_start") - int(at(0).timestamp())) / 60
    assert {tuple(r) for r in counts.select(minute.cast("int"), "activities").collect()} == {(0, 1), (70, 2)}
    assert seen.select(F.unix_timestamp("max_seen")).first()[0] == int(at(75).timestamp())


def test_only_messages_of_the_wanted_kind_are_checked(spark, small):
    distinct = events.dedupe_redelivered_messages(spark, small)
    wanted = classify_messages(distinct, kind="inventory").select("message_id", "outcome")
    every = classify_messages(distinct).filter("event_type = 'inventory'").select("message_id", "outcome")
    assert wanted.count() > 0 and wanted.exceptAll(every).isEmpty() and every.exceptAll(wanted).isEmpty()
