"""Streams split over several micro-batches: state and carried values must cross batches."""

import datetime as dt
import os
import shutil
from collections import Counter, defaultdict

import brute
import duckdb
import pytest
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.plans import loads, streams
from eventmart.plans.common import DEFAULT_LOAD_TIME
from eventmart.schemas import RECORD_KINDS, table_columns
from eventmart.sources import read_event_stream
from eventmart.streaming import views
from eventmart.streaming.ingest import checkpoint_dir, start_event_load

PIECES = 4


@pytest.fixture(scope="module")
def topic(spark, small):
    """The stored messages split by publish time into several files, in publish order."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="eventmart-topic-")
    messages = spark.read.parquet(os.path.join(small, "event_messages.parquet"))
    bounds = messages.agg(F.min("publish_time"), F.max("publish_time")).first()
    low = bounds[0]
    step = (bounds[1] - low) / PIECES
    for i in range(PIECES):
        piece = messages.filter(F.col("publish_time") >= low + i * step)
        if i < PIECES - 1:
            piece = piece.filter(F.col("publish_time") < low + (i + 1) * step)
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))
        for name in os.listdir(os.path.join(folder, f"part-{i}")):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}.parquet")
                os.rename(os.path.join(folder, f"part-{i}", name), target)
                # Files are taken in modification-time order; make it publish order.
                stamp = 1_700_000_000 + 60 * i
                os.utime(target, (stamp, stamp))
    assert spark.read.parquet(*[os.path.join(folder, f"{i:03d}.parquet") for i in range(PIECES)]).count() == messages.count()
    return folder


def table_rows(spark, root, kind):
    cols = table_columns(kind)
    return sorted(tuple(r) for r in sinks.read_target(spark, root, kind).select(*cols).collect())


def test_multi_batch_stream_equals_backfill(spark, small, topic, scratch):
    batch_root = os.path.join(scratch, "batch")
    loads.backfill_events_to_tables(spark, small, root=batch_root)
    stream_root = os.path.join(scratch, "stream")
    query = start_event_load(
        spark, read_event_stream(spark, topic, max_files_per_trigger=1), stream_root,
        checkpoint_dir(stream_root), "pieces", DEFAULT_LOAD_TIME, available_now=True,
    )
    query.awaitTermination()
    loads_written = sinks.read_outcomes(spark, stream_root).select("load_id").distinct().count()
    assert loads_written >= PIECES
    for kind in RECORD_KINDS:
        assert table_rows(spark, stream_root, kind) == table_rows(spark, batch_root, kind)
    report = {r.target: r.rows for r in loads.load_report(spark, stream_root).collect()}
    assert report == {r.target: r.rows for r in loads.load_report(spark, batch_root).collect()}


def test_late_files_and_redeliveries_are_neither_lost_nor_doubled(spark, small, topic, scratch):
    """Files arrive newest first, then all of them once more."""
    folder = os.path.join(scratch, "late")
    os.makedirs(folder)
    for n, i in enumerate([*reversed(range(PIECES)), *range(PIECES)]):
        target = os.path.join(folder, f"{n:03d}.parquet")
        shutil.copy(os.path.join(topic, f"{i:03d}.parquet"), target)
        os.utime(target, (1_700_000_000 + 60 * n, 1_700_000_000 + 60 * n))
    root, batch_root = os.path.join(scratch, "stream"), os.path.join(scratch, "batch")
    stream = read_event_stream(spark, folder, max_files_per_trigger=1)
    start_event_load(spark, stream, root, checkpoint_dir(root), "late", DEFAULT_LOAD_TIME, available_now=True).awaitTermination()
    loads.backfill_events_to_tables(spark, small, root=batch_root)
    for kind in RECORD_KINDS:
        assert table_rows(spark, root, kind) == table_rows(spark, batch_root, kind)
    messages = spark.read.parquet(os.path.join(small, "event_messages.parquet")).select("message_id").distinct().count()
    assert sinks.read_outcomes(spark, root).agg(F.sum("messages")).first()[0] == messages


def test_a_copy_dated_another_day_is_not_loaded_again(spark, small, scratch):
    """Each file holds the whole topic, the second one as if published two days later."""
    folder, root = os.path.join(scratch, "topic"), os.path.join(scratch, "stream")
    messages = spark.read.parquet(os.path.join(small, "event_messages.parquet")).coalesce(1)
    messages.write.parquet(folder)
    for days in (0, 2):
        later = messages.withColumn("publish_time", F.col("publish_time") + F.expr(f"INTERVAL {days} DAYS"))
        if days:
            later.write.mode("append").parquet(folder)
        stream = read_event_stream(spark, folder)
        start_event_load(spark, stream, root, checkpoint_dir(root), "copies", DEFAULT_LOAD_TIME, available_now=True).awaitTermination()
    outcomes = sinks.read_outcomes(spark, root).agg(F.sum("messages")).first()[0]
    assert outcomes == messages.select("message_id").distinct().count()


def test_multi_batch_windowed_counts_follow_publish_order(spark, small, topic, scratch):
    rows = duckdb.connect().execute(
        f"SELECT message_id, publish_time, ordering_key, delivery_attempt, data FROM '{small}/event_messages.parquet'"
    ).fetchall()
    by_publish = defaultdict(list)
    for _, v in brute.dedupe(rows).items():
        outcome, _, obj = brute.classify(v[2])
        if outcome == "accepted_user_activity" and obj["timestamp"] is not None:
            by_publish[v[0]].append((brute.parse_instant(obj["timestamp"]), brute._text(obj["activity_type"])))
    expected, seen = Counter(), None
    for pub in sorted(by_publish):
        for ts, kind in by_publish[pub]:
            if seen is None or ts >= seen - dt.timedelta(hours=1):
                expected[(ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0), kind)] += 1
        top = max(ts for ts, _ in by_publish[pub])
        seen = top if seen is None else max(seen, top)
    root = os.path.join(scratch, "windows")
    counts = streams.windowed_counts_of(spark, read_event_stream(spark, topic, max_files_per_trigger=1), root)
    assert spark.read.parquet(views.epoch_dir(root, "seen")).select("epoch").distinct().count() >= PIECES
    got = {(r.window_start.replace(tzinfo=dt.timezone.utc), r.activity_type): r.activities for r in counts.collect()}
    assert got == dict(expected)
